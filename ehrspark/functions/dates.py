"""Date parsing and calendar arithmetic used across the study operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extract dates are day/month/year text: one or two digit day and month, four digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "d/M/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Read extract date text as a ``DateType``.

    The text is trimmed and must be ``d/m/yyyy`` naming a real calendar day;
    anything else (ISO text, two-digit years, 31 February, empty) is NULL rather
    than an error, so one bad row never fails a load.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def age_at(date: str | Column, yob: str | Column) -> Column:
    """Age in whole calendar years: ``year(date) - yob``."""
    return F.year(_col(date)) - _col(yob)


def month_diff(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``.

    1 January to 30 April is 3; 31 January to 1 May is 4. Days of the month
    are ignored, unlike ``months_between``.
    """
    b, a = _col(later), _col(earlier)
    return F.lit(12) * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)


def week_diff(later: str | Column, earlier: str | Column) -> Column:
    """Whole seven-day spans between two dates (days div 7)."""
    days = F.datediff(_col(later), _col(earlier))
    return F.floor(days / F.lit(7)).cast("bigint")


def year_diff(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-year difference ``year(later) - year(earlier)``."""
    return F.year(_col(later)) - F.year(_col(earlier))
