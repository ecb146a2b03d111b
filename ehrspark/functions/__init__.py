"""Column-level helpers: date and number parsing, date arithmetic, statistics, draw keys.

All helpers return ``pyspark.sql.Column`` expressions built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from ehrspark.functions.dates import age_at, month_diff, parse_date, week_diff, year_diff
from ehrspark.functions.keys import code_as_id, draw_key, draw_unit

__all__ = [
    "age_at",
    "code_as_id",
    "draw_key",
    "draw_unit",
    "month_diff",
    "parse_date",
    "week_diff",
    "year_diff",
]
