"""Index dates: each patient's first qualifying event and the dates derived from it.

First events are grouped minima, never ``FIRST_VALUE`` windows over all events:
the aggregate is partial, so each executor reduces its own observations to one
row per patient and condition before anything is shuffled, and a patient with
a huge history never lands on one task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrspark.functions.dates import age_at

# Default study window of the exposure study.
STUDY_START = dt.date(2000, 1, 1)
STUDY_END = dt.date(2019, 12, 31)


def first_event(date: str | Column, code: str | Column) -> Column:
    """Aggregate picking the earliest dated event; undated events only when none is dated.

    Same-day ties go to the smallest code compared as text. Spark orders NULL
    first inside a struct, so the struct leads with ``date IS NULL``.
    """
    d = F.col(date) if isinstance(date, str) else date
    c = F.col(code) if isinstance(code, str) else code
    return F.min(F.struct(d.isNull().alias("undated"), d.alias("date"), c.cast("string").alias("code")))


def coded_events(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Observations whose ``medcodeid`` is in ``codes``, with the code list's other columns.

    The code list is small enough for Spark to broadcast, so the event table is
    filtered where it is scanned and not shuffled for the lookup.
    """
    return observations.join(codes, "medcodeid", "inner")


def case_index(
    patients: DataFrame,
    observations: DataFrame,
    codes: DataFrame,
    min_age: int = 0,
    max_age: int = 16,
    cohort: str = "cases",
) -> DataFrame:
    """First diagnosis per patient and condition type, kept when the age at it is in range.

    ``codes`` has ``(medcodeid, codetype)``. The first event is chosen before the
    age range is applied: an undated or pre-birth first event gives no row even
    when later events would qualify.

    Columns: patid, cohort, codetype, case, indexage, indexdate, indexcode.
    """
    return cases_from_first_events(first_events(observations, codes), patients, min_age, max_age, cohort)


def first_events(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Per patient and condition type, the ``first_event`` struct ``f`` of the listed observations.

    Minima combine: the minimum over several deliveries' results equals the
    result over all their rows, which lets a stream keep these rows as state.
    """
    events = coded_events(observations.select("patid", "medcodeid", "obsdate"), codes)
    return events.groupBy("patid", "codetype").agg(first_event("obsdate", "medcodeid").alias("f"))


def cases_from_first_events(
    first: DataFrame, patients: DataFrame, min_age: int = 0, max_age: int = 16, cohort: str = "cases"
) -> DataFrame:
    """Case rows from first events (``patid, codetype, f``): dated, within the age range."""
    age = age_at(F.col("f.date"), F.col("yob"))
    return (
        first.where(~F.col("f.undated"))
        .join(patients.select("patid", "yob"), "patid", "inner")
        .where(age.between(min_age, max_age))
        .select(
            "patid",
            F.lit(cohort).alias("cohort"),
            "codetype",
            F.lit(1).alias("case"),
            age.cast("int").alias("indexage"),
            F.col("f.date").alias("indexdate"),
            F.col("f.code").alias("indexcode"),
        )
    )


def diagnosis_index(
    patients: DataFrame,
    observations: DataFrame,
    codes: DataFrame,
    study_start: dt.date = STUDY_START,
    study_end: dt.date = STUDY_END,
) -> DataFrame:
    """Every patient with the first diagnosis and four strict registration and study checks.

    ``codes`` has ``medcodeid``. A patient with only undated diagnoses gets the
    smallest such code and a NULL date. Flags follow SQL NULL logic:
    ``rsd`` regstart < index, ``red`` regend NULL or > index, ``sps`` study start
    < index, ``spe`` study end > index.
    """
    events = coded_events(observations.select("patid", "medcodeid", "obsdate"), codes.select("medcodeid"))
    first = events.groupBy("patid").agg(first_event("obsdate", "medcodeid").alias("f"))
    idx = F.col("indexdate")
    return (
        patients.select("patid", "yob", "regstartdate", "regenddate")
        .join(first, "patid", "left")
        .select(
            "patid",
            "yob",
            F.col("f.code").alias("indexcode"),
            "regstartdate",
            "regenddate",
            F.lit(study_start).alias("studystartdate"),
            F.lit(study_end).alias("studyenddate"),
            F.col("f.date").alias("indexdate"),
        )
        .withColumns(
            {
                "rsd": F.col("regstartdate") < idx,
                "red": F.col("regenddate").isNull() | (F.col("regenddate") > idx),
                "sps": F.col("studystartdate") < idx,
                "spe": F.col("studyenddate") > idx,
            }
        )
    )


def base_date() -> Column:
    """Base date from the four ``diagnosis_index`` flags.

    Tests in order; the first true one decides and a NULL test met first gives
    NULL: all four -> index date; red, sps, spe -> registration start; sps, spe
    -> registration end; spe -> study start; none -> study end.
    """
    rsd, red, sps, spe = (F.col(c) for c in ("rsd", "red", "sps", "spe"))
    tests = [
        (rsd & red & sps & spe, F.col("indexdate")),
        (red & sps & spe, F.col("regstartdate")),
        (sps & spe, F.col("regenddate")),
        (spe, F.col("studystartdate")),
    ]
    expr = None
    for test, value in tests:
        expr = (F.when(test.isNull(), F.lit(None)) if expr is None else expr.when(test.isNull(), F.lit(None))).when(
            test, value
        )
    return expr.otherwise(F.col("studyenddate"))


def baseline_dates(diagnosis: DataFrame) -> DataFrame:
    """``(patid, yob, indexdate, basedate)`` from a ``diagnosis_index`` result."""
    return diagnosis.select("patid", "yob", "indexdate", base_date().cast("date").alias("basedate"))


def first_valid_diagnosis(patients: DataFrame, observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Every patient with the first diagnosis dated in a year after the year of birth.

    The birth-year filter applies before the first event is chosen, so a
    pre-birth record does not hide a later valid one.
    """
    events = (
        coded_events(observations.select("patid", "medcodeid", "obsdate"), codes.select("medcodeid"))
        .where(F.col("obsdate").isNotNull())
        .join(patients.select("patid", "yob"), "patid", "inner")
        .where(F.year("obsdate") > F.col("yob"))
    )
    first = events.groupBy("patid").agg(
        F.min(F.struct(F.col("obsdate").alias("date"), F.col("medcodeid").cast("string").alias("code"))).alias("f")
    )
    return patients.select("patid").join(first, "patid", "left").select(
        "patid", F.col("f.date").alias("indexdate"), F.col("f.code").alias("indexcode")
    )


def case_matrix(cases: DataFrame, codetypes: list[str], cohort: str = "cases") -> DataFrame:
    """One row per case patient with a 0/1 column per condition type.

    The condition types are given explicitly so the pivot needs no extra pass
    to discover them.
    """
    flags = [F.max(F.when(F.col("codetype") == F.lit(t), 1).otherwise(0)).cast("int").alias(t) for t in codetypes]
    return cases.groupBy("patid").agg(*flags).select("patid", F.lit(cohort).alias("cohort"), *codetypes)


def index_age_summary(cases: DataFrame) -> DataFrame:
    """Case count and mean index age per cohort and condition type."""
    return cases.groupBy("cohort", "codetype").agg(
        F.count(F.lit(1)).alias("cases"), F.avg(F.col("indexage").cast("double")).alias("mean_age")
    )


def index_age_ecdf(cases: DataFrame) -> DataFrame:
    """Cumulative share of cases at or below each index age, per condition type.

    Counting happens first, so the window only sees one row per type and age.
    """
    from pyspark.sql import Window

    per_age = cases.groupBy("codetype", "indexage").agg(F.count(F.lit(1)).alias("cases"))
    running = Window.partitionBy("codetype").orderBy("indexage").rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("codetype")
    return per_age.select(
        "codetype",
        "indexage",
        "cases",
        (F.sum("cases").over(running) / F.sum("cases").over(whole)).cast("double").alias("cum_share"),
    )


def index_year_counts(baseline: DataFrame) -> DataFrame:
    """Patients per calendar year of index date (basis ``index``) and of base date (``base``)."""
    long = baseline.select(
        "patid",
        F.explode(
            F.array(
                F.struct(F.lit("index").alias("basis"), F.year("indexdate").alias("year")),
                F.struct(F.lit("base").alias("basis"), F.year("basedate").alias("year")),
            )
        ).alias("e"),
    ).where(F.col("e.year").isNotNull())
    return long.groupBy(F.col("e.basis").alias("basis"), F.col("e.year").cast("int").alias("year")).agg(
        F.count_distinct("patid").alias("patients")
    )


def reconcile_index_dates(computed: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare computed index dates with an expected ``(patid, indexdate)`` list.

    One row per listed patient that is missing or differs: ``status`` is
    ``missing`` when no date was computed, ``differs`` when the dates disagree.
    """
    comp = computed.select("patid", F.col("indexdate").alias("computed_date"))
    exp = expected.select("patid", F.col("indexdate").alias("expected_date"))
    status = (
        F.when(F.col("computed_date").isNull(), F.lit("missing"))
        .when(F.col("computed_date") != F.col("expected_date"), F.lit("differs"))
    )
    return (
        exp.join(comp, "patid", "left")
        .select("patid", "expected_date", "computed_date", status.alias("status"))
        .where(F.col("status").isNotNull())
    )
