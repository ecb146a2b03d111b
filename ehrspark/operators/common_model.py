"""Common-data-model tables: person, observation periods, measurements and conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.functions.numbers import parse_number


def measurements(patients: DataFrame, observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Listed observations with a number or a category, dated within registration (inclusive).

    ``codes`` has ``(medcodeid, value_category)``. Rows are de-duplicated on
    ``(patid, medcodeid, obsdate, number, category)`` first; the number is then
    blanked wherever a category is present, so identical rows can result.
    """
    listed = codes.select("medcodeid", "value_category").distinct()
    obs = (
        observations.select("patid", "medcodeid", "obsdate", parse_number("value").alias("number"))
        .where(F.col("obsdate").isNotNull())
        .join(listed, "medcodeid", "inner")
    )
    reg = patients.select("patid", "regstartdate", "regenddate").where(F.col("regstartdate").isNotNull())
    within = (
        obs.join(reg, "patid", "inner")
        .where(F.col("regstartdate") <= F.col("obsdate"))
        .where(F.col("regenddate").isNull() | (F.col("obsdate") <= F.col("regenddate")))
    )
    distinct = (
        within.select("patid", "medcodeid", "obsdate", "number", F.col("value_category").alias("category"))
        .distinct()
        .where(F.col("number").isNotNull() | F.col("category").isNotNull())
    )
    return distinct.select(
        F.col("patid").alias("person_id"),
        F.col("medcodeid").alias("measurement_id"),
        F.col("obsdate").alias("measurement_date"),
        F.when(F.col("category").isNull(), F.col("number")).cast("double").alias("value_as_number"),
        F.col("category").alias("value_as_category"),
    )


def person(
    patients: DataFrame,
    observations: DataFrame,
    diagnosis_codes: DataFrame,
    deaths: DataFrame,
    deprivation: DataFrame,
    dm_type: int = 2,
    true_diag: int = 2,
    ethnicity: str = "Unknown",
) -> DataFrame:
    """Person table for diagnosed patients with deprivation data.

    Birth date is imputed as 15 June of the birth year; the first known
    diagnosis must fall on or after it. Death date comes from the death
    registration, when there is one.
    """
    diag = (
        observations.select("patid", "medcodeid", "obsdate")
        .join(diagnosis_codes.select("medcodeid").distinct(), "medcodeid", "inner")
        .where(F.col("obsdate").isNotNull())
        .groupBy("patid")
        .agg(F.min("obsdate").alias("date_diag"))
    )
    death = deaths.groupBy("patid").agg(F.min("dod").alias("date_of_death"))
    ses = deprivation.select("patid", F.col("e2019_imd_5").cast("int").alias("ses"))
    dob = F.make_date(F.col("yob"), F.lit(6), F.lit(15))
    return (
        patients.select("patid", dob.alias("date_of_birth"))
        .join(diag, "patid", "inner")
        .where(F.col("date_diag") >= F.col("date_of_birth"))
        .join(ses, "patid", "inner")
        .join(death, "patid", "left")
        .select(
            F.col("patid").alias("person_id"),
            "date_of_birth",
            "date_of_death",
            "date_diag",
            F.lit(dm_type).cast("int").alias("dm_type"),
            F.lit(true_diag).cast("int").alias("true_diag"),
            F.lit(ethnicity).alias("ethnicity"),
            "ses",
        )
    )


def _span(df: DataFrame, date: str, source: str) -> DataFrame:
    return df.groupBy("patid").agg(
        F.min(date).alias("observation_period_start_date"),
        F.max(date).alias("observation_period_end_date"),
        F.lit(source).alias("source"),
    )


def observation_periods(
    patients: DataFrame,
    observations: DataFrame,
    measurement_codes: DataFrame,
    drug_issues: DataFrame,
    hospital: DataFrame,
) -> DataFrame:
    """Observation periods per patient and source.

    ``OTHER`` is registration; ``ROUTINE_OBS`` spans measurement-code records;
    ``DRUGS`` spans drug issues; ``HOSP_AD`` spans hospital admissions. Each
    span is a partial min/max aggregate per patient.
    """
    registration = patients.select(
        "patid",
        F.col("regstartdate").alias("observation_period_start_date"),
        F.col("regenddate").alias("observation_period_end_date"),
        F.lit("OTHER").alias("source"),
    )
    routine = observations.select("patid", "medcodeid", "obsdate").join(
        measurement_codes.select("medcodeid").distinct(), "medcodeid", "left_semi"
    )
    parts = [
        registration,
        _span(routine, "obsdate", "ROUTINE_OBS"),
        _span(drug_issues.select("patid", "issuedate"), "issuedate", "DRUGS"),
        _span(hospital.select("patid", "admidate"), "admidate", "HOSP_AD"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col("patid").alias("person_id"),
        "observation_period_start_date",
        "observation_period_end_date",
        "source",
    )


def conditions(hospital: DataFrame, deaths: DataFrame, cause_columns: list[str] | None = None) -> DataFrame:
    """First admission per patient and ICD code (type ``6``) plus death causes (``1`` underlying, ``2`` further).

    Death rows are de-duplicated first; rows without a known death date give
    nothing, and a code in two cause columns gives two rows.
    """
    causes = cause_columns or ["cause"] + [f"cause{i}" for i in range(1, 16)]
    hosp = (
        hospital.groupBy("patid", "icd")
        .agg(F.min("admidate").alias("condition_start_date"))
        .select(
            F.col("patid").alias("person_id"),
            "condition_start_date",
            F.col("icd").alias("icd10_code"),
            F.lit("6").alias("condition_type"),
        )
    )
    entries = [
        F.struct(F.col(c).alias("code"), F.lit("1" if c == "cause" else "2").alias("ctype")) for c in causes
    ]
    death = (
        deaths.distinct()
        .where(F.col("dod").isNotNull())
        .select("patid", "dod", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.code").isNotNull())
        .select(
            F.col("patid").alias("person_id"),
            F.col("dod").alias("condition_start_date"),
            F.col("e.code").alias("icd10_code"),
            F.col("e.ctype").alias("condition_type"),
        )
    )
    return hosp.unionByName(death)
