"""How symptoms gather in the years before a diagnosis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrspark.operators.incidence import registrations


def _registered_mid_year(year: Column) -> Column:
    day = F.make_date(year, F.lit(7), F.lit(1))
    return (F.col("start") <= day) & (F.col("stop").isNull() | (F.col("stop") > day))


def symptom_timeline(patients: DataFrame, observations: DataFrame, cases: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Cases with each symptom by years before diagnosis, against controls of the same age.

    ``cases`` are ``case_index`` rows; patients without any are the controls.
    ``symptoms`` lists each ``medcodeid`` once. A patient is seen at an age if
    registered on 1 July of the year of that birthday, and has a symptom then if
    it is recorded in that calendar year. ``expected`` is the number of cases that
    would have the symptom at the controls' share of each age; ages at which no
    control is seen are left out. Symptoms are reduced to one row per patient,
    code and year before they meet cases, and cases and controls are only
    compared as counts per age.

    Columns: study, medcodeid, years_before, cases, cases_with, expected, ratio.
    """
    cases = cases.select("patid", F.col("codetype").alias("study"), "indexage")
    oldest = cases.agg(F.max("indexage")).scalar()
    ages = F.when(oldest >= 0, F.sequence(F.lit(0), oldest))
    marked = cases.select("patid", F.lit(True).alias("is_case")).distinct()
    seen = (
        registrations(patients)
        .join(marked, "patid", "left")
        .select("*", F.explode(ages).alias("age"))
        .where(_registered_mid_year(F.col("yob") + F.col("age")))
        .select("patid", "age", "is_case", (F.col("yob") + F.col("age")).alias("year"))
    )
    recorded = (
        observations.join(symptoms, "medcodeid")
        .where("obsdate is not null")
        .select("patid", "medcodeid", F.year("obsdate").alias("year"))
        .distinct()
        .join(seen, ["patid", "year"])
    )
    at_age = seen.where("is_case is null").groupBy("age").agg(F.count("*").alias("controls"))
    with_symptom = recorded.where("is_case is null").groupBy("medcodeid", "age").agg(F.count("*").alias("controls_with"))

    before = (F.col("indexage") - F.col("age")).alias("years_before")
    compared = seen.where("is_case").join(cases, "patid").where("age <= indexage").groupBy("study", before, "age").agg(F.count("*").alias("n"))
    listed = symptoms.agg(F.collect_list("medcodeid")).scalar()
    expected = (
        compared.join(at_age, "age")
        .select("*", F.explode(listed).alias("medcodeid"))
        .join(with_symptom, ["medcodeid", "age"], "left")
        .select(
            "study", "medcodeid", "years_before", F.col("n").alias("cases"), F.lit(0).cast("long").alias("cases_with"),
            (F.col("n") * F.coalesce("controls_with", F.lit(0)) / F.col("controls")).alias("expected"),
        )
    )
    found = (
        recorded.where("is_case").join(cases, "patid").where("age <= indexage").join(at_age, "age", "left_semi")
        .groupBy("study", "medcodeid", before).agg(F.count("*").alias("cases_with"))
        .select("study", "medcodeid", "years_before", F.lit(0).cast("long").alias("cases"), "cases_with", F.lit(0.0).alias("expected"))
    )
    ratio = F.when(F.col("expected") > 0, F.try_divide("cases_with", "expected")).when(F.col("cases_with") > 0, float("inf"))
    return (
        expected.unionByName(found)
        .groupBy("study", "medcodeid", "years_before")
        .agg(*(F.sum(c).alias(c) for c in ("cases", "cases_with", "expected")))
        .withColumn("ratio", ratio)
    )
