"""Disease frequency: outcomes after drug exposure, and yearly incidence and prevalence of conditions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrspark.operators.index import coded_events
from ehrspark.operators.intervals import per_year

DAYS_PER_YEAR = 365.25
EXPOSED, CONTROL = "exposed", "control"


def _rate(events: str, person_years: str) -> Column:
    return F.try_divide(F.lit(1000.0) * F.col(events), F.col(person_years))


def followed_persons(cohorts: DataFrame, patients: DataFrame, baseline: DataFrame, study_end: dt.date, control: str = "Control") -> DataFrame:
    """Follow-up of each patient and study drug: ``patid, class, substance, arm, entry, exit``.

    Follow-up starts at the later of the substance's exposure date and the base
    date, and ends at the earliest known of death, end of registration and
    ``study_end``. Patients without a base date, unknown entries and follow-up
    without a day are left out.
    """
    last = F.least("derived_ddate", "regenddate", F.lit(study_end))
    followed = (
        patients.select("patid", last.alias("exit"))
        .join(baseline.where("basedate is not null").select("patid", "basedate"), "patid")
        .dropDuplicates(["patid"])
    )
    entry = F.when(F.col("substanceexposuredate").isNotNull(), F.greatest("substanceexposuredate", "basedate"))
    arm = F.when(F.col("cohort") == control, F.lit(CONTROL)).otherwise(F.lit(EXPOSED))
    return (
        cohorts.join(followed, "patid")
        .select("patid", "class", "substance", arm.alias("arm"), entry.alias("entry"), "exit")
        .where(F.col("exit") > F.col("entry"))
    )


def first_outcomes(events: DataFrame, outcome_codes: DataFrame) -> DataFrame:
    """Each patient's first dated event per disease: ``patid, disease, event``.

    ``events`` are ``outcome_events`` rows and ``outcome_codes`` maps their
    patterns (``lucode``) to diseases.
    """
    diseases = outcome_codes.select(F.col("lucode").alias("baitcode"), "disease").distinct()
    return (
        events.where("epistart is not null")
        .join(diseases, "baitcode")
        .groupBy("patid", "disease")
        .agg(F.min("epistart").alias("event"))
    )


def outcome_incidence(persons: DataFrame, first_events: DataFrame, diseases: DataFrame) -> DataFrame:
    """Events, person-years and rate per 1,000 person-years, by drug, disease and arm.

    Persons with an event on or before their entry are left out for that disease.
    Everyone is counted once per drug and arm; only persons with an event of a
    disease are then joined to it, and what they change is taken off those
    totals. So persons are never multiplied by diseases.
    """
    arm = ["class", "substance", "arm"]
    days = F.datediff("exit", "entry")
    whole = persons.groupBy(*arm).agg(F.count("*").alias("all_persons"), F.sum(days).alias("all_days"))
    before, during = F.col("event") <= F.col("entry"), F.col("event").between(F.date_add("entry", 1), F.col("exit"))
    changed = (
        persons.join(first_events, "patid")
        .groupBy(*arm, "disease")
        .agg(
            F.count_if(before).alias("gone"),
            F.count_if(during).alias("events"),
            F.sum(F.when(before, days).when(during, F.datediff("exit", "event")).otherwise(0)).alias("gone_days"),
        )
    )
    listed = diseases.select("disease").distinct().agg(F.collect_list(F.struct("disease")))
    grid = whole.select("*", F.explode(listed.scalar()).alias("d")).select("*", "d.disease").drop("d")
    same = F.lit(True)
    for c in (*arm, "disease"):
        same = same & F.col(f"g.{c}").eqNullSafe(F.col(f"c.{c}"))
    return (
        grid.alias("g")
        .join(changed.alias("c"), same, "left")
        .select(
            "g.class", "g.substance", "g.disease", "g.arm",
            (F.col("all_persons") - F.coalesce("gone", F.lit(0))).alias("persons"),
            F.coalesce("events", F.lit(0)).alias("events"),
            ((F.col("all_days") - F.coalesce("gone_days", F.lit(0))) / F.lit(DAYS_PER_YEAR)).alias("person_years"),
        )
        .where("persons > 0")
        .withColumn("rate", _rate("events", "person_years"))
    )


def registrations(patients: DataFrame) -> DataFrame:
    """Registered days ``[start, stop)`` per patient with ``gender`` and ``yob``; an open end stays NULL."""
    known = patients.where("regstartdate is not null").dropDuplicates(["patid"])
    return known.select("patid", "gender", "yob", F.col("regstartdate").alias("start"), F.date_add("regenddate", 1).alias("stop"))


def first_diagnoses(patients: DataFrame, observations: DataFrame, codes: DataFrame) -> DataFrame:
    """First diagnosis ``since`` per patient and condition, among events dated after the year of birth."""
    events = coded_events(observations.select("patid", "medcodeid", "obsdate"), codes)
    born = patients.select("patid", "yob").dropDuplicates(["patid"])
    return (
        events.groupBy("patid", "codetype", F.year("obsdate").alias("year"))
        .agg(F.min("obsdate").alias("since"))
        .join(born, "patid")
        .where(F.col("year") > F.col("yob"))
        .groupBy("patid", F.col("codetype").alias("condition"))
        .agg(F.min("since").alias("since"))
    )


def annual_incidence(
    patients: DataFrame, diagnoses: DataFrame, conditions: DataFrame, first_year: int = 2000, last_year: int = 2019
) -> DataFrame:
    """Registered, prevalent and newly diagnosed patients per condition, year and gender, with rates.

    ``diagnoses`` are ``first_diagnoses`` rows and ``conditions`` lists every
    ``condition`` to report, found or not. Patients count as registered and as
    prevalent on 1 July; person-years are the registered days before the first
    diagnosis. Days since the diagnosis are taken off those of the whole
    population, so only diagnosed patients are joined to conditions.
    """
    registered = registrations(patients)
    everyone = per_year(registered, ["gender"], "start", "stop", first_year, last_year)
    ill = registered.join(diagnoses, "patid")
    after = ill.withColumn("start", F.greatest("start", "since"))
    after = per_year(after, ["condition", "gender"], "start", "stop", first_year, last_year)
    new = ill.where((F.col("since") >= F.col("start")) & (F.col("stop").isNull() | (F.col("since") < F.col("stop"))))
    new = new.groupBy("condition", "gender", F.year("since").alias("year")).agg(F.count("*").alias("new_cases"))
    genders = patients.select("gender").distinct().agg(F.collect_list(F.struct("gender")))
    grid = (
        conditions.select("condition").distinct()
        .select("condition", F.explode(genders.scalar()).alias("g"))
        .select("condition", "g.gender", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    )
    people, ill_days = F.coalesce("on_day", F.lit(0)), F.coalesce("ill_days", F.lit(0))
    return (
        grid.join(everyone, ["gender", "year"], "left")
        .join(after.withColumnsRenamed({"days": "ill_days", "on_day": "ill"}), ["condition", "gender", "year"], "left")
        .join(new, ["condition", "gender", "year"], "left")
        .select(
            "condition", "year", "gender",
            people.alias("registered"),
            F.coalesce("ill", F.lit(0)).alias("prevalent"),
            F.try_divide(F.coalesce("ill", F.lit(0)), people).alias("prevalence"),
            F.coalesce("new_cases", F.lit(0)).alias("new_cases"),
            ((F.coalesce("days", F.lit(0)) - ill_days) / F.lit(DAYS_PER_YEAR)).alias("person_years"),
        )
        .withColumn("incidence", _rate("new_cases", "person_years"))
    )


def condition_inequalities(
    patients: DataFrame, diagnoses: DataFrame, conditions: DataFrame, groups: DataFrame, day: dt.date, unknown: str = "Unknown"
) -> DataFrame:
    """Prevalence of each condition on ``day`` by group of patients, plain and standardised for age and gender.

    ``groups`` has one row per patient: ``patid`` and one text column per
    grouping. Patients without a row or value count as ``unknown``.
    ``standardised`` averages a group's prevalence over strata of gender and
    ten years of age, weighted by the registered patients of all groups;
    strata without patients of the group are left out. Patients are counted per
    group and stratum first, and only the diagnosed are joined to conditions.
    """
    names = [c for c in groups.columns if c != "patid"]
    stratum = ["gender", "band"]
    group = ["grouping", "group_name"]
    labels = F.array(*(F.struct(F.lit(c).alias("grouping"), F.coalesce(F.col(c), F.lit(unknown)).alias("group_name")) for c in names))
    band = F.floor((F.lit(day.year) - F.col("yob")) / 10)
    people = (
        registrations(patients)
        .where((F.col("start") <= F.lit(day)) & (F.col("stop").isNull() | (F.col("stop") > F.lit(day))))
        .join(groups, "patid", "left")
        .select("patid", "gender", band.alias("band"), F.explode(labels).alias("g"))
        .select("patid", *stratum, "g.*")
    )
    sizes = people.groupBy(*group, *stratum).agg(F.count("*").alias("n"))
    weights = sizes.where(F.col("grouping") == names[0]).groupBy(*stratum).agg(F.sum("n").alias("weight"))
    ill = people.join(diagnoses.where(F.col("since") <= F.lit(day)), "patid").groupBy("condition", *group, *stratum).agg(F.count("*").alias("ill"))
    listed = conditions.select("condition").distinct().agg(F.collect_list("condition"))
    share = F.coalesce("ill", F.lit(0)) / F.col("n")
    return (
        sizes.join(weights, stratum)
        .select("*", F.explode(listed.scalar()).alias("condition"))
        .join(ill, ["condition", *group, *stratum], "left")
        .groupBy("condition", *group)
        .agg(
            F.sum("n").alias("registered"),
            F.coalesce(F.sum("ill"), F.lit(0)).alias("prevalent"),
            (F.coalesce(F.sum("ill"), F.lit(0)) / F.sum("n")).alias("prevalence"),
            (F.sum(share * F.col("weight")) / F.sum("weight")).alias("standardised"),
        )
    )
