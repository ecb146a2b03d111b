"""Baseline covariates: covariate observations, plausibility limits and look-back summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrspark.functions.dates import age_at, year_diff
from ehrspark.functions.numbers import parse_number

COVARIATE_COLUMNS = ("patid", "medcodeid", "obsdate", "value", "minval", "maxval", "numunitid", "baseline")
# Covariates summarised as means, and the one counted as records.
MEAN_COVARIATES = ("sbp", "hba1c", "bmi", "cholesterol")
COUNTED_COVARIATE = "smoking"
LOOKBACK_YEARS = 10


def covariate_observations(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct observations of the covariate codes with covariate name, recorded range and unit id.

    ``codes`` has ``(medcodeid, baseline)``; a code in two covariates gives a
    row for each.
    """
    return (
        observations.select(
            "patid",
            "medcodeid",
            "obsdate",
            "value",
            F.col("numrangelow").alias("minval"),
            F.col("numrangehigh").alias("maxval"),
            "numunitid",
        )
        .join(codes.select("medcodeid", "baseline").distinct(), "medcodeid", "inner")
        .select(*COVARIATE_COLUMNS)
        .distinct()
    )


def plausible_values(covariates: DataFrame, limits: DataFrame) -> DataFrame:
    """Covariate rows whose numeric value lies within the covariate's limits (closed range).

    ``limits`` has ``(baseline, low, high)``. A covariate with no limits is not
    checked and keeps every row; a checked row without a number is dropped.
    Adds ``value_num``.
    """
    v = F.col("value_num")
    low, high = F.col("low"), F.col("high")
    unchecked = low.isNull() & high.isNull()
    within = v.isNotNull() & (low.isNull() | (v >= low)) & (high.isNull() | (v <= high))
    return (
        covariates.withColumn("value_num", parse_number("value"))
        .join(limits.select("baseline", "low", "high"), "baseline", "left")
        .where(unchecked | within)
        .select(*COVARIATE_COLUMNS, "value_num")
    )


def baseline_measures(
    baseline: DataFrame,
    covariates: DataFrame,
    mean_covariates: Sequence[str] = MEAN_COVARIATES,
    counted: str = COUNTED_COVARIATE,
    lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Per patient with a base date: mean of each measured covariate and the count of ``counted`` records.

    Records are dated on or before the base date and at most ``lookback_years``
    calendar years earlier. Means use values that read as numbers; a covariate
    with none is NULL and the count is 0.
    """
    based = baseline.where(F.col("basedate").isNotNull()).select("patid", "basedate")
    records = (
        covariates.select("patid", "obsdate", "value", "baseline")
        .where(F.col("obsdate").isNotNull())
        .join(based, "patid", "inner")
        .where(F.col("obsdate") <= F.col("basedate"))
        .where(year_diff("basedate", "obsdate") <= F.lit(lookback_years))
        .withColumn("num", parse_number("value"))
    )
    aggs = [F.avg(F.when(F.col("baseline") == F.lit(c), F.col("num"))).alias(c) for c in mean_covariates]
    aggs.append(F.count(F.when(F.col("baseline") == F.lit(counted), F.lit(1))).alias(counted))
    per_patient = records.groupBy("patid").agg(*aggs)
    return based.select("patid").join(per_patient, "patid", "left").select(
        "patid",
        *[F.col(c).cast("double").alias(c) for c in mean_covariates],
        F.coalesce(F.col(counted), F.lit(0)).cast("bigint").alias(counted),
    )


def covariate_counts(covariates: DataFrame, exposures: DataFrame, product_dictionary: DataFrame) -> DataFrame:
    """Rows per covariate (kind ``covariate``) and study drug issues per ATC code (kind ``atc``)."""
    cov = covariates.groupBy(F.col("baseline").alias("name")).agg(F.count(F.lit(1)).alias("row_count"))
    atc = (
        exposures.select("prodcodeid")
        .join(product_dictionary.select("prodcodeid", "atc"), "prodcodeid", "inner")
        .groupBy(F.col("atc").alias("name"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return cov.select(F.lit("covariate").alias("kind"), "name", "row_count").unionByName(
        atc.select(F.lit("atc").alias("kind"), "name", "row_count")
    )


def baseline_comparison(
    cohorts: DataFrame, baseline: DataFrame, measures: DataFrame, drugs: DataFrame, control: str = "Control"
) -> DataFrame:
    """Exposed and control patients of every study drug compared on age and each baseline measure.

    ``measures`` are ``baseline_measures`` rows; ``cohorts`` are
    ``exposure_cohorts`` rows. Per class, substance and measure: patients with a
    value and their mean in both arms, and the standardised mean difference, the
    difference of the means over the root of the mean of the sample variances. It
    is NULL when an arm has fewer than two values or neither arm varies. Counts,
    means and variances merge, so patients are reduced before they are shuffled.
    """
    named = [c for c in measures.columns if c != "patid"]
    aged = baseline.where("basedate is not null").select("patid", age_at("basedate", "yob").alias("age"))
    patients = aged.dropDuplicates(["patid"]).join(measures.dropDuplicates(["patid"]), "patid")
    is_control = F.col("cohort") == control

    def arm(measure: str, inside: Column, name: str) -> list[Column]:
        value = F.when(inside, F.col(measure).cast("double"))
        return [
            F.count(value).alias(f"{name}_n"), F.avg(value).alias(f"{name}_mean"), F.var_samp(value).alias(f"{name}_var")
        ]

    summary = [F.struct(*arm(m, ~is_control, "exposed"), *arm(m, is_control, "control")).alias(m) for m in ("age", *named)]
    compared = cohorts.select("patid", "class", "substance", "cohort").join(patients, "patid").groupBy("class", "substance").agg(*summary)
    same = F.col("d.class").eqNullSafe(F.col("c.class")) & F.col("d.substance").eqNullSafe(F.col("c.substance"))
    long = drugs.alias("d").join(compared.alias("c"), same, "left").select(
        "d.class", "d.substance",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"c.{m}").alias("s")) for m in ("age", *named)])).alias("m"),
    )
    spread = F.sqrt((F.col("m.s.exposed_var") + F.col("m.s.control_var")) / 2)
    enough = (F.col("m.s.exposed_n") > 1) & (F.col("m.s.control_n") > 1) & (spread > 0)
    return long.select(
        "class", "substance", "m.measure",
        F.coalesce("m.s.exposed_n", F.lit(0)).alias("exposed_n"), "m.s.exposed_mean",
        F.coalesce("m.s.control_n", F.lit(0)).alias("control_n"), "m.s.control_mean",
        F.when(enough, (F.col("m.s.exposed_mean") - F.col("m.s.control_mean")) / spread).alias("smd"),
    )
