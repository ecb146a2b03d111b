"""Repeatable sampling: matched controls, pseudo index ages and study arms.

Every draw orders rows by a hash key of ``(seed, purpose, patid)``, so a seed
gives the same sample at any partitioning. Drawing ``quota`` rows per group
never sorts a whole group in one task: candidates are counted per group and
key bucket (a partial aggregate), a window over those bucket counts - at most
``2**BUCKET_BITS`` rows per group - finds the bucket where the quota runs out, whole
buckets below it are taken, and only that boundary bucket is ranked. A group
holding a third of all candidates is thus spread over that many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.functions.keys import draw_key
from ehrspark.operators.materialize import checkpointed

# Draw keys are 60-bit; the top bits select one of 2**BUCKET_BITS buckets.
KEY_BITS = 60
BUCKET_BITS = 12
CONTROLS_PER_CASE = 5
STRATUM = ("region", "yob", "gender")


def take_smallest(
    candidates: DataFrame,
    groups: Sequence[str],
    quotas: DataFrame,
    key: str = "key",
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Per group, the ``quota`` candidates with the smallest ``key`` (all of them if fewer).

    ``quotas`` has the group columns and ``quota``; groups without a quota row
    draw nothing. ``key`` must be a non-negative 60-bit bigint (``draw_key``);
    ties are broken by ``patid``.
    """
    groups = list(groups)
    shift = KEY_BITS - bucket_bits
    cand = candidates.withColumn("_bucket", F.shiftright(F.col(key), shift))
    counts = cand.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy(*groups).orderBy("_bucket")
    before = F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = (
        counts.join(quotas.select(*groups, "quota"), groups, "inner")
        .withColumn("_before", before)
        .where(F.col("_before") < F.col("quota"))
        .select(
            *groups,
            "_bucket",
            (F.col("_before") + F.col("_n") <= F.col("quota")).alias("_whole"),
            (F.col("quota") - F.col("_before")).alias("_need"),
        )
    )
    chosen = cand.join(plan, [*groups, "_bucket"], "inner")
    whole = chosen.where("_whole")
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(F.col(key), F.col("patid"))
    boundary = (
        chosen.where(~F.col("_whole"))
        .withColumn("_rank", F.row_number().over(in_bucket))
        .where(F.col("_rank") <= F.col("_need"))
        .drop("_rank")
    )
    return whole.unionByName(boundary).drop("_bucket", "_whole", "_need")


# --- matching --------------------------------------------------------------------------


def practice_regions(practices: DataFrame) -> DataFrame:
    """One region per practice: the smallest non-NULL region of its rows."""
    return practices.where(F.col("region").isNotNull()).groupBy("pracid").agg(F.min("region").alias("region"))


def eligible_patients(patients: DataFrame, practices: DataFrame, linkage: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Research-acceptable patients with a practice region and every linkage flag equal to ``'1'``.

    ``patients`` must carry ``acceptable``. Columns: patid, gender, yob, pracid, region.
    """
    linked = linkage.where(F.col(flags[0]) == F.lit("1"))
    for f in flags[1:]:
        linked = linked.where(F.col(f) == F.lit("1"))
    return (
        patients.where(F.col("acceptable") == 1)
        .select("patid", "gender", "yob", "pracid")
        .join(practice_regions(practices), "pracid", "inner")
        .join(linked.select("patid").distinct(), "patid", "left_semi")
        .select("patid", "gender", "yob", "pracid", "region")
    )


def split_cases(eligible: DataFrame, case_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(cases, candidates)``: eligible patients in ``case_ids`` and the rest."""
    ids = case_ids.select("patid").distinct()
    return eligible.join(ids, "patid", "left_semi"), eligible.join(ids, "patid", "left_anti")


def matching_plan(cases: DataFrame, candidates: DataFrame, stratum: Sequence[str] = STRATUM) -> DataFrame:
    """Cases and candidate pool per stratum, for strata holding at least one case."""
    stratum = list(stratum)
    demand = cases.groupBy(*stratum).agg(F.count(F.lit(1)).alias("cases"))
    pool = candidates.groupBy(*stratum).agg(F.count(F.lit(1)).alias("pool"))
    return demand.join(pool, stratum, "left").select(
        *stratum, "cases", F.coalesce(F.col("pool"), F.lit(0)).cast("bigint").alias("pool")
    )


def _draw(pool: DataFrame, groups: Sequence[str], quotas: DataFrame, seed: int, purpose: str) -> DataFrame:
    keyed = pool.withColumn("key", draw_key(seed, purpose, "patid"))
    return take_smallest(keyed, groups, quotas).drop("key")


def _empty_strata_quota(plan: DataFrame, groups: Sequence[str], per_case: int, fallback_quota: str = "strata") -> DataFrame:
    """Quota for strata with an empty pool, grouped by ``groups``.

    ``strata`` (the study default) allows ``per_case`` controls per empty
    stratum; ``cases`` allows ``per_case`` per case of those strata.
    """
    if fallback_quota not in ("strata", "cases"):
        raise ValueError(f"unknown fallback quota {fallback_quota!r}")
    unit = F.lit(1) if fallback_quota == "strata" else F.col("cases")
    return plan.where(F.col("pool") == 0).groupBy(*groups).agg((F.sum(unit) * F.lit(per_case)).alias("quota"))


def _stack(cases: DataFrame, drawn: list[DataFrame]) -> DataFrame:
    cols = ["patid", "gender", "yob", "pracid", "region"]
    out = cases.select(F.lit("case").alias("cohort"), *cols)
    for d in drawn:
        out = out.unionByName(d.select(F.lit("control").alias("cohort"), *cols))
    return out


def matched_controls(
    cases: DataFrame,
    candidates: DataFrame,
    seed: int,
    per_case: int = CONTROLS_PER_CASE,
    fallback_quota: str = "strata",
) -> DataFrame:
    """Frequency-match ``per_case`` controls per case without replacement.

    Pass 1 draws ``min(per_case x cases, pool)`` per (region, yob, gender).
    Pass 2 serves strata with an empty pool, grouped by (yob, gender), with
    ``per_case x`` the number of such strata, from candidates of any region not
    drawn in pass 1 (``fallback_quota="cases"`` counts their cases instead).
    Returns cases (``case``) and controls (``control``).
    """
    stratum = list(STRATUM)
    plan = matching_plan(cases, candidates, stratum)
    pass1 = checkpointed(
        _draw(candidates, stratum, plan.select(*stratum, (F.col("cases") * per_case).alias("quota")), seed, "match:1")
    )
    rest = candidates.join(pass1.select("patid"), "patid", "left_anti")
    fallback = ["yob", "gender"]
    pass2 = _draw(rest, fallback, _empty_strata_quota(plan, fallback, per_case, fallback_quota), seed, "match:2")
    return _stack(cases, [pass1, pass2])


def matched_controls_capped(
    cases: DataFrame,
    candidates: DataFrame,
    seed: int,
    max_year: int = 2000,
    per_case: int = CONTROLS_PER_CASE,
) -> DataFrame:
    """Four-pass matching with controls born by ``max_year``.

    1: cases born by ``max_year`` by (region, yob, gender), quota per case.
    2: pass-1 strata with no candidates, by (yob, gender), quota per empty stratum.
    3: younger cases by (region, gender), quota per case.
    4: pass-1 empty strata again by (region, gender), quota per empty stratum.
    Each pass draws only candidates no earlier pass drew.
    """
    stratum = list(STRATUM)
    pool = candidates.where(F.col("yob") <= F.lit(max_year))
    older = cases.where(F.col("yob") <= F.lit(max_year))
    younger = cases.where(F.col("yob") > F.lit(max_year))
    plan = matching_plan(older, pool, stratum)
    drawn: list[DataFrame] = []

    def remaining() -> DataFrame:
        out = pool
        for d in drawn:
            out = out.join(d.select("patid"), "patid", "left_anti")
        return out

    quota1 = plan.select(*stratum, (F.col("cases") * per_case).alias("quota"))
    drawn.append(checkpointed(_draw(pool, stratum, quota1, seed, "capped:1")))
    drawn.append(checkpointed(_draw(remaining(), ["yob", "gender"], _empty_strata_quota(plan, ["yob", "gender"], per_case), seed, "capped:2")))
    quota3 = younger.groupBy("region", "gender").agg((F.count(F.lit(1)) * F.lit(per_case)).alias("quota"))
    drawn.append(checkpointed(_draw(remaining(), ["region", "gender"], quota3, seed, "capped:3")))
    quota4 = _empty_strata_quota(plan, ["region", "gender"], per_case)
    drawn.append(_draw(remaining(), ["region", "gender"], quota4, seed, "capped:4"))
    return _stack(cases, drawn)


# --- pseudo index ages and study arms --------------------------------------------------


def sampled_index_ages(patients: DataFrame, cases: DataFrame, condition_types: Sequence[str], seed: int) -> DataFrame:
    """Every patient per condition type with cases: cases keep their age, others draw a case age.

    Draws are with replacement and each case of the type is equally likely. A
    non-case's date is 1 July of ``yob + iage``. The draw finds the hash of
    ``(seed, type, patid)`` modulo the case count in the type's cumulative age
    histogram. ``condition_types`` lists the types that may have cases (from
    the code list); the histogram has at most one row per listed type and age
    in years, so it is broadcast.
    """
    per_age = cases.groupBy("codetype", "indexage").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("codetype").orderBy("indexage")
    hist = per_age.select(
        "codetype",
        "indexage",
        (F.sum("n").over(running) - F.col("n")).alias("lo"),
        F.sum("n").over(running).alias("hi"),
        F.sum("n").over(Window.partitionBy("codetype")).alias("total"),
    )
    types = list(condition_types)
    case_rows = cases.join(patients.select("patid", "yob"), "patid", "inner").select(
        "patid", "yob", F.lit("cases").alias("cohort"), "codetype", F.col("indexage").alias("iage"), "indexdate"
    )
    if not types:
        return case_rows
    grid = patients.select("patid", "yob", F.explode(F.array(*[F.lit(t) for t in types])).alias("codetype"))
    others = grid.join(cases.select("patid", "codetype"), ["patid", "codetype"], "left_anti")
    hist_b = F.broadcast(hist)
    draw = F.pmod(draw_key(seed, F.col("codetype"), "patid"), F.col("total"))
    drawn = (
        others.join(hist_b, "codetype", "inner")
        .where((draw >= F.col("lo")) & (draw < F.col("hi")))
        .select(
            "patid",
            "yob",
            F.lit("conts").alias("cohort"),
            "codetype",
            F.col("indexage").alias("iage"),
            F.make_date(F.col("yob") + F.col("indexage"), F.lit(7), F.lit(1)).alias("indexdate"),
        )
    )
    return case_rows.unionByName(drawn).select(
        "patid", "yob", "cohort", "codetype", F.col("iage").cast("int").alias("iage"), "indexdate"
    )


def filter_index_ages(index_ages: DataFrame, cohort_pattern: str, codetype_pattern: str) -> DataFrame:
    """Pseudo-index rows whose cohort and code type match two SQL LIKE patterns."""
    return index_ages.where(F.col("cohort").like(cohort_pattern) & F.col("codetype").like(codetype_pattern))


def mean_index_ages(
    patients: DataFrame,
    cases: DataFrame,
    condition_types: Sequence[str],
    case_label: str = "case",
    control_label: str = "cont",
) -> DataFrame:
    """Per study (condition type with cases): cases at their own index age, non-cases at the study's mean.

    Non-cases are patients who are no case of any type; patients who are cases
    of another study only are absent from a study.
    """
    studies = list(condition_types)
    case_rows = cases.select(
        "patid",
        F.col("codetype").alias("cohort"),
        F.lit(case_label).alias("status"),
        F.col("indexage").cast("double").alias("indexage"),
    )
    if not studies:
        return case_rows
    # One row per condition type with cases: at most len(condition_types) rows.
    means = F.broadcast(
        cases.groupBy(F.col("codetype").alias("cohort")).agg(F.avg(F.col("indexage").cast("double")).alias("indexage"))
    )
    controls = (
        patients.select("patid")
        .join(cases.select("patid"), "patid", "left_anti")
        .select("patid", F.explode(F.array(*[F.lit(s) for s in studies])).alias("cohort"))
        .join(means, "cohort", "inner")
        .select("patid", "cohort", F.lit(control_label).alias("status"), "indexage")
    )
    return case_rows.unionByName(controls)


def study_cohorts(
    patients: DataFrame,
    cases: DataFrame,
    condition_types: Sequence[str],
    seed: int,
    donor_study: str = "asthma",
    donors: int = 50,
) -> DataFrame:
    """Label each patient per study ``cases``, ``conts`` or ``drop``.

    A patient is a case of the studies they have; dropped from a study when a
    case of another study only; otherwise a control. ``donors`` patients drawn
    once from the cases of ``donor_study`` alone serve as controls in every
    other study. The donor draw is a global top-``donors`` by draw key.
    """
    studies = list(condition_types)
    types = cases.groupBy("patid").agg(F.collect_set("codetype").alias("types"))
    only_donor = types.where((F.size("types") == 1) & F.array_contains("types", donor_study))
    chosen = (
        only_donor.withColumn("key", draw_key(seed, "donor", "patid"))
        .orderBy("key", "patid")
        .limit(donors)
        .select("patid", F.lit(True).alias("donor"))
    )
    if not studies:
        return patients.select("patid", F.lit(None).cast("string").alias("study"), F.lit(None).cast("string").alias("cohort")).where(F.lit(False))
    # Studies with at least one case: a subset of the listed condition types.
    with_cases = F.broadcast(cases.select(F.col("codetype").alias("study")).distinct())
    grid = patients.select("patid", F.explode(F.array(*[F.lit(s) for s in studies])).alias("study"))
    grid = grid.join(with_cases, "study", "left_semi")
    labelled = grid.join(types, "patid", "left").join(chosen, "patid", "left")
    is_case = F.coalesce(F.array_contains("types", F.col("study")), F.lit(False))
    label = (
        F.when(is_case, F.lit("cases"))
        .when(F.col("donor").isNotNull(), F.lit("conts"))
        .when(F.col("types").isNotNull(), F.lit("drop"))
        .otherwise(F.lit("conts"))
    )
    return labelled.select("patid", "study", label.alias("cohort"))


def study_cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Cases, controls and dropped patients per study; total excludes the dropped."""
    agg = cohorts.groupBy("study").agg(
        F.count(F.when(F.col("cohort") == "cases", 1)).alias("cases"),
        F.count(F.when(F.col("cohort") == "conts", 1)).alias("controls"),
        F.count(F.when(F.col("cohort") == "drop", 1)).alias("dropped"),
    )
    return agg.select("study", "cases", "controls", "dropped", (F.col("cases") + F.col("controls")).alias("total"))

