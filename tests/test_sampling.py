"""Seeded draws: exact quotas, no repeats, same sample at any partitioning."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ehrspark.functions.keys import draw_key
from ehrspark.operators import sampling
from ehrspark.plans import jobs
from tests.conftest import data_dir


def _brute_force(rows, quotas):
    by_group = defaultdict(list)
    for g, patid, key in rows:
        by_group[g].append((key, patid))
    out = set()
    for g, q in quotas.items():
        out.update(p for _, p in sorted(by_group.get(g, []))[:q])
    return out


@pytest.mark.parametrize("bucket_bits", [1, 3, 12])
def test_take_smallest_matches_brute_force(spark, bucket_bits):
    rnd = random.Random(7)
    # Made-up candidates: one group holds most rows, one group is empty of candidates.
    rows = [("hot", i, rnd.randrange(2**60)) for i in range(3000)]
    rows += [(f"g{j}", 10_000 + j * 100 + i, rnd.randrange(2**60)) for j in range(5) for i in range(j * 7)]
    quotas = {"hot": 1234, "g0": 5, "g1": 3, "g2": 14, "g3": 100, "g4": 0, "nobody": 4}
    cand = spark.createDataFrame(rows, "grp string, patid long, key long").repartition(7)
    q = spark.createDataFrame(list(quotas.items()), "grp string, quota long")
    got = sampling.take_smallest(cand, ["grp"], q, bucket_bits=bucket_bits)
    ids = [r["patid"] for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == _brute_force(rows, quotas)


def test_take_smallest_same_sample_at_any_partitioning(spark):
    base = spark.range(5000).select(F.col("id").alias("patid"), (F.col("id") % 3).alias("grp"))
    keyed = base.withColumn("key", draw_key(11, "test", "patid"))
    q = spark.createDataFrame([(0, 50), (1, 500), (2, 2000)], "grp long, quota long")
    a = {r["patid"] for r in sampling.take_smallest(keyed.repartition(3), ["grp"], q).collect()}
    b = {r["patid"] for r in sampling.take_smallest(keyed.repartition(17, "patid"), ["grp"], q).collect()}
    assert a == b
    assert len(a) == 50 + 500 + 1666


@pytest.fixture(scope="module")
def match_inputs(spark):
    from ehrspark.sources.extract import Extract

    ex = Extract(spark, data_dir("sf0.01"))
    cases, candidates = jobs._matching_sets(ex)
    return cases.cache(), candidates.cache()


def test_matched_controls_quotas_and_laws(spark, match_inputs):
    cases, candidates = match_inputs
    out = sampling.matched_controls(cases, candidates, seed=3).collect()
    ids = [r["patid"] for r in out]
    assert len(ids) == len(set(ids)), "no patient twice"
    case_ids = {r["patid"] for r in cases.collect()}
    controls = [r for r in out if r["cohort"] == "control"]
    assert not case_ids & {r["patid"] for r in controls}, "no control is a case"
    assert {r["patid"] for r in out if r["cohort"] == "case"} == case_ids

    plan = sampling.matching_plan(cases, candidates).collect()
    cand = candidates.collect()
    pass1 = {(p["region"], p["yob"], p["gender"]): min(5 * p["cases"], p["pool"]) for p in plan}
    empty = Counter((p["yob"], p["gender"]) for p in plan if p["pool"] == 0)
    group_size = Counter((c["yob"], c["gender"]) for c in cand)
    taken1 = Counter()
    for (region, yob, gender), n in pass1.items():
        taken1[(yob, gender)] += n
    expected = sum(pass1.values()) + sum(min(5 * n, group_size[g] - taken1[g]) for g, n in empty.items())
    assert len(controls) == expected
    per_stratum = Counter((r["region"], r["yob"], r["gender"]) for r in controls)
    for s, n in pass1.items():
        if n > 0:
            assert per_stratum[s] >= n


def test_matched_controls_repeatable_under_repartitioning(spark, match_inputs):
    cases, candidates = match_inputs
    a = {r["patid"] for r in sampling.matched_controls(cases, candidates, seed=5).collect()}
    b = {r["patid"] for r in sampling.matched_controls(cases.repartition(5), candidates.repartition(9), seed=5).collect()}
    assert a == b


def test_matched_controls_capped_laws(spark, match_inputs):
    cases, candidates = match_inputs
    out = sampling.matched_controls_capped(cases, candidates, seed=3, max_year=2000).collect()
    ids = [r["patid"] for r in out]
    assert len(ids) == len(set(ids))
    controls = [r for r in out if r["cohort"] == "control"]
    assert all(r["yob"] <= 2000 for r in controls)
    case_ids = {r["patid"] for r in cases.collect()}
    assert not case_ids & {r["patid"] for r in controls}
    pool = [c for c in candidates.collect() if c["yob"] <= 2000]
    older = [c for c in cases.collect() if c["yob"] <= 2000]
    strata = Counter((c["region"], c["yob"], c["gender"]) for c in older)
    pools = Counter((c["region"], c["yob"], c["gender"]) for c in pool)
    pass1 = sum(min(5 * n, pools[s]) for s, n in strata.items())
    assert len(controls) >= pass1


def test_sampled_index_ages_laws(spark):
    folder = data_dir("sf0.01")
    ages = jobs.sampled_index_ages(spark, folder, seed=9)
    rows = ages.collect()
    keys = [(r["patid"], r["codetype"]) for r in rows]
    assert len(keys) == len(set(keys))
    cases = jobs.case_index(spark, folder).collect()
    case_ages = defaultdict(set)
    for c in cases:
        case_ages[c["codetype"]].add(c["indexage"])
    n_patients = spark.read.parquet(f"{folder}/patient.parquet").count()
    assert len(rows) == n_patients * len(case_ages)
    for r in rows:
        if r["cohort"] == "conts":
            assert r["iage"] in case_ages[r["codetype"]]
            assert r["indexdate"].month == 7 and r["indexdate"].day == 1
            assert r["indexdate"].year == r["yob"] + r["iage"]
    again = {(r["patid"], r["codetype"], r["iage"]) for r in jobs.sampled_index_ages(spark, folder, seed=9).collect()}
    assert again == {(r["patid"], r["codetype"], r["iage"]) for r in rows}


def test_sampled_ages_follow_case_ages(spark):
    from ehrspark.sources.extract import Extract

    ex = Extract(spark, data_dir("sf0.1"))
    cases = jobs._cases(ex).cache()
    ages = sampling.sampled_index_ages(ex.patients, cases, jobs._condition_types(ex), seed=1)
    for codetype in [r["codetype"] for r in cases.select("codetype").distinct().collect()]:
        case_freq = Counter(r["indexage"] for r in cases.where(F.col("codetype") == codetype).collect())
        drawn = Counter(
            r["iage"] for r in ages.where((F.col("codetype") == codetype) & (F.col("cohort") == "conts")).collect()
        )
        n_cases, n_drawn = sum(case_freq.values()), sum(drawn.values())
        for age, k in case_freq.items():
            expected = n_drawn * k / n_cases
            assert abs(drawn[age] - expected) < 5 * (expected**0.5) + 5


def test_study_cohorts_donors(spark):
    folder = data_dir("sf0.1")
    cohorts = jobs.study_cohorts(spark, folder, seed=4)
    rows = cohorts.collect()
    keys = [(r["patid"], r["study"]) for r in rows]
    assert len(keys) == len(set(keys))
    cases = jobs.case_index(spark, folder).collect()
    types = defaultdict(set)
    for c in cases:
        types[c["patid"]].add(c["codetype"])
    asthma_only = {p for p, t in types.items() if t == {"asthma"}}
    donors = {r["patid"] for r in rows if r["study"] != "asthma" and r["patid"] in asthma_only and r["cohort"] == "conts"}
    assert len(donors) == min(50, len(asthma_only))
    for r in rows:
        t = types.get(r["patid"], set())
        if r["study"] in t:
            assert r["cohort"] == "cases"
        elif t and r["patid"] not in donors:
            assert r["cohort"] == "drop"
        else:
            assert r["cohort"] == "conts"
    again = {(r["patid"], r["study"], r["cohort"]) for r in jobs.study_cohorts(spark, folder, seed=4).collect()}
    assert again == set((r["patid"], r["study"], r["cohort"]) for r in rows)


def test_fallback_quota_by_cases(spark, match_inputs):
    cases, candidates = match_inputs
    by_strata = sampling.matched_controls(cases, candidates, seed=3).where("cohort = 'control'").count()
    by_cases = sampling.matched_controls(cases, candidates, seed=3, fallback_quota="cases").where("cohort = 'control'").count()
    assert by_cases >= by_strata
