"""Approximate counts stay within their stated error of exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ehrspark.plans import jobs
from ehrspark.sources.extract import Extract
from tests.conftest import data_dir


def test_code_patient_counts_within_tolerance(spark):
    folder = data_dir("sf0.1")
    est = {r["medcodeid"]: r["patients_est"] for r in jobs.approx_code_patient_counts(spark, folder).collect()}
    obs = Extract(spark, folder).observations
    exact = {r["medcodeid"]: r["n"] for r in obs.groupBy("medcodeid").agg(F.count_distinct("patid").alias("n")).collect()}
    assert set(est) == set(exact)
    close = 0
    for code, n in exact.items():
        err = abs(est[code] - n) / n
        assert err <= 0.10, (code, n, est[code])
        if n <= 100:
            assert est[code] == n
        close += err <= 0.05
    assert close >= 0.99 * len(exact)


def test_approx_exposure_summary_within_tolerance(spark):
    folder = data_dir("sf0.1")
    approx = {r["substance"]: r for r in jobs.approx_exposure_summary(spark, folder).collect()}
    exact = {r["substance"]: r for r in jobs.exposure_summary(spark, folder).collect()}
    assert set(approx) == set(exact)
    firsts = (
        jobs._exposures(Extract(spark, folder))
        .where(F.col("issuedate").isNotNull())
        .groupBy("substance", "patid")
        .agg(F.min("issuedate").alias("first"))
        .collect()
    )
    for s, e in exact.items():
        a = approx[s]
        assert a["issues"] == e["issues"]
        assert abs(a["patients_est"] - e["patients"]) <= 0.05 * e["patients"]
        days = sorted(r["first"] for r in firsts if r["substance"] == s)
        rank = sum(d <= a["median_first"] for d in days)
        assert abs(rank - len(days) / 2) <= 0.01 * len(days) + 1
