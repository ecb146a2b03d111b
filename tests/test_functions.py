"""Column functions and worked examples on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ehrspark.functions import (
    code_as_id,
    month_diff,
    parse_date,
    week_diff,
)
from ehrspark.operators import exposure, index, outcomes

D = dt.date


def test_parse_date_rule(spark):
    cases = [
        (" 05/03/2019 ", D(2019, 3, 5)),
        ("5/3/2019", D(2019, 3, 5)),
        ("31/02/2019", None),
        ("2019-03-05", None),
        ("05/03/19", None),
        ("00/00/0000", None),
        ("", None),
        (None, None),
        ("29/02/2020", D(2020, 2, 29)),
        ("29/02/2019", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_code_as_id_exact_text(spark):
    df = spark.createDataFrame([("123",), ("007",), (" 7",), ("x1",), ("96563353606721345",)], "c string")
    assert [r[0] for r in df.select(code_as_id("c")).collect()] == [123, None, None, None, 96563353606721345]


def test_month_and_week_differences(spark):
    pairs = [(D(2020, 1, 1), D(2020, 4, 30), 3), (D(2020, 1, 31), D(2020, 5, 1), 4), (D(2019, 12, 31), D(2020, 1, 1), 1)]
    df = spark.createDataFrame(pairs, "a date, b date, m int")
    for r in df.select(month_diff("b", "a").alias("got"), "m").collect():
        assert r["got"] == r["m"]
    w = spark.createDataFrame([(D(2020, 1, 1), D(2020, 1, 14)), (D(2020, 1, 1), D(2020, 1, 15))], "a date, b date")
    assert [r[0] for r in w.select(week_diff("b", "a")).collect()] == [1, 2]


def _p_adjust(ps, method):
    """Textbook multiple-testing corrections, written out loop by loop."""
    n = len(ps)
    order = sorted(range(n), key=lambda k: ps[k])
    adj = [0.0] * n
    if method == "bonferroni":
        return [min(1.0, n * p) for p in ps]
    if method == "holm":
        run = 0.0
        for rank, k in enumerate(order, start=1):
            run = max(run, (n - rank + 1) * ps[k])
            adj[k] = min(1.0, run)
        return adj
    run = float("inf")
    factor = sum(1.0 / k for k in range(1, n + 1)) if method == "BY" else 1.0
    for rank in range(n, 0, -1):
        k = order[rank - 1]
        value = (n - rank + 1) * ps[k] if method == "hochberg" else n * ps[k] / rank * factor
        run = min(run, value)
        adj[k] = min(1.0, run)
    return adj


def _flags_frame(spark, rows):
    schema = "patid long, yob int, indexdate date, regstartdate date, regenddate date, studystartdate date, studyenddate date"
    df = spark.createDataFrame(
        [(i, 1990, idx, rs, re, D(2000, 1, 1), D(2019, 12, 31)) for i, (rs, re, idx) in enumerate(rows)], schema
    )
    idx = F.col("indexdate")
    return df.withColumns(
        {
            "rsd": F.col("regstartdate") < idx,
            "red": F.col("regenddate").isNull() | (F.col("regenddate") > idx),
            "sps": F.col("studystartdate") < idx,
            "spe": F.col("studyenddate") > idx,
        }
    )


def test_base_date_worked_examples(spark):
    examples = [
        (D(2008, 1, 1), None, D(2010, 6, 1), D(2010, 6, 1)),
        (D(2008, 1, 1), None, D(2003, 6, 1), D(2008, 1, 1)),
        (D(2008, 1, 1), D(2012, 1, 1), D(2015, 6, 1), D(2012, 1, 1)),
        (D(2008, 1, 1), None, D(1998, 6, 1), D(2000, 1, 1)),
        (D(2008, 1, 1), None, D(2021, 6, 1), D(2019, 12, 31)),
        (None, None, D(2010, 6, 1), None),
        (None, None, D(1998, 6, 1), D(2000, 1, 1)),
        (D(2008, 1, 1), None, None, None),
    ]
    flags = _flags_frame(spark, [(rs, re, idx) for rs, re, idx, _ in examples])
    got = {r["patid"]: r["basedate"] for r in index.baseline_dates(flags).collect()}
    assert [got[i] for i in range(len(examples))] == [e[3] for e in examples]


def test_issue_periods_and_eras_example(spark):
    # Made-up issues: one product and dosage, plus a same-day repeat and a NULL dosage group.
    schema = "patid long, prodcodeid long, issuedate date, dosageid string, quantity double, quantunitid int, duration int, substance string"
    rows = [
        (1, 10, D(2020, 1, 1), "a", 1.0, 1, 28, "x"),
        (1, 10, D(2020, 4, 30), "a", 1.0, 1, 28, "x"),
        (1, 10, D(2020, 4, 30), "a", 2.0, 1, 28, "x"),
        (1, 10, D(2020, 8, 1), "a", 1.0, 1, 28, "x"),
        (1, 10, D(2020, 1, 31), None, 1.0, 1, 28, "x"),
        (1, 10, D(2020, 5, 1), None, 1.0, 1, 28, "x"),
        (1, 10, None, "a", 1.0, 1, 28, "x"),
    ]
    periods = exposure.issue_periods(spark.createDataFrame(rows, schema)).collect()
    a = sorted((r["rn"], r["issuedate"], r["previssue"], r["monthdiff"], r["period_group"]) for r in periods if r["dosageid"] == "a")
    assert a == [
        (1, D(2020, 1, 1), None, 0, 0),
        (2, D(2020, 4, 30), D(2020, 1, 1), 3, 0),
        (3, D(2020, 4, 30), D(2020, 4, 30), 0, 0),
        (4, D(2020, 8, 1), D(2020, 4, 30), 4, 1),
    ]
    n = sorted((r["rn"], r["monthdiff"], r["period_group"]) for r in periods if r["dosageid"] is None)
    assert n == [(1, 0, 0), (2, 4, 1)]
    doses = spark.createDataFrame([("a", "one daily", 500.0, "MG")], "dosageid string, dosage_text string, daily_dose double, dose_unit string")
    products = spark.createDataFrame([(10, "A10", "Drugx", "Drugx 500mg")], "prodcodeid long, atc string, moiety string, termfromemis string")
    eras = exposure.drug_eras(exposure.issue_periods(spark.createDataFrame(rows[:4], schema)), doses, products).collect()
    # 1 January to 30 April continues (3 months); 30 April to 1 August is 4 and starts a new era.
    assert sorted((r["drug_era_start_date"], r["drug_era_end_date"], r["daily_dose"]) for r in eras) == [
        (D(2020, 1, 1), D(2020, 4, 30), 500.0),
        (D(2020, 8, 1), D(2020, 8, 1), 500.0),
    ]


def test_drug_era_breaks_after_gap(spark):
    schema = "patid long, prodcodeid long, issuedate date, dosageid string, quantity double, quantunitid int, duration int, substance string"
    rows = [(1, 10, d, "a", 1.0, 1, 28, "x") for d in (D(2020, 1, 1), D(2020, 4, 30), D(2020, 9, 1))]
    doses = spark.createDataFrame([("a", "t", 5.0, "ML")], "dosageid string, dosage_text string, daily_dose double, dose_unit string")
    products = spark.createDataFrame([(10, "A10", "Drugx", "Drugx")], "prodcodeid long, atc string, moiety string, termfromemis string")
    eras = exposure.drug_eras(exposure.issue_periods(spark.createDataFrame(rows, schema)), doses, products).collect()
    assert sorted((r["drug_era_start_date"], r["drug_era_end_date"], r["daily_dose"]) for r in eras) == [
        (D(2020, 1, 1), D(2020, 4, 30), None),
        (D(2020, 9, 1), D(2020, 9, 1), None),
    ]


def test_outcome_prefix_join_agrees_with_like(spark):
    hosp = spark.createDataFrame(
        [(1, 1, 1, D(2020, 1, 1), "I21.0", 1), (1, 1, 2, D(2020, 1, 1), "I50", 1), (2, 2, 3, None, "J45", 2)],
        "patid long, spno long, epikey long, epistart date, icd string, d_order int",
    )
    patterns = spark.createDataFrame([("I21%",), ("I210%",), ("I50%",), ("I5_%",), ("J4%5",)], "baitcode string")
    got = sorted((r["epikey"], r["baitcode"]) for r in outcomes.outcome_events(hosp, patterns).collect())
    assert got == sorted([(1, "I210%"), (1, "I21%"), (2, "I50%"), (2, "I5_%"), (3, "J4%5")])


def test_drug_eras_grouped_by_ids_keep_look_alikes_apart(spark):
    schema = "patid long, prodcodeid long, issuedate date, dosageid string, quantity double, quantunitid int, duration int, substance string"
    # Two products with the same moiety, term and dosage text, issued far apart.
    rows = [(1, 10, D(2020, 1, 1), "a", 1.0, 1, 28, "x"), (1, 11, D(2021, 6, 1), "b", 1.0, 1, 28, "x")]
    doses = spark.createDataFrame(
        [("a", "t", 5.0, "MG"), ("b", "t", 5.0, "MG")], "dosageid string, dosage_text string, daily_dose double, dose_unit string"
    )
    products = spark.createDataFrame(
        [(10, "A1", "M", "T"), (11, "A1", "M", "T")], "prodcodeid long, atc string, moiety string, termfromemis string"
    )
    periods = exposure.issue_periods(spark.createDataFrame(rows, schema))
    assert exposure.drug_eras(periods, doses, products).count() == 1
    assert exposure.drug_eras(periods, doses, products, group_by_ids=True).count() == 2


def _folder():
    from tests.conftest import data_dir

    return data_dir("sf0.001")


def test_outcome_events_with_caller_condition(spark):
    hosp = spark.createDataFrame(
        [(1, 1, 1, D(2020, 1, 1), "I21.0", 1), (1, 1, 2, D(2020, 1, 1), "I50", 1)],
        "patid long, spno long, epikey long, epistart date, icd string, d_order int",
    )
    patterns = spark.createDataFrame([("I21",), ("I5",)], "baitcode string")
    got = outcomes.outcome_events(hosp, patterns, F.col("matchcode").startswith(F.col("baitcode")))
    assert sorted((r["epikey"], r["baitcode"]) for r in got.collect()) == [(1, "I21"), (2, "I5")]
