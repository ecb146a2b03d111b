"""Results stay exact when one code or one patient holds a large share of all rows.

The rows are made up for the test: 300 patients, a symptom code carrying a
third of all observations, one patient with a fifth of them, and odd rows
(missing and malformed dates, exact repeats).
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ehrspark.operators import index

PATIENTS = 300
HOT_CODE = 10
HOT_PATIENT = 7


def _dates(rnd):
    day = dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(7000))
    roll = rnd.random()
    if roll < 0.02:
        return None
    if roll < 0.04:
        return day.isoformat()
    return f"{day.day}/{day.month}/{day.year}"


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    patients = [(p, 1980 + p % 30) for p in range(PATIENTS)]
    rows = []
    for _ in range(6000):
        patid = HOT_PATIENT if rnd.random() < 0.2 else rnd.randrange(PATIENTS)
        code = HOT_CODE if rnd.random() < 1 / 3 else rnd.choice([1, 2, 11, 12, 99])
        rows.append((patid, code, _dates(rnd)))
    rows += rows[:300]
    obs = spark.createDataFrame(rows, "patid long, medcodeid long, obsdate_text string")
    from ehrspark.functions.dates import parse_date

    obs = obs.select("patid", "medcodeid", parse_date("obsdate_text").alias("obsdate")).repartition(7)
    pats = spark.createDataFrame(patients, "patid long, yob int")
    codes = spark.createDataFrame([(1, "a"), (2, "b")], "medcodeid long, codetype string")
    parsed = [(p, c, _parse(t)) for p, c, t in rows]
    return obs, pats, codes, parsed, dict(patients)


def _parse(text):
    if text is None or "/" not in text:
        return None
    d, m, y = (int(x) for x in text.split("/"))
    return dt.date(y, m, d)


def _brute_cases(parsed, yob):
    first = {}
    for patid, code, day in parsed:
        if code not in (1, 2):
            continue
        key = (patid, "a" if code == 1 else "b")
        rank = (day is None, day or dt.date.max, str(code))
        if key not in first or rank < first[key]:
            first[key] = rank
    out = set()
    for (patid, codetype), (undated, day, code) in first.items():
        if not undated and 0 <= day.year - yob[patid] <= 30:
            out.add((patid, codetype, day.year - yob[patid], day, code))
    return out


def test_case_index_exact_under_skew(spark, skewed):
    obs, pats, codes, parsed, yob = skewed
    got = {
        (r["patid"], r["codetype"], r["indexage"], r["indexdate"], r["indexcode"])
        for r in index.case_index(pats, obs, codes, 0, 30).collect()
    }
    assert got == _brute_cases(parsed, yob)
