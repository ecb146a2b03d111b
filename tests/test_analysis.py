"""Disease frequency, drug comparisons, audits and sensitivity on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from ehrspark.operators import codes, covariates, dictionary, exposure, incidence, intervals, timeline
from ehrspark.plans import analysis_jobs, jobs
from tests.conftest import data_dir

D = dt.date


def _rows(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_products_without_a_substance_stay_exposures(spark):
    code_list = spark.createDataFrame(
        [("exposure", "1", "x", "a", "1/1/2007"), ("exposure", "1", "x", "a", "1/1/2009"), ("exposure", "1", "x", "b", None),
         ("exposure", "2", None, "a", "1/1/2005"), ("exposure", "3", "y", None, "bad")],
        "list_name string, code string, category string, subcategory string, ref_date string",
    )
    issues = spark.createDataFrame(
        [(7, 1, D(2012, 5, 1)), (7, 2, D(2010, 5, 1)), (8, 2, D(2011, 1, 1)), (9, 3, None), (9, 4, D(2011, 1, 1))],
        "patid bigint, prodcodeid bigint, issuedate date",
    ).selectExpr("*", "'d' dosageid", "1D quantity", "1 quantunitid", "1 duration")
    exposures = exposure.drug_exposures(issues, codes.exposure_products(code_list))
    assert _rows(exposures.select("patid", "prodcodeid", "substance")) == {(7, 1, "x"), (7, 2, None), (8, 2, None), (9, 3, "y")}
    assert exposure.issue_periods(exposures).count() == 3
    people = spark.createDataFrame([(7, 1950), (8, 1950), (9, 1950)], "patid bigint, yob int")
    assert _rows(exposure.first_exposure(people, exposures)) == {(7, "x", D(2012, 5, 1), 62), (8, "none", None, None), (9, "none", None, None)}
    drugs = codes.exposure_drugs(code_list)
    assert _rows(drugs) == {("a", "x", D(2007, 1, 1)), ("b", "x", None), ("a", None, D(2005, 1, 1)), (None, "y", None)}
    got = _rows(exposure.exposure_cohorts(people.where("patid = 7"), exposures, drugs))
    assert got == {
        (7, "a", "x", "x", D(2012, 5, 1), D(2012, 5, 1)), (7, "b", "x", "x", D(2012, 5, 1), D(2012, 5, 1)),
        (7, "a", None, "Control", D(2005, 1, 1), D(2005, 1, 1)), (7, None, "y", "Control", None, None),
    }


def test_concurrent_exposure_counts_days_once(spark):
    eras = spark.createDataFrame(
        [(1, "x", D(2020, 3, 1), D(2020, 3, 10)), (1, "x", D(2020, 3, 5), D(2020, 3, 20)), (1, "y", D(2020, 3, 8), D(2020, 3, 12)),
         (2, "x", D(2020, 1, 1), D(2020, 1, 1)), (2, "z", D(2020, 1, 1), D(2020, 1, 1)), (2, "y", D(2020, 1, 2), D(2020, 1, 3)),
         (3, "z", D(2019, 1, 1), D(2019, 1, 9)), (3, "x", D(2019, 1, 3), D(2019, 1, 4)), (3, "x", D(2019, 1, 6), D(2019, 1, 20)),
         (3, None, D(2019, 1, 1), D(2019, 1, 9))],
        "patient_id bigint, drug_name string, drug_era_start_date date, drug_era_end_date date",
    )
    assert _rows(exposure.concurrent_exposure(eras)) == {("x", "y", 1, 5, D(2020, 3, 8)), ("x", "z", 2, 7, D(2019, 1, 3))}
    assert exposure.concurrent_exposure(eras.limit(0)).count() == 0


def test_days_per_year_at_bounds(spark):
    rows = spark.createDataFrame(
        [("a", D(2019, 12, 30), D(2021, 7, 1)), ("b", D(1990, 1, 1), None), ("c", D(2020, 7, 1), D(2020, 7, 2)), ("d", D(2020, 5, 1), D(2020, 5, 1))],
        "k string, start date, stop date",
    )
    got = {(r["k"], r["year"]): (r["days"], r["on_day"]) for r in intervals.per_year(rows, ["k"], "start", "stop", 2019, 2021).collect()}
    assert got == {
        ("a", 2019): (2, 0), ("a", 2020): (366, 1), ("a", 2021): (181, 0), ("b", 2019): (365, 1), ("b", 2020): (366, 1),
        ("b", 2021): (365, 1), ("c", 2019): (0, 0), ("c", 2020): (1, 1), ("c", 2021): (0, 0),
    }


def test_annual_incidence_by_hand(spark):
    people = spark.createDataFrame(
        [(1, "F", 1980, D(2018, 1, 1), None), (2, "F", 1980, D(2019, 7, 1), D(2019, 12, 31)), (3, "M", 1980, None, None)],
        "patid bigint, gender string, yob int, regstartdate date, regenddate date",
    )
    observations = spark.createDataFrame(
        [(1, 5, D(1980, 2, 1)), (1, 5, D(2019, 1, 11)), (2, 5, None)], "patid bigint, medcodeid bigint, obsdate date"
    )
    listed = spark.createDataFrame([(5, "flu")], "medcodeid bigint, codetype string")
    conditions = spark.createDataFrame([("flu",), ("gout",)], "condition string")
    first = incidence.first_diagnoses(people, observations, listed)
    got = _rows(incidence.annual_incidence(people, first, conditions, 2019, 2019))
    years = (10 + 184) / 365.25
    assert got == {
        ("flu", 2019, "F", 2, 1, 0.5, 1, years, 1000 / years), ("flu", 2019, "M", 0, 0, None, 0, 0.0, None),
        ("gout", 2019, "F", 2, 0, 0.0, 0, (365 + 184) / 365.25, 0.0), ("gout", 2019, "M", 0, 0, None, 0, 0.0, None),
    }


def test_outcome_incidence_by_hand(spark):
    cohorts = spark.createDataFrame(
        [(1, "a", "x", "x", D(2010, 1, 1)), (2, "a", "x", "x", D(2010, 1, 1)), (3, "a", "x", "Control", D(2009, 1, 1)), (4, "a", "x", "Control", None)],
        "patid bigint, class string, substance string, cohort string, substanceexposuredate date",
    )
    people = spark.createDataFrame([(i, None, D(2010, 4, 11) if i == 1 else None) for i in range(1, 5)], "patid bigint, derived_ddate date, regenddate date")
    baseline = spark.createDataFrame([(i, D(2009, 12, 31)) for i in range(1, 5)], "patid bigint, basedate date")
    persons = incidence.followed_persons(cohorts, people, baseline, D(2010, 12, 31))
    first = spark.createDataFrame([(1, "stroke", D(2010, 4, 11)), (2, "stroke", D(2010, 1, 1)), (3, "gout", D(2010, 1, 10))], "patid bigint, disease string, event date")
    diseases = spark.createDataFrame([("stroke",), ("gout",)], "disease string")
    got = _rows(incidence.outcome_incidence(persons, first, diseases).drop("rate"))
    assert got == {
        ("a", "x", "stroke", "exposed", 1, 1, 100 / 365.25), ("a", "x", "gout", "exposed", 2, 0, 464 / 365.25),
        ("a", "x", "stroke", "control", 1, 0, 365 / 365.25), ("a", "x", "gout", "control", 1, 1, 10 / 365.25),
    }


def test_baseline_comparison_by_hand(spark):
    ages = {1: 50, 2: 60, 3: 70, 4: 40, 5: 50, 6: 60}
    baseline = spark.createDataFrame([(i, 2000 - a, D(2000, 1, 1)) for i, a in ages.items()], "patid bigint, yob int, basedate date")
    measures = spark.createDataFrame([(i, 120.0 if i < 5 else None, 0) for i in ages], "patid bigint, sbp double, smoking bigint")
    cohorts = spark.createDataFrame([(i, "a", "x", "x" if i < 4 else "Control") for i in ages], "patid bigint, class string, substance string, cohort string")
    drugs = spark.createDataFrame([("a", "x"), (None, "y")], "class string, substance string")
    assert _rows(covariates.baseline_comparison(cohorts, baseline, measures, drugs)) == {
        ("a", "x", "age", 3, 60.0, 3, 50.0, 1.0), ("a", "x", "sbp", 3, 120.0, 1, 120.0, None), ("a", "x", "smoking", 3, 0.0, 3, 0.0, None),
        (None, "y", "age", 0, None, 0, None, None), (None, "y", "sbp", 0, None, 0, None, None), (None, "y", "smoking", 0, None, 0, None, None),
    }


def test_moiety_packs_need_packs_at_both_levels(spark):
    rows = [
        (1, "VTM", "m", None, None, None), (2, "VTM", None, None, None, None),
        (10, "VMP", "full", 1, None, None), (11, "VMP", "no actual pack", 1, None, None), (12, "VMP", "nameless", 2, None, None),
        (20, "VMPP", None, None, 10, None), (21, "VMPP", "p", None, 11, None), (22, "VMPP", "p", None, 12, None),
        (30, "AMP", "a", None, 10, None), (31, "AMP", "bare", None, 10, None), (32, "AMP", "bare", None, 11, None), (33, "AMP", "a", None, 12, None),
        (40, "AMPP", "k", None, None, 30), (41, "AMPP", "k", None, None, 33),
    ]
    release = spark.createDataFrame(rows + rows[:3], "code bigint, entity string, name string, vtmid bigint, vpid bigint, apid bigint")
    assert _rows(dictionary.moiety_packs(release)) == {
        (1, "m", "VPID", 10, "full"), (1, "m", "VPPID", 20, None), (1, "m", "APID", 30, "a"), (1, "m", "APPID", 40, "k"),
    }


def test_enrichment_sensitivity_follows_the_report(spark):
    folder = data_dir("sf0.01")
    got = {tuple(r)[:4]: r["codes"] for r in analysis_jobs.enrichment_sensitivity(spark, folder).collect()}
    studies = {k[0] for k in got}
    assert len(got) == 30 * len(studies) == 90
    reported = jobs.enrichment_patients(spark, folder).groupBy("study").count().collect()
    assert sum(r["count"] for r in reported) > 0
    assert {s: got[s, "bonferroni", 1.0, 0.05] for s in studies} == {s: 0 for s in studies} | {r["study"]: r["count"] for r in reported}
    for s in studies:
        for ratio in (1.0, 1.5, 2.0):
            for cut in (0.05, 0.01):
                by_method = [got[s, m, ratio, cut] for m in ("bonferroni", "holm", "hochberg", "BH")]
                assert all(a <= b for a, b in pairwise(by_method)) and got[s, "BY", ratio, cut] <= by_method[-1]
            assert got[s, "BH", ratio, 0.01] <= got[s, "BH", ratio, 0.05]


def test_pathways_tell_switches_from_additions(spark):
    issues = [(1, "x", D(2020, 1, 5)), (1, "x", D(2020, 6, 5)), (1, "y", D(2020, 3, 5)), (1, "z", D(2020, 9, 5)), (1, "y", None), (1, None, D(2019, 1, 1)),
              (2, "y", D(2020, 1, 1)), (2, "x", D(2020, 1, 1)), (3, "x", D(2019, 12, 31)), (3, "y", D(2020, 1, 1)),
              (4, "x", D(2020, 1, 4)), (4, "y", D(2020, 1, 5)), (5, "w", None), (6, "x", D(2020, 1, 1)), (9, "x", D(2020, 1, 1))]
    exposures = spark.createDataFrame(issues, "patid bigint, substance string, issuedate date")
    baseline = spark.createDataFrame([(k, D(2020, 1, 1)) for k in (1, 2, 3, 4, 5, 7)] + [(6, None)], "patid bigint, basedate date")
    assert _rows(exposure.treatment_pathways(baseline, exposures)) == {
        ("x + y > z", 3, 1, 4.0), ("x + y", 2, 1, 0.0), ("x > y", 2, 2, 1.0), ("none", 0, 2, None),
    }


def test_inequalities_are_standardised_for_age_and_gender(spark):
    """Group a has one ill of two young patients and none of one old; a patient who left does not count."""
    people = [(1, "F", 2000), (2, "F", 2001), (3, "F", 1950), (4, "F", 1951), (5, "F", 1952)]
    patients = spark.createDataFrame([(*p, D(2005, 1, 1), D(2019, 6, 30) if p[0] == 5 else None) for p in people],
                                     "patid bigint, gender string, yob int, regstartdate date, regenddate date")
    diagnoses = spark.createDataFrame([(1, "c", D(2019, 7, 1)), (2, "c", D(2019, 7, 2)), (4, "c", D(2010, 1, 1)), (5, "c", D(2010, 1, 1))],
                                      "patid bigint, condition string, since date")
    conditions = spark.createDataFrame([("c",), ("d",), ("c",)], "condition string")
    groups = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, None)], "patid bigint, place string")
    assert _rows(incidence.condition_inequalities(patients, diagnoses, conditions, groups, D(2019, 7, 1))) == {
        ("c", "place", "a", 3, 1, 1 / 3, 0.25), ("c", "place", "Unknown", 1, 1, 1.0, 1.0),
        ("d", "place", "a", 3, 0, 0.0, 0.0), ("d", "place", "Unknown", 1, 0, 0.0, 0.0),
    }


def test_symptoms_before_diagnosis_against_controls_of_the_same_age(spark):
    """A case diagnosed at 2 and seen from 1 on; two controls, of whom one leaves after age 1."""
    patients = spark.createDataFrame(
        [(1, "F", 2000, D(2001, 7, 1), None), (2, "M", 2000, D(2000, 1, 1), None), (3, "M", 2001, D(2001, 1, 1), D(2002, 7, 1))],
        "patid bigint, gender string, yob int, regstartdate date, regenddate date",
    )
    observations = spark.createDataFrame(
        [(1, 10, D(2002, 1, 1)), (1, 10, D(2002, 5, 1)), (1, 11, D(2001, 12, 31)), (1, 10, D(2000, 8, 1)), (1, 99, D(2002, 1, 1)),
         (2, 10, D(2001, 3, 1)), (2, 10, D(2002, 3, 1)), (3, 10, D(2003, 3, 1)), (3, 10, None)],
        "patid bigint, medcodeid bigint, obsdate date",
    )
    cases = spark.createDataFrame([(1, "c", 2)], "patid bigint, codetype string, indexage int")
    symptoms = spark.createDataFrame([(10,), (11,)], "medcodeid bigint")
    assert _rows(timeline.symptom_timeline(patients, observations, cases, symptoms)) == {
        ("c", 10, 0, 1, 1, 1.0, 1.0), ("c", 10, 1, 1, 0, 0.5, 0.0), ("c", 11, 0, 1, 0, 0.0, None), ("c", 11, 1, 1, 1, 0.0, float("inf")),
    }
    assert timeline.symptom_timeline(patients, observations, cases.limit(0), symptoms).count() == 0
