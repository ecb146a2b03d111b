"""Physical plans stay on the JVM and avoid shapes that do not scale.

No Python evaluation, no cartesian products; a nested-loop join only for LIKE
patterns that are not plain prefixes (a bounded pattern list); a window with no
partition only over a bounded list of tested codes; and the large scans read
only the columns they use.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from ehrspark.plans import analysis_jobs, jobs
from tests.conftest import data_dir

JOBS = [
    "case_index", "diagnosis_index", "baseline_dates", "first_valid_diagnosis", "case_matrix", "index_age_ecdf",
    "index_year_counts", "first_exposure", "exposure_summary", "approx_exposure_summary", "exposure_cohort_sizes",
    "cohort_overlap", "linkage_coverage", "covariate_counts", "plausible_values", "baseline_measures", "matching_plan",
    "filter_index_ages", "mean_index_ages", "study_cohorts", "study_cohort_sizes", "consultation_summary",
    "consultation_rates", "observation_summary", "g_test", "adjust_pvalues", "enrichment_events",
    "enrichment_by_concept", "enrichment_curated_codes", "enrichment_sampled_ages", "code_contrast", "ranked_codes",
    "approx_code_patient_counts", "moiety_products", "moiety_atc", "select_distinct", "lookup_codes",
]
# Plans built directly from operators, before any write, for jobs that store their result.
OPERATOR_PLANS = {
    "drug_exposures": lambda ex: jobs._exposures(ex),
    "drug_eras": lambda ex: jobs._drug_eras(ex),
    "exposure_cohorts": lambda ex: jobs._exposure_cohorts(ex),
    "master_patient_index": lambda ex: jobs._master_patient_index(ex),
    "outcome_events": lambda ex: jobs._outcome_events(ex),
    "measurements": lambda ex: jobs._measurements(ex),
    "person": lambda ex: jobs._person(ex),
    "observation_periods": lambda ex: jobs._observation_periods(ex),
    "conditions": lambda ex: jobs._conditions(ex),
    "covariate_observations": lambda ex: jobs._covariates(ex),
}
UNPARTITIONED_WINDOW_ALLOWED = {"ranked_codes"}
NESTED_LOOP_ALLOWED = {"outcome_events"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _check(name: str, plan: str) -> None:
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert bad not in plan, (name, bad)
    if name not in NESTED_LOOP_ALLOWED:
        assert "BroadcastNestedLoopJoin" not in plan, name
    if name not in UNPARTITIONED_WINDOW_ALLOWED:
        # Subqueries gather study lists, a few rows each.
        assert "SinglePartition" not in plan.split("===== Subqueries =====")[0], name


@pytest.mark.parametrize("name", JOBS)
def test_job_plan(spark, name):
    _check(name, _plan(getattr(jobs, name)(spark, data_dir("sf0.01"))))


ANALYSES = [
    "treatment_pathways", "condition_inequalities", "symptom_timeline",
    "outcome_incidence", "annual_incidence", "concurrent_exposure", "baseline_comparison", "extract_quality", "moiety_packs",
    "enrichment_sensitivity",
]


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_plan(spark, name):
    _check(name, _plan(getattr(analysis_jobs, name)(spark, data_dir("sf0.01"))))


@pytest.mark.parametrize("name", sorted(OPERATOR_PLANS))
def test_stored_job_plan(spark, name):
    from ehrspark.sources.extract import Extract

    _check(name, _plan(OPERATOR_PLANS[name](Extract(spark, data_dir("sf0.01")))))


def test_observation_scan_is_pruned(spark):
    plan = _plan(jobs.case_index(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<patid:bigint,obsdate")]
    assert scans and all("value" not in s and "numrangelow" not in s for s in scans)


def test_code_list_join_is_broadcast(spark):
    plan = _plan(jobs.case_index(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
