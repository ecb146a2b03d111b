"""Results of studies over an extract folder: disease frequency, drug comparisons, audits and sensitivity.

Jobs take ``(spark, data_dir)`` like those of ``ehrspark.plans.jobs``, on whose
tables they build.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.operators import codes as code_ops
from ehrspark.operators import covariates as covariate_ops
from ehrspark.operators import dictionary as dictionary_ops
from ehrspark.operators import enrichment as enrich_ops
from ehrspark.operators import exposure as exposure_ops
from ehrspark.operators import incidence as incidence_ops
from ehrspark.operators import quality as quality_ops
from ehrspark.operators import timeline as timeline_ops
from ehrspark.operators.materialize import checkpointed
from ehrspark.plans import jobs
from ehrspark.sources.extract import Extract

# Event tables of an audit: name, date column, code column, and the dictionary and its column that list the codes.
AUDITED = (
    ("consultation", "consdate", "consmedcodeid", "medical_dictionary", "medcodeid"),
    ("observation", "obsdate", "medcodeid", "medical_dictionary", "medcodeid"),
    ("drug_issue", "issuedate", "prodcodeid", "product_dictionary", "prodcodeid"),
)


def _followed_persons(ex: Extract, study_end: dt.date) -> DataFrame:
    """Follow-up of hospital-linked patients with a base date, per study drug."""
    linked = ex.linkage.where("hes_apc_e = '1'").select("patid")
    baseline = checkpointed(jobs._baseline(ex).where("basedate is not null").join(linked, "patid", "left_semi"))
    patients = baseline.select("patid").distinct()
    cohorts = exposure_ops.exposure_cohorts(patients, jobs._exposures(ex), code_ops.exposure_drugs(ex.code_list))
    return incidence_ops.followed_persons(cohorts, ex.patients, baseline, study_end)


def outcome_incidence(spark: SparkSession, data_dir: str, study_end: dt.date = jobs.STUDY_END) -> DataFrame:
    """Incidence of each outcome disease after exposure to a study drug, against the drug's controls."""
    ex = Extract(spark, data_dir)
    codes = code_ops.prepare_outcome_codes(ex.code_list)
    first = incidence_ops.first_outcomes(jobs._outcome_events(ex), codes)
    return incidence_ops.outcome_incidence(checkpointed(_followed_persons(ex, study_end)), first, codes)


def annual_incidence(spark: SparkSession, data_dir: str, first_year: int = 2000, last_year: int = 2019) -> DataFrame:
    """Yearly incidence and prevalence of each study condition among registered patients, by gender."""
    ex = Extract(spark, data_dir)
    diagnoses = incidence_ops.first_diagnoses(ex.patients, ex.observations, code_ops.cohort_codes(ex.code_list))
    conditions = code_ops.list_rows(ex.code_list, "cohort").where("category is not null").select(F.col("category").alias("condition"))
    return incidence_ops.annual_incidence(ex.patients, checkpointed(diagnoses), conditions, first_year, last_year)


def condition_inequalities(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Prevalence of each study condition by ethnic group and deprivation quintile, adjusted for age and gender."""
    ex = Extract(spark, data_dir)
    diagnoses = incidence_ops.first_diagnoses(ex.patients, ex.observations, code_ops.cohort_codes(ex.code_list))
    conditions = code_ops.list_rows(ex.code_list, "cohort").where("category is not null").select(F.col("category").alias("condition"))
    ethnicity = ex.raw("hes_patient").select("patid", F.col("gen_ethnicity").alias("ethnicity"))
    deprivation = ex.raw("linkage_eligibility").select("patid", F.col("e2019_imd_5").cast("string").alias("deprivation"))
    groups = ethnicity.join(deprivation, "patid", "full")
    return incidence_ops.condition_inequalities(ex.patients, diagnoses, conditions, groups, day)


def treatment_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per order in which diagnosed patients took the study drugs, switches told from additions."""
    ex = Extract(spark, data_dir)
    return exposure_ops.treatment_pathways(jobs._baseline(ex), jobs._exposures(ex))


def concurrent_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and days of overlap for every pair of study drugs taken at the same time."""
    return exposure_ops.concurrent_exposure(jobs._drug_eras(Extract(spark, data_dir)))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed and control patients of every study drug compared on age and baseline covariates."""
    ex = Extract(spark, data_dir)
    baseline = checkpointed(jobs._baseline(ex).where("basedate is not null"))
    measures = covariate_ops.baseline_measures(baseline, jobs._covariates(ex))
    drugs = code_ops.exposure_drugs(ex.code_list)
    cohorts = exposure_ops.exposure_cohorts(baseline.select("patid").distinct(), jobs._exposures(ex), drugs)
    return covariate_ops.baseline_comparison(cohorts, baseline, measures, drugs)


def extract_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows, missing, unreadable or impossible dates and unknown codes per event table and practice."""
    ex = Extract(spark, data_dir)
    audits = [
        quality_ops.event_quality(ex.raw(table), table, date, code, ex.patients, ex.raw(dictionary).select(listed))
        for table, date, code, dictionary, listed in AUDITED
    ]
    return reduce(DataFrame.unionByName, audits)


def moiety_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and packs of every moiety of the drug dictionary release, as one code list."""
    return dictionary_ops.moiety_packs(Extract(spark, data_dir).raw("drug_release"))


def enrichment_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the patient-count enrichment report for every correction method and pair of cut-offs."""
    ex = Extract(spark, data_dir)
    members = checkpointed(jobs._members(ex))
    events = enrich_ops.member_events(members, ex.observations, code_ops.symptom_codes(ex.code_list))
    totals = enrich_ops.arm_totals(members)
    tests = enrich_ops.g_test(enrich_ops.count_by_arm(events, "medcodeid", distinct_patients=True), totals)
    return enrich_ops.report_sizes(tests, totals, jobs._code_annotation(ex))


def symptom_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many years before diagnosis each symptom becomes more common in cases than in others of their age."""
    ex = Extract(spark, data_dir)
    cases = checkpointed(jobs.case_index(spark, data_dir))
    return timeline_ops.symptom_timeline(ex.patients, ex.observations, cases, code_ops.symptom_codes(ex.code_list))
