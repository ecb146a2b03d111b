"""Study jobs: each reads an extract folder, runs one operator chain and returns its result.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults
are the study constants, so a job can be scheduled as is or re-run with other
codes, periods or seeds. Jobs that store tables write into the ``store`` they
are given, or into a fresh namespace of their own, and return the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ehrspark.functions.dates import parse_date
from ehrspark.operators import codes as code_ops
from ehrspark.operators import common_model as cdm_ops
from ehrspark.operators import covariates as covariate_ops
from ehrspark.operators import enrichment as enrich_ops
from ehrspark.operators import dictionary as dictionary_ops
from ehrspark.operators import exposure as exposure_ops
from ehrspark.operators import index as index_ops
from ehrspark.operators import linkage as linkage_ops
from ehrspark.operators import outcomes as outcome_ops
from ehrspark.operators import quality as quality_ops
from ehrspark.operators import sampling as sampling_ops
from ehrspark.operators import summaries as summary_ops
from ehrspark.operators.materialize import checkpointed
from ehrspark.sources import ingest
from ehrspark.sources.export import export_stored, read_delimited
from ehrspark.sources.extract import Extract
from ehrspark.sources.store import TableStore

# Condition types of the case-control study, in their column order.
CONDITIONS = ("diabetes", "mouth_ulcer", "asthma")
DIAGNOSIS = "diabetes"
STUDY_START = dt.date(2000, 1, 1)
STUDY_END = dt.date(2019, 12, 31)
SEED = 20240601


def _store(spark: SparkSession, store: TableStore | None, prefix: str) -> TableStore:
    return store if store is not None else TableStore.fresh(spark, prefix)


# --- index dates -------------------------------------------------------------------------


def case_index(spark: SparkSession, data_dir: str, min_age: int = 0, max_age: int = 16) -> DataFrame:
    """First diagnosis per patient and condition type, kept for ages ``min_age``..``max_age``."""
    ex = Extract(spark, data_dir)
    return index_ops.case_index(ex.patients, ex.observations, code_ops.cohort_codes(ex.code_list), min_age, max_age)


def diagnosis_index(
    spark: SparkSession,
    data_dir: str,
    condition: str = DIAGNOSIS,
    study_start: dt.date = STUDY_START,
    study_end: dt.date = STUDY_END,
) -> DataFrame:
    """First diagnosis of every patient with registration and study-period checks."""
    ex = Extract(spark, data_dir)
    return index_ops.diagnosis_index(
        ex.patients, ex.observations, code_ops.diagnosis_codes(ex.code_list, condition), study_start, study_end
    )


def baseline_dates(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each patient's base date: the first diagnosis moved to a registration or study bound."""
    return index_ops.baseline_dates(diagnosis_index(spark, data_dir, **params))


def first_valid_diagnosis(spark: SparkSession, data_dir: str, condition: str = DIAGNOSIS) -> DataFrame:
    """First diagnosis of every patient among events dated after the year of birth."""
    ex = Extract(spark, data_dir)
    return index_ops.first_valid_diagnosis(
        ex.patients, ex.observations, code_ops.diagnosis_codes(ex.code_list, condition)
    )


def case_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per case with a 0/1 column per condition type."""
    return index_ops.case_matrix(case_index(spark, data_dir), list(CONDITIONS))


def index_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case count and mean index age per cohort and condition type."""
    return index_ops.index_age_summary(case_index(spark, data_dir))


def index_age_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative distribution of case index age per condition type."""
    return index_ops.index_age_ecdf(case_index(spark, data_dir))


def index_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per calendar year of first diagnosis and of base date."""
    return index_ops.index_year_counts(baseline_dates(spark, data_dir))


def reconcile_index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of the supplied index-date list whose computed first diagnosis is missing or on another date."""
    listed = Extract(spark, data_dir).raw("expected_index").select("patid", parse_date("indexdate").alias("indexdate"))
    return index_ops.reconcile_index_dates(diagnosis_index(spark, data_dir), listed)


# --- code lists and dictionaries ---------------------------------------------------------


def lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary rows of the symptom codes."""
    ex = Extract(spark, data_dir)
    return code_ops.lookup_codes(ex.medical_dictionary, code_ops.symptom_codes(ex.code_list))


def curate_symptom_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One term per symptom code with a category id in 11..32."""
    ex = Extract(spark, data_dir)
    return code_ops.curate_symptom_codes(ex.medical_dictionary, code_ops.symptom_codes(ex.code_list))


def combine_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariate and measurement lists merged on the code."""
    return code_ops.combine_code_lists(Extract(spark, data_dir).code_list)


def prepare_outcome_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome list entries split into ICD code, term and dotless prefix pattern."""
    return code_ops.prepare_outcome_codes(Extract(spark, data_dir).code_list)


# --- drug exposure -----------------------------------------------------------------------


def _exposures(ex: Extract) -> DataFrame:
    return exposure_ops.drug_exposures(ex.drug_issues, code_ops.exposure_products(ex.code_list))


def drug_exposures(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct issues of the study products tagged with their substance, if any; stored as ``drug_exposures``."""
    st = _store(spark, store, "exposure")
    st.write(_exposures(Extract(spark, data_dir)), "drug_exposures")
    return st.read("drug_exposures")


def first_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First issue date and age per patient and study substance; unexposed patients marked none."""
    ex = Extract(spark, data_dir)
    return exposure_ops.first_exposure(ex.patients, _exposures(ex))


def issue_periods(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Issue numbering and three-month-gap periods per patient, product and dosage; stored."""
    st = _store(spark, store, "eras")
    st.write(exposure_ops.issue_periods(_exposures(Extract(spark, data_dir))), "issue_periods")
    return st.read("issue_periods")


def _drug_eras(ex: Extract) -> DataFrame:
    periods = exposure_ops.issue_periods(_exposures(ex))
    return exposure_ops.drug_eras(periods, ex.dosage_lookup, ex.product_dictionary)


def drug_eras(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Drug eras from issue periods; stored as ``drug_eras``."""
    st = _store(spark, store, "eras")
    st.write(_drug_eras(Extract(spark, data_dir)), "drug_eras")
    return st.read("drug_eras")


def _exposure_cohorts(ex: Extract) -> DataFrame:
    return exposure_ops.exposure_cohorts(ex.patients, _exposures(ex), code_ops.exposure_drugs(ex.code_list))


def exposure_cohorts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every patient for every study drug, exposed or control; stored as ``exposure_cohorts``."""
    st = _store(spark, store, "exposure")
    st.write(_exposure_cohorts(Extract(spark, data_dir)), "exposure_cohorts")
    return st.read("exposure_cohorts")


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per substance: issues, distinct patients, median first-exposure date."""
    return exposure_ops.exposure_summary(_exposures(Extract(spark, data_dir)))


def approx_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per substance: issues, estimated distinct patients, approximate median first-exposure date."""
    return exposure_ops.approx_exposure_summary(_exposures(Extract(spark, data_dir)))


def exposure_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per drug class and cohort, by substance and by class."""
    return exposure_ops.exposure_cohort_sizes(_exposure_cohorts(Extract(spark, data_dir)))


def _master_patient_index(ex: Extract, **params) -> DataFrame:
    diag = index_ops.diagnosis_index(
        ex.patients, ex.observations, code_ops.diagnosis_codes(ex.code_list, params.get("condition", DIAGNOSIS)),
        params.get("study_start", STUDY_START), params.get("study_end", STUDY_END),
    )
    return exposure_ops.master_patient_index(ex.patients, index_ops.baseline_dates(diag), _exposures(ex), ex.hospital)


def master_patient_index(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Patient index with registration, death, index and base dates per exposed substance; stored."""
    st = _store(spark, store, "exposure")
    st.write(_master_patient_index(Extract(spark, data_dir)), "master_patient_index")
    return st.read("master_patient_index")


def _baseline(ex: Extract, condition: str = DIAGNOSIS) -> DataFrame:
    diag = index_ops.diagnosis_index(
        ex.patients, ex.observations, code_ops.diagnosis_codes(ex.code_list, condition), STUDY_START, STUDY_END
    )
    return index_ops.baseline_dates(diag)


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients both diagnosed and exposed, and exposed patients with no base date."""
    ex = Extract(spark, data_dir)
    diag = checkpointed(
        index_ops.diagnosis_index(
            ex.patients, ex.observations, code_ops.diagnosis_codes(ex.code_list, DIAGNOSIS), STUDY_START, STUDY_END
        )
    )
    exposed = checkpointed(_exposures(ex).select("patid").distinct())
    return quality_ops.cohort_overlap(diag, index_ops.baseline_dates(diag), exposed)


# --- outcomes and linkage ----------------------------------------------------------------


def _outcome_events(ex: Extract) -> DataFrame:
    patterns = code_ops.prepare_outcome_codes(ex.code_list).select(F.col("lucode").alias("baitcode"))
    return outcome_ops.outcome_events(ex.hospital, patterns)


def outcome_events(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Hospital diagnoses matching an outcome code prefix, one row per pattern; stored."""
    st = _store(spark, store, "exposure")
    st.write(_outcome_events(Extract(spark, data_dir)), "outcome_events")
    return st.read("outcome_events")


def link_patients(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Patients with death registration and linkage data attached, dates as delivered; stored."""
    ex = Extract(spark, data_dir)
    linked = linkage_ops.link_patients(
        ex.raw("patient"), {"death": ex.raw("death_registration"), "linkage": ex.raw("linkage_eligibility")}
    )
    st = _store(spark, store, "linked")
    st.write(linked, "linked_patients")
    return st.read("linked_patients")


def linkage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of patients found in each linked data source."""
    ex = Extract(spark, data_dir)
    imd = ex.linkage.where(F.col("e2019_imd_5").isNotNull())
    return linkage_ops.linkage_coverage(
        ex.patients, {"hes": ex.hospital, "death": ex.deaths, "imd": imd}
    )


# --- common-model tables -----------------------------------------------------------------


def _measurements(ex: Extract) -> DataFrame:
    return cdm_ops.measurements(ex.patients, ex.observations, code_ops.measurement_codes(ex.code_list))


def _person(ex: Extract) -> DataFrame:
    return cdm_ops.person(
        ex.patients,
        ex.observations,
        code_ops.diagnosis_codes(ex.code_list, DIAGNOSIS),
        ex.deaths,
        ingest.typed_deprivation(ex.raw("linkage_eligibility")),
    )


def _observation_periods(ex: Extract) -> DataFrame:
    return cdm_ops.observation_periods(
        ex.patients, ex.observations, code_ops.measurement_codes(ex.code_list), ex.drug_issues, ex.hospital
    )


def _conditions(ex: Extract) -> DataFrame:
    return cdm_ops.conditions(ex.hospital, ex.deaths)


def measurements(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Common-model measurement table; stored as ``measurement``."""
    st = _store(spark, store, "cdm")
    st.write(_measurements(Extract(spark, data_dir)), "measurement")
    return st.read("measurement")


def person(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Common-model person table; stored as ``person``."""
    st = _store(spark, store, "cdm")
    st.write(_person(Extract(spark, data_dir)), "person")
    return st.read("person")


def observation_periods(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Common-model observation periods; stored as ``observation_period``."""
    st = _store(spark, store, "cdm")
    st.write(_observation_periods(Extract(spark, data_dir)), "observation_period")
    return st.read("observation_period")


def conditions(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Common-model conditions from hospital admissions and death causes; stored as ``condition``."""
    st = _store(spark, store, "cdm")
    st.write(_conditions(Extract(spark, data_dir)), "condition")
    return st.read("condition")


# --- covariates --------------------------------------------------------------------------


def _covariates(ex: Extract) -> DataFrame:
    return covariate_ops.covariate_observations(ex.observations, code_ops.covariate_codes(ex.code_list))


def covariate_observations(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct observations of the covariate codes; stored as ``covariates`` unless it exists."""
    st = _store(spark, store, "covariates")
    st.write(_covariates(Extract(spark, data_dir)), "covariates")
    return st.read("covariates")


def covariate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per covariate and study drug issues per ATC code."""
    ex = Extract(spark, data_dir)
    return covariate_ops.covariate_counts(_covariates(ex), _exposures(ex), ex.product_dictionary)


def plausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariate observations within their plausible limits; unchecked covariates keep all rows."""
    ex = Extract(spark, data_dir)
    return covariate_ops.plausible_values(_covariates(ex), code_ops.covariate_limits(ex.code_list))


def baseline_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient with a base date: covariate means and smoking record count over ten calendar years."""
    ex = Extract(spark, data_dir)
    return covariate_ops.baseline_measures(_baseline(ex), _covariates(ex))


# --- dictionaries and quality ------------------------------------------------------------


def moiety_products(spark: SparkSession, data_dir: str, search: str = "OL") -> DataFrame:
    """Products whose moiety contains ``search`` (any case), ids in long form."""
    return dictionary_ops.moiety_products(Extract(spark, data_dir).product_dictionary, search)


def moiety_atc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct moiety and ATC code pairs of single-ingredient products."""
    return dictionary_ops.moiety_atc(Extract(spark, data_dir).product_dictionary)


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct practice, gender and birth year of research-acceptable patients."""
    raw = Extract(spark, data_dir).raw("patient")
    return quality_ops.select_distinct(raw, ["pracid", "gender", "yob"], F.col("acceptable") == 1)


def prebirth_consultations(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Consultations dated in a year before birth; both they and the cleaned table are stored."""
    ex = Extract(spark, data_dir)
    flagged = quality_ops.flag_prebirth_consultations(ex.consultations, ex.patients)
    st = _store(spark, store, "quality")
    st.write(quality_ops.prebirth_consultations(flagged), "prebirth_consultations")
    st.write(quality_ops.cleaned_consultations(flagged), "consultations_clean")
    return st.read("prebirth_consultations")


# --- matching, pseudo index ages and study arms ------------------------------------------

MATCH_CONDITION = "mouth_ulcer"
DONOR_STUDY = "asthma"
DONORS = 50
CONTROL_MAX_YEAR = 2000


def _matching_sets(ex: Extract, condition: str = MATCH_CONDITION) -> tuple[DataFrame, DataFrame]:
    eligible = sampling_ops.eligible_patients(ex.raw("patient"), ex.practices, ex.linkage, ingest.LINKAGE_FLAGS)
    codes = code_ops.cohort_codes(ex.code_list, [condition]).select("medcodeid")
    case_ids = ex.observations.select("patid", "medcodeid").join(
        codes, "medcodeid", "left_semi"
    ).select("patid")
    return sampling_ops.split_cases(eligible, case_ids)


def matching_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linkage-eligible cases and candidate pool per (region, yob, gender) stratum."""
    cases, candidates = _matching_sets(Extract(spark, data_dir))
    return sampling_ops.matching_plan(cases, candidates)


def matched_controls(
    spark: SparkSession, data_dir: str, seed: int = SEED, store: TableStore | None = None
) -> DataFrame:
    """Five frequency-matched controls per case with a (yob, gender) fallback; stored, replacing an older table."""
    cases, candidates = _matching_sets(Extract(spark, data_dir))
    st = _store(spark, store, "matching")
    st.write(sampling_ops.matched_controls(cases, candidates, seed), "matched_cohort", overwrite=True)
    return st.read("matched_cohort")


def matched_controls_capped(
    spark: SparkSession, data_dir: str, seed: int = SEED, max_year: int = CONTROL_MAX_YEAR, store: TableStore | None = None
) -> DataFrame:
    """Four-pass matching with controls born by ``max_year``; stored, replacing an older table."""
    cases, candidates = _matching_sets(Extract(spark, data_dir))
    st = _store(spark, store, "matching")
    st.write(sampling_ops.matched_controls_capped(cases, candidates, seed, max_year), "matched_cohort_capped", overwrite=True)
    return st.read("matched_cohort_capped")


def _cases(ex: Extract) -> DataFrame:
    """The case index, materialised once: later steps use it several times, and it is one row per case."""
    return checkpointed(index_ops.case_index(ex.patients, ex.observations, code_ops.cohort_codes(ex.code_list)))


def _condition_types(ex: Extract) -> list[str]:
    """Condition types of the cohort code list, in order; a small checked dimension."""
    rows = code_ops.cohort_codes(ex.code_list).select("codetype").distinct().collect()
    return sorted(r["codetype"] for r in rows if r["codetype"] is not None)


def sampled_index_ages(spark: SparkSession, data_dir: str, seed: int = SEED, store: TableStore | None = None) -> DataFrame:
    """Cases with their own index age, everyone else with an age drawn from the cases'; stored."""
    ex = Extract(spark, data_dir)
    st = _store(spark, store, "casecontrol")
    st.write(sampling_ops.sampled_index_ages(ex.patients, _cases(ex), _condition_types(ex), seed), "index_ages")
    return st.read("index_ages")


def filter_index_ages(
    spark: SparkSession, data_dir: str, cohort: str = "cases", codetype: str = "mouth%", seed: int = SEED
) -> DataFrame:
    """Pseudo-index rows matching a cohort and a code-type LIKE pattern."""
    ex = Extract(spark, data_dir)
    ages = sampling_ops.sampled_index_ages(ex.patients, _cases(ex), _condition_types(ex), seed)
    return sampling_ops.filter_index_ages(ages, cohort, codetype)


def mean_index_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, cases at their own index age and controls at the study's mean case age."""
    ex = Extract(spark, data_dir)
    return sampling_ops.mean_index_ages(ex.patients, _cases(ex), _condition_types(ex))


def study_cohorts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Case, control or dropped per patient and study, with donor cases returned as controls."""
    ex = Extract(spark, data_dir)
    return sampling_ops.study_cohorts(ex.patients, _cases(ex), _condition_types(ex), seed, DONOR_STUDY, DONORS)


def study_cohort_sizes(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Cases, controls and dropped patients per study."""
    return sampling_ops.study_cohort_sizes(study_cohorts(spark, data_dir, seed))


# --- pre-index summaries -----------------------------------------------------------------


def _consultation_summary(ex: Extract) -> DataFrame:
    return summary_ops.consultation_summary(_cases(ex), ex.consultations, ex.patients)


def consultation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case and study: first and last consultation before index, month span, distinct consultations."""
    return _consultation_summary(Extract(spark, data_dir))


def consultation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pre-index consultation rate per cohort and study over cases who consulted."""
    return summary_ops.consultation_rates(_consultation_summary(Extract(spark, data_dir)))


def observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case, study and symptom code before index: occurrences, week span, ages, dictionary terms."""
    ex = Extract(spark, data_dir)
    return summary_ops.observation_summary(
        _cases(ex), ex.observations, ex.patients, code_ops.symptom_codes(ex.code_list), ex.medical_dictionary
    )


# --- enrichment --------------------------------------------------------------------------

CONTRAST_STUDY = "mouth_ulcer"


def _members(ex: Extract) -> DataFrame:
    return enrich_ops.members_from_mean_ages(sampling_ops.mean_index_ages(ex.patients, _cases(ex), _condition_types(ex)), ex.patients)


def _code_annotation(ex: Extract) -> DataFrame:
    return ex.medical_dictionary.select("medcodeid", "term", "snomedctconceptid")


def g_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and symptom code: 2x2 G statistic, p-value and ratio from distinct-patient counts."""
    ex = Extract(spark, data_dir)
    return enrich_ops.g_test_report(_members(ex), ex.observations, code_ops.symptom_codes(ex.code_list))


def adjust_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted p-values of every tested code per study by five correction methods."""
    return enrich_ops.adjust_pvalues(g_test(spark, data_dir))


def enrichment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom codes over-represented in cases, counting events, Bonferroni-adjusted and annotated."""
    ex = Extract(spark, data_dir)
    return enrich_ops.enrichment_report(
        _members(ex), ex.observations, code_ops.symptom_codes(ex.code_list), _code_annotation(ex), distinct_patients=False
    )


def enrichment_patients(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Symptom codes over-represented in cases, counting patients; stored and exported as CSV."""
    ex = Extract(spark, data_dir)
    report = enrich_ops.enrichment_report(
        _members(ex), ex.observations, code_ops.symptom_codes(ex.code_list), _code_annotation(ex), distinct_patients=True
    )
    st = _store(spark, store, "casecontrol")
    stored = st.write(report, "enrichment_patients")
    export_stored(st, st.read("enrichment_patients"), "enrichment_patients", stored, single_file=True)
    return st.read("enrichment_patients")


def enrichment_by_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom enrichment tested per clinical concept, repeated for each listed code of a passing concept."""
    ex = Extract(spark, data_dir)
    listed = code_ops.lookup_codes(ex.medical_dictionary, code_ops.symptom_codes(ex.code_list))
    return enrich_ops.enrichment_by_concept(
        _members(ex), ex.observations, listed.select("medcodeid", "snomedctconceptid"), listed.select("medcodeid", "term")
    )


def enrichment_curated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom enrichment over curated codes (one term each, category id 11 to 32), counting events."""
    ex = Extract(spark, data_dir)
    curated = code_ops.curate_symptom_codes(ex.medical_dictionary, code_ops.symptom_codes(ex.code_list))
    annotation = curated.join(ex.medical_dictionary.select("medcodeid", "snomedctconceptid"), "medcodeid", "inner")
    return enrich_ops.enrichment_report(
        _members(ex), ex.observations, curated.select("medcodeid"), annotation, distinct_patients=False
    )


def enrichment_sampled_ages(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Symptom enrichment counting patients, controls at drawn pseudo index ages, donor cases as controls."""
    ex = Extract(spark, data_dir)
    cases = _cases(ex)
    members = enrich_ops.members_from_sampled_ages(
        sampling_ops.study_cohorts(ex.patients, cases, _condition_types(ex), seed, DONOR_STUDY, DONORS),
        sampling_ops.sampled_index_ages(ex.patients, cases, _condition_types(ex), seed),
    )
    return enrich_ops.enrichment_report(
        members, ex.observations, code_ops.symptom_codes(ex.code_list), _code_annotation(ex), distinct_patients=True
    )


def code_contrast(spark: SparkSession, data_dir: str, study: str = CONTRAST_STUDY) -> DataFrame:
    """Per symptom code and arm of one study: patients and min, max, mean events, with case shares."""
    ex = Extract(spark, data_dir)
    return enrich_ops.code_contrast(_members(ex), ex.observations, code_ops.symptom_codes(ex.code_list), study)


def ranked_codes(spark: SparkSession, data_dir: str, study: str = CONTRAST_STUDY) -> DataFrame:
    """Codes with case share above one half and at least five case patients, ranked by mean case frequency."""
    ex = Extract(spark, data_dir)
    contrast = enrich_ops.code_contrast(_members(ex), ex.observations, code_ops.symptom_codes(ex.code_list), study)
    return enrich_ops.ranked_codes(contrast, ex.medical_dictionary)


def approx_code_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per medical code over the whole observation table."""
    return code_ops.code_patient_counts(Extract(spark, data_dir).observations)


def export_delimited(spark: SparkSession, data_dir: str, store: TableStore | None = None, seed: int = SEED) -> DataFrame:
    """Export enriched codes as one CSV file and each study's patient list as tab-separated text.

    Returns ``(export, study, rows)`` counted from the written files.
    """
    ex = Extract(spark, data_dir)
    st = _store(spark, store, "exports")
    members = _members(ex)
    events = enrich_ops.member_events(members, ex.observations, code_ops.symptom_codes(ex.code_list))
    tests = enrich_ops.g_test(enrich_ops.count_by_arm(events, "medcodeid", True), enrich_ops.arm_totals(members))
    enriched = enrich_ops.significant(tests).select("study", "medcodeid", *enrich_ops.RESULT_COLUMNS)
    stored = st.write(enriched, "enriched_codes")
    csv_path = export_stored(st, st.read("enriched_codes"), "enriched_codes", stored, single_file=True)
    cohorts = sampling_ops.study_cohorts(ex.patients, _cases(ex), _condition_types(ex), seed, DONOR_STUDY, DONORS)
    stored = st.write(cohorts.where(F.col("cohort") != "drop"), "study_patients")
    tsv_path = export_stored(st, st.read("study_patients"), "study_patients", stored, sep="\t", by="study")
    csv_rows = read_delimited(spark, csv_path, ",").select(F.lit("enriched_codes").alias("export"), F.lit(None).cast("string").alias("study"))
    tsv_rows = read_delimited(spark, tsv_path, "\t").select(F.lit("study_patients").alias("export"), "study")
    return csv_rows.unionByName(tsv_rows).groupBy("export", "study").agg(F.count(F.lit(1)).alias("rows"))


def cleaned_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consultation table without consultations dated in a year before the patient's birth."""
    ex = Extract(spark, data_dir)
    return quality_ops.cleaned_consultations(quality_ops.flag_prebirth_consultations(ex.consultations, ex.patients))
