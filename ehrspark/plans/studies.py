"""Whole studies: several study tables written in one run, each built from the stored tables before it.

A study writes each step's table and reads it back for the next step, so a
later step never recomputes an earlier one and a lost executor only costs the
step in flight. Every study returns ``(table_name, row_count)``; existing
tables are skipped unless ``overwrite`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.operators import codes as code_ops
from ehrspark.operators import common_model as cdm_ops
from ehrspark.operators import enrichment as enrich_ops
from ehrspark.operators import exposure as exposure_ops
from ehrspark.operators import index as index_ops
from ehrspark.operators import outcomes as outcome_ops
from ehrspark.operators import sampling as sampling_ops
from ehrspark.plans import jobs
from ehrspark.sources import ingest
from ehrspark.sources.export import export_stored
from ehrspark.sources.extract import Extract
from ehrspark.sources.store import TableStore, WriteResult, report


def _store(spark: SparkSession, store: TableStore | None, prefix: str) -> TableStore:
    return store if store is not None else TableStore.fresh(spark, prefix)


class _Steps:
    """Writes named steps into a store and hands back the stored tables."""

    def __init__(self, store: TableStore, overwrite: bool):
        self.store = store
        self.overwrite = overwrite
        self.results: list[WriteResult] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self.results.append(self.store.write(df, name, overwrite=self.overwrite))
        return self.store.read(name)

    def report(self) -> DataFrame:
        return report(self.store.spark, self.results)


def exposure_study(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, overwrite: bool = False
) -> DataFrame:
    """Tag issues, index and base dates, patient index, outcome events and exposure cohorts."""
    ex = Extract(spark, data_dir)
    steps = _Steps(_store(spark, store, "exposure_study"), overwrite)
    exposures = steps.write(
        "drug_exposures", exposure_ops.drug_exposures(ex.drug_issues, code_ops.exposure_products(ex.code_list))
    )
    diagnosis = steps.write(
        "diagnosis_index",
        index_ops.diagnosis_index(
            ex.patients, ex.observations, code_ops.diagnosis_codes(ex.code_list, jobs.DIAGNOSIS), jobs.STUDY_START, jobs.STUDY_END
        ),
    )
    baseline = steps.write("baseline_dates", index_ops.baseline_dates(diagnosis))
    steps.write("master_patient_index", exposure_ops.master_patient_index(ex.patients, baseline, exposures, ex.hospital))
    patterns = code_ops.prepare_outcome_codes(ex.code_list).select(F.col("lucode").alias("baitcode"))
    steps.write("outcome_events", outcome_ops.outcome_events(ex.hospital, patterns))
    steps.write(
        "exposure_cohorts", exposure_ops.exposure_cohorts(ex.patients, exposures, code_ops.exposure_drugs(ex.code_list))
    )
    return steps.report()


def common_model_tables(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, overwrite: bool = False
) -> DataFrame:
    """Person, observation periods, measurements, conditions and drug eras of the common data model."""
    ex = Extract(spark, data_dir)
    steps = _Steps(_store(spark, store, "common_model"), overwrite)
    steps.write(
        "person",
        cdm_ops.person(
            ex.patients,
            ex.observations,
            code_ops.diagnosis_codes(ex.code_list, jobs.DIAGNOSIS),
            ex.deaths,
            ingest.typed_deprivation(ex.raw("linkage_eligibility")),
        ),
    )
    measurement_codes = code_ops.measurement_codes(ex.code_list)
    steps.write(
        "observation_periods",
        cdm_ops.observation_periods(ex.patients, ex.observations, measurement_codes, ex.drug_issues, ex.hospital),
    )
    steps.write("measurements", cdm_ops.measurements(ex.patients, ex.observations, measurement_codes))
    steps.write("conditions", cdm_ops.conditions(ex.hospital, ex.deaths))
    periods = steps.write(
        "issue_periods",
        exposure_ops.issue_periods(exposure_ops.drug_exposures(ex.drug_issues, code_ops.exposure_products(ex.code_list))),
    )
    steps.write("drug_eras", exposure_ops.drug_eras(periods, ex.dosage_lookup, ex.product_dictionary))
    steps.results = [r for r in steps.results if r.table != "issue_periods"]
    return steps.report()


def case_control_study(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    overwrite: bool = False,
    seed: int = jobs.SEED,
) -> DataFrame:
    """Find cases, draw control index ages, assign arms, test every symptom code and export the enriched ones.

    Writes ``case_index``, ``index_ages``, ``study_cohorts`` and
    ``enrichment``; the enrichment rows are also exported as one CSV file and
    each study's patient list as tab-separated text.
    """
    ex = Extract(spark, data_dir)
    st = _store(spark, store, "case_control_study")
    steps = _Steps(st, overwrite)
    cases = steps.write(
        "case_index", index_ops.case_index(ex.patients, ex.observations, code_ops.cohort_codes(ex.code_list))
    )
    types = jobs._condition_types(ex)
    ages = steps.write("index_ages", sampling_ops.sampled_index_ages(ex.patients, cases, types, seed))
    cohorts = steps.write(
        "study_cohorts", sampling_ops.study_cohorts(ex.patients, cases, types, seed, jobs.DONOR_STUDY, jobs.DONORS)
    )
    members = enrich_ops.members_from_sampled_ages(cohorts, ages)
    enriched = steps.write(
        "enrichment",
        enrich_ops.enrichment_report(
            members,
            ex.observations,
            code_ops.symptom_codes(ex.code_list),
            ex.medical_dictionary.select("medcodeid", "term", "snomedctconceptid"),
            distinct_patients=True,
        ),
    )
    stored = {r.table: r for r in steps.results}
    export_stored(st, enriched, "enrichment", stored["enrichment"], single_file=True)
    lists = cohorts.where(F.col("cohort") != "drop").select("study", "patid", "cohort")
    export_stored(st, lists, "study_patients", stored["study_cohorts"], sep="\t", by="study")
    return steps.report()
