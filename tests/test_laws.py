"""Laws that tie jobs together: whole studies equal their parts, splits add up, outputs stay keyed."""

from __future__ import annotations

from pyspark.sql import functions as F

from ehrspark.plans import jobs, studies
from ehrspark.sources.extract import Extract
from tests.conftest import data_dir


def _rows(spark, job, folder):
    return job(spark, folder).count()


def test_exposure_study_counts_equal_single_jobs(spark):
    folder = data_dir("odd")
    got = {r["table_name"]: r["row_count"] for r in studies.exposure_study(spark, folder).collect()}
    for name in ("drug_exposures", "diagnosis_index", "baseline_dates", "master_patient_index", "outcome_events", "exposure_cohorts"):
        assert got[name] == _rows(spark, getattr(jobs, name), folder), name


def test_common_model_counts_equal_single_jobs(spark):
    folder = data_dir("odd")
    got = {r["table_name"]: r["row_count"] for r in studies.common_model_tables(spark, folder).collect()}
    assert set(got) == {"person", "observation_periods", "measurements", "conditions", "drug_eras"}
    for name in got:
        assert got[name] == _rows(spark, getattr(jobs, name), folder), name


def test_study_skips_existing_tables_unless_overwriting(spark):
    from ehrspark.sources.store import TableStore

    folder = data_dir("sf0.001")
    st = TableStore.fresh(spark, "rerun")
    first = {r["table_name"]: r["row_count"] for r in studies.exposure_study(spark, folder, st).collect()}
    again = {r["table_name"]: r["row_count"] for r in studies.exposure_study(spark, folder, st).collect()}
    replaced = {r["table_name"]: r["row_count"] for r in studies.exposure_study(spark, folder, st, overwrite=True).collect()}
    assert first == again == replaced


def test_prebirth_and_cleaned_consultations_partition_all_rows(spark):
    folder = data_dir("odd")
    bad = jobs.prebirth_consultations(spark, folder).drop("yob", "regstartdate")
    clean = jobs.cleaned_consultations(spark, folder)
    everything = Extract(spark, folder).consultations
    both = bad.unionByName(clean)
    assert both.exceptAll(everything).count() == 0 and everything.exceptAll(both).count() == 0


def test_case_control_study_writes_its_tables(spark):
    report = {r["table_name"]: r["row_count"] for r in studies.case_control_study(spark, data_dir("sf0.01")).collect()}
    assert set(report) == {"case_index", "index_ages", "study_cohorts", "enrichment"}
    assert report["case_index"] == jobs.case_index(spark, data_dir("sf0.01")).count()


def test_keys_are_unique(spark):
    folder = data_dir("odd")
    keyed = {
        "case_index": ["patid", "codetype"],
        "diagnosis_index": ["patid"],
        "first_exposure": ["patid", "substance"],
        "exposure_cohorts": ["patid", "class", "substance"],
        "observation_periods": ["person_id", "source"],
        "person": ["person_id"],
        "sampled_index_ages": ["patid", "codetype"],
        "mean_index_ages": ["patid", "cohort"],
        "study_cohorts": ["patid", "study"],
        "g_test": ["study", "medcodeid"],
        "observation_summary": ["patid", "codetype", "medcodeid"],
    }
    for name, key in keyed.items():
        df = getattr(jobs, name)(spark, folder)
        assert df.groupBy(*key).count().where(F.col("count") > 1).count() == 0, name
