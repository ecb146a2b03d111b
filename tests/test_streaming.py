"""Streams fed with delivery files built here end equal to the batch jobs, across a stop and restart."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from ehrspark.operators import codes as code_ops
from ehrspark.plans import jobs
from ehrspark.sources.extract import Extract
from ehrspark.sources.store import TableStore
from ehrspark.streaming import maintained
from tests.conftest import data_dir


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _waves(spark, scratch, raw, late, start):
    folder = str(scratch / f"deliveries-{uuid.uuid4().hex[:8]}")
    checkpoint = str(scratch / f"checkpoint-{uuid.uuid4().hex[:8]}")
    raw.where(~late).repartition(2).write.mode("append").parquet(folder)
    start(maintained.read_deliveries(spark, folder, raw.schema, max_files=1), checkpoint).awaitTermination()
    raw.where(late).repartition(2).write.mode("append").parquet(folder)
    for _ in range(2):
        start(maintained.read_deliveries(spark, folder, raw.schema, max_files=1), checkpoint).awaitTermination()


def test_first_diagnosis_stream_with_late_history(spark, scratch):
    folder = data_dir("odd")
    ex = Extract(spark, folder)
    raw = ex.raw("observation")
    store = TableStore.fresh(spark, "t_stream_cases")
    codes = code_ops.cohort_codes(ex.code_list)
    # Older events arrive last, so a later delivery replaces earlier first events.
    late = F.coalesce(F.col("obsdate").substr(-4, 4) < F.lit("2005"), F.lit(False))
    _waves(spark, scratch, raw, late, lambda d, c: maintained.first_event_stream(d, codes, store, c))
    assert _same(maintained.case_index_from_state(store, ex.patients), jobs.case_index(spark, folder))


def test_drug_era_stream_out_of_order(spark, scratch):
    folder = data_dir("odd")
    ex = Extract(spark, folder)
    raw = ex.raw("drug_issue")
    store = TableStore.fresh(spark, "t_stream_eras")
    late = F.coalesce(F.pmod(F.col("issueid"), F.lit(3)) == 1, F.lit(False))
    products = code_ops.exposure_products(ex.code_list)
    _waves(spark, scratch, raw, late, lambda d, c: maintained.issue_day_stream(d, products, store, c))
    eras = maintained.drug_eras_from_state(store, ex.dosage_lookup, ex.product_dictionary)
    assert _same(eras, jobs.drug_eras(spark, folder))
