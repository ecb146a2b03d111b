"""Tables maintained from delivery files as they arrive, with Structured Streaming.

Each stream reads a folder of delivery files with a fixed schema and keeps its
progress in a checkpoint folder, so a stopped stream resumes with the files it
has not processed. Sinks are exactly-once or idempotent:

* observation ingest names each micro-batch, and the table takes a name once,
  so streams and batch loads fill one table;
* practice merge appends only rows not yet stored, so a replayed micro-batch
  adds nothing;
* first diagnoses keep per-delivery minima as state - minima combine, so
  late-entered history and replays give the same result as one batch run;
* drug eras keep the distinct issue days per patient, product and dosage;
  eras are derived from those days, so an issue arriving late can join or
  split eras.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ehrspark.operators import exposure as exposure_ops
from ehrspark.operators import index as index_ops
from ehrspark.sources import ingest
from ehrspark.sources.loads import merge_distinct
from ehrspark.sources.store import TableStore

FIRST_EVENTS = "first_event_state"
ISSUE_DAYS = "issue_day_state"


def read_deliveries(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """A stream of the delivery files in ``folder``; ``max_files`` bounds the files per micro-batch."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.option("sep", "\t").option("header", True).option("nullValue", "NA")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def _until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)


def ingest_observation_stream(deliveries: DataFrame, store: TableStore, checkpoint: str, table: str = "observations") -> StreamingQuery:
    """Append typed observations of each delivery to ``table`` exactly once; runs until caught up.

    Rows that batch loads or other streams stored in ``table`` stay. ``checkpoint`` names the stream: keep it the
    same when a stream is started again.
    """
    stream = sha256(checkpoint.encode()).hexdigest()[:16]

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.bound_to(batch.sparkSession).append_once(ingest.typed_observations(batch), table, f"{stream}-{batch_id}")

    return _foreach(deliveries, checkpoint, handle)


def _foreach(deliveries: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return _until_caught_up(deliveries.writeStream.foreachBatch(handle), checkpoint).start()


def merge_practice_stream(deliveries: DataFrame, store: TableStore, checkpoint: str, table: str = "practices") -> StreamingQuery:
    """Merge typed practice rows into ``table``, appending only rows not already stored."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_distinct(store.bound_to(batch.sparkSession), table, ingest.typed_practices(batch))

    return _foreach(deliveries, checkpoint, handle)


def first_event_stream(deliveries: DataFrame, codes: DataFrame, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Keep per-delivery first events per patient and condition type as state rows."""
    listed = codes.select("medcodeid", "codetype").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = index_ops.first_events(ingest.typed_observations(batch), listed)
        store.bound_to(batch.sparkSession).write(firsts, FIRST_EVENTS, append=True)

    return _foreach(deliveries, checkpoint, handle)


def case_index_from_state(store: TableStore, patients: DataFrame, min_age: int = 0, max_age: int = 16) -> DataFrame:
    """Current case index from the first-event state: the minimum per patient and type, then the age range."""
    state = store.read(FIRST_EVENTS).groupBy("patid", "codetype").agg(F.min("f").alias("f"))
    return index_ops.cases_from_first_events(state, patients, min_age, max_age)


def issue_day_stream(deliveries: DataFrame, products: DataFrame, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Keep the distinct dated issue days of the study products per patient, product and dosage."""
    listed = products.select("prodcodeid", "substance").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        exposures = exposure_ops.drug_exposures(ingest.typed_drug_issues(batch), listed)
        days = exposures.where(F.col("issuedate").isNotNull()).select(*exposure_ops.PERIOD_GROUP, "issuedate").distinct()
        store.bound_to(batch.sparkSession).write(days, ISSUE_DAYS, append=True)

    return _foreach(deliveries, checkpoint, handle)


def drug_eras_from_state(store: TableStore, dosage_lookup: DataFrame, product_dictionary: DataFrame) -> DataFrame:
    """Current drug eras from the issue-day state."""
    days = store.read(ISSUE_DAYS).distinct().withColumn("n", F.lit(1))
    periods = exposure_ops.day_periods(days)
    return exposure_ops.drug_eras(periods, dosage_lookup, product_dictionary)
