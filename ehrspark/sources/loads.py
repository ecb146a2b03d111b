"""Loading deliveries into stored tables: merges without duplicates and restartable extract loads.

A whole-extract load records in a ``load_status`` table of the same namespace
when it begins a table and when it has finished it. A restarted load skips
tables whose latest record says finished and builds all others again, so every
table ends exactly as one uninterrupted load leaves it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ehrspark.sources import ingest
from ehrspark.sources.files import existing_paths, input_files, named_paths
from ehrspark.sources.store import TableStore, WriteResult, report

STATUS_TABLE = "load_status"


def merge_distinct(store: TableStore, table: str, rows: DataFrame) -> WriteResult:
    """Add the distinct ``rows`` not already stored; NULLs count as equal.

    Re-running with the same rows changes nothing, and stored rows are never
    removed. Only ``rows EXCEPT stored`` is appended, so the table is never
    overwritten while it is read.
    """
    new = rows.distinct()
    if not store.exists(table):
        return store.write(new, table)
    return store.write(new.subtract(store.read(table)), table, append=True)


def append_batches(store: TableStore, table: str, batches: list[DataFrame]) -> WriteResult:
    """Append delivery batches one after another; repeated rows inside a batch stay repeated."""
    before = store.rows(table)
    for batch in batches:
        store.append(batch, table)
    after = store.rows(table)
    return WriteResult(table, "appended", after - before, after)


def _completed(store: TableStore) -> set[str]:
    """Tables whose latest record has a row count; a write that only began has none."""
    if not store.exists(STATUS_TABLE):
        return set()
    latest = store.read(STATUS_TABLE).groupBy("table_name").agg(F.max_by("row_count", "completed_at").alias("rows"))
    return {r["table_name"] for r in latest.where("rows is not null").collect()}


def _record(store: TableStore, table: str, rows: int | None) -> None:
    entry = store.spark.createDataFrame(
        [(table, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "table_name string, row_count bigint, completed_at timestamp",
    )
    store.write(entry, STATUS_TABLE, append=True)


# Tables of a loaded extract that hold one row per patient event, keyed by patid.
PATIENT_KEYED = ("patients", "observations", "consultations", "drug_issues")


def load_tables(
    store: TableStore,
    tables: Mapping[str, Callable[[], DataFrame]],
    overwrite: bool = False,
    resume: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Write each named table of ``tables`` (built lazily) and report ``(table_name, row_count)``.

    Without flags an existing table is skipped. ``overwrite`` replaces every
    table. ``resume`` continues a stopped load: tables recorded as finished are
    skipped and tables present without a record are rebuilt. ``buckets``
    stores the patient-keyed tables bucketed and sorted by ``patid`` into that
    many buckets, so joins between them on ``patid`` are co-located.
    """
    done = _completed(store) if resume else set()
    results: list[WriteResult] = []
    for name, build in tables.items():
        if resume and name in done:
            results.append(WriteResult(name, "skipped", 0, store.rows(name)))
            continue
        rebuild = overwrite or (resume and store.exists(name))
        bucket = "patid" if buckets and name in PATIENT_KEYED else None
        if rebuild or not store.exists(name):
            _record(store, name, None)
        result = store.write(build(), name, overwrite=rebuild, bucket_by=bucket, buckets=buckets)
        if result.action != "skipped":
            _record(store, name, result.table_rows)
        results.append(result)
    return report(store.spark, results)


def extract_tables(raw: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The typed tables of a whole extract: five core tables and three dictionaries.

    ``raw(name)`` returns the delivered rows of a table. Practice rows are
    merged to distinct rows; dictionaries keep every value with lower-case
    column names.
    """
    return {
        "patients": lambda: ingest.typed_patients(raw("patient")),
        "observations": lambda: ingest.typed_observations(raw("observation")),
        "consultations": lambda: ingest.typed_consultations(raw("consultation")),
        "drug_issues": lambda: ingest.typed_drug_issues(raw("drug_issue")),
        "practices": lambda: ingest.typed_practices(raw("practice")).distinct(),
        "lookup_medical_dictionary": lambda: ingest.lowercase_columns(raw("medical_dictionary")),
        "lookup_product_dictionary": lambda: ingest.lowercase_columns(raw("product_dictionary")),
        "lookup_dosage_lookup": lambda: ingest.lowercase_columns(raw("dosage_lookup")),
    }


def _delivery_reader(spark: SparkSession, sep: str = "\t") -> DataFrameReader:
    return (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_delivery(spark: SparkSession, folder: str, pattern: str, sep: str = "\t") -> DataFrame:
    """Read delimited delivery files of ``folder`` whose names match the glob ``pattern``.

    Files (or folders of part files) named by the pattern directly in
    ``folder`` or one level down are read; failing those, matching file names
    are searched at any depth. Every column is text exactly as delivered
    (outer spaces kept; dates and ids are trimmed when typed), headers name
    the columns, and ``NA`` and empty fields are NULL.
    """
    reader = _delivery_reader(spark, sep)
    named =existing_paths(spark, named_paths(folder, pattern))
    if named:
        return reader.csv(named)
    return reader.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).csv(folder)


def study_patient_rows(patients: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``patid`` is a research-acceptable patient (``acceptable = 1``)."""
    study = patients.where(F.col("acceptable") == 1).select("patid").distinct()
    return rows.join(study, "patid", "left_semi")


def ingest_problem_files(spark: SparkSession, folder: str, store: TableStore, overwrite: bool = False) -> WriteResult:
    """Load ``*Problem*.txt`` deliveries as the typed problem table (eight columns, dates parsed)."""
    return store.write(ingest.typed_problems(read_delivery(spark, folder, "*Problem*.txt")), "problems", overwrite=overwrite)


def ingest_referral_files(spark: SparkSession, folder: str, store: TableStore, overwrite: bool = False) -> WriteResult:
    """Load ``*Referral*.txt`` deliveries with every column kept as delivered text."""
    return store.write(read_delivery(spark, folder, "*Referral*.txt"), "referrals", overwrite=overwrite)


def merge_staff_files(spark: SparkSession, folder: str, store: TableStore, table: str = "staff") -> WriteResult:
    """Merge ``*Staff*.txt`` deliveries into ``table`` without whole-row duplicates, keeping every column.

    Files may carry different columns; rows are aligned by column name with
    missing columns NULL, and stored rows are aligned the same way before new
    rows are appended.
    """
    files = [f for path in existing_paths(spark, named_paths(folder, "*Staff*.txt")) for f in input_files(spark, path)]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(files):
        by_header.setdefault(tuple(_delivery_reader(spark).csv(file).columns), []).append(file)
    parts = [_delivery_reader(spark).csv(alike) for alike in by_header.values()] or [read_delivery(spark, folder, "*Staff*.txt")]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if store.exists(table):
        stored = store.read(table)
        missing = [c for c in rows.columns if c not in stored.columns]
        if missing:
            store.write(stored.unionByName(rows.limit(0), allowMissingColumns=True), table, overwrite=True)
        cols = store.read(table).columns
        rows = rows.unionByName(store.read(table).limit(0), allowMissingColumns=True).select(*cols)
    return merge_distinct(store, table, rows)


# Episode date columns of linked hospital files, parsed by the extract date rule when present.
HOSPITAL_DATE_COLUMNS = (
    "admidate", "discharged", "epistart", "epiend", "acpstar", "acpend", "ccstartdate", "ccdisrdydate", "elecdate", "evdate",
)
_NUMERIC_PREFIX = re.compile(r"^[0-9]+[_-]*")
_NOT_NAME = re.compile(r"[^a-z0-9_]+")


def table_name_for(file_name: str, suffix: str | None = None) -> str:
    """Table name for a delivered file: no folder, extension or numeric prefix, less a study suffix, lower case."""
    stem = file_name.rsplit("/", 1)[-1].rsplit(".", 1)[0]
    stem = _NUMERIC_PREFIX.sub("", stem)
    if suffix and stem.endswith(suffix):
        stem = stem[: -len(suffix)]
    name = _NOT_NAME.sub("_", stem.lower()).strip("_")
    return name if name and not name[0].isdigit() else f"t_{name}"


def read_delimited_file(spark: SparkSession, path: str, sep: str = "\t", encoding: str = "UTF-8") -> DataFrame:
    """One delimited file (or folder of part files) as text columns with lower-case names."""
    df = (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("inferSchema", False)
        .option("nullValue", "NA")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return ingest.lowercase_columns(df)


def ingest_delimited_file(
    spark: SparkSession,
    path: str,
    store: TableStore,
    columns: list[str] | None = None,
    table: str | None = None,
    sep: str = "\t",
    encoding: str = "UTF-8",
    overwrite: bool = False,
    append: bool = False,
) -> WriteResult:
    """Store one delimited file as text, optionally a column subset, named after the file by default."""
    df = read_delimited_file(spark, path, sep, encoding)
    if columns:
        ingest.require_columns(df, columns, path)
        df = df.select(*[c.lower() for c in columns])
    return store.write(df, table or table_name_for(path), overwrite=overwrite, append=append)


def ingest_linked_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    store: TableStore,
    patients: DataFrame,
    suffix: str | None = None,
    sep: str = "\t",
    overwrite: bool = False,
) -> DataFrame:
    """Store each linked file of ``folder`` matching ``pattern`` as its own table, study patients only.

    Tables are named after their files (less ``suffix``); known episode date
    columns are parsed and every other column stays text. Returns
    ``(table_name, row_count)``.
    """
    from ehrspark.functions.dates import parse_date
    from ehrspark.sources.files import input_files

    ids = patients.select(F.col("patid").cast("string").alias("patid")).distinct()
    results: list[WriteResult] = []
    for path in existing_paths(spark, named_paths(folder, pattern)):
        for file in sorted({f.rsplit("/", 1)[0] if "/part-" in f else f for f in input_files(spark, path)}):
            df = read_delimited_file(spark, file, sep).join(ids, "patid", "left_semi")
            df = df.select(*[parse_date(c).alias(c) if c in HOSPITAL_DATE_COLUMNS else F.col(c) for c in df.columns])
            results.append(store.write(df, table_name_for(file, suffix), overwrite=overwrite))
    return report(spark, results)
