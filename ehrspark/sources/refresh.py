"""Bring stored record tables up to a newer release of the same extract."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.sources.store import TableStore

SCHEMA = "table_name string, kept bigint, changed bigint, added bigint, removed bigint, row_count bigint"


def release_changes(stored: DataFrame, release: DataFrame, key: str) -> DataFrame:
    """One row with the records ``kept``, ``changed``, ``added`` and ``removed`` between two releases.

    ``key`` identifies a record; one that is delivered several times counts once. A
    record is kept if all its columns are equal, where NULL equals NULL.
    """
    columns = [c for c in release.columns if c != key]
    record = lambda df, side: df.dropDuplicates([key]).select(key, F.struct(*columns).alias(side))
    old, new = F.col("old"), F.col("new")
    both = old.isNotNull() & new.isNotNull()
    return record(stored, "old").join(record(release, "new"), key, "full").agg(
        F.count_if(both & old.eqNullSafe(new)).alias("kept"),
        F.count_if(both & ~old.eqNullSafe(new)).alias("changed"),
        F.count_if(old.isNull()).alias("added"),
        F.count_if(new.isNull()).alias("removed"),
    )


def refresh_tables(store: TableStore, release: Mapping[str, tuple[DataFrame, str]], patients: DataFrame) -> DataFrame:
    """Replace each stored table by its rows of the newer release and report what changed.

    ``release`` maps a table's name to its delivered rows and the column that
    identifies a record. Rows of patients who are not in ``patients`` (the
    withdrawn) leave every table. Each table is replaced only once its new rows are
    complete, so a refresh that stops can be run again; tables that it had
    finished then report no changes.
    """
    results = []
    staying = patients.select("patid").distinct()
    for table, (delivered, key) in release.items():
        rows = delivered.join(staying, "patid", "left_semi")
        stored = store.read(table) if store.exists(table) else rows.limit(0)
        changes = release_changes(stored, rows, key).first()
        written = store.write(rows, table, overwrite=True)
        results.append((table, *changes, written.table_rows))
    return store.spark.createDataFrame(results, SCHEMA)
