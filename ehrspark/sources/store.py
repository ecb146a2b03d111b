"""Named result tables in a catalog namespace, with the study write modes.

A study writes each result as a table of one namespace (database). The write
modes follow the extract loaders: create when absent and otherwise skip,
replace on ``overwrite``, add rows on ``append``; asking for both is an error.
Tables are Parquet in the namespace's location, which by default lies under
the session's warehouse directory - shared storage on a cluster.

Every new or replaced table is written to a folder of its own and gets its name
only once it is complete, so a write that stops leaves the table as it was. The
folders of stopped writes and of replaced tables stay until someone removes them.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
# Ends the name of a complete table that is about to replace another.
NEXT = "__next"


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one table write: the action taken and row counts after it."""

    table: str
    action: str  # created, skipped, replaced or appended
    rows_written: int
    table_rows: int


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or namespace name: {name!r}")
    return name


class TableStore:
    """Tables of one catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str, location: str | None = None):
        self.spark = spark
        self.namespace = _check_name(namespace)
        ddl = f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`"
        if location:
            ddl += f" LOCATION '{location}'"
        spark.sql(ddl)

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "study") -> TableStore:
        """A new, uniquely named namespace, so a run never meets tables of another run."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
        return cls(spark, f"{_check_name(prefix)}_{stamp}_{uuid.uuid4().hex[:8]}")

    def location(self) -> str:
        """Storage location of the namespace."""
        rows = self.spark.sql(f"DESCRIBE NAMESPACE EXTENDED `{self.namespace}`").collect()
        info = {r[0].lower(): r[1] for r in rows}
        return info["location"].rstrip("/")

    def export_path(self, name: str) -> str:
        """Folder for a delimited export named ``name`` beside the namespace's tables."""
        return f"{self.location()}/exports/{_check_name(name)}"

    def qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{_check_name(table)}`"

    def exists(self, table: str) -> bool:
        """Whether the table is there; a replacement that stopped before its last step is finished first."""
        name = f"{self.namespace}.{_check_name(table)}"
        if not self.spark.catalog.tableExists(name) and self.spark.catalog.tableExists(name + NEXT):
            self._take_next(table)
        return self.spark.catalog.tableExists(name)

    def read(self, table: str) -> DataFrame:
        """The stored table, with its file listing refreshed so writes from other sessions show."""
        name = self.qualified(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def bound_to(self, spark: SparkSession) -> TableStore:
        """The same namespace seen through another session, such as a stream's micro-batch session."""
        return TableStore(spark, self.namespace)

    def rows(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def write(
        self,
        df: DataFrame,
        table: str,
        overwrite: bool = False,
        append: bool = False,
        bucket_by: str | None = None,
        buckets: int | None = None,
    ) -> WriteResult:
        """Store ``df`` as ``table`` and report what was done.

        Without flags an existing table is left untouched (``skipped``).
        ``bucket_by`` with ``buckets`` hash-buckets and sorts the table on that
        column, so later joins and aggregates on it read co-located buckets
        instead of shuffling.
        """
        if overwrite and append:
            raise ValueError("append and overwrite cannot be combined")
        name = self.qualified(table)
        present = self.exists(table)

        def writer(mode: str):
            w = df.write.mode(mode).format("parquet")
            if bucket_by and buckets:
                w = w.bucketBy(buckets, bucket_by).sortBy(bucket_by)
            return w

        if append and present:
            before = self.rows(table)
            writer("append").saveAsTable(name)
            after = self.rows(table)
            return WriteResult(table, "appended", after - before, after)
        if present and not overwrite:
            rows = self.rows(table)
            return WriteResult(table, "skipped", 0, rows)
        new = writer("errorifexists").option("path", self._new_folder(table))
        if present:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table + NEXT)}")
            new.saveAsTable(self.qualified(table + NEXT))
            self.spark.sql(f"DROP TABLE {name}")
            self._take_next(table)
        else:
            new.saveAsTable(name)
        rows = self.rows(table)
        action = "appended" if append else "replaced" if present else "created"
        return WriteResult(table, action, rows, rows)

    def append(self, df: DataFrame, table: str) -> None:
        """Add ``df``'s rows to ``table`` (created when absent) without counting rows."""
        out = df.write.mode("append").format("parquet")
        if not self.exists(table):
            out = out.option("path", self._new_folder(table))
        out.saveAsTable(self.qualified(table))

    def append_once(self, df: DataFrame, table: str, commit: str) -> None:
        """Add ``df``'s rows to ``table`` (created when absent) exactly once, however often ``commit`` is repeated.

        The rows are first written to a folder named after ``commit`` beside the tables, then their files are moved
        into the table one by one. A repetition finds what the stopped call had finished: complete files are moved
        on, and files already moved are gone from the folder. Batch writes may fill the same table. A bucketed
        table takes no such files.
        """
        if not self.exists(table):
            self.write(df.limit(0), table)
        about = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()}
        if "Num Buckets" in about:
            raise ValueError(f"{table} is bucketed; append to it with write")
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        waiting, target = f"{self.location()}/commits/{_check_name(table)}/{commit}", about["Location"].rstrip("/")
        files = hadoop.Path(waiting).getFileSystem(self.spark._jsc.hadoopConfiguration())

        def inside(folder: str) -> list[str]:
            path = hadoop.Path(folder)
            return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

        complete = [name for name in inside(waiting) if "_SUCCESS" in inside(f"{waiting}/{name}")]
        if not complete:
            complete = [uuid.uuid4().hex]
            df.write.parquet(f"{waiting}/{complete[0]}")
        for name in inside(f"{waiting}/{complete[0]}"):
            if name.startswith("part-") and not files.rename(hadoop.Path(f"{waiting}/{complete[0]}/{name}"), hadoop.Path(f"{target}/{name}")):
                raise OSError(f"could not move {name} into {table}")

    def drop(self, table: str) -> None:
        """Drop a table this store holds."""
        for name in (table + NEXT, table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _new_folder(self, table: str) -> str:
        """A folder that no earlier write used, so one that stopped part way is never in the way."""
        return f"{self.location()}/{_check_name(table)}-{uuid.uuid4().hex}"

    def _take_next(self, table: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table + NEXT)} RENAME TO {self.qualified(table)}")


def report(spark: SparkSession, results: list[WriteResult]) -> DataFrame:
    """``(table_name, row_count)`` rows for a list of writes."""
    return spark.createDataFrame(
        [(r.table, int(r.table_rows)) for r in results], "table_name string, row_count bigint"
    )
