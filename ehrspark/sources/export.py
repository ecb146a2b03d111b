"""Delimited-text exports of result tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.sources.store import TableStore, WriteResult

# Lists the complete exports of a namespace with their folders.
EXPORTS_TABLE = "export_status"


def _format(sep: str) -> dict:
    """Text as it is: outer spaces stay, and a quotation mark in a value is written twice."""
    return {"header": True, "sep": sep, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False, by: str | None = None) -> str:
    """Write ``df`` as delimited text with a header row into the new folder ``path``.

    ``single_file`` gathers the rows into one part file; use it only for
    results of bounded size such as a report of enriched codes. ``by`` makes a
    folder for each value of that column. An existing folder is an error, never
    overwritten.
    """
    writer = (df.coalesce(1) if single_file else df).write.mode("errorifexists").options(**_format(sep))
    (writer.partitionBy(by) if by else writer).csv(path)
    return path


def exported(store: TableStore, name: str) -> str | None:
    """Folder of the latest complete export ``name``, if there is one."""
    if not store.exists(EXPORTS_TABLE):
        return None
    return store.read(EXPORTS_TABLE).where(F.col("name") == name).agg(F.max_by("path", "written_at")).first()[0]


def export_stored(store: TableStore, df: DataFrame, name: str, stored: WriteResult, **how) -> str:
    """Export ``df`` after its table was ``stored``, and return the export's folder.

    Exports follow their tables: a skipped table keeps its export, and one is
    written if a stopped run left none. A table written anew gets a new export
    in a folder of its own; older folders stay.
    """
    present = exported(store, name)
    if present and stored.action == "skipped":
        return present
    path = export_delimited(df, f"{store.export_path(name)}-{uuid.uuid4().hex}", **how)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = store.spark.createDataFrame([(name, path, now)], "name string, path string, written_at timestamp")
    store.append(entry, EXPORTS_TABLE)
    return path


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text with a header row, every column as text, as written by ``export_delimited``."""
    return spark.read.options(**_format(sep)).option("inferSchema", False).option("multiLine", True).csv(path)
