"""Finding delivery files by name pattern."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

_LINES = T.StructType([T.StructField("value", T.StringType())])


def named_paths(folder: str, pattern: str) -> list[str]:
    """Globs for files (or folders of part files) named ``pattern`` in ``folder`` or one level down."""
    base = folder.rstrip("/")
    return [f"{base}/{pattern}", f"{base}/*/{pattern}"]


def existing_paths(spark: SparkSession, globs: list[str]) -> list[str]:
    """The globs that match at least one file."""
    found = []
    for g in globs:
        try:
            if spark.read.schema(_LINES).text(g).inputFiles():
                found.append(g)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def input_files(spark: SparkSession, glob: str) -> list[str]:
    """Files a glob reads."""
    return spark.read.schema(_LINES).text(glob).inputFiles()
