"""XML release files: records of one element tag and the drug dictionary tables built from them."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ehrspark.sources.files import existing_paths, input_files, named_paths
from ehrspark.sources.store import TableStore, WriteResult, report

# Drug dictionary release files: table name, file name pattern and record tag.
DRUG_DICTIONARY_FILES = (
    ("vtm", "f_vtm*", "VTM"),
    ("bnf", "f_bnf*", "VMP"),
    ("vmp", "f_vmp[0-9]*", "VMP"),
    ("amp", "f_amp[0-9]*", "AMP"),
    ("vmpp", "f_vmpp*", "VMPP"),
    ("ampp", "f_ampp*", "AMPP"),
    ("ing", "f_ingre*", "ING"),
    ("info", "f_lookup*", "INFO"),
)
# The release version is the part of the moiety file name between these.
VERSION_PATTERN = re.compile(r"^f_vtm2_(.+)\.xml$")


def read_xml_records(spark: SparkSession, paths: str | list[str], row_tag: str) -> DataFrame:
    """One row per ``row_tag`` element at any depth, one text column per child tag.

    A child absent from an element is NULL. A child with children of its own
    gives all text below it, and the texts of a repeated child stand on lines of
    their own. Attributes are left out. The files are read once for the names of
    the children; a child that only sometimes has children keeps its markup.
    """
    options = {"rowTag": row_tag, "inferSchema": False, "excludeAttribute": True, "ignoreSurroundingSpaces": False}
    reader = spark.read.format("xml").options(**options)
    paths = [paths] if isinstance(paths, str) else list(paths)
    children = reader.load(paths).schema
    texts = T.StructType([T.StructField(c.name, T.ArrayType(T.StringType())) for c in children])
    return reader.schema(texts).load(paths).select(*[_joined_text(c).alias(c.name) for c in children])


def _joined_text(child: T.StructField) -> Column:
    """The texts of a child, without the tags of the elements below it."""
    below = sorted({re.escape(name) for name in _names(child.dataType)})
    texts = F.col(f"`{child.name}`")
    if below:
        texts = F.transform(texts, lambda t: F.regexp_replace(t, F.lit(rf"</?({'|'.join(below)})(\s[^<>]*)?/?>"), F.lit("")))
    return F.array_join(texts, "\n")


def _names(kind: T.DataType) -> list[str]:
    """Tags of all elements below one of this type."""
    if isinstance(kind, T.ArrayType):
        return _names(kind.elementType)
    return [n for f in kind for n in (f.name, *_names(f.dataType))] if isinstance(kind, T.StructType) else []


def read_release_entity(spark: SparkSession, path: str, pattern: str, row_tag: str) -> DataFrame | None:
    """Records of one release entity, or None when the release has no such file."""
    present = existing_paths(spark, named_paths(path, pattern))
    return read_xml_records(spark, present, row_tag) if present else None


def release_version(spark: SparkSession, path: str) -> str | None:
    """Release version named in the moiety file, e.g. ``f_vtm2_3070120.xml`` gives ``3070120``."""
    for g in existing_paths(spark, named_paths(path, "f_vtm*")):
        for name in sorted(input_files(spark, g)):
            for part in name.split("/"):
                m = VERSION_PATTERN.match(part)
                if m:
                    return m.group(1)
    return None


def ingest_drug_dictionary(spark: SparkSession, path: str, store: TableStore, overwrite: bool = False) -> DataFrame:
    """Build the drug dictionary tables from a release folder; missing files are skipped.

    Writes one table per present entity and a ``release`` table with the
    version; returns ``(table_name, row_count)``.
    """
    results: list[WriteResult] = []
    for table, pattern, tag in DRUG_DICTIONARY_FILES:
        records = read_release_entity(spark, path, pattern, tag)
        if records is not None:
            results.append(store.write(records, table, overwrite=overwrite))
    version = release_version(spark, path)
    info = spark.createDataFrame([(version,)], "version string").select(F.col("version"))
    results.append(store.write(info, "release", overwrite=overwrite))
    return report(spark, results)
