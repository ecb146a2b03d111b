"""Linked data: attaching death, hospital and deprivation tables to patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_patients(base: DataFrame, linked: dict[str, DataFrame]) -> DataFrame:
    """Left-join each linked table to ``base`` on every column it shares with the base.

    Tables are joined in the order given. The join columns are those of the
    original base, so a column two linked tables share (but the base lacks) is
    not used as a key; the later table's copy is renamed ``<table>_<column>``.
    One output row per base row per matching row of each table.
    """
    base_cols = set(base.columns)
    out = base
    for name, table in linked.items():
        keys = [c for c in table.columns if c in base_cols]
        renamed = {c: f"{name}_{c}" for c in table.columns if c not in base_cols and c in out.columns}
        right = table.withColumnsRenamed(renamed) if renamed else table
        if not keys:
            raise ValueError(f"linked table {name} shares no column with the base table")
        out = out.join(right, keys, "left")
    ordered = list(base.columns) + [c for c in out.columns if c not in base_cols]
    return out.select(*ordered)


def linkage_coverage(patients: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Patients found in each linked source, plus all patients (source ``patients``).

    Each source DataFrame holds the patids present in it; a patient counts at
    most once per source.
    """
    pats = patients.select("patid").distinct()
    parts = [pats.select("patid", F.lit("patients").alias("source"))]
    for name, df in sources.items():
        present = pats.join(df.select("patid").distinct(), "patid", "left_semi")
        parts.append(present.select("patid", F.lit(name).alias("source")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("source").agg(F.count(F.lit(1)).alias("patients"))
