"""Outcome events: hospital diagnoses matched to outcome code patterns.

Patterns are SQL LIKE texts such as ``I21%``. A pattern that is a plain prefix
followed by ``%`` is matched with an equi-join on the diagnosis code's prefix
of that length, so each event probes a hash table once per distinct prefix
length instead of being compared with every pattern. Any other pattern falls
back to comparing events with each of those patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


EVENT_COLUMNS = ("patid", "spno", "epikey", "epistart", "icd", "d_order")


def _prefix_patterns(patterns: DataFrame) -> tuple[DataFrame, DataFrame]:
    prefix = F.expr("substring(baitcode, 1, length(baitcode) - 1)")
    plain = F.col("baitcode").endswith("%") & ~prefix.rlike(r"[%_\\]")
    tagged = patterns.select("baitcode", plain.alias("plain"), prefix.alias("prefix"))
    simple = tagged.where("plain").select("baitcode", "prefix", F.length("prefix").alias("plen"))
    other = tagged.where(~F.col("plain")).select("baitcode")
    return simple, other


def outcome_events(hospital: DataFrame, patterns: DataFrame, condition: Column | None = None) -> DataFrame:
    """Hospital diagnoses whose dotless code is LIKE an outcome pattern, one row per matching pattern.

    ``patterns`` has ``baitcode`` (distinct LIKE texts). Output: patid, spno,
    epikey, epistart, icd, d_order, matchcode (dotless icd), baitcode. A
    caller's ``condition`` over ``matchcode`` and ``baitcode`` replaces the
    LIKE match; it is evaluated for every event and pattern.
    """
    events = hospital.select(*EVENT_COLUMNS, F.regexp_replace("icd", r"\.", "").alias("matchcode"))
    if condition is not None:
        listed = patterns.select("baitcode").distinct()
        return events.join(listed, condition, "inner").select(*EVENT_COLUMNS, "matchcode", "baitcode")
    simple, other = _prefix_patterns(patterns.select("baitcode").distinct())
    lengths = sorted({r["plen"] for r in simple.select("plen").distinct().collect()})
    out_cols = [*EVENT_COLUMNS, "matchcode", "baitcode"]
    probes = (
        events.select("*", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("plen"))
        .where(F.length("matchcode") >= F.col("plen"))
        .withColumn("prefix", F.expr("substring(matchcode, 1, plen)"))
    )
    matched = probes.join(simple, ["plen", "prefix"], "inner").select(*out_cols)
    if other.isEmpty():
        return matched
    return matched.unionByName(events.join(other, F.expr("matchcode LIKE baitcode"), "inner").select(*out_cols))
