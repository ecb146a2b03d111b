"""Mixing sources to target weights by fitting each source's documents to its budget.

A source's budget is its share of all words. Its documents are counted by exact length, each as often as it
may be repeated. Every length gives its proportional part of the budget, and a bounded knapsack over the
lengths then fills the rest, to the word where the lengths allow it. Only then are documents chosen, as many
of each length as planned, by a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.positions import with_positions
from ehrspark.llm.storage import stored

#: Up to how many words the knapsack fills at the end of a budget.
FITTED_WORDS = 1 << 15
#: About how many documents of one source and length are put in order by one task.
SHARE_ROWS = 4096


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space and the control characters tab to carriage return; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed(docs: DataFrame, weights: Sequence[float], most_passes: int = 3, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every row of ``docs (doc_id, source, size)``.

    The mix has as many words as all documents together. Sources by code point, a null one last, get
    ``weights`` in turn, and no source more than ``most_passes`` times its size. ``taken`` is how many words
    of the document the mix takes, repeats counted: a whole multiple of ``size``, at most ``most_passes``
    times. Repeated rows are documents of their own. A null size counts as 0 and takes nothing.
    The same rows and seed always give the same mix.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    rows = stored(rows, "sizes")
    lengths = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    sources = stored(with_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most_passes), "targets")
    same = F.col("l.source").eqNullSafe(F.col("s.source"))
    planned = lengths.alias("l").join(sources.alias("s"), same).select("l.*", "s.source_size", "s.target")
    plan = "source string, size long, n long, source_size long, target double, passes long, extra long"
    plan = stored(planned.groupBy("source").applyInPandas(lambda rows: _fitted(rows, most_passes), plan), "plan")
    return _chosen(rows, plan, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("passes") + F.col("more").cast("long"))).alias("taken")
    )


def with_targets(sources: DataFrame, weights: Sequence[float], most_passes: int) -> DataFrame:
    """Add the ``target`` of each of ``sources (source, source_size)``: its share of all words by weight.

    A target above ``most_passes`` times its source's size stops there, and the others share what is left by
    weight, again and again until none is above.
    """
    last = F.col("source").isNull()
    placed = with_positions(sources.select("*", F.lit("").alias("_all"), last.alias("_last")), "_all", "_last", "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    placed = stored(placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_passes).alias("most")), "weights")
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, None
    while True:
        above = F.col("weight") * F.lit(share) > F.col("most")
        now = placed.agg(F.count_if(above).alias("n"), F.sum(F.when(above, F.col("most"))).alias("most"), F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if now.n == full or not now.weight:
            return placed.select("source", "source_size", F.least(F.col("weight") * F.lit(share), F.col("most").cast("double")).alias("target"))
        full, share = now.n, (total - (now.most or 0)) / now.weight


def _fitted(lengths: pd.DataFrame, most_passes: int) -> pd.DataFrame:
    """How often all documents of each length are taken, and how many of them once more."""
    budget = round(float(lengths.target.iloc[0]))
    copies = fitted_counts(lengths["size"].to_numpy(), lengths.n.to_numpy() * most_passes, budget)
    return lengths.assign(passes=copies // lengths.n, extra=copies % lengths.n)


def fitted_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``counts`` copies of each of the ``sizes`` to take, so that they hold ``budget`` words."""
    words = int((sizes * counts).sum())
    if not words:
        return np.zeros(len(sizes), np.int64)
    parts = [int(n) * budget for n in counts]
    taken = np.array([min(p // words, int(n)) for p, n in zip(parts, counts)], np.int64)
    left = budget - int((taken * sizes).sum())
    # One more of the lengths that lost most to rounding, until the knapsack can fill what is left.
    for i in sorted(range(len(sizes)), key=lambda i: (-(parts[i] % words), i)):
        if left <= FITTED_WORDS:
            break
        if 0 < sizes[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(sizes[i])
    return taken + _knapsack(sizes, counts - taken, left)


def _knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: the counts whose words come nearest to ``budget``, the smaller sum of two as near."""
    top = 2 * budget
    reached, item = np.zeros(top + 1, bool), np.full(top + 1, -1)
    reached[0], items = True, []
    for i in np.flatnonzero((sizes > 0) & (sizes <= top) & (counts > 0)):
        many, step = min(int(counts[i]), top // int(sizes[i])), 1
        while many and not reached[budget]:
            step = min(step, many)
            words = step * int(sizes[i])
            new = np.flatnonzero(reached[: top + 1 - words] & ~reached[words:]) + words
            reached[new], item[new] = True, len(items)
            items.append((i, step))
            many, step = many - step, step * 2
        if reached[budget]:
            break
    sums, taken = np.flatnonzero(reached), np.zeros(len(sizes), np.int64)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        i, step = items[item[at]]
        taken[i] += step
        at -= step * int(sizes[i])
    return taken


def _chosen(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Rows with their plan and ``more``: whether a document is among those of its length taken once more.

    The first by a hash of doc_id and seed are. Documents of one length are dealt into shares by the same hash,
    so that no task orders all of a common length.
    """
    same = F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.size") == F.col("p.size"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 32)
    joined = rows.withColumn("draw", draw).alias("r").join(plan.alias("p"), same).select("r.*", "p.n", "p.source_size", "p.target", "p.passes", "p.extra")
    some = joined.where("extra > 0 and extra < n").withColumn("share", F.expr(f"draw * (1 + n div {SHARE_ROWS}) div 4294967296"))
    key = ["source", "size", "share"]
    before = some.groupBy(*key).agg(F.count("*").alias("in_share"))
    before = before.withColumn("before", F.sum("in_share").over(Window.partitionBy("source", "size").orderBy("share")) - F.col("in_share"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("draw", "doc_id"))
    same = F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.size") == F.col("b.size")) & (F.col("a.share") == F.col("b.share"))
    ranked = some.withColumn("rank", rank).alias("a").join(before.alias("b"), same)
    more = (F.col("rank") + F.col("before") <= F.col("extra")).alias("more")
    names = ["doc_id", "size", "source_size", "target", "passes"]
    return joined.where("extra = 0 or extra = n").select(*names, (F.col("extra") > 0).alias("more")).unionByName(
        ranked.select("a.doc_id", "a.size", "source_size", "target", "passes", more)
    )
