"""Near-duplicate documents by SetSketch registers, banded, estimated jointly and then verified.

1. Each document's set of distinct word shingles is reduced to registers: for every register the
   smallest of exponentially distributed values that its shingles draw from ascending intervals,
   kept as a logarithm in 16 bits. Registers of a union are the maxima of the registers, and two sets
   agree in a register about as often as their similarity says.
2. Equal sets become one node. Nodes that agree in a whole band of registers are candidates.
3. Every candidate is compared with the hubs of its buckets, its nodes of smallest hash, not with all members. The
   similarity is estimated from the registers and the two exact set sizes by maximum likelihood, and
   pairs with a chance to reach the threshold are verified on their full sets.
4. Buckets whose members still lie in different components get further hubs. At last their members are
   joined across components by rare differences from a hub: two sets that reach the threshold must
   differ from it in the same way. So no link depends on the choice of a hub, and members of a large
   group that are not alike enough are hardly ever paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.components import connected_components
from ehrspark.llm.storage import discard, stored
from ehrspark.llm.word_hashes import mixed, shingle_keys, text_slices, words_of

REGISTERS, BAND, RATE, LOG_BASE, TOP = 128, 5, 20.0, np.log(1.001), 65535
HUBS = (1, 4)
_gaps = np.arange(REGISTERS + 1) / np.maximum(REGISTERS - np.arange(REGISTERS + 1), 1e-300)
_STEPS = np.log1p(_gaps) / RATE
_STEPS[-1] = np.inf
_LOW54 = np.uint64((1 << 54) - 1)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_hash, stands`` for every row of ``docs (doc_id, text)``.

    Two documents are linked if their sets of ``words``-word shingles, with A to Z in lower case, have
    a Jaccard similarity of at least ``similarity``. ``component_id`` is the smallest doc_id that links
    reach, and ``kept`` marks the documents that carry it themselves.

    A text with fewer words than a shingle is one shingle; null and blank texts have none and link to
    nothing, not even to each other. Repeated rows each get a row. A null doc_id takes part and gets
    its group's component, or null, and is never kept. Other columns of ``docs`` are not read.

    Rows with different texts may share a doc_id. ``stands`` marks the one text, by its ``text_hash``, that stands
    for its group: that of the smallest doc_id, then of the smallest hash. It is true for texts without words.
    """
    sketches = stored(_sketches(docs, words), "sketches")
    nodes = sketches.where("node is not null")
    members = nodes.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(members.join(shared.select("bucket"), "bucket"), "buckets")
    first = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(members.select("node").distinct(), "node", "left_semi")
    texts = stored(_node_texts(docs, first, words), "candidates")
    links = _links(members, texts, nodes.join(texts, "node", "left_semi"), words, similarity)
    groups = connected_components(links)
    labelled = sketches.drop("registers", "bands").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(order).alias("first"))
    discard(members, texts)
    return labelled.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"),
        "text_hash",
        (F.col("first").isNull() | order.eqNullSafe(F.col("first"))).alias("stands"),
    )


def _links(members: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes which any verified links between candidates connect.

    A link inside a component connects nothing new, so only nodes of different components are compared, and the links
    of earlier rounds go on as one link from each node to its component.
    """
    registers = stored(nodes.groupBy("node").agg(F.max(F.struct("n_shingles", "registers")).alias("s")), "registers")
    tested, links, open_members = None, None, members.withColumn("component", F.col("node"))
    for hubs in (*HUBS, None):
        if hubs is None:
            pairs = _differing_alike(open_members, texts, words, similarity)
        else:
            # All different, so that a bucket of up to hubs + 1 nodes is compared in full.
            place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("node"), "node"))
            chosen = open_members.select("bucket", F.struct("node", "component").alias("hub"), place.alias("place")).where(F.col("place") <= hubs)
            chosen = chosen.groupBy("bucket").agg(F.collect_list("hub").alias("hubs"))
            others = F.filter("hubs", lambda hub: hub["component"] != F.col("component"))
            pairs = open_members.join(chosen, "bucket").select(F.col("node").alias("a"), F.explode(others["node"]).alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(_likely(pairs, registers, similarity), "pairs")
        tested = pairs.select("a", "b") if tested is None else tested.unionByName(pairs.select("a", "b"))
        found = stored(_verified(pairs.where("likely").select("a", "b"), texts, words, similarity), "links")
        links = found if links is None else links.unionByName(found)
        if hubs is None:
            break
        groups = connected_components(links)
        links = groups.where("node <> component").toDF("a", "b")
        split = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = split.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where(f"low < high and n > {hubs + 1}")
        open_members = stored(split.join(several.select("bucket"), "bucket"), "open")
        if open_members.isEmpty():
            break
    return links


def _differing_alike(members: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of ``members (bucket, node, component)`` across components that may reach the similarity.

    Members of a bucket are alike where they differ from its first hub in the same way. With D(a) as the shingles
    that only one of a and the hub holds, a and b differ in ``|D(a)| + |D(b)| - 2 |D(a) & D(b)|`` shingles, and reach
    the similarity if these are at most ``(|a| + |b|) * (1 - similarity) / (1 + similarity)``. So D(a) and D(b) must
    share a certain number, which is above zero unless both are linked to the hub and thus in one component.

    In any common order, here from rare to frequent, the first one they share must then have that many in both,
    itself included, from there on. Differences that no other component has come first in that order and need no
    place in it. What a whole group of near copies has in common is no difference and pairs nobody.
    """
    part_of, whole = round(similarity * 10000), 10000
    apart, both = whole - part_of, whole + part_of

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows, a, hub in _paired_keys(batch.column(3), batch.column(4), words):
                keys = np.setxor1d(a, hub, assume_unique=True)
                row = (keys >> np.uint64(54)).astype(np.int64)
                n, n_hub = (np.bincount((k >> np.uint64(54)).astype(np.int64), minlength=rows)[row] for k in (a, hub))
                owner = pa.array(row + at)
                yield pa.record_batch(
                    [*(batch.column(k).take(owner) for k in range(3)), pa.array(n), pa.array(n_hub), pa.array(np.bincount(row, minlength=rows)[row]), pa.array((keys & _LOW54).view(np.int64))],
                    ["node", "component", "hub", "n", "n_hub", "d", "shingle"],
                )

    hubs = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("hub"))
    compared = members.join(hubs, "bucket").where("node <> hub").select("node", "component", "hub").distinct()
    compared = compared.join(texts, "node").join(texts.toDF("hub", "hub_text"), "hub").select("node", "component", "hub", "text", "hub_text")
    held = stored(compared.mapInArrow(part, "node long, component long, hub long, n long, n_hub long, d long, shingle long"), "differences")
    times = held.groupBy("hub", "shingle").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
    common = held.join(times.where("low < high").select("hub", "shingle", "times"), ["hub", "shingle"])
    left = F.row_number().over(Window.partitionBy("hub", "node").orderBy(F.desc("times"), F.desc("shingle")))
    common = stored(common.withColumn("left", left), "common-differences")
    discard(held)
    # One of the two, b, is not linked to the hub, which bounds what any such b must share with a.
    first = common.where(f"2 * left * {both} > d * {both} - (n - n_hub) * {apart}").select("hub", "shingle", "node", "component", "n", "d", "left")
    unlinked = common.where(f"d * {both} > (n + n_hub) * {apart}").select(first.columns)
    a, b = first.toDF("hub", "shingle", "a", "component_a", "n_a", "d_a", "left_a"), unlinked.toDF("hub", "shingle", "b", "component_b", "n_b", "d_b", "left_b")
    enough = F.expr(f"2 * least(left_a, left_b) * {both} >= (d_a + d_b) * {both} - (n_a + n_b) * {apart}")
    return a.join(b, ["hub", "shingle"]).where((F.col("component_a") != F.col("component_b")) & enough)


def _paired_keys(left: pa.Array, right: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, rows, keys of the left texts, keys of the right texts`` for slices of two columns of texts."""
    for at, some in text_slices(left):
        done = 0
        for _, others in text_slices(right.slice(at, len(some))):
            a = shingle_keys(words_of(some.slice(done, len(others)), fold_case=True), words)
            yield at + done, len(others), a, shingle_keys(words_of(others, fold_case=True), words)
            done += len(others)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                keys = shingle_keys(words_of(texts, fold_case=True), words)
                sizes, node = _identities(keys, len(texts))
                registers = _registers(keys, sizes)
                used = REGISTERS // BAND * BAND
                bands = np.zeros((len(texts), used // BAND), np.uint64)
                for k in range(BAND):
                    bands = mixed(bands * np.uint64(31) + registers[:, k:used:BAND] + np.arange(used // BAND, dtype=np.uint64) * np.uint64(1 << 32))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(at, len(texts)),
                        batch.column(2).slice(at, len(texts)),
                        pa.array(sizes, pa.int64()),
                        pa.array(node, pa.int64(), mask=sizes == 0),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * bands.shape[1], bands.view(np.int64).ravel()),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "node", "registers", "bands"],
                )

    named = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return named.mapInArrow(part, "doc_id long, text_hash long, n_shingles long, node long, registers binary, bands array<long>")


def _identities(keys: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Set sizes and a 64-bit identity of each set."""
    sizes = np.bincount((keys >> np.uint64(54)).astype(np.int64), minlength=rows)
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(mixed((keys & _LOW54) + np.uint64(77)), out=sums[1:])
    ends = np.cumsum(sizes)
    return sizes, mixed(sums[ends] - sums[ends - sizes]).view(np.int64)


def _registers(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set, as rows of 16-bit values.

    A shingle's j-th value falls into the j-th interval and goes to another register each time, so a
    set is finished once its largest register minimum lies below the next interval.
    """
    rows = len(sizes)
    least = np.full(rows * REGISTERS, np.inf)
    row, seed = (keys >> np.uint64(54)).astype(np.int64), mixed(keys & _LOW54)
    place, stride = (seed >> np.uint64(8)).astype(np.int64), (seed >> np.uint64(32)).astype(np.int64) | 1
    for j in range(REGISTERS):
        drawn = (mixed(seed + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)) * 2.0**-53
        width = -np.expm1(-RATE * (_STEPS[j + 1] - _STEPS[j]))
        np.minimum.at(least, row * REGISTERS + ((place + j * stride) & (REGISTERS - 1)), _STEPS[j] - np.log1p(-drawn * width) / RATE)
        unfinished = (least.reshape(rows, REGISTERS).max(1) > _STEPS[j + 1])[row]
        if not unfinished.any():
            break
        if not unfinished.all():
            row, seed, place, stride = row[unfinished], seed[unfinished], place[unfinished], stride[unfinished]
    least[np.isinf(least)] = 1e30
    return np.clip(np.floor(1 - np.log(least) / LOG_BASE), 0, TOP).astype(np.uint16).reshape(rows, REGISTERS)


def _node_texts(docs: DataFrame, first: DataFrame, words: int) -> DataFrame:
    """``(node, text)`` with the text of one document for each node of ``first``."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                sizes, node = _identities(shingle_keys(words_of(texts, fold_case=True), words), len(texts))
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)), pa.array(node, pa.int64(), mask=sizes == 0), batch.column(1).slice(at, len(texts))],
                    ["doc_id", "node", "text"],
                )

    named = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(part, "doc_id long, node long, text string")
    same = named["doc_id"].eqNullSafe(first["doc_id"]) & (named["node"] == first["node"])
    return named.join(first, same, "left_semi").dropDuplicates(["node"]).select("node", "text")


def _likely(pairs: DataFrame, registers: DataFrame, similarity: float) -> DataFrame:
    """Mark pairs whose most likely similarity comes within four standard errors of the threshold."""
    a = registers.select(F.col("node").alias("a"), F.col("s.n_shingles").alias("n_a"), F.col("s.registers").alias("r_a"))
    b = registers.select(F.col("node").alias("b"), F.col("s.n_shingles").alias("n_b"), F.col("s.registers").alias("r_b"))
    least = similarity - 4 * np.sqrt(similarity * (1 - similarity) / REGISTERS)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n_a, n_b = (batch.column(k).to_numpy(zero_copy_only=False).astype(float) for k in (2, 4))
            r_a, r_b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (3, 5))
            likely = _jaccard(n_a, n_b, (r_a > r_b).sum(1), (r_a < r_b).sum(1)) >= least
            likely &= np.minimum(n_a, n_b) >= (similarity - 1e-9) * np.maximum(n_a, n_b)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(likely)], ["a", "b", "likely"])

    return pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "r_a", "n_b", "r_b").mapInArrow(part, "a long, b long, likely boolean")


def _jaccard(n_a: np.ndarray, n_b: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity given set sizes and in how many registers a or b is larger.

    A register is larger in a with probability u - vJ, larger in b with v - uJ and equal else, where u
    and v are the sizes' shares; the likelihood is concave in J, so bisection of its slope finds J.
    """
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    equal = REGISTERS - above - below
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        j = (low + high) / 2
        slope = equal / np.maximum(j, 1e-12) - above * v / np.maximum(u - v * j, 1e-12) - below * u / np.maximum(v - u * j, 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def _verified(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    part_of, whole = round(similarity * 10000), 10000

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows, a, b in _paired_keys(batch.column(2), batch.column(3), words):
                common = np.intersect1d(a, b, assume_unique=True)
                n_a, n_b, both = (np.bincount((k >> np.uint64(54)).astype(np.int64), minlength=rows) for k in (a, b, common))
                linked = pa.array(np.flatnonzero(whole * both >= part_of * (n_a + n_b - both)) + at)
                yield pa.record_batch([batch.column(0).take(linked), batch.column(1).take(linked)], ["a", "b"])

    a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(part, "a long, b long")
