"""Best-fit packing of token sequences into training sequences of fixed capacity.

Best-fit decreasing only looks at lengths, and there are at most as many lengths as tokens in a
sequence. So the packing is worked out on the counts of each length, whatever the size of the corpus:
a segment tree over the remaining capacities finds the tightest open sequences in logarithmic time, and
equal items go into equal sequences together. The pieces then look up their places by length and rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.storage import stored
from ehrspark.llm.token_ids import TextEncoder
from ehrspark.llm.word_hashes import text_slices


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for the tokens of ``docs (doc_id, text)`` and an end id each.

    ``tokenizer`` is the content of a tokenizer file. Documents of more than ``capacity`` ids are cut into
    pieces of exactly that length, but for the first, which takes the remainder. ``ids`` are
    little-endian unsigned 32-bit integers. A null text counts as empty and gives the end id alone.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = (sizes - 1) % capacity + 1
                start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, head[row])
                offsets = np.append(bounds[row] + start, bounds[-1]) * 4
                binary = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(row + at)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), binary.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(part, "doc_id long, piece int, start long, length long, ids binary")


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each row's place; needs a ``length`` column.

    Sequences are filled by best-fit decreasing over all rows. They hold at most ``capacity`` tokens and
    have no gaps. Repeated rows each get a place. Rows whose length is null or below 1 take no room and
    get null places. A length above the capacity is an error. Columns named like the results are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = stored(pieces.withColumn("_share", F.pmod(F.xxhash64(*pieces.columns), F.lit(64)).cast("int")), "pieces")
    counts = pieces.where("length > 0").groupBy("length", "_share").agg(F.count("*").alias("n"))
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    places = best_fit({r.length: r.n for r in totals}, capacity)
    before = counts.select("length", "_share", (F.sum("n").over(Window.partitionBy("length").orderBy("_share")) - F.col("n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*[c for c in pieces.columns if c not in ("length", "_share", "ids")]))
    ranked = pieces.withColumn("_rank", rank).join(F.broadcast(before), ["length", "_share"], "left").withColumn("_rank", F.col("_rank") - 1 + F.col("_before"))
    names = [c for c in pieces.columns if c != "_share"]
    rows = ranked.select(F.struct(*names).alias("row"), "length", "_rank")

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.nan_to_num(batch.column(k).to_numpy(zero_copy_only=False).astype(float), nan=-1).astype(np.int64) for k in (1, 2))
            sequence, offset, fits = places.of(length, rank)
            yield pa.record_batch([batch.column(0), pa.array(sequence, mask=~fits), pa.array(offset, mask=~fits)], ["row", "sequence_id", "offset"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(part, f"row {kind}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")


class TightestFit:
    """Segment tree over remaining capacities: which smallest one of at least some size is open."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = np.zeros(2 * self.leaves, bool).tolist()

    def set(self, remaining: int, is_open: bool) -> None:
        at = remaining + self.leaves
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def find(self, least: int) -> int | None:
        at = least + self.leaves
        while not self.open[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.open[2 * at])
        return at - self.leaves


class Places:
    """Where items go: ranges of ranks within a length, each over consecutive sequences."""

    def __init__(self, ranges: list[tuple[int, int, int, int, int]]):
        self.ranges = np.array(sorted(ranges), np.int64).reshape(-1, 5)

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(sequence, offset, found)`` of items given by length and rank from 0."""
        if not len(self.ranges):
            return np.zeros(len(length), np.int64), np.zeros(len(length), np.int64), np.zeros(len(length), bool)
        lengths, ranks, each, sequence, offset = self.ranges.T
        at = np.searchsorted(lengths * (1 << 44) + ranks, length * (1 << 44) + rank, "right") - 1
        within = rank - ranks[at]
        return sequence[at] + within // each[at], offset[at] + within % each[at] * length, (length > 0) & (rank >= 0)


def best_fit(counts: dict[int, int], capacity: int) -> Places:
    """Best-fit decreasing for ``counts[length]`` items of each length.

    An item placed in the tightest open sequence leaves it tighter still, so the next equal item follows
    it there while it fits: sequences that look alike take the same number of items each.
    """
    if counts and max(counts) > capacity:
        raise ValueError(f"length {max(counts)} exceeds the capacity of {capacity}")
    tree, alike, ranges, opened = TightestFit(capacity), {}, [], 0

    def leave(remaining: int, first: int, many: int) -> None:
        if many and remaining:
            alike.setdefault(remaining, []).append((first, many))
            tree.set(remaining, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            else:
                first, many = alike[room].pop()
                if not alike[room]:
                    tree.set(room, False)
            each = room // length
            full, rest = min(many, left // each), 0
            if full < many:
                rest = left - full * each
                leave(room, first + full + (rest > 0), many - full - (rest > 0))
                leave(room - rest * length, first + full, int(rest > 0))
            leave(room - each * length, first, full)
            ranges.append((length, rank, each, first, capacity - room))
            rank, left = rank + full * each + rest, left - full * each - rest
    return Places(ranges)
