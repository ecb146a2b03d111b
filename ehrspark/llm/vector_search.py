"""Exact search for the largest inner products with an impact-ordered index.

Vectors are indexed in blocks. In each block every dimension has its postings in descending order of size,
cut into segments that halve it. A query takes the segments of all dimensions by descending impact, query
component times the largest size in the segment, and adds up scores. What the open segments can still add or
take away is bounded by their impacts. Once that bound shows that only few vectors can reach the best ones
found, these are rescored exactly and the rest of the index is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.storage import stored

BLOCK_ROWS, QUERY_ROWS, MARGIN = 8192, 256, 64
BLOCK = "vec_ids array<long>, vectors array<long>"


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of integers below 2^63 in size, all of one length.
    Ties go to the smaller vec_id. A vector with the query's own id is no candidate. Null vectors, vectors
    with null components and rows without an id take no part. Repeated rows are separate candidates. A score
    beyond 64 bits is given as the largest or smallest number of 64 bits.
    """
    index = stored(_blocks(vectors, BLOCK_ROWS), "vector-index")
    asked = stored(_blocks(queries.dropDuplicates(["vec_id"]), QUERY_ROWS), "vector-queries").toDF("query_ids", "query_vectors")
    found = index.crossJoin(asked).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of up to ``rows`` ids with their vectors one after another."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            flat = np.concatenate(parts)
            lists = [pa.ListArray.from_arrays(np.array([0, len(x)], np.int32), pa.array(x)) for x in (np.concatenate(ids), flat)]
            return pa.record_batch(lists, ["vec_ids", "vectors"])

        for batch in batches:
            for at in range(0, len(batch), rows):
                some = batch.slice(at, rows)
                ids.append(some.column(0).to_numpy(zero_copy_only=False))
                parts.append(some.column(1).flatten().to_numpy(zero_copy_only=False))
                held += len(some)
                if held >= rows:
                    yield block()
                    ids, parts, held = [], [], 0
        if held:
            yield block()

    whole = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    return whole.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).mapInArrow(part, BLOCK)


class ImpactIndex:
    """Postings of a block of vectors by dimension and halving size."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        sizes = np.abs(self.vectors)
        levels = np.frexp(sizes.astype(float))[1]
        self.segments = []
        for j in range(vectors.shape[1]):
            by_level = np.argsort(-levels[:, j], kind="stable")
            cuts = np.flatnonzero(np.diff(levels[by_level, j])) + 1
            self.segments.append([(int(sizes[p, j].max()), p, self.vectors[p, j]) for p in np.split(by_level, cuts)])

    def best(self, own: int, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors that can be among the ``k`` best and reach ``floor``."""
        query = query.astype(np.int64)
        weight = np.abs(query)
        steps = sorted(((-int(weight[j]) * top, j, s) for j, found in enumerate(self.segments) for s, (top, _, _) in enumerate(found)))
        sums = np.zeros(len(self.ids), np.int64)
        left = sum(int(weight[j]) * found[0][0] for j, found in enumerate(self.segments))
        if left >= 1 << 62:
            return self._widest(own, query, k)
        start, check = left, left // 2
        other = self.ids != own
        members = np.flatnonzero(other)
        for impact, j, s in steps:
            _, places, values = self.segments[j][s]
            sums[places] += query[j] * values
            rest = self.segments[j][s + 1][0] if s + 1 < len(self.segments[j]) else 0
            left += impact + int(weight[j]) * rest
            if left <= check and left:
                check = left - start // 8
                if len(members) > k:
                    ahead = members[np.argpartition(-sums[members], k - 1)[:k]]
                    floor = max(floor, int(np.partition(self.vectors[ahead] @ query, 0)[0]))
                members = members[sums[members] + left >= floor]
                if len(members) <= max(k, MARGIN):
                    break
        scores = self.vectors[members] @ query
        if len(members) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            members, scores = members[scores >= least], scores[scores >= least]
        first = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members[first]], scores[first]

    def _widest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best by scores that may not fit 64 bits."""
        scores = self.vectors.astype(object) @ query.astype(object)
        first = sorted(np.flatnonzero(self.ids != own), key=lambda i: (-scores[i], self.ids[i]))[:k]
        return self.ids[first], np.array([min(max(scores[i], -(1 << 63)), (1 << 63) - 1) for i in first], np.int64)


def _search(k: int):
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index, floors = None, None, {}
        for batch in batches:
            for row in range(len(batch)):
                ids, vectors, query_ids, queries = (batch.column(c)[row].values.to_numpy() for c in range(4))
                if held is None or len(held) != len(ids) or (held != ids).any():
                    held, index = ids.copy(), ImpactIndex(ids, vectors.reshape(len(ids), -1))
                found = []
                for own, query in zip(query_ids.tolist(), queries.reshape(len(query_ids), -1)):
                    near, scores = index.best(own, query, k, floors.get(own, -(1 << 62)))
                    if len(scores) == k:
                        floors[own] = max(floors.get(own, -(1 << 62)), int(scores[-1]))
                    found.append((np.full(len(near), own), near, scores))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return part
