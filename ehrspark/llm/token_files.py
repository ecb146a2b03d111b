"""Token-id files: documents in order of their ids, as Simple-8b words in frames.

A folder holds Parquet files, so any store that Spark reaches will do and lost tasks leave no half-written
parts. Each row is a frame of consecutive whole documents:

- ``shard``, ``frame``: their order, which is the documents' order;
- ``before``: how many tokens the shard holds before the frame;
- ``doc_ids``, ``lengths``: id and number of tokens of each document in the frame;
- ``words``: the tokens of all of them as little-endian 64-bit Simple-8b words;
- ``blocks``: where in ``words`` each block of 1,024 tokens begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ehrspark.llm import simple8b
from ehrspark.llm.token_ids import TextEncoder
from ehrspark.llm.word_hashes import text_slices

FRAME = "shard int, frame int, before long, doc_ids array<long>, lengths array<long>, words binary, blocks array<long>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs (doc_id, text)`` with ``tokenizer``, the content of its file, and write them to ``path``.

    ``end_id`` follows every document. Null texts count as empty. Rows without a doc_id come first and
    rows that share one stay next to each other, in the order of their texts. ``path`` must not exist.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, frame, before = TextEncoder.of(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                words, blocks = simple8b.encode(np.insert(ids, bounds[1:], end_id))
                yield pa.record_batch(
                    [
                        pa.array([shard], pa.int32()),
                        pa.array([frame], pa.int32()),
                        pa.array([before], pa.int64()),
                        _listed(batch.column(0).slice(at, len(texts))),
                        _listed(pa.array(np.diff(bounds) + 1)),
                        pa.array([words.astype("<u8").tobytes()], pa.binary()),
                        _listed(pa.array(blocks)),
                    ],
                    ["shard", "frame", "before", "doc_ids", "lengths", "words", "blocks"],
                )
                frame, before = frame + 1, before + len(ids) + len(texts)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(part, FRAME).write.parquet(path)


def _listed(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the tokens of all before it.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    frames = spark.read.schema(FRAME).parquet(path)
    ends = F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    shards = frames.groupBy("shard").agg(F.max(ends).alias("n"))
    first = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first"))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                doc_ids, lengths = batch.column(0)[k].values, batch.column(1)[k].values.to_numpy()
                ids = simple8b.decode(np.frombuffer(batch.column(2)[k].as_buffer(), "<u8")).astype("<u4")
                ends = np.cumsum(lengths)
                binary = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [doc_ids, pa.array(batch.column(3)[k].as_py() + ends - lengths), pa.array(lengths), binary.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                )

    # One row for each task that wrote the files.
    placed = frames.join(F.broadcast(first), "shard").select("doc_ids", "lengths", "words", (F.col("first") + F.col("before")).alias("start"))
    return placed.mapInArrow(part, "doc_id long, start long, n_tokens long, ids binary")
