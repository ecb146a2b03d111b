"""From raw documents to packed training sequences, one stored stage after another.

``run(spark, sf_dir)`` applies ``STAGES`` to the ``documents`` table of a folder of Parquet tables. Each stage
takes all rows that the one before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.llm.near_duplicates import near_duplicates
from ehrspark.llm.packing import packed, token_pieces
from ehrspark.llm.repeated_passages import remove_repeated_passages
from ehrspark.llm.storage import stored
from ehrspark.llm.token_ids import tokenizer_file
from ehrspark.llm.toxicity import toxicity, trained


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the ``labels`` table finds toxic."""
    model = trained(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity(docs, model).where("predicted = 0").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near duplicates.

    Rows that share a doc_id go only if their texts are near duplicates, too; of rows alike in doc_id and text one
    stays. Documents without words are like no other and stay.
    """
    found = near_duplicates(docs).where("stands").groupBy("doc_id", "text_hash", "n_shingles").agg(F.count("*").alias("copies"))
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_hash"))
    repeated = F.expr("f.copies > 1 and f.n_shingles > 0")
    kept = docs.alias("d").join(found.alias("f"), same)
    return kept.where(~repeated).select("d.*").unionByName(kept.where(repeated).select("d.*").dropDuplicates(["doc_id", "text"]))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop documents with nothing left."""
    cut = remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 2,048 tokens."""
    return packed(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0), capacity=2048)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written to shared storage and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
