"""Ready-made jobs of the corpus operations over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.llm.chat import conversation_digests, formatted_turns
from ehrspark.llm.collocations import collocations
from ehrspark.llm.fingerprints import likeness, with_fingerprint, with_next, written
from ehrspark.llm.lexicon import encoded
from ehrspark.llm.merkle import checked, manifest, row_digest
from ehrspark.llm.mixing import mixed, word_count
from ehrspark.llm.near_duplicates import near_duplicates
from ehrspark.llm.packing import packed, token_pieces
from ehrspark.llm.repeated_passages import remove_repeated_passages
from ehrspark.llm.storage import new_path, stored
from ehrspark.llm.token_files import read_token_files, write_token_files
from ehrspark.llm.token_ids import tokenizer_file
from ehrspark.llm.toxicity import toxicity, trained
from ehrspark.llm.url_reputation import Rule, judged
from ehrspark.llm.vector_search import top_products

#: Words that mark addresses of advertising, gambling, pills, spam and pornography.
SHADY_WORDS = "ads adserver adult bet bets betting casino casinos escort escorts gambling jackpot pills poker porn porno slots spam viagra xxx".split()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their 4-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, similarity=0.8)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages of 50 words from earlier documents are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs, window=50, single_spaces=True)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in as few training sequences of 2,048 tokens as best fit finds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files of the corpus, and a checksum of its ids as read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = new_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = encoded(docs, tokenizer, with_decoded=True)
    return texts.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each text and of an edit of it, and how alike they are.

    The edit replaces the last third of the characters by the beginning of the next document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, ["text"], fingerprint="pairs")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    pairs = pairs.withColumn("n_chars", F.length("text")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third))
    )
    pairs = with_fingerprint(pairs.drop("text", "next_text"), "edited", "edited_pairs")
    return pairs.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written("pairs").alias("fingerprint"),
        written("edited_pairs").alias("edited_fingerprint"),
        likeness("pairs", "edited_pairs").alias("near_edited"),
        likeness("pairs", "next_pairs").alias("near_next"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the documents is held out and never learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = trained(docs, labels.where(~held_out))
    return toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = vectors.where(finite).select("vec_id", whole.alias("vector"))
    return top_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each web page, by rules on its url and by how many bad pages its host serves.

    A page counts as bad if its address, up to the query, holds one of ``SHADY_WORDS`` as a whole word, or if
    more than one in ten of its words ends in a run of symbols. A single such address does not block a host.
    """
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    junk = F.regexp_count("html", F.lit(r"[%#$&*]{3}[\s<]")) > 0.1 * F.regexp_count("html", F.lit(r"\s"))
    shady = F.rlike("url", F.lit(rf"(?i)^[^?#]*[^a-z0-9?#]({'|'.join(SHADY_WORDS)})(?![a-z0-9])"))
    pages = pages.select("page_id", "url", (F.coalesce(shady, F.lit(False)) | junk).cast("int").alias("bad"))
    return judged(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of conversations, read back from their formatted token sequences."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return conversation_digests(stored(formatted_turns(turns, tokenizer), "chat"), tokenizer)


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest by language, and whether its text as presented is the original.

    Where 3 divides the checksum of the doc_id, the text is presented with A to Z in lower case.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        F.col("lang").alias("tree"),
        F.col("doc_id").alias("key"),
        row_digest(*fields, "text").alias("digest"),
        F.when(altered, row_digest(*fields, lower)).alias("presented"),
    )
    return checked(manifest(leaves)).withColumnRenamed("key", "doc_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources, weighed 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixed(docs.select("doc_id", "source", word_count("text").alias("size")), weights=(5, 2, 1), most_passes=3, seed=20240601)


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
