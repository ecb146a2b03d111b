"""Collocations: phrases whose words stand together more often than their parts would by chance.

Phrases are counted exactly, but only those that can be frequent:

1. Pairs of words are counted by hash. A pair whose bucket stays below the threshold is not frequent, and no
   longer phrase around it is (the Apriori rule). Triples of the others are counted the same way.
2. The phrases that pass, and all single words, are counted by their text: within each batch of texts first,
   then summed by key. That is one pass over the texts however many phrases there are, and no task holds
   more than its batch.

``phrase_counts`` counts the phrases of a given list instead. They are built into tries, each with a bounded
number of phrases. A trie is a double array over bytes: a state's child lies at its base plus the byte, and the
byte written there says whether the child exists. Each trie is broadcast. All words of a batch of texts are walked
from at once, one byte deeper at every step, and the phrases met are counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.positions import with_positions
from ehrspark.llm.storage import discard, stored
from ehrspark.llm.word_hashes import Words, mixed, text_slices, words_of

UNKNOWN_LANG = "und"
#: Phrases of a trie, on average; it takes about 100 bytes for each.
TRIE_PHRASES = 400_000
#: Buckets are 32-bit hashes. Which are frequent is kept by their upper bits, in 16 MB whatever the input.
FILTER_BITS = 27
_FREE, _SPACE, _STOP = 255, 32, 10
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_SEPARATES = _ENDS_PIECE | np.isin(np.arange(256), [9, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def collocations(docs: DataFrame, least: int = 10, contained_percent: int = 50, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's best phrases in ``docs (lang, text)``.

    A to Z count as lower case. Texts are split into pieces at ``.,;:!?`` and line breaks, and those into words at
    spaces and tabs. Candidates are phrases of two or three words found ``a >= least`` times. Cut in two, their
    parts are found ``l`` and ``r`` times, and the score is a million times ``a * a / (l * r)``, rounded down,
    by the lowest-scoring cut, the first one of a tie. A candidate inside a longer one that makes up
    ``contained_percent`` of its finds is dropped. ``n`` counts the language's words.

    A null language counts as ``und``, a null text as empty. Repeated rows count again.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), "text")
    pairs = stored(_frequent_buckets(docs, least, []), "pair-buckets")
    filters = [_filter(pairs)]
    filters.append(_filter(_frequent_buckets(docs, least, filters)))
    found = stored(_frequent_phrases(docs, least, filters), "phrases")
    sizes = pairs.where("bucket is null").select("lang", "n")
    return _scored(found, sizes, least, contained_percent, most)


def _scored(found: DataFrame, sizes: DataFrame, least: int, contained_percent: int, most: int) -> DataFrame:
    words = F.split("phrase", " ")
    candidates = found.where((F.col("count") >= least) & (F.size(words) > 1)).withColumnRenamed("count", "a").withColumn("words", words)
    joined = lambda at, many: F.array_join(F.slice("words", at, many), " ")
    longer = candidates.where(F.size("words") == 3).select("lang", "a", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained_percent))
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(k.alias("k"), joined(F.lit(1), k).alias("first"), joined(k + 1, F.size("words") - k).alias("rest")))
    cut = kept.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    parts = found.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    cut = cut.join(parts, ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    exact = lambda c: f"cast({c} as decimal(16, 0))"
    cut = cut.withColumn("score", F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("s")).select("lang", "phrase", "a", "s.l", "s.r", "s.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


class _Tokens(NamedTuple):
    """Words of a batch; ``joined`` says which are followed by another word of their piece."""

    words: Words
    lang: np.ndarray
    langs: list[str]
    joined: np.ndarray


def _tokens(texts: pa.Array, langs: pa.Array) -> _Tokens:
    words = words_of(texts, fold_case=True, separators=_SEPARATES)
    coded = langs.dictionary_encode()
    row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    stops = np.append(0, np.cumsum(_ENDS_PIECE[words.data]))
    joined = np.zeros(len(row), bool)
    joined[:-1] = (row[1:] == row[:-1]) & (stops[words.start[1:]] == stops[words.end[:-1]])
    return _Tokens(words, coded.indices.to_numpy()[row], coded.dictionary.to_pylist(), joined)


def _phrase_buckets(tokens: _Tokens, length: int) -> np.ndarray:
    """A 32-bit hash of the phrase of ``length`` words that begins at each word, whether or not it is one."""
    keys = np.array([crc32(name.encode()) for name in tokens.langs], np.uint64)[tokens.lang]
    for k in range(length):
        keys = mixed(keys * np.uint64(0xD1342543DE82EF95) + np.append(tokens.words.hashes[k:], np.zeros(min(k, len(keys)), np.uint64)))
    return keys >> np.uint64(32)


def _possible(tokens: _Tokens, filters: Sequence[np.ndarray]) -> np.ndarray:
    """Words at which a phrase of ``len(filters) + 1`` words begins whose shorter phrases may all be frequent."""
    begins = tokens.joined.copy()
    for length, bits in enumerate(filters, 2):
        buckets = _phrase_buckets(tokens, length) >> np.uint64(32 - FILTER_BITS)
        begins &= (bits[buckets >> np.uint64(3)] >> (buckets & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        begins[:-1] &= begins[1:]
        begins[-1:] = False
    return begins


def _frequent_buckets(docs: DataFrame, least: int, filters: Sequence[np.ndarray]) -> DataFrame:
    """``lang, bucket, n``: buckets with at least ``least`` possible phrases, and each language's words with a null bucket."""
    known = docs.sparkSession.sparkContext.broadcast(list(filters))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                tokens = _tokens(texts, batch.column(0).slice(at, len(texts)))
                begins = _possible(tokens, known.value)
                buckets, n = np.unique(_phrase_buckets(tokens, len(known.value) + 2)[begins], return_counts=True)
                total = np.bincount(tokens.lang, minlength=len(tokens.langs))
                yield pa.record_batch(
                    [
                        pa.concat_arrays([pa.array(tokens.langs, pa.string()), pa.nulls(len(n), pa.string())]),
                        pa.concat_arrays([pa.nulls(len(total), pa.int64()), pa.array(buckets.astype(np.int64))]),
                        pa.array(np.append(total, n)),
                    ],
                    ["lang", "bucket", "n"],
                )

    counts = docs.mapInArrow(part, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    return counts.where(F.col("bucket").isNull() | (F.col("n") >= least))


def _filter(buckets: DataFrame) -> np.ndarray:
    """One bit for each range of buckets: whether it holds a frequent one."""
    size = 1 << (FILTER_BITS - 10)

    def part(rows: pa.Table) -> pa.Table:
        bits = np.zeros(size, bool)
        bits[rows["bit"].to_numpy() % size] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    bit = F.shiftright("bucket", 32 - FILTER_BITS)
    parts = buckets.where("bucket is not null").select(bit.alias("bit")).distinct().withColumn("part", F.expr(f"bit div {size}"))
    out = np.zeros((1 << 10, size // 8), np.uint8)
    for row in parts.groupBy("part").applyInArrow(part, "part long, bits binary").collect():
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _frequent_phrases(docs: DataFrame, least: int, filters: Sequence[np.ndarray]) -> DataFrame:
    """``lang, phrase, count``: all words, and phrases of two and three words, found ``least`` times or more."""
    known = docs.sparkSession.sparkContext.broadcast(list(filters))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                tokens = _tokens(texts, batch.column(0).slice(at, len(texts)))
                coded = _word_texts(tokens.words).dictionary_encode()
                code, langs = coded.indices.to_numpy().astype(np.int64), pa.array(tokens.langs, pa.string())
                for length in (1, 2, 3):
                    begins = np.flatnonzero(_frequent_here(tokens, known.value[: length - 1])) if length > 1 else np.arange(len(code))
                    key = tokens.lang[begins].astype(np.int64)
                    for k in range(length):
                        key = np.unique(key, return_inverse=True)[1] * len(coded.dictionary) + code[begins + k]
                    _, first, count = np.unique(key, return_index=True, return_counts=True)
                    first = begins[first]
                    words = [coded.dictionary.take(pa.array(code[first + k])).cast(pa.string()) for k in range(length)]
                    yield pa.record_batch([langs.take(pa.array(tokens.lang[first])), pc.binary_join_element_wise(*words, " "), pa.array(count)], ["lang", "phrase", "count"])

    counts = docs.mapInArrow(part, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counts.where(F.col("count") >= least)


def _frequent_here(tokens: _Tokens, filters: Sequence[np.ndarray]) -> np.ndarray:
    """Words at which a phrase of ``len(filters) + 1`` words begins that may be frequent."""
    begins = _possible(tokens, filters[:-1])
    buckets = _phrase_buckets(tokens, len(filters) + 1) >> np.uint64(32 - FILTER_BITS)
    return begins & (filters[-1][buckets >> np.uint64(3)] >> (buckets & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _word_texts(words: Words) -> pa.Array:
    """The words in lower case, as one column."""
    offsets = np.append(0, np.cumsum(words.end - words.start))
    data = _LOWER[words.data[~_SEPARATES[words.data]]]
    return pa.Array.from_buffers(pa.large_string(), len(words.start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class Trie(NamedTuple):
    """A double array: the child of state s by byte b is ``base[s] + b`` if ``label`` has b there.

    No two states have the same base, so the label alone tells whose child it is. ``phrase`` numbers the
    phrases that end in a state, else it is -1. The first states are the roots of ``langs``.
    """

    langs: list[str]
    base: np.ndarray
    label: np.ndarray
    phrase: np.ndarray


def built(langs: Sequence[str], phrases: Sequence[str]) -> Trie:
    """The trie of distinct ``phrases``, each under the root of its language; they are numbered in order."""
    names = sorted(set(langs))
    root = {name: k for k, name in enumerate(names)}
    node = np.array([root[name] for name in langs], np.int64)
    texts = [p.encode() for p in phrases]
    lengths = np.array([len(t) for t in texts], np.int64)
    starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    nodes, edges, alive, depth = len(names), [], np.arange(len(texts)), 0
    while len(alive := alive[lengths[alive] > depth]):
        keys, child = np.unique(node[alive] * 256 + data[starts[alive] + depth], return_inverse=True)
        edges.append(np.stack([keys >> 8, keys & 255, np.arange(nodes, nodes + len(keys))]))
        node[alive], nodes, depth = child + nodes, nodes + len(keys), depth + 1
    parent, byte, child = np.concatenate([np.zeros((3, 0), np.int64), *edges], axis=1)
    base, size = _bases(parent, byte, nodes, len(names))
    slot = np.arange(nodes)
    slot[child] = base[parent] + byte
    trie = Trie(names, np.zeros(size, np.int32), np.full(size, _FREE, np.uint8), np.full(size, -1, np.int32))
    trie.base[slot] = base
    trie.label[slot[child]] = byte
    trie.phrase[slot[node]] = np.arange(len(texts))
    return trie


def _bases(parent: np.ndarray, byte: np.ndarray, nodes: int, roots: int) -> tuple[np.ndarray, int]:
    """A base for every node, such that no two children share a place; and the size of the arrays.

    Nodes with many children choose first. Those of about as many draw places at once, and the ones
    whose places are all free keep them.
    """
    size = roots + nodes * 5 // 4 + 1024
    pick, free, unused = np.random.default_rng(0), np.ones(size, bool), np.ones(size, bool)
    free[:roots], base = False, np.zeros(nodes, np.int64)
    unused[0] = False
    order = np.argsort(parent, kind="stable")
    parent, byte = parent[order], byte[order]
    degree = np.bincount(parent, minlength=nodes)
    first = np.cumsum(degree) - degree
    for least in (128, 64, 32, 16, 8, 4, 2, 1):
        waiting = np.flatnonzero((degree >= least) & (degree < (2 * least if least < 128 else 257)))
        while len(waiting):
            drawn = pick.integers(1, size - 256, len(waiting))
            edge = np.repeat(first[waiting] - np.cumsum(degree[waiting]) + degree[waiting], degree[waiting]) + np.arange(degree[waiting].sum())
            owner = np.repeat(np.arange(len(waiting)), degree[waiting])
            place = drawn[owner] + byte[edge]
            alone = np.zeros(len(place), bool)
            alone[np.unique(place, return_index=True)[1]] = True
            fits = np.bincount(owner[~(alone & free[place])], minlength=len(waiting)) == 0
            once = np.zeros(len(waiting), bool)
            once[np.unique(drawn, return_index=True)[1]] = True
            fits &= once & unused[drawn]
            base[waiting[fits]] = drawn[fits]
            unused[drawn[fits]] = False
            free[place[fits[owner]]] = False
            waiting = waiting[~fits]
    return base, size


def phrase_counts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``lang, phrase, count`` of each of ``phrases (lang, phrase)`` that occurs in ``docs (lang, text)``.

    The phrases are distinct, and their words are joined by single spaces.
    """
    spark = docs.sparkSession
    tries = 1 + phrases.count() // TRIE_PHRASES
    placed = phrases.withColumn("trie", F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)))
    placed = stored(with_positions(placed, "trie", "lang", "phrase"), "trie-phrases")
    arrays = stored(placed.groupBy("trie").applyInArrow(_arrays, "trie long, langs array<string>, base binary, label binary, phrase binary"), "tries")
    counted = []
    for number in range(tries):
        for row in arrays.where(F.col("trie") == number).collect():
            trie = Trie(row.langs, np.frombuffer(row.base, np.int32), np.frombuffer(row.label, np.uint8), np.frombuffer(row.phrase, np.int32))
            shared = spark.sparkContext.broadcast(tuple(trie))
            counted.append(stored(_counted(docs, shared).withColumn("trie", F.lit(number)), "counts"))
            shared.destroy()
    if not counted:
        return placed.select("lang", "phrase", F.lit(0).cast("long").alias("count")).limit(0)
    counts = counted[0]
    for more in counted[1:]:
        counts = counts.unionByName(more)
    out = placed.join(counts, ["trie", "position"]).select("lang", "phrase", "count")
    discard(arrays)
    return out


def _arrays(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("position")
    trie = built(rows["lang"].to_pylist(), rows["phrase"].to_pylist())
    held = [pa.array([x.tobytes()], pa.binary()) for x in (trie.base, trie.label, trie.phrase)]
    return pa.table([rows["trie"][:1], pa.array([trie.langs], pa.list_(pa.string())), *held], ["trie", "langs", "base", "label", "phrase"])


def _counted(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """``position, count``: how often each phrase of the broadcast trie occurs."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Trie(*shared.value)
        counts = np.zeros(int(held.phrase.max(initial=-1)) + 1, np.int64)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                counts += np.bincount(met(held, _tokens(texts, batch.column(0).slice(at, len(texts)))), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], ["position", "count"])

    return docs.mapInArrow(part, "position long, count long").groupBy("position").agg(F.sum("count").alias("count"))


def met(trie: Trie, tokens: _Tokens) -> np.ndarray:
    """Numbers of the phrases that begin at any of the words, walked from all at once."""
    words = tokens.words
    if not len(words.start):
        return np.zeros(0, np.int64)
    length = words.end - words.start
    text = np.empty(int(length.sum()) + len(length), np.uint8)
    ends = np.cumsum(length + 1) - 1
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = _LOWER[words.data[~_SEPARATES[words.data]]]
    text[ends] = np.where(tokens.joined, _SPACE, _STOP)
    roots = np.array([trie.langs.index(name) if name in trie.langs else -1 for name in tokens.langs], np.int64)
    state, at = roots[tokens.lang], ends - length
    state, at = state[state >= 0], at[state >= 0]
    hits = []
    while len(at):
        byte = text[at]
        state = trie.base[state] + byte.astype(np.int64)
        on = trie.label[state] == byte
        state, at = state[on], at[on] + 1
        after = text[at]
        ended = trie.phrase[state[(after == _SPACE) | (after == _STOP)]]
        hits.append(ended[ended >= 0])
    return np.concatenate([np.zeros(0, np.int64), *hits])
