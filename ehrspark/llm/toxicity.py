"""Toxicity scores from a lexicon that also catches inflected and misspelled terms.

1. Terms: word beginnings and whole words that far more toxic than clean documents of a labelled sample
   hold. They form a trie.
2. Every word runs through the product of the trie and the Levenshtein automaton for one edit: a frontier
   of (word, place, trie node, edits) that all words of a batch advance together. Ordinary words one edit away
   from a term, like lower beside loser, are no misspellings, and edits of terms with many rare ones near count apart.
3. Each hit is judged in its context: inside a pair of close quotation marks it counts as quoted, else as
   abuse, and more if further hits stand within a few words.
4. A logistic model over these counts gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.storage import discard, stored
from ehrspark.llm.word_hashes import NOT_ALNUM, Words, text_slices, words_of

SAMPLE_ROWS, TERMS = 20_000, 2_000
SHORTEST, LONGEST, EDITED_FROM = 4, 8, 6
QUOTE_BYTES, NEAR_WORDS = 200, 20
END, ROOT = 0, 1
WORDS_AT_ONCE = 1 << 14
#: Share of a term's uses that are expected to be misspelled.
MISSPELLED = 0.05
#: Share of the toxic documents that hold a common term.
COMMON = 0.05


class Model(NamedTuple):
    """Trie edges by node and byte, whether a term ends at a node and may hold an edit, and the weights of the counts.

    Edits of ``trusted`` terms count as the term; ``known`` has the hashes of ordinary words one edit away from a term.
    """

    child: np.ndarray
    accepts: np.ndarray
    forgives: np.ndarray
    trusted: np.ndarray
    weights: np.ndarray
    known: np.ndarray


def trained(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, terms: int = TERMS) -> Model:
    """Fit a model on ``labels (doc_id, toxic)`` for ``docs (doc_id, text)``.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of their ids. Null labels, ids and
    texts are left out. Without a toxic or without a clean document every score is the share of toxic ones.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    chosen = docs.sparkSession.createDataFrame(chosen.collect(), "doc_id long, toxic int")
    sample = docs.join(F.broadcast(chosen), "doc_id").where("text is not null").select("toxic", "text")
    counted = sample.mapInArrow(_candidates, "term binary, toxic int, n long").groupBy("term").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")
    )
    counted = stored(counted, "terms")
    bad, good = (counted.where(F.length("term") == 0).agg(F.sum(c)).first()[0] or 0 for c in ("bad", "good"))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    whole = F.expr("substring(term, -1, 1) = X'00'")
    kept = counted.where((F.length("term") - whole.cast("int") >= SHORTEST) & (F.col("bad") >= 3 + 0.002 * bad) & (odds > 3))
    kept = kept.orderBy(F.desc(F.col("bad") / (F.col("good") + 1)), "term").limit(terms)
    uses = {bytes(r.term): r.bad for r in kept.collect()}
    model = _trie([*uses])
    ordinary = counted.where(whole & (F.col("good") > 0) & (odds <= 3))
    ordinary = ordinary.select(F.expr("cast(substring(term, 1, length(term) - 1) as string)"), F.col("good") + F.col("bad") == 1)
    near = ordinary.mapInArrow(_near_terms(model), "hash long, node long, once boolean").collect()
    model = _without_doubtful_edits(model, uses, near, COMMON * bad)
    discard(counted)
    rows = sample.mapInArrow(_counted(model), "toxic int, counts array<double>").groupBy("toxic", "counts").count().collect()
    features = np.array([r.counts for r in rows]).reshape(len(rows), 4)
    return model._replace(weights=_fitted(features, np.array([r.toxic for r in rows]), np.array([r["count"] for r in rows])))


def toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from ``threshold`` on.

    Null and empty texts get the score of a text without hits. Input columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    rows = docs.select(F.struct("*").alias("row"), "text")

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                counts = _counts(model, texts)
                scores = 1 / (1 + np.exp(-(counts @ model.weights[1:] + model.weights[0])))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(scores)], ["row", "score"])

    kind = rows.schema["row"].dataType.simpleString()
    scored = rows.mapInArrow(part, f"row {kind}, score double")
    return scored.select("row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _folded(words: Words) -> np.ndarray:
    data = words.data
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word beginning and whole word occurs; the empty term counts them all."""
    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            counts: Counter = Counter()
            words = words_of(texts, fold_case=True, separators=NOT_ALNUM)
            data = _folded(words).tobytes()
            start, end = words.start.tolist(), words.end.tolist()
            for k in range(len(texts)):
                toxic = batch.column(0)[at + k].as_py()
                own = {data[start[w] : end[w]] for w in range(words.bounds[k], words.bounds[k + 1])}
                held = {b""} | {w + b"\0" for w in own if len(w) >= SHORTEST - 1}
                held |= {w[:n] for w in own for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
                counts.update((term, toxic) for term in held)
            yield pa.record_batch(
                [pa.array([t for t, _ in counts], pa.binary()), pa.array([x for _, x in counts], pa.int32()), pa.array([*counts.values()], pa.int64())],
                ["term", "toxic", "n"],
            )


def _trie(terms: list[bytes]) -> Model:
    """A term ending in a zero byte is a whole word; any other also stands for the words it begins.

    Whole words may hold an edit, and so may beginnings of ``EDITED_FROM`` bytes or more. Node 0 has no edges.
    """
    child, accepts, forgives = [np.zeros(256, np.int32) for _ in range(ROOT + 1)], [False] * (ROOT + 1), [False] * (ROOT + 1)
    for term in terms:
        at = ROOT
        for byte in term:
            if not child[at][byte]:
                child[at][byte] = len(child)
                child.append(np.zeros(256, np.int32))
                accepts.append(False)
                forgives.append(False)
            at = child[at][byte]
        accepts[at], forgives[at] = True, term[-1] == END or len(term) >= EDITED_FROM
    return Model(np.array(child), np.array(accepts), np.array(forgives), np.array(forgives), np.zeros(1), np.zeros(0, np.uint64))


def _without_doubtful_edits(model: Model, uses: dict[bytes, int], near: list, common: float) -> Model:
    """``model`` that knows the ordinary words ``near (hash, node, once)`` its terms.

    Words that occur once in the sample tell how many others it lacks. Terms that have as many of them near as
    ``MISSPELLED`` of their toxic uses are not trusted with edits, as most edited hits would be ordinary words. Nor are
    terms of fewer than ``common`` uses, often mere topics of a few texts.
    """
    rare = np.bincount([r.node for r in near if r.once], minlength=len(model.child))
    trusted = model.forgives.copy()
    for term, times in uses.items():
        node = ROOT
        for byte in term:
            node = model.child[node, byte]
        trusted[node] &= times >= common and rare[node] + 1 <= MISSPELLED * times
    return model._replace(trusted=trusted, known=np.array([r.hash for r in near], np.int64).view(np.uint64))


def _hits(model: Model, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """0 for words without a term, 1 for words with one, and the term's node for words one edit away from one."""
    data = np.append(data, np.uint8(END))
    parts = [_hits_at_once(model, data, start[k : k + WORDS_AT_ONCE], end[k : k + WORDS_AT_ONCE]) for k in range(0, len(start), WORDS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _hits_at_once(model: Model, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    node_of, byte_of = np.nonzero(model.child[:, END + 1 :])
    first_child = np.searchsorted(node_of, np.arange(len(model.child) + 1))
    targets = model.child[node_of, byte_of + END + 1]
    hit = np.zeros(len(start), np.int32)
    letter = lambda word, at: np.where(at < end[word], data[np.minimum(at, len(data) - 1)], END)
    word, node = np.arange(len(start)), np.full(len(start), ROOT, np.int32)
    at, edits = start, np.zeros(len(start), np.int8)
    while len(word):
        done = model.accepts[node] & ((edits == 0) | model.forgives[node])
        for kind in (1, 0):
            found = done & (edits == kind)
            hit[word[found]] = np.where(hit[word[found]] == 1, 1, node[found] if kind else 1)
        going = ~done & (at <= end[word]) & (hit[word] != 1)
        word, node, at, edits = word[going], node[going], at[going], edits[going]
        byte = letter(word, at)
        straight = model.child[node, byte]
        fresh = edits == 0
        w, n, a = word[fresh], node[fresh], at[fresh]
        many = first_child[n + 1] - first_child[n]
        other = np.repeat(np.arange(len(w)), many)
        to = targets[np.repeat(first_child[n] - (np.cumsum(many) - many), many) + np.arange(len(other))]
        inside = a < end[w]
        changed = inside[other]
        moves = [
            (word, straight, at + 1, edits),
            (w[other][changed], to[changed], a[other][changed] + 1, None),
            (w[other], to, a[other], None),
            (w[inside], n[inside], a[inside] + 1, None),
        ]
        moves = [(x, y, z, np.ones(len(x), np.int8) if e is None else e) for x, y, z, e in moves]
        word, node, at, edits = (np.concatenate(parts) for parts in zip(*moves))
        alive = node > 0
        word, node, at, edits = word[alive], node[alive], at[alive], edits[alive]
    return hit


def _counts(model: Model, texts: pa.Array) -> np.ndarray:
    """For each text: logarithms of sure, doubtful, clustered and quoted hits, each counted plus one.

    Edits of trusted terms are sure hits, those of other terms doubtful ones.
    """
    words = words_of(texts, fold_case=True, separators=NOT_ALNUM)
    out = np.zeros((len(texts), 4))
    if not len(words.start):
        return out
    data = _folded(words)
    hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    hit = _hits(model, data, words.start[first], words.end[first])
    hit = np.where((hit > 1) & model.trusted[hit] & np.isin(hashes, model.known), 0, hit)[which]
    at = np.flatnonzero(hit)
    row = np.searchsorted(words.bounds, at, "right") - 1
    marks = _quotes(data)
    before = np.searchsorted(marks, words.start[at])
    text_start = words.start[words.bounds[row]]
    inside = (before - np.searchsorted(marks, text_start - 1)) % 2 == 1
    bounded = np.concatenate([[-QUOTE_BYTES * 9], marks, [len(data) + QUOTE_BYTES * 9]])
    quoted = inside & (words.start[at] - bounded[before] <= QUOTE_BYTES) & (bounded[before + 1] - words.start[at] <= QUOTE_BYTES)
    near = np.zeros(len(at), bool)
    close = (np.diff(at) <= NEAR_WORDS) & (np.diff(row) == 0)
    near[1:] |= close
    near[:-1] |= close
    doubtful = (hit[at] > 1) & ~model.trusted[hit[at]]
    kinds = ~doubtful & ~quoted, doubtful & ~quoted, near & ~quoted, quoted
    for k, chosen in enumerate(kinds):
        out[:, k] = np.log1p(np.bincount(row[chosen], minlength=len(texts)))
    return np.round(out, 3)


def _quotes(data: np.ndarray) -> np.ndarray:
    """Places of quotation marks: straight, curly and angled ones."""
    double = np.flatnonzero(data == 34)
    curly = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & ((data[2:] == 0x9C) | (data[2:] == 0x9D) | (data[2:] == 0x9E)))
    angled = np.flatnonzero((data[:-1] == 0xC2) & ((data[1:] == 0xAB) | (data[1:] == 0xBB)))
    return np.sort(np.concatenate([double, curly, angled]))


def _near_terms(model: Model):
    """Hashes of the words that are one edit away from a term, with the term's node."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(0)):
                words = words_of(texts, fold_case=True, separators=NOT_ALNUM)
                node = _hits(model, _folded(words), words.start, words.end)
                edited = np.flatnonzero(node > 1)
                row = np.searchsorted(words.bounds, edited, "right") - 1 + at
                yield pa.record_batch(
                    [pa.array(words.hashes[edited].view(np.int64)), pa.array(node[edited].astype(np.int64)), batch.column(1).take(pa.array(row))],
                    ["hash", "node", "once"],
                )

    return part


def _counted(model: Model):
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                counts = _counts(model, texts)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(counts.tolist(), pa.list_(pa.float64()))], ["toxic", "counts"])

    return part


def _fitted(features: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of a logistic model by Newton's method, lightly shrunk; quoted hits never add to a score."""
    if not len(toxic) or toxic.min() == toxic.max():
        share = (toxic @ times + 0.5) / (times.sum() + 1) if len(toxic) else 0.0
        return np.array([np.log(share / (1 - share)) if share else -10.0, 0, 0, 0, 0])
    x = np.column_stack([np.ones(len(features)), features[:, :3]])
    weights, shrink = np.zeros(4), np.array([0.01, 0.1, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (toxic - p)) - shrink * weights
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + np.diag(shrink), slope)
        weights += np.clip(step, -2, 2)
    return np.append(weights, 0.0)
