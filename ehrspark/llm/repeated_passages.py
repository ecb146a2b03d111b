"""Removal of passages that an earlier document already holds, by suffix automata.

Streaming every document past an automaton of every other would grow with the square of the corpus,
so only repeated text gets that far, and each stretch only meets the reference that owns its words:

1. Anchors: the smallest hash of ten-word runs inside each window. Equal windows have equal anchors,
   so a window whose anchor occurs in one document only cannot repeat.
2. Stretches: runs of windows with repeated anchors. Equal stretches collapse into the one of the
   smallest document; every later copy is removed whole.
3. Owners: the smallest document that holds each window of the remaining stretches. They pair every
   document with the few reference documents that own some of its windows.
4. The suffix automaton of a reference document's stretches is built once per task, and its followers
   are streamed through it: matching statistics of at least the window length mark the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.storage import discard, stored
from ehrspark.llm.word_hashes import Words, text_slices, windows, words_of

ANCHOR_WORDS = 10


def remove_repeated_passages(docs: DataFrame, window: int = 50, single_spaces: bool = False) -> DataFrame:
    """``docs (doc_id, text, ...)`` with repeated words cut from ``text``, ``n_words`` and ``n_removed``.

    A word goes if some run of ``window`` words around it also occurs in a document with a smaller
    doc_id, judged on the texts as given. The white space after a removed word goes with it; with
    ``single_spaces`` the kept words are joined by one space each instead.

    Null texts count as empty and come back empty. Texts shorter than the window stay as they are. Rows
    that share a doc_id are judged each on its own and never against each other. Rows without a doc_id
    are left alone and are no reference. Other columns pass through, except that input columns named
    ``n_words`` or ``n_removed`` are replaced.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS} words")
    version = F.hash("text")
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), version.alias("version"), "text")
    anchors = stored(texts.mapInArrow(_anchors(window), "doc_id long, version int, anchor long"), "anchors")
    repeated = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    marked = anchors.join(repeated.select("anchor"), "anchor").groupBy("doc_id", "version").agg(F.collect_list("anchor").alias("anchors"))
    stretches = stored(
        texts.join(marked, ["doc_id", "version"]).select("doc_id", "version", "text", "anchors").mapInArrow(_stretches(window), "doc_id long, version int, start long, length long, stretch long, words binary"),
        "stretches",
    )
    discard(anchors)
    first = stretches.groupBy("stretch").agg(F.min("doc_id").alias("owner"))
    spans = _owned_spans(stretches, first, window).unionByName(
        stretches.select("doc_id", "version", "start", "length", "stretch")
        .join(first, "stretch")
        .where("owner < doc_id")
        .select("doc_id", "version", "start", (F.col("start") + F.col("length")).alias("end"))
    )
    spans = stored(spans.groupBy("doc_id", "version").agg(F.collect_list(F.col("start") * (1 << 32) + F.col("end")).alias("_spans")), "spans")
    discard(stretches)
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    given = docs.select(F.col("doc_id").cast("long").alias("_id"), version.alias("_version"), "text", F.struct(*kept).alias("_kept"))
    same = (given["_id"] == spans["doc_id"]) & (given["_version"] == spans["version"])
    # The spans grow with the corpus, so they are merged and never broadcast.
    cut = given.join(spans.hint("merge"), same, "left").select("text", "_spans", "_kept")
    kept_type = docs.select(F.struct(*kept).alias("s")).schema["s"].dataType.simpleString()
    out = cut.mapInArrow(_without(single_spaces), f"_kept {kept_type}, text string, n_words long, n_removed long")
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return out.select(*(F.col("text") if c == "text" else F.col("_kept")[c].alias(c) for c in names), "n_words", "n_removed")


def _window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and anchor of every window that lies inside one text."""
    count = len(words.hashes) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, span, wanted = windows(words.hashes, ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = np.flatnonzero(text[:count] == text[window - 1 :])
    return inside, least[inside]


def _anchors(window: int):
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(2)):
                words = words_of(texts)
                starts, anchors = _window_anchors(words, window)
                row = np.searchsorted(words.bounds, starts, "right") - 1
                new = np.ones(len(starts), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                rows = pa.array(row[new] + at)
                yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(anchors[new].view(np.int64))], ["doc_id", "version", "anchor"])

    return part


def _stretches(window: int):
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(2)):
                words = words_of(texts)
                starts, anchors = _window_anchors(words, window)
                repeated = np.unique(batch.column(3).slice(at, len(texts)).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                starts = starts[np.isin(anchors, repeated)]
                row = np.searchsorted(words.bounds, starts, "right") - 1
                breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(row) != 0)) + 1
                begin = starts[np.concatenate([[0], breaks])] if len(starts) else starts
                last = starts[np.concatenate([breaks - 1, [len(starts) - 1]])] if len(starts) else starts
                text = np.searchsorted(words.bounds, begin, "right") - 1
                parts = [words.hashes[b : e + window] for b, e in zip(begin, last)]
                rows = pa.array(text + at)
                yield pa.record_batch(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array(begin - words.bounds[text]),
                        pa.array(last + window - begin),
                        pa.array(np.array([windows(p, len(p))[0] for p in parts], np.uint64).view(np.int64)),
                        pa.array([p.tobytes() for p in parts], pa.binary()),
                    ],
                    ["doc_id", "version", "start", "length", "stretch", "words"],
                )

    return part


def _owned_spans(stretches: DataFrame, first: DataFrame, window: int) -> DataFrame:
    """Spans of the first copy of each stretch that other stretches of smaller documents hold."""
    owned = stretches.join(first.withColumnRenamed("owner", "doc_id"), ["stretch", "doc_id"], "left_semi")
    parts = owned.groupBy("stretch", "doc_id").agg(F.max("words").alias("words")).groupBy("doc_id")
    reference = stored(parts.agg(F.collect_list(F.struct("stretch", "words")).alias("stretches")), "reference")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                parts = [np.concatenate([windows(np.frombuffer(s["words"], np.uint64), window) for s in held]) for held in some.column(1).to_pylist()]
                parts = [np.unique(p) for p in parts]
                rows = pa.array(np.repeat(np.arange(len(parts)), [len(p) for p in parts]))
                yield pa.record_batch([some.column(0).take(rows), pa.array(np.concatenate(parts).view(np.int64))], ["doc_id", "window"])

    held = stored(reference.mapInArrow(hashed, "doc_id long, window long"), "windows")
    owners = held.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    pairs = held.join(owners, "window").where("owner < doc_id").select("doc_id", "owner").distinct()
    sources = reference.toDF("owner", "source")
    matched = pairs.join(reference, "doc_id").join(sources, "owner").select("owner", "stretches", "source")
    found = stored(matched.mapInArrow(_matches(window), "stretch long, begin long, end long"), "matches")
    discard(held, reference)
    places = owned.select("stretch", "doc_id", "version", "start")
    return found.join(places, "stretch").select("doc_id", "version", (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end"))


def _matches(window: int):
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, automaton = None, None
        for batch in batches:
            stretch, begin, end = [], [], []
            for at in range(len(batch)):
                if batch.column(0)[at].as_py() != owner:
                    owner, sequence = batch.column(0)[at].as_py(), []
                    for k, source in enumerate(batch.column(2)[at].as_py()):
                        # No word has a negative hash, so nothing matches across two stretches.
                        sequence += [*np.frombuffer(source["words"], np.uint64).tolist(), -1 - k]
                    automaton = SuffixAutomaton(sequence)
                for own in batch.column(1)[at].as_py():
                    for b, e in automaton.spans(np.frombuffer(own["words"], np.uint64).tolist(), window):
                        stretch.append(own["stretch"])
                        begin.append(b)
                        end.append(e)
            yield pa.record_batch([pa.array(stretch, pa.int64()), pa.array(begin, pa.int64()), pa.array(end, pa.int64())], ["stretch", "begin", "end"])

    return part


class SuffixAutomaton:
    """Smallest automaton of all runs of a sequence; its size is at most twice the sequence's."""

    def __init__(self, sequence: list[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, symbol: int) -> int:
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and symbol not in self.next[at]:
            self.next[at][symbol] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][symbol]
            if self.length[to] != self.length[at] + 1:
                copy = self._state(dict(self.next[to]), self.link[to], self.length[at] + 1)
                while at >= 0 and self.next[at].get(symbol) == to:
                    self.next[at][symbol] = copy
                    at = self.link[at]
                self.link[to] = to = copy
            self.link[new] = to
        return new

    def spans(self, sequence: list[int], least: int) -> list[tuple[int, int]]:
        """Merged ``[begin, end)`` parts of ``sequence`` covered by common runs of ``least`` or more."""
        found: list[tuple[int, int]] = []
        state = matched = 0
        for end, symbol in enumerate(sequence, 1):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                matched += 1
            if matched >= least:
                begin = end - matched
                while found and found[-1][1] >= begin:
                    begin = min(begin, found.pop()[0])
                found.append((begin, end))
        return found


def _without(single_spaces: bool):
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(0)):
                words = words_of(texts)
                counts = np.diff(words.bounds)
                spans = batch.column(1).slice(at, len(texts))
                lengths = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
                packed = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                shift = np.repeat(words.bounds[:-1], lengths)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, (packed >> 32) + shift, 1)
                np.add.at(change, (packed & 0xFFFFFFFF) + shift, -1)
                gone = np.cumsum(change)[:-1] > 0
                total = np.concatenate([[0], np.cumsum(gone)])
                text, offsets = _spaced(words, gone, texts) if single_spaces else _cut(words, gone, texts)
                kept = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
                yield pa.record_batch([batch.column(2).slice(at, len(texts)), kept.cast(pa.string()), pa.array(counts), pa.array(total[words.bounds[1:]] - total[words.bounds[:-1]])], ["_kept", "text", "n_words", "n_removed"])

    return part


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets - offsets[0]


def _selected(data: np.ndarray, begin: np.ndarray, end: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes inside the given disjoint spans, and where each text begins among them."""
    change = np.zeros(len(data) + 1, np.int8)
    change[begin] += 1
    change[end] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    return data[inside], np.concatenate([[0], np.cumsum(inside)])[offsets]


def _cut(words: Words, gone: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = _byte_offsets(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    until = np.minimum(np.append(words.start[1:], len(words.data)), offsets[row + 1]) if len(row) else words.end
    dropped = np.zeros(len(words.data) + 1, np.int8)
    dropped[words.start[gone]] += 1
    dropped[until[gone]] -= 1
    inside = np.cumsum(dropped[:-1], dtype=np.int8) <= 0
    return words.data[inside], np.concatenate([[0], np.cumsum(inside)])[offsets]


def _spaced(words: Words, gone: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    kept = np.flatnonzero(~gone)
    row = np.searchsorted(words.bounds, kept, "right") - 1
    follows = np.append(row[1:] == row[:-1], False)[: len(kept)]
    space = (words.data >= 9) & (words.data <= 13)
    return _selected(np.where(space, np.uint8(32), words.data), words.start[kept], words.end[kept] + follows, _byte_offsets(texts))
