"""Encoding with a lexicon of frequent words, compiled into a minimal acyclic transducer.

Words that end alike share their last states. Each edge carries a number, and the numbers along a word's
path add up to its place in the table of id outputs. Worker processes map the arrays from a file, so that
the system can drop and re-read their pages.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.storage import discard, stored
from ehrspark.llm.token_ids import TextEncoder
from ehrspark.llm.word_hashes import text_slices

LONGEST = 64
FIELDS = ("edge", "target", "number", "final", "bounds", "ids")


def frequent_words(docs: DataFrame, size: int) -> list[str]:
    """The most frequent words of all texts, at most ``size``; of equally frequent words, all or none.

    Words of more than ``LONGEST`` characters are left out, which bounds the lexicon's memory.
    """
    words = docs.select(F.explode(F.split("text", "[ \\t-\\r]+")).alias("word")).where(F.length("word").between(1, LONGEST))
    counted = stored(words.groupBy("word").agg(F.count("*").alias("times")), "word-counts")
    room, least = size, None
    for r in counted.groupBy("times").count().orderBy(F.desc("times")).limit(size).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r.times
    frequent = [r.word for r in counted.where(F.col("times") >= least).select("word").collect()] if least else []
    discard(counted)
    return frequent


def compiled(words: list[str], ids: list[list[int]]) -> bytes:
    """The transducer that maps each of ``words`` to its ``ids``, as the content of a lexicon file."""
    order = sorted(range(len(words)), key=lambda k: words[k].encode())
    states: list[tuple[bool, tuple]] = []
    known: dict[tuple[bool, tuple], int] = {}
    below: list[int] = []

    def frozen(final: bool, edges: list[tuple[int, int]]) -> int:
        state = (final, tuple(edges))
        if state not in known:
            known[state] = len(states)
            states.append(state)
            below.append(final + sum(below[to] for _, to in edges))
        return known[state]

    # The states of the current word stay open; those past the next word's common start are final.
    open_: list[list] = [[False, []]]
    current = b""
    for word in [words[k].encode() for k in order] + [b""]:
        common = len(os.path.commonprefix([word, current]))
        while len(open_) > common + 1:
            final, edges = open_.pop()
            open_[-1][1].append((current[len(open_) - 1], frozen(final, edges)))
        for _ in word[common:]:
            open_.append([False, []])
        open_[-1][0] = bool(word)
        current = word
    root = frozen(False, open_[0][1])
    edge, target, number = [], [], []
    for state, (final, edges) in enumerate(states):
        passed = int(final)
        for byte, to in edges:
            edge.append(state << 8 | byte)
            target.append(to)
            number.append(passed)
            passed += below[to]
    outputs = [ids[k] for k in order]
    arrays = {
        "edge": edge,
        "target": target,
        "number": number,
        "final": [final for final, _ in states],
        "bounds": np.cumsum([0, *map(len, outputs)]),
        "ids": np.concatenate([*map(np.array, outputs), []]),
    }
    parts = [np.asarray(arrays[name], np.uint32) for name in FIELDS]
    return np.array([root, *map(len, parts)], np.uint32).tobytes() + b"".join(p.tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon, mapped from a file that vanishes with the process."""

    def __init__(self, content: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(content)
            file.flush()
            mapped = np.memmap(file, np.uint32, "r")
        self.root, *sizes = mapped[: len(FIELDS) + 1].tolist()
        ends = np.cumsum([len(FIELDS) + 1, *sizes])
        self.edge, self.target, self.number, self.final, self.bounds, self.ids = (mapped[a:b] for a, b in zip(ends, ends[1:]))

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of each word ``data[start[i]:end[i]]`` in the table of outputs, or -1."""
        state, place = np.full(len(start), self.root), np.zeros(len(start), np.int64)
        out = np.full(len(start), -1)
        going, at = np.arange(len(start)), start.copy()
        while len(going) and len(self.edge):
            wanted = ((state[going] << 8) | data[at[going]]).astype(np.uint32)
            edge = np.minimum(np.searchsorted(self.edge, wanted), len(self.edge) - 1)
            found = self.edge[edge] == wanted
            going, edge = going[found], edge[found]
            state[going] = self.target[edge]
            place[going] += self.number[edge]
            at[going] += 1
            ended = at[going] == end[going]
            last = going[ended]
            last = last[self.final[state[last]] == 1]
            out[last] = place[last]
            going = going[~ended]
        return out


class LexiconEncoder(TextEncoder):
    """Takes known words from the lexicon and merges all others exactly."""

    def __init__(self, definition: str, lexicon: bytes):
        super().__init__(definition)
        self.lexicon = Lexicon(lexicon)

    def new_ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = self.lexicon.find(data, start, end)
        known, unseen = np.flatnonzero(place >= 0), np.flatnonzero(place < 0)
        begins, counts = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        begins[known] = self.lexicon.bounds[place[known]]
        counts[known] = self.lexicon.bounds[place[known] + 1] - begins[known]
        flat, unseen_begins, counts[unseen] = super().new_ids(data, start[unseen], end[unseen])
        begins[unseen] = unseen_begins + len(self.lexicon.ids)
        return np.concatenate([self.lexicon.ids.astype(np.int32), flat]), begins, counts


def encoded(docs: DataFrame, tokenizer: str, lexicon_size: int = 50_000, with_decoded: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs (doc_id, text)``, as the tokenizer's library encodes.

    ``tokenizer`` is the content of the file of a byte-level BPE tokenizer that drops white space. The
    lexicon holds the ``lexicon_size`` most frequent words of ``docs``. ``ids`` are little-endian unsigned
    32-bit integers. ``with_decoded`` adds the ``text`` that ``decoded`` gives, in the same pass. Null, empty
    and blank texts have no ids. Repeated rows each get a row; a null doc_id stays null; other columns are
    not read.
    """
    words = frequent_words(docs, lexicon_size)
    encoder = TextEncoder.of(tokenizer)
    if not encoder.words_only:
        raise ValueError("the lexicon needs a tokenizer that drops white space")
    lexicon = compiled(words, [e.ids for e in encoder.tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LexiconEncoder.of(tokenizer, lexicon)
        decoder = Decoder(encoder.tokenizer) if with_decoded else None
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                binary = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))])
                columns = {"doc_id": batch.column(0).slice(at, len(texts)), "n_tokens": pa.array(np.diff(bounds)), "ids": binary.cast(pa.binary())}
                if decoder:
                    columns["text"] = decoder.texts(ids, bounds)
                yield pa.record_batch(columns)

    kind = "doc_id long, n_tokens long, ids binary" + (", text string" if with_decoded else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(part, kind)


class Decoder:
    """Texts of token ids as the tokenizer's library decodes them, special tokens included."""

    def __init__(self, library):
        self.library = library
        self.tokens = pa.array([library.id_to_token(k) or "" for k in range(library.get_vocab_size())], pa.string())

    def texts(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Text i is that of ``ids[bounds[i]:bounds[i + 1]]``."""
        if self.library.decoder is None:
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.tokens.take(pa.array(ids)))
            return pc.binary_join(lists, " ")
        lists = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        return pa.array(self.library.decode_batch(lists, skip_special_tokens=False), pa.string())


def decoded(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` with the ``text`` that the tokenizer's library decodes from ``ids``, special tokens included.

    Null ids count as none and give an empty text. A ``text`` column of the input is replaced.
    """
    names = [c for c in tokens.columns if c != "text"]
    rows = tokens.select(F.struct(*names).alias("row"))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(TextEncoder.of(tokenizer).tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                lists = [b or b"" for b in pc.struct_field(some.column(0), "ids").to_pylist()]
                bounds = np.cumsum([0, *map(len, lists)]) // 4
                yield pa.record_batch([some.column(0), decoder.texts(np.frombuffer(b"".join(lists), "<u4"), bounds)], ["row", "text"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(part, f"row {kind}, text string").select("row.*", "text")
