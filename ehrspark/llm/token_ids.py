"""Whole texts to the token ids of the ``tokenizers`` library, each distinct word only once.

Both kinds of vocabulary used here never join characters across the start of a white-space run that
follows a word. So a text is the sequence of its units, each a white-space run with the word behind it,
and the ids of a text are the ids of its units in order. Words recur, so few units need encoding.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from ehrspark.llm.merges import Merges
from ehrspark.llm.word_hashes import spans_hashed, words_of

KNOWN_UNITS, KNOWN_IDS = 1 << 20, 7
#: Classes of bytes in plain units: 1 letters, 2 marks, 3 digits, 4 space, 5 line break; 0 is anything else.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = 1
_CLASS[[*b'!"#$%&()*+,-./:;=>?@[\\]^_`{}~']] = 2
_CLASS[[*b"0123456789"]] = 3
_CLASS[32], _CLASS[10] = 4, 5


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text()


class TextEncoder:
    """Encodes Arrow text columns; ``definition`` is the content of a byte-level BPE tokenizer's file.

    Special tokens are recognised in texts, unless ``special_as_text``, and none are added. Truncation and
    padding are off.
    Units of plain letters, marks and digits are merged here, many at once; all others go through the
    library. A table of fixed size remembers units by their 64-bit hash.
    """

    _made: dict[type, tuple[tuple, TextEncoder]] = {}

    def __init__(self, definition: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        parts = json.loads(definition)
        self.words_only = parts["normalizer"] is not None
        self.merges = Merges(parts["model"])
        self.known = np.zeros(KNOWN_UNITS, np.uint64)
        self.known_ids = np.zeros((KNOWN_UNITS, KNOWN_IDS), np.int32)
        self.known_counts = np.zeros(KNOWN_UNITS, np.int64)

    @classmethod
    def of(cls, definition: str, *more) -> TextEncoder:
        """The encoder of this definition; a worker process keeps the last one of each class."""
        key = (definition, *more)
        if cls not in cls._made or cls._made[cls][0] != key:
            cls._made.pop(cls, None)
            cls._made[cls] = (key, cls(definition, *more))
        return cls._made[cls][1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text i has ``ids[bounds[i]:bounds[i + 1]]``; ``texts`` is a ``text_slices`` part."""
        words = words_of(texts)
        if self.words_only:
            start, end, hashes, bounds = words.start, words.end, words.hashes, words.bounds
        else:
            # A unit begins where the last one ended; what follows a text's last word is one more.
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            offsets = offsets - offsets[0]
            end = np.sort(np.concatenate([words.end, offsets[1:]]), kind="stable")
            start = np.concatenate([[0], end[:-1]])
            filled = end > start
            start, end = start[filled], end[filled]
            hashes, bounds = spans_hashed(words.data, start, end), np.searchsorted(start, offsets)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        different, first, unit = np.unique(hashes, return_index=True, return_inverse=True)
        flat, begins, lengths = self._ids(different, words.data, start[first], end[first])
        counts = lengths[unit]
        ends = np.cumsum(counts)
        ids = flat[np.repeat(begins[unit] - (ends - counts), counts) + np.arange(ends[-1])]
        return ids.astype(np.uint32), np.concatenate([[0], ends])[bounds]

    def _ids(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(flat, begins, counts)``: distinct unit i has ``flat[begins[i]:begins[i] + counts[i]]``."""
        slot = (hashes & np.uint64(KNOWN_UNITS - 1)).astype(np.int64)
        hit = self.known[slot] == hashes
        flat = [self.known_ids[slot[hit]].ravel()]
        begins, counts = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        begins[hit], counts[hit] = np.arange(hit.sum()) * KNOWN_IDS, self.known_counts[slot[hit]]
        new = np.flatnonzero(~hit)
        new_flat, new_begins, counts[new] = self.new_ids(data, start[new], end[new])
        flat.append(new_flat)
        begins[new] = new_begins + len(flat[0])
        small = new[(counts[new] > 0) & (counts[new] <= KNOWN_IDS)]
        flat = np.concatenate(flat)
        self.known[slot[small]], self.known_counts[slot[small]] = hashes[small], counts[small]
        self.known_ids[slot[small]] = np.append(flat, np.zeros(KNOWN_IDS, flat.dtype))[begins[small][:, None] + np.arange(KNOWN_IDS)]
        return flat, begins, counts

    def new_ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct units: plain ones by merging, the others by the library."""
        sizes = end - start
        unit_start = np.cumsum(sizes) - sizes
        total = int(sizes.sum())
        unit = np.repeat(np.arange(len(start)), sizes)
        text = data[np.repeat(start - unit_start, sizes) + np.arange(total)]
        kind = _CLASS[text]
        accent = np.flatnonzero((text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7))
        kind[accent] = kind[accent + 1] = 1
        if self.words_only:
            text = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
            upper = accent[text[accent + 1] <= 0x9E] + 1
            text[upper] += 32
        leading = np.zeros(total, bool)
        leading[unit_start] = True
        odd = (kind == 0) | ((kind >= 4) & (~leading | (sizes[unit] == 1)))
        plain = np.ones(len(start), bool)
        plain[unit[odd]] = False
        before = np.concatenate([[0], kind[:-1]])
        cuts = leading | ((kind != before) & (before != 4))
        if self.words_only:
            cuts |= kind == 3
        keep = plain[unit]
        pieces = np.flatnonzero(cuts[keep])
        ids, piece_counts = self.merges.apply(text[keep], pieces)
        owner = unit[keep][pieces]
        counts = np.bincount(owner, piece_counts, len(start)).astype(np.int64)
        ends = np.cumsum(piece_counts)
        flat = [ids[np.repeat(pieces - (ends - piece_counts), piece_counts) + np.arange(ends[-1] if len(ends) else 0)]]
        others = np.flatnonzero(~plain)
        strings = [data[s:e].tobytes().decode() for s, e in zip(start[others], end[others])]
        for k, encoding in zip(others, self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)):
            flat.append(np.array(encoding.ids, np.int32))
            counts[k] = len(encoding.ids)
        order = np.concatenate([np.flatnonzero(plain), others])
        begins = np.zeros(len(start), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(flat), begins, counts
