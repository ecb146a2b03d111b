"""Words and word windows of Arrow text columns as 64-bit hashes, computed on whole batches.

A word is a run of characters other than space and the control characters tab to carriage return.
Texts are read as UTF-8 bytes in bounded pieces cut at white space, so that a very long text needs
about eight bytes of memory per word and no more.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Every worker process keeps 32 bytes of powers for each.
PIECE_BYTES = 1 << 16
#: Longer words get a cryptographic hash: sums of powers cannot tell some of them apart.
LONG_WORD = 256
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1024

#: Of the GNU C library; others have no such function.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: For words of letters and digits alone: every other ASCII character separates them.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE, _WINDOW = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_UP = _powers(_BASE, PIECE_BYTES * 2)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES * 2)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """``bounds[i]:bounds[i + 1]`` are the words of text i; ``start`` and ``end`` are byte positions."""

    bounds: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def text_slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a text column with bounded rows and, but for single long texts, bounded bytes."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + SLICE_ROWS, len(column))
        yield at, column.slice(at, to - at)
        at = to
    _return_memory()


def _return_memory() -> None:
    """Give freed memory back to the system: worker processes outlive their tasks, several on a machine."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def words_of(column: pa.Array, fold_case: bool = False, separators: np.ndarray = _SPACE) -> Words:
    """The words of each text of a ``text_slices`` part; ``fold_case`` ignores the case of A to Z.

    ``separators`` says of each byte whether it stands between words.
    """
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    first = int(offsets[0])
    size = int(offsets[-1]) - first
    data = np.frombuffer(column.buffers()[2], np.uint8, size, first) if size else np.zeros(0, np.uint8)
    offsets = offsets - first
    space = separators[data]
    begins = ~space
    begins[1:] &= space[:-1]
    ends = ~space
    ends[:-1] &= space[1:]
    inner = offsets[(offsets > 0) & (offsets < size)]
    begins[inner] |= ~space[inner]
    ends[inner - 1] |= ~space[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = spans_hashed(data, start, end, fold_case)
    return Words(np.searchsorted(start, offsets), hashes, start, end, data)


def spans_hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of the bytes of each ``[start, end)``, given in order and without overlap."""
    hashes = np.empty(len(start), np.uint64)
    table = _FOLDED if fold_case else _BYTE
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + PIECE_BYTES, "right")))
        low, high = int(start[at]), int(end[to - 1])
        if high - low >= len(_UP):
            hashes[at:to] = 0
        else:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(table[data[low:high]] * _UP[: high - low], out=sums[1:])
            s, e = start[at:to] - low, end[at:to] - low
            hashes[at:to] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    hashes = mixed(hashes)
    for i in np.flatnonzero(end - start > LONG_WORD):
        word = data[start[i] : end[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word.lower() if fold_case else word, digest_size=8).digest(), "little")
    return hashes


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; empty with fewer words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if length <= 8:
        out = np.zeros(count, np.uint64)
        for k in range(length):
            out = out * np.uint64(_WINDOW) + hashes[k : k + count]
        return mixed(out)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_WINDOW, len(hashes)), out=sums[1:])
    down = _powers(pow(_WINDOW, -1, 1 << 64), count)
    return mixed((sums[length:] - sums[:count]) * down)


def shingle_keys(words: Words, length: int) -> np.ndarray:
    """Sorted distinct shingles: the row in the top 10 bits, 54 bits of hash below.

    A text with fewer words than ``length`` has its whole sequence as one shingle; without words, none.
    """
    counts = np.diff(words.bounds)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    every = windows(words.hashes, length)
    inside = row[: len(every)] == row[length - 1 :] if len(every) else np.zeros(0, bool)
    keys = [(row[: len(every)][inside] << np.uint64(54)) | (every[inside] >> np.uint64(10))]
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        part = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        keys.append((np.uint64(i) << np.uint64(54)) | (windows(part, len(part)) >> np.uint64(10)))
    return np.unique(np.concatenate(keys))
