"""Simple-8b codes: as many integers in each 64-bit word as its four selector bits say.

A block of 1,024 values begins at a word of its own, so blocks decode independently. Selectors 0 to 13
pack 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2 or 1 values of equal width. A value of more than 60 bits
is escaped: two words of selector 15 carry its lower and upper half.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
WIDTH = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 32])
ESCAPE = 15


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, block_offsets)`` for unsigned integers; offsets count words and end with their number."""
    values = np.asarray(values, np.uint64)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    blocks = -(-len(values) // BLOCK)
    best = _selectors(values, blocks)
    at, active = np.zeros(blocks, np.int64), np.arange(blocks)
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(values) - BLOCK * (blocks - 1)
    starts = np.zeros(blocks * BLOCK, bool)
    while len(active):
        place = active * BLOCK + at[active]
        starts[place] = True
        at[active] += PER_WORD[best[place]]
        active = active[at[active] < sizes[active]]
    first = np.flatnonzero(starts)
    selector = best[first]
    counts = PER_WORD[selector]
    width = np.repeat(WIDTH[selector], counts)
    slot = np.arange(len(values)) - np.repeat(first, counts)
    escaped = selector == ESCAPE
    low = np.where(np.repeat(escaped, counts), values & np.uint64(0xFFFFFFFF), values)
    packed = np.add.reduceat(low << (slot * width).astype(np.uint64), first)
    words = (selector.astype(np.uint64) << np.uint64(60)) | packed
    offsets = np.searchsorted(first, np.arange(blocks + 1) * BLOCK)
    if escaped.any():
        at = np.flatnonzero(escaped)
        upper = (np.uint64(ESCAPE) << np.uint64(60)) | (values[first[at]] >> np.uint64(32))
        words = np.insert(words, at + 1, upper)
        offsets = offsets + np.searchsorted(at, offsets)
    return words, offsets


def _selectors(values: np.ndarray, blocks: int) -> np.ndarray:
    """For each position, the densest selector that holds the values from there on within its block."""
    bits = np.full(blocks * BLOCK + 64, 255, np.uint8)
    bits[: len(values)] = np.maximum(np.frexp(values.astype(np.float64))[1], 1)
    large = values >= np.uint64(1 << 53)
    bits[: len(values)][large] = [int(v).bit_length() for v in values[large]]
    left = np.minimum(BLOCK - np.arange(blocks * BLOCK) % BLOCK, len(values) - np.arange(blocks * BLOCK))
    left = np.clip(left, 0, 255).astype(np.uint8)
    best = np.full(blocks * BLOCK, 14, np.uint8)
    widest, span = bits, 1
    for selector in range(13, -1, -1):
        wanted = int(PER_WORD[selector])
        while span < wanted:
            step = min(span, wanted - span)
            widest = np.maximum(widest[: len(widest) - step], widest[step:])
            span += step
        fits = (widest[: len(best)] <= int(WIDTH[selector])) & (left >= wanted)
        if not fits.any():
            break
        best -= fits.view(np.uint8)  # what fits a selector also fits every sparser one
    best[best == 14] = ESCAPE
    return best


def decode(words: np.ndarray) -> np.ndarray:
    """The integers of any run of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = PER_WORD[selector].copy()
    escaped = np.flatnonzero(selector == ESCAPE)
    counts[escaped[1::2]] = 0
    ends = np.cumsum(counts)
    slot = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
    width = WIDTH[selector].astype(np.uint64)
    mask = (np.uint64(1) << width) - np.uint64(1)
    values = (np.repeat(words, counts) >> (slot.astype(np.uint64) * np.repeat(width, counts))) & np.repeat(mask, counts)
    values[ends[escaped[::2]] - 1] |= (words[escaped[1::2]] & np.uint64(0xFFFFFFFF)) << np.uint64(32)
    return values
