"""Exact byte-pair merges of many words at once."""

from __future__ import annotations

import numpy as np

NEVER = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Merges:
    """The merge rules of a byte-level BPE model, as in the ``model`` part of a tokenizer's file."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        rules = [r if isinstance(r, list) else r.split(" ") for r in model["merges"]]
        self.made = np.array([vocab[a + b] for a, b in rules], np.int32)
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in rules], np.uint64)
        self.bits = np.uint64(64 - (len(rules).bit_length() + 2))
        size = 1 << (64 - int(self.bits))
        self.pairs, self.ranks = np.full(size, np.uint64(2**64 - 1)), np.full(size, NEVER)
        for rank, (pair, slot) in enumerate(zip(pairs, ((pairs * _SPREAD) >> self.bits).tolist())):
            while self.ranks[slot] != NEVER:
                slot = (slot + 1) % size
            self.pairs[slot], self.ranks[slot] = pair, rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair of ids, or NEVER."""
        pair = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = ((pair * _SPREAD) >> self.bits).astype(np.int64)
        out = self.ranks[slot]
        open_ = np.flatnonzero((self.pairs[slot] != pair) & (out != NEVER))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.ranks)
            out[open_] = self.ranks[slot[open_]]
            open_ = open_[(self.pairs[slot[open_]] != pair[open_]) & (out[open_] != NEVER)]
        return out

    def apply(self, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, counts)``: the word of bytes ``start[i]:start[i + 1]`` has ``counts[i]`` ids from ``ids[start[i]]`` on.

        Every round merges the pair of lowest rank in each word, all its places from left to right, as
        the rules ask: a merged pair only takes part in rules that rank after its own.
        """
        ends = np.append(start[1:], len(data))
        ids, counts = np.zeros(len(data), np.int32), np.zeros(len(start), np.int64)
        if not len(start):
            return ids, counts
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(start)), ends - start)
        ranks = np.full(len(data), NEVER)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while True:
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(ranks, first)
            done = lowest == NEVER
            if done.any():
                mask = np.repeat(done, lengths)
                at = np.arange(len(word)) - np.repeat(first, lengths)
                ids[start[word[mask]] + at[mask]] = symbols[mask]
                counts[word[first[done]]] = lengths[done]
                if done.all():
                    return ids, counts
                word, symbols, ranks = word[~mask], symbols[~mask], ranks[~mask]
                lowest, lengths = lowest[~done], lengths[~done]
            merge = ranks == np.repeat(lowest, lengths)
            again = merge[1:] & merge[:-1]
            if again.any():
                place = np.arange(len(merge))
                run = np.maximum.accumulate(np.where(merge & ~np.concatenate([[False], merge[:-1]]), place, 0))
                merge &= (place - run) % 2 == 0
            at = np.flatnonzero(merge)
            symbols[at] = self.made[ranks[at]]
            stay = np.ones(len(word), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))
            word, symbols, ranks = word[stay], symbols[stay], ranks[stay]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = NEVER
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
