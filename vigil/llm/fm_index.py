"""A compressed full-text index over word sequences.

The sequences are joined, each with an end mark of its own, and their suffixes sorted. The
index keeps the word before each suffix (the Burrows-Wheeler transform) in a wavelet tree, whose
levels are bit vectors with counts per 64 bits. A search goes through a pattern from its last
word to its first and narrows the range of suffixes that begin with what it has read. Many
patterns are searched at once.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits; ``ones(i)`` counts the set bits before position i."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])[:-1].astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts of a symbol before a position, in one step for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.depth = max(1, int(n_symbols - 1).bit_length())
        self.levels: list[tuple[BitVector, int]] = []
        for level in range(self.depth - 1, -1, -1):
            bits = (symbols >> level & 1).astype(np.uint8)
            zeros = len(bits) - int(bits.sum())
            self.levels.append((BitVector(bits), zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.starts = self._descend(np.arange(n_symbols), np.zeros(n_symbols, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for i, (bits, zeros) in enumerate(self.levels):
            ones = bits.ones(at)
            at = np.where(symbols >> (self.depth - 1 - i) & 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbols, at) - self.starts[symbols]


def sort_suffixes(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Order of all suffixes, which differ within ``longest`` symbols, by doubling what is compared."""
    ranks, span = symbols.astype(np.int64), 1
    while True:
        following = np.zeros(len(ranks), dtype=np.int64)
        following[:-span] = ranks[span:] + 1
        keys = ranks * (int(ranks.max()) + 2) + following
        order = np.argsort(keys, kind="stable")
        span *= 2
        if span >= longest:
            return order
        ordered = keys[order]
        ranks = np.empty(len(order), dtype=np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])


class FMIndex:
    """Index of word sequences, given as one array of word hashes and the sequences' lengths."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray) -> None:
        ends = np.cumsum(lengths)
        self.vocabulary, coded = np.unique(words, return_inverse=True)
        n = len(lengths)
        text = np.insert(coded + n, ends, np.arange(n))  # end marks sort before all words, each by its own rank
        self.positions = sort_suffixes(text, int(lengths.max()) + 2)
        coded = np.maximum(text - n + 1, 0)
        self.tree = WaveletTree(coded[self.positions - 1], len(self.vocabulary) + 1)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(coded, minlength=len(self.vocabulary) + 1))])
        self.text = coded

    def search(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with the ``length`` words before each end in the indexed text."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text), np.int64)
        for back in range(1, length + 1):
            symbols = self.text[ends - back]
            low = self.first[symbols] + self.tree.count(symbols, low)
            high = self.first[symbols] + self.tree.count(symbols, high)
        return low, high
