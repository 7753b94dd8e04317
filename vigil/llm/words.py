"""Vectorized word hashing of whole texts held in Arrow string arrays.

A word is a run of bytes other than space and tab to carriage return. The
separators are ASCII, so words can be found on the UTF-8 bytes themselves. The
hash of a word depends on nothing but its bytes: it is a polynomial in a fixed odd
base over random byte values, taken modulo 2**64, which a running sum over the
whole buffer gives for every word at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Texts are handled in blocks of about this many bytes; one longer text is a block."""

_BASE = 0x9E3779B97F4A7C17
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)
WORD_BYTES = np.ones(256, dtype=np.uint8)
"""Byte classes for ``find_words``: 0 separates, and a word is a run of one other class."""
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept and extended as longer texts arrive."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``first[i]:first[i + 1]`` are text i's words; ``starts`` and ``ends`` are byte
    positions in ``data``.
    """

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts joined, and the offset of each; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, lower: bool = False, classes: np.ndarray = WORD_BYTES) -> Words:
    """Find and hash all words; ``lower`` first maps A-Z to a-z."""
    data, bounds = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    kind = classes[data]
    changes = np.ones(len(data) + 1, dtype=bool)
    changes[1:-1] = kind[1:] != kind[:-1]
    changes[bounds] = True
    starts = np.flatnonzero((kind > 0) & changes[:-1])
    ends = np.flatnonzero((kind > 0) & changes[1:]) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])
    return Words(data, np.searchsorted(starts, bounds), starts, ends, hashes)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in one text, and the text of each.

    A text of fewer words gives its whole sequence as one shingle, and a text
    without words gives none.
    """
    counts, n = words.counts, len(words.hashes)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        step = words.hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        total[: max(0, n - k)] += step
    room = words.first[1:][words.owners()] - np.arange(n) if n else np.zeros(0, np.int64)
    full = room >= size
    owners = words.owners()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        part = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            part[has] += words.hashes[words.first[short[has]] + k] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        part += counts[short].astype(np.uint64)
        hashes = np.concatenate([total[full], part])
        owners = np.concatenate([owners[full], short])
        order = np.argsort(owners, kind="stable")
        return mix(hashes[order]), owners[order]
    return mix(total[full]), owners[full]


def distinct_by_owner(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each owner, sorted by owner and then hash."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    if len(hashes):
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[new], owners[new]
    return hashes, owners


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into row blocks of about BLOCK_BYTES of text, never cutting a text."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # an idle worker would hold on to it
