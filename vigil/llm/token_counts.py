"""Token counts without a shuffle, from two tiers of known pre-token lengths.

The first tier is a broadcast hash table of frequent pre-tokens. A byte-pair vocabulary
was built by merging what was most frequent, so its own entries are the frequent
pre-tokens; the table is no larger than the vocabulary, whatever the corpus. The second
tier is each worker's cache: a pre-token that the table lacks is encoded once there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.pretokens import BYTE_CHARACTERS, Splitter, library_ids
from vigil.llm.words import blocks

MAX_CACHED = 1_000_000
"""Lengths that one worker keeps; at this many it starts afresh."""


class LengthTable:
    """An open-addressing hash table from pre-token hash to token count, at most half full."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        size = 1 << max(4, int(2 * len(hashes)).bit_length())
        self.keys = np.zeros(size, dtype=np.uint64)
        self.lengths = np.zeros(size, dtype=np.uint8)
        self.mask = np.uint64(size - 1)
        slots = hashes & self.mask
        while len(hashes):  # each round places one of the entries that want a free slot
            free = np.flatnonzero(self.lengths[slots] == 0)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.lengths[slots[placed]] = hashes[placed], lengths[placed]
            rest = np.ones(len(hashes), dtype=bool)
            rest[placed] = False
            hashes, lengths, slots = hashes[rest], lengths[rest], (slots[rest] + np.uint64(1)) & self.mask

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Token counts; 0 for what the table lacks."""
        out = np.zeros(len(hashes), dtype=np.int64)
        open_, slots = np.arange(len(hashes)), hashes & self.mask
        while len(open_):
            used = self.lengths[slots]
            hit = self.keys[slots] == hashes[open_]
            out[open_[hit]] = used[hit]
            on = ~hit & (used > 0)
            open_, slots = open_[on], (slots[on] + np.uint64(1)) & self.mask
        return out


def frequent_lengths(splitter: Splitter) -> LengthTable:
    """The table of all vocabulary entries that are pre-tokens of their own."""
    back = {chr(BYTE_CHARACTERS.get(b, b)): b for b in range(256)}
    words = []
    for token in splitter.model["vocab"]:
        raw = bytes(back[c] for c in token.removesuffix(splitter.suffix))
        try:
            words.append(raw.decode())
        except UnicodeDecodeError:  # part of a character
            continue
    words = [w for w in dict.fromkeys(words) if w]
    pieces = splitter.split(words)
    alone = pieces.first[:-1][np.diff(pieces.first) == 1]
    _, lengths = library_ids(splitter, pieces.strings(alone))
    hashes, first = np.unique(pieces.hashes[alone], return_index=True)
    return LengthTable(hashes, np.minimum(lengths[first], 255).astype(np.uint8))


class Counter:
    """Counts the tokens of blocks of texts in one worker."""

    def __init__(self, path: str) -> None:
        self.splitter = Splitter(path)
        self.cache: dict[int, int] = {}

    def count(self, texts: list[str], table: LengthTable) -> np.ndarray:
        parts, owners, after = self.splitter.parts(texts)
        pieces = self.splitter.split(parts)
        lengths = table.look_up(pieces.hashes)
        missed = np.flatnonzero(lengths == 0)
        if len(missed):
            distinct, example, inverse = np.unique(pieces.hashes[missed], return_index=True, return_inverse=True)
            if len(self.cache) > MAX_CACHED:
                self.cache.clear()
            keys = distinct.tolist()
            found = np.array([self.cache.get(k, 0) for k in keys], dtype=np.int64)
            new = np.flatnonzero(found == 0)
            if len(new):
                _, found[new] = library_ids(self.splitter, pieces.strings(missed[example[new]]))
                self.cache.update(zip((keys[i] for i in new.tolist()), found[new].tolist()))
            lengths[missed] = found[inverse]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return np.bincount(owners, np.diff(sums[pieces.first]) + (after >= 0), len(texts)).astype(np.int64)


@cache
def _counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each whole text, and whether the tokens exceed ``limit``.

    A null or empty text has none of either; repeated rows stay; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(Splitter(tokenizer_path)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for block in blocks(batches):
            counts = counter.count(block.column("text").fill_null("").to_pylist(), table.value)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.selectExpr("cast(doc_id as long) as doc_id", "text", "coalesce(cast(octet_length(text) as long), 0L) as n_bytes")
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
