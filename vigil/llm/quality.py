"""A quality classifier: logistic regression over hashed word n-grams.

Tokens are runs of letters, of digits or of other visible characters, so marks stuck to
words count on their own. Features are tokens, pairs of neighbours, and the event that a
token repeats the one before. Training follows the regularized leader: each weight is
recomputed from its gradient sums when a document needs it, which keeps weights of rare
n-grams at zero. A score is the sparse dot product of a text's features with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import blocks, find_words, mix

SLOTS = 1 << 18
TRAINING_ROWS = 10_000
"""Labelled documents that training reads at most; they are chosen by a hash of their id."""

_CLASSES = np.full(256, 3, dtype=np.uint8)
_CLASSES[[0x20, *range(0x09, 0x0E)]] = 0
_CLASSES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_CLASSES[0x30:0x3A] = 2
_REPEAT = np.uint64(0x5EED5EED5EED5EED)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots, values and the first feature of each text; a text's squared values sum to 1."""
    words = find_words(texts, classes=_CLASSES)
    owners, n = words.owners(), len(words.hashes)
    pairs = np.flatnonzero(owners[1:] == owners[:-1]) if n else np.zeros(0, np.int64)
    one, two = words.hashes[pairs], words.hashes[pairs + 1] if n else words.hashes
    both = np.where(one == two, _REPEAT, mix(one * np.uint64(3) + two))
    slots = np.concatenate([words.hashes, both]) % np.uint64(SLOTS)
    keys = np.concatenate([owners, owners[pairs]]).astype(np.uint64) * np.uint64(SLOTS) + slots
    distinct, counts = np.unique(keys, return_counts=True)
    owners = (distinct // np.uint64(SLOTS)).astype(np.int64)
    values = 1 + np.log(counts)
    norms = np.sqrt(np.bincount(owners, values**2, len(texts)))
    first = np.searchsorted(owners, np.arange(len(texts) + 1))
    return (distinct % np.uint64(SLOTS)).astype(np.uint32), (values / norms[owners]).astype(np.float32), first


@dataclass
class Leader:
    """Weights that minimize past gradients plus an L1 and an L2 penalty, one rate for each."""

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 0.05
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.sums, self.squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)  # the last is the intercept

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.sums[at], self.squares[at]
        return np.where(np.abs(z) <= self.l1, 0, -(z - np.sign(z) * self.l1) / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: float) -> None:
        at, x = np.append(slots, SLOTS), np.append(values, 1.0)
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        squares = self.squares[at] + gradient**2
        self.sums[at] += gradient - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * w
        self.squares[at] = squares


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, passes: int = 10) -> np.ndarray:
    """Learn weights from ``labels`` (``doc_id``, ``quality``) and the texts they name.

    Rows with a null id or label are skipped. Without usable rows every weight is zero, and
    every score 0.5.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").selectExpr("cast(doc_id as long) as doc_id", "double(quality) as quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            slots, values, first = features(block.column("text"))
            raw = [pa.array([x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()) for x in (slots, values)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("quality"), *raw], ["doc_id", "quality", "slots", "values"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Leader()
        rows = [(np.frombuffer(r["slots"], np.uint32), np.frombuffer(r["values"], np.float32), r["quality"]) for b in batches for r in b.to_pylist()]
        for _ in range(passes):
            for row in rows:
                model.learn(*row)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f4").tobytes()], pa.binary())], ["weights"])

    texts = docs.selectExpr("cast(doc_id as long) as doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInArrow(extract, "doc_id long, quality double, slots binary, values binary")
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    model = ordered.mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(model[0]["weights"], "<f4") if model else np.zeros(SLOTS + 1, np.float32)


def _scores(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    slots, values, first = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[slots].astype(np.float64) * values)])
    margins = sums[first[1:]] - sums[first[:-1]] + weights[-1]
    return pa.array(1 / (1 + np.exp(-margins)))


def keep(docs: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns; texts are neither joined nor shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.filter(pc.greater_equal(_scores(block.column("text"), shared.value), least))

    return docs.mapInArrow(apply, docs.schema)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), _scores(block.column("text"), shared.value)], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(apply, "doc_id long, score double")
