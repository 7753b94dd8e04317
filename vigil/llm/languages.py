"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become words of lower-case letters with a gap between them. Features are single letters,
and runs of two and three characters that may begin or end with a gap. Training counts them
for each language; the table of log probabilities is broadcast, and a text's score for a
language is the sum over the features that it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.pretokens import LETTER, character_classes
from vigil.llm.words import blocks, mix

SLOTS = 1 << 16
TRAINING_ROWS = 5_000
"""About how many documents of each language training reads; they are chosen by a hash of their id."""
SHARES = 1 << 30
SMOOTHING = 0.1
UNDETERMINED = "und"


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all n-grams, the text of each, and how many letters each text has."""
    lowered = [t.lower() for t in texts.fill_null("").to_pylist()]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le"), np.uint32)
    owners = np.repeat(np.arange(len(lowered) + 1), [1, *(len(t) + 1 for t in lowered)]) - 1
    letter = character_classes()[codes] == LETTER
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    owners, letter = owners[kept], letter[kept]
    codes = np.where(letter, codes[kept], 0).astype(np.uint64)
    # The middle of a run of three, or the last of a run of two, tells whose it is.
    last, middle = np.arange(1, len(codes)), np.flatnonzero(letter[:-1])
    one = mix(codes[middle])
    two = mix(codes[last - 1] * np.uint64(0x110000) + codes[last] + np.uint64(1 << 42))
    three = mix((codes[middle - 1] * np.uint64(0x110000) + codes[middle]) * np.uint64(0x110000) + codes[middle + 1] + np.uint64(1 << 63))
    slots = (np.concatenate([one, two, three]) % np.uint64(SLOTS)).astype(np.int64)
    return slots, np.concatenate([owners[middle], owners[last], owners[middle]]), np.bincount(owners[letter], minlength=len(lowered))


@dataclass
class Model:
    """Learned languages in order, the log of each one's share, and of its n-grams' probabilities."""

    languages: list[str]
    shares: np.ndarray
    grams: np.ndarray


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Learn from the documents that have a ``doc_id``, a ``text`` and a ``lang``.

    Every language's share is counted over all of them, its n-grams over about ``max_rows``.
    There should be few languages: the model holds ``SLOTS`` numbers for each.
    """
    known = docs.selectExpr("cast(doc_id as long) as doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros(0), np.zeros((0, SLOTS), np.float32))
    languages = sorted(counts)
    limits = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(SHARES, -(-SHARES * max_rows // counts[lang])))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)) < limits[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), SLOTS), dtype=np.int64)
        for block in blocks(batches):
            slots, owners, _ = features(block.column("text"))
            at = np.searchsorted(languages, block.column("lang").to_pylist())
            sums += np.bincount(at[owners] * SLOTS + slots, minlength=sums.size).reshape(sums.shape)
        at, slots = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(slots), pa.array(sums[at, slots])], ["at", "slot", "n"])

    found = chosen.mapInArrow(count, "at long, slot long, n long")
    totals = found.groupBy("at", "slot").agg(F.sum("n").alias("n")).toArrow()
    grams = np.full((len(languages), SLOTS), SMOOTHING)
    grams[np.asarray(totals["at"]), np.asarray(totals["slot"])] += np.asarray(totals["n"])
    shares = np.array([counts[x] for x in languages]) / sum(counts.values())
    return Model(languages, np.log(shares), np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The likeliest language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, that language's probability by the model, for each
    row; of equally likely languages the first in order. A text that is null or has no letter
    is ``und`` with score 0, as is every text if the model has learned no language. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for block in blocks(batches):
            slots, owners, letters = features(block.column("text"))
            best, score = np.full(block.num_rows, len(names) - 1), np.zeros(block.num_rows)
            if model.languages:
                sums = np.stack([share + np.bincount(owners, grams[slots], block.num_rows) for share, grams in zip(model.shares, model.grams)], axis=1)
                some = letters > 0
                best[some] = sums[some].argmax(axis=1)
                score[some] = 1 / np.exp(sums[some] - sums[some].max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(apply, "doc_id long, lang_pred string, score double")
