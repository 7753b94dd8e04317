"""Pack token pieces into fixed-length sequences by minimum bin slack.

How many pieces there are of each length is all that packing needs to know, and a
capacity bounds the number of lengths. So the driver plans on counts alone: the longest
piece left opens a sequence, and a subset-sum search over bitsets finds the multiset of
other lengths that fills the rest most closely. A filling is repeated as often as the
counts allow, so the plan stays small at any corpus size. Every piece then finds its
sequence and offset from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.pretokens import ragged, worker_encoder
from vigil.llm.words import blocks
from vigil.session import run_dir

RANK_GROUPS = 256
"""Groups in which the pieces of one length are ranked, so that no length is one task."""


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut it at multiples of ``capacity``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text is a piece of one id, its end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        for block in blocks(batches):
            ids, counts = encoder.encode(block.column("text").fill_null("").to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            owners = np.repeat(np.arange(len(counts)), pieces)
            starts = ragged(np.zeros(len(counts), np.int64), pieces) * capacity
            lengths = np.minimum(capacity, counts[owners] - starts)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            raw = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
            columns = [block.column("doc_id").take(pa.array(owners)), pa.array(starts), pa.array(lengths), pa.array(counts[owners]), raw]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


@dataclass
class Slots:
    """Pieces ``first`` to ``last`` - 1 of one length go ``each`` to a sequence, from ``sequence`` and ``offset`` on."""

    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


def closest_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of the given lengths, within their counts, whose sum is closest to ``room``."""
    sums, steps = 1, []  # bit s of sums: s can be reached
    within = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, part = min(counts[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            part = min(part, left)
            steps.append((sums, length, part))
            sums = (sums | sums << (length * part)) & within
            left -= part
            part *= 2
        if sums >> room & 1:
            break
    total, filling = sums.bit_length() - 1, {}
    for before, length, part in reversed(steps):
        if not before >> total & 1:
            filling[length] = filling.get(length, 0) + part
            total -= length * part
    return filling


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Place all pieces, given how many there are of each length."""
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        others = {length: n for length, n in left.items() if n}
        left[longest] += 1
        filling = closest_filling(others, capacity - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times = min(left[length] // n for length, n in filling.items())
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            plan.append(Slots(length, placed[length], placed[length] + n * times, n, sequence, offset))
            placed[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``start`` and ``length``; other columns stay as they are. Pieces are
    written once and read back, so that counting and placing see the same rows. The offsets of
    a sequence leave no gap. No pieces give no rows.
    """
    spark = pieces.sparkSession
    path = run_dir(spark, "packing")
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS)).cast("int")
    pieces.withColumn("_group", group).write.parquet(path)
    staged = spark.read.parquet(path)
    groups = staged.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in staged.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = [(s.length, s.first, s.last, s.each, s.sequence, s.offset) for s in plan_sequences(counts, capacity)]
    slots = spark.createDataFrame(plan, "length long, _first long, _last long, _each long, _sequence long, _offset long")
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "start")
    ranked = staged.withColumn("_row", F.row_number().over(within) - 1).join(F.broadcast(groups.drop("_n")), ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_row") + F.col("_before"))
    placed = ranked.join(F.broadcast(slots), "length").where("_rank >= _first and _rank < _last")
    return placed.select(
        *pieces.columns,
        F.expr("_sequence + (_rank - _first) div _each").alias("sequence_id"),
        F.expr("_offset + (_rank - _first) % _each * length").alias("offset"),
    )
