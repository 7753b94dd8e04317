"""Hard negatives for training an embedding model, scored by tables of subset sums.

Vectors become integers and are stored as bit planes: byte g of plane b holds bit b of eight
neighbouring components. For each anchor and each group of eight dimensions, a table lists the
sums of all 256 subsets of the anchor's components (the method of the Four Russians). A byte of
a candidate's plane is an index into it, so an inner product is a sum of look-ups, doubled from
plane to plane. It is exact, and every anchor is compared with every vector.

Anchors and vectors are dealt into blocks, so that no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.groups import whole_groups
from vigil.session import run_dir

SCALE = 256
BLOCK_ANCHORS = 4096
BLOCK_VECTORS = 4096
STEP = 512
"""Anchors whose tables are in memory at once."""
MAX_TASKS = 20_000


def pack_planes(values: np.ndarray) -> list[bytes]:
    """Bit planes of each row of integers, in two's complement; a row has as many as it needs."""
    reach = np.where(values < 0, ~values, values).max(axis=1, initial=0)
    planes = 1 + (reach[:, None] >> np.arange(63) > 0).sum(axis=1)
    packed: list[bytes] = [b""] * len(values)
    for n in np.unique(planes).tolist():
        rows = np.flatnonzero(planes == n)
        bits = (values[rows, None, :] >> np.arange(n)[:, None] & 1).astype(np.uint8)
        for row, raw in zip(rows.tolist(), np.packbits(bits, axis=2, bitorder="little")):
            packed[row] = raw.tobytes()
    return packed


def unpack_planes(packed: bytes, size: int) -> np.ndarray:
    """The integers in one row's bit planes."""
    planes = np.frombuffer(packed, np.uint8).reshape(-1, -(-size // 8))
    bits = np.unpackbits(planes, axis=1, count=size, bitorder="little").astype(np.int64)
    weights = np.int64(1) << np.arange(len(planes), dtype=np.int64)
    weights[-1:] *= -1
    return weights @ bits


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each subset of it, every anchor's sum over the subset."""
    n, size = anchors.shape
    padded = np.zeros((-(-size // 8) * 8, n), dtype=np.int64)
    padded[:size] = anchors.T
    sums = np.zeros((len(padded) // 8, 1, n), dtype=np.int64)
    for k in range(8):
        sums = np.concatenate([sums, sums + padded[k::8, None, :]], axis=1)
    return sums


def inner_products(tables: np.ndarray, packed: list[bytes]) -> np.ndarray:
    """Inner product of each packed vector with each anchor of the tables."""
    lengths = np.array([len(p) for p in packed])
    reach = np.abs(tables).max(axis=1).sum(axis=0).max(initial=0)
    small = float(reach) * 2.0 ** (lengths.max() // len(tables)) < 2**31
    tables = tables.astype(np.int32) if small else tables
    scores = np.zeros((len(packed), tables.shape[2]), dtype=tables.dtype)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        planes = np.frombuffer(b"".join(packed[r] for r in rows.tolist()), np.uint8).reshape(len(rows), -1, len(tables))
        total = np.zeros((len(rows), tables.shape[2]), dtype=tables.dtype)
        found = np.empty_like(total)
        for plane in reversed(range(planes.shape[1])):
            total += total
            for table, at in zip(tables, planes[:, plane].T):
                total += np.take(table, at, axis=0, out=found, mode="clip")
            if plane == planes.shape[1] - 1:
                np.negative(total, out=total)
        scores[rows] = total
    return scores.astype(np.int64)


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; the first columns win ties."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    n = masked.shape[1]
    least = np.partition(masked, n - k, axis=1)[:, n - k, None] if n > k else np.full((len(masked), 1), lowest)
    above, equal = masked > least, allowed & (masked == least)
    equal &= np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | equal)


def _packed(vectors: DataFrame) -> tuple[DataFrame, int]:
    """One usable row for each id, with its label and bit planes, read back from a table; and the vectors' length."""
    vectors = vectors.selectExpr("cast(vec_id as long) as vec_id", "cast(label as long) as label", "cast(embedding as array<double>) as embedding")
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0")
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False)
                with np.errstate(invalid="ignore", over="ignore"):
                    values = np.floor(np.asarray(flat, dtype=np.float64).reshape(-1, size) * SCALE)
                    rows = np.flatnonzero((np.abs(values) < 2.0**63).all(axis=1))
                taken = [part.column(c).take(pa.array(rows)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*taken, pa.array(pack_planes(values[rows].astype(np.int64)), pa.binary())], ["vec_id", "label", "planes"])

    path = run_dir(vectors.sparkSession, "packed-vectors")
    packed = usable.where(F.size("embedding") == size).mapInArrow(pack, "vec_id long, label long, planes binary")
    packed.groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("row")).select("vec_id", "row.*").write.parquet(path)
    return vectors.sparkSession.read.parquet(path), size


def _in_blocks(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Deal vectors and anchors out so that each anchor meets each vector in one block of bounded size."""
    chunks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    groups = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    place = "pmod(xxhash64(vec_id), {})"
    every = "explode(sequence(0L, {} - 1L)) as {}"
    rows = vectors.selectExpr("vec_id", "label", "planes", "cast(null as array<long>) as limits", f"{place.format(chunks)} as chunk", every.format(groups, "group"))
    asking = anchors.selectExpr("vec_id", "label", "planes", "limits", every.format(chunks, "chunk"), f"{place.format(groups)} as group")
    block = F.col("group") * chunks + F.col("chunk")
    tasks = min(chunks * groups, MAX_TASKS)
    both = rows.unionByName(asking).withColumn("block", block)
    return both.repartitionById(tasks, (F.col("block") % tasks).cast("int")).sortWithinPartitions("block", "vec_id")


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the vectors of other labels that score nearly as high.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; ``anchors`` is a SQL condition on
    ``vec_id`` and ``label``. A score is the inner product of two vectors, each component x taken as
    floor(256 * x). Higher scores come first, and of equal ones the smaller ``vec_id``. An anchor's
    positives are the first others of its label. Its negatives for a positive are the first vectors
    of other labels whose score is at most the positive's and at least ``least_percent`` of it.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do vectors with a null or non-finite
    component or of another length than most. Of rows that repeat an id, that of the least label
    counts. Scores are 64-bit integers. Other columns are ignored. No anchors give no rows.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "hard-negatives")
    packed, size = _packed(vectors)
    chosen = packed.where(anchors)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Anchors, their limits, the vectors' ids, scores and whether labels are equal, for parts of each block."""
        for block in whole_groups(batches, ["block"]):
            asking = np.asarray(block.column("asks"))
            ids, labels = (np.asarray(block.column(c)) for c in ("vec_id", "label"))
            planes = block.column("planes").to_pylist()
            limits = block.column("limits").to_pylist()
            rows, heads = np.flatnonzero(~asking), np.flatnonzero(asking)
            if not len(rows):
                continue
            candidates = [planes[r] for r in rows.tolist()]
            for at in range(0, len(heads), STEP):
                part = heads[at : at + STEP]
                tables = subset_sums(np.stack([unpack_planes(planes[r], size) for r in part.tolist()]))
                scores = np.ascontiguousarray(inner_products(tables, candidates).T)
                yield ids[part], [limits[r] for r in part.tolist()], ids[rows], scores, labels[part, None] == labels[rows]

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads, _, ids, scores, same in scored(batches):
            row, column = highest(scores, same & (heads[:, None] != ids), positives)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (heads[row], ids[column], scores[row, column])], ["anchor_id", "vec_id", "score"])

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads, limits, ids, scores, same in scored(batches):
            for k in range(max(map(len, limits))):
                some = np.array([i for i, x in enumerate(limits) if len(x) > k])
                most = np.array([limits[i][k] for i in some.tolist()], dtype=np.int64)
                least = np.array([-(-least_percent * x // 100) for x in most.tolist()], dtype=np.int64)
                part = scores[some]
                row, column = highest(part, ~same[some] & (part <= most[:, None]) & (part >= least[:, None]), negatives)
                found = (heads[some[row]], most[row], ids[column], part[row, column])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor_id", "positive_score", "vec_id", "score"])

    def first(found: DataFrame, by: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def search(asking: DataFrame, find, schema: str) -> DataFrame:
        dealt = _in_blocks(packed, asking).withColumn("asks", F.col("limits").isNotNull())
        return dealt.mapInArrow(find, schema)

    near = search(chosen.withColumn("limits", F.expr("cast(array() as array<long>)")), find_positives, "anchor_id long, vec_id long, score long")
    first(near, ["anchor_id"], positives).selectExpr("anchor_id", "vec_id as positive_id", "score as positive_score").write.parquet(f"{folder}/positives")
    pairs = spark.read.parquet(f"{folder}/positives")
    limits = pairs.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("limits")).withColumnRenamed("anchor_id", "vec_id")
    close = search(chosen.join(limits, "vec_id"), find_negatives, "anchor_id long, positive_score long, vec_id long, score long")
    ranked = first(close, ["anchor_id", "positive_score"], negatives)
    return pairs.join(ranked, ["anchor_id", "positive_score"]).selectExpr(
        "anchor_id", "positive_id", "rank", "vec_id as negative_id", "positive_score", "score as negative_score"
    )
