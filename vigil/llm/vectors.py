"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by the order of the reference points (pivots) nearest to it. An
inverted list for every two pivots holds the vectors that have both among their nearest, so
two vectors are candidates if they share two pivots or more. Candidates are verified by
their cosine. A pair that meets in several lists counts in the one of its two lowest shared
pivots. Pivots are more for more vectors, which keeps lists short. Equal vectors are searched
as one, which counts as many times as there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import components, forest, in_blocks, whole_groups
from vigil.session import run_dir

NEAREST = 8
MAX_PIVOTS = 8192
BLOCK_VECTORS = 128


def _unit(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, and which rows have one."""
    lists = batch.column("embedding")
    usable = np.asarray(lists.value_lengths().fill_null(0)) == size
    rows = np.flatnonzero(usable)
    values = np.asarray(lists.take(pa.array(rows)).flatten(), dtype=np.float64).reshape(-1, size)
    with np.errstate(all="ignore"):
        scaled = values / np.abs(values).max(axis=1, initial=0, keepdims=True)
        values = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    good = np.isfinite(values).all(axis=1)
    return values[good], rows[good]


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Group vectors whose cosine is ``least`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the least id linked, directly or not) and ``kept`` (true for that
    vector alone) for each row. Vectors that are null, zero, of another length than most, or hold
    null or non-finite numbers are linked with nothing. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "similar-vectors")
    vectors = vectors.selectExpr("cast(vec_id as long) as vec_id", "cast(embedding as array<double>) as embedding")
    finite = "forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    sized = vectors.where(f"vec_id is not null and size(embedding) > 0 and {finite}")
    sizes = sized.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return vectors.selectExpr("vec_id", "0L as n_links", "vec_id as component_id", "true as kept")
    size = sizes["size"]
    wanted = min(MAX_PIVOTS, max(32, 1 << int(np.ceil(np.log2(sizes["count"]) / 2))))
    same = ["equal1", "equal2"]
    keys = [F.xxhash64("embedding").alias("equal1"), F.xxhash64(F.lit(1), "embedding").alias("equal2")]
    members = sized.where(F.size("embedding") == size).select("vec_id", "embedding", *keys)
    classes = members.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.min_by("embedding", "vec_id").alias("embedding"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted)
    points, _ = _unit(pa.RecordBatch.from_pylist([{"embedding": r["embedding"]} for r in sample.collect()]), size)
    pivots = spark.sparkContext.broadcast(np.unique(points, axis=0))
    near = min(NEAREST, len(pivots.value))
    if near < 2:
        near = len(pivots.value)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                values, rows = _unit(part, size)
                if not len(rows):
                    continue
                order = np.sort(np.argpartition(-(values @ pivots.value.T), near - 1, axis=1)[:, :near], axis=1)
                pairs = list(combinations(range(near), 2)) or [(0, 0)]
                lists = np.stack([order[:, a].astype(np.int64) << 32 | order[:, b] for a, b in pairs], axis=1)
                raw = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (values, order.astype(np.int32))]
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(pairs))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(rows)) for c in ("vec_id", "copies")), *raw, pa.ListArray.from_arrays(offsets, pa.array(lists.ravel()))],
                    ["vec_id", "copies", "unit", "nearest", "lists"],
                )

    classes.mapInArrow(describe, "vec_id long, copies long, unit binary, nearest binary, lists array<long>").write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    listed = described.select("vec_id", "copies", "unit", "nearest", F.explode("lists").alias("list"))
    counts = described.select(F.explode("lists").alias("list")).groupBy("list").count().where("count > 1")
    chunks = counts.select("list", F.ceil(F.col("count") / BLOCK_VECTORS).alias("chunks"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, ["list", "low", "high"]):
            ids = np.asarray(block.column("vec_id"))
            values = np.frombuffer(b"".join(block.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
            linked = values @ values.T >= least
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            nearest = np.frombuffer(b"".join(block.column("nearest").to_pylist()), np.int32).reshape(len(ids), -1)
            key, low, high = (block.column(c)[0].as_py() for c in ("list", "low", "high"))
            # The pair's own list is the one whose second pivot has just one shared pivot before it.
            before = nearest < (key & 0xFFFFFFFF)
            pivot, column = np.unique(nearest, return_inverse=True)
            has = np.zeros((len(ids), len(pivot)), dtype=np.float32)
            has[np.repeat(np.arange(len(ids)), before.sum(axis=1)), column.reshape(nearest.shape)[before]] = 1
            linked &= has @ has.T <= 1
            if low != high:
                chunk = np.asarray(block.column("chunk"))
                linked &= chunk[:, None] != chunk
            links = linked @ np.asarray(block.column("copies"))
            rows, heads = forest(linked)
            first = np.arange(len(ids))
            first[rows] = heads
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[first[some]])], ["vec_id", "links", "first"])

    dealt = in_blocks(listed, "list", "vec_id", chunks)
    dealt.mapInArrow(verify, "vec_id long, links long, first long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = components(links.select("vec_id", "first")).withColumnRenamed("node", "vec_id")
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    heads = classes.select(*same, "vec_id", "copies").join(counted, "vec_id", "left").join(groups, "vec_id", "left")
    heads = heads.select(*same, F.coalesce("component", "vec_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    usable = F.expr(f"vec_id is not null and {finite} and size(embedding) = {size}")
    found = vectors.select("vec_id", *[F.when(usable, k).alias(n) for k, n in zip(keys, same)]).join(heads, same, "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return found.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
