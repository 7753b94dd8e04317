"""Groups of linked items: connected components, and comparison of a group's members in blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import run_dir


MAX_LINKS = 500_000
"""Links that one task joins by union-find alone."""


def union_find(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The least item that each linked item reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent[x]
        return top

    for x, y in links:
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in parent}


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    return zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())


def _links(roots: dict[int, int]) -> pa.RecordBatch:
    links = [(x, r) for x, r in roots.items() if x != r]
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["u", "v"])


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by one link from each item to the least it reaches there."""
    for batch in batches:
        yield _links(union_find(_pairs(batch)))


def _whole_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _links(union_find(pair for batch in batches for pair in _pairs(batch)))


def _written(frame: DataFrame, path: str) -> DataFrame:
    """The frame from a table: joined as it is read, so that Spark can split a frequent key."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def components(links: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for all nodes with links.

    ``links`` has two columns of ids. Tasks join the links they have by union-find, which ends it
    once ``max_links`` or fewer are left. While there are more, every node hands its neighbours on to the least of them, until each node's only link leads
    to its component's least node. A node's neighbours are never gathered in one place: only
    their minimum is, and joined back. Each round is written out, which cuts the lineage.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    a, b = links.columns
    links = links.selectExpr(f"greatest(`{a}`, `{b}`) as u", f"least(`{a}`, `{b}`) as v").where("u > v")
    current = links.mapInArrow(_local_forest, "u long, v long").distinct()
    turn = 0
    while True:
        path = f"{folder}/{turn}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        if current.count() <= max_links:
            _written(current.coalesce(1).mapInArrow(_whole_forest, "u long, v long"), f"{path}-joined")
            current = spark.read.parquet(f"{path}-joined")
            return current.selectExpr("u as node", "v as component").union(current.selectExpr("v", "v").distinct())
        if current.join(current.selectExpr("v as u"), "u", "left_semi").isEmpty() and current.groupBy("u").count().where("count > 1").isEmpty():
            return current.selectExpr("u as node", "v as component").union(current.selectExpr("v", "v").distinct())
        both = current.union(current.select("v", "u"))
        least = _written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), f"{path}-least")
        large = both.where("v > u").join(least, "u").selectExpr("v as u", "least as v").distinct()
        lowest = _written(large.groupBy("u").agg(F.min("v").alias("least")), f"{path}-lowest")
        handed = large.join(lowest, "u").where("v > least").selectExpr("v as u", "least as v")
        current = handed.union(lowest.selectExpr("u", "least as v")).distinct()
        turn += 1


def in_blocks(members: DataFrame, group: str, item: str, chunks: DataFrame) -> DataFrame:
    """Deal the members of each group out so that every two of them meet in one block.

    ``chunks`` says into how many ``chunks`` each group is cut. A block holds two chunks, or one
    with itself, so its size doesn't depend on the group's. Returns ``members`` with ``chunk``,
    ``low`` and ``high``; the last two name the block within the group. Rows are partitioned and
    sorted by block.
    """
    chunk = F.pmod(F.xxhash64(item), F.col("chunks")).cast("int")
    chunks = _written(chunks, run_dir(chunks.sparkSession, "chunks"))
    cut = members.join(chunks, group).withColumn("chunk", chunk)
    blocks = F.expr("transform(sequence(0, int(chunks) - 1), x -> struct(least(chunk, x) as low, greatest(chunk, x) as high))")
    dealt = cut.select(*members.columns, "chunk", F.inline(blocks))
    return dealt.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into tables with equal keys, joining groups that batches split."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        edges = [0, *changes.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as a symmetric boolean matrix does: each row to its group's first."""
    left, rows, heads = np.ones(len(linked), dtype=bool), [], []
    for head in range(len(linked)):
        if not left[head]:
            continue
        group = np.zeros(len(linked), dtype=bool)
        front = np.array([head])
        while len(front):
            group[front] = True
            front = np.flatnonzero(linked[front].any(axis=0) & ~group)
        left &= ~group
        members = np.flatnonzero(group)[1:]
        rows.append(members)
        heads.append(np.full(len(members), head))
    return (np.concatenate(rows), np.concatenate(heads)) if rows else (np.zeros(0, int), np.zeros(0, int))
