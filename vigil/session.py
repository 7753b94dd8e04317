"""Session helpers: a shared work folder and small size checks.

Jobs write the tables they are asked to produce (caches, final datasets,
quarantine lists) and the tables they reuse under the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage;
only a local session may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vigil-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/vigil/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session within a ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``small`` only when it holds at most ``max_rows`` rows.

    The count is an action on ``small``; call this on tables that were just
    written or read from storage so the count is cheap and the bound is a
    measured fact rather than a guess.  Above the bound the table is joined
    by shuffle, where adaptive execution splits skewed keys.
    """
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing only what this write produces."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
