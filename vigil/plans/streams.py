"""Streaming jobs over a folder's landed report pages.

The landed-file table is read as a file stream and processed to the end
(``availableNow``); the returned table is the one the stream keeps. A job given the
``work_dir`` of an earlier run goes on from there and reads only files that are new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vigil.plans.tables import SourceTables
from vigil.schemas import DATASET_COLUMNS
from vigil.session import run_dir
from vigil.streaming import ingest as S


def _landed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.table_stream(spark, tables_dir, "report_pages.parquet")


def _write_unused(spark: SparkSession, log_dir: str, work: str) -> None:
    """List the files not used so far, in a folder of this run's own."""
    S.unused_files(spark, log_dir).write.parquet(f"{work}/quarantine/{uuid.uuid4().hex}")


def incremental_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Raw feature table kept by the resumable stream of landed report files."""
    work = work_dir or run_dir(spark, "incremental_ingest")
    S.start_incremental_ingest(_landed_stream(spark, tables_dir), f"{work}/raw_features", f"{work}/checkpoint").awaitTermination()
    _write_unused(spark, f"{work}/raw_features", work)
    return S.read_page_table(spark, f"{work}/raw_features", S.RAW_COLUMNS)


def streaming_enriched_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Enriched table kept by the stream, which also grows the flag cache."""
    return enriched_pages(spark, tables_dir, [], work_dir)


def enriched_pages(spark: SparkSession, tables_dir: str, more_columns: list[str], work_dir: str | None = None) -> DataFrame:
    """The enriched table kept by the stream, with further columns of its reports."""
    src = SourceTables(spark, tables_dir)
    work = work_dir or run_dir(spark, "streaming_enriched_ingest")
    query = S.start_enriched_ingest(
        _landed_stream(spark, tables_dir), src.label_pages(), src.flag_cache(), work
    )
    query.awaitTermination()
    _write_unused(spark, f"{work}/enriched", work)
    return S.read_page_table(spark, f"{work}/enriched", ["report_id", *more_columns, *DATASET_COLUMNS])


def streaming_class_distribution(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current reports per target class over the stream of landed report files."""
    work = work_dir or run_dir(spark, "streaming_class_distribution")
    query = S.start_class_counts(_landed_stream(spark, tables_dir), work)
    query.awaitTermination()
    return S.current_class_counts(spark, work)
