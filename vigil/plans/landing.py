"""Jobs over landed report pages and the paged archive.

Landed bodies are parsed once per job: the element rows (already flattened
to features, or converted to the archive form) are written to the run
folder, and the quarantine list, the choice of the latest file per offset
and the outputs are computed from that staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import paging as P
from vigil.operators.features import copy_order, flatten_reports, latest_copy
from vigil.plans.tables import SourceTables
from vigil.schemas import DATASET_COLUMNS
from vigil.session import bounded_broadcast, run_dir
from vigil.sources import landed as LD
from vigil.sources.archive import archive_rows, read_archive, write_pages

# Largest set of landed page offsets joined by broadcast.
MAX_BROADCAST_PAGES = 5_000_000

ROW_COLUMNS = ["path", "landed_at", "page_offset", "reason", "n_results", "position", "report_id"]


def stage_landed_features(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Parse landed report files once into flattened element rows, written and read back."""
    rows = LD.landed_report_rows(LD.explode_report_pages(files))
    flat = flatten_reports(rows, keep=ROW_COLUMNS)
    path = f"{out_dir}/landed_rows"
    flat.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def raw_feature_rows(current: DataFrame) -> DataFrame:
    """Raw feature table columns from current element rows."""
    return current.select("report_id", "page_offset", *DATASET_COLUMNS, "drug_keys")


def ingest_landed(spark: SparkSession, files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the quarantine list and the raw feature table of landed report files.

    Returns (raw features, file status), both read back from ``out_dir``.
    """
    staged = stage_landed_features(spark, files, out_dir)
    status = LD.file_status(staged)
    status.write.mode("errorifexists").parquet(f"{out_dir}/file_status")
    status = spark.read.parquet(f"{out_dir}/file_status")
    LD.quarantine(status, "report_pages").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    raw_feature_rows(LD.current_elements(staged)).write.mode("errorifexists").parquet(
        f"{out_dir}/raw_features"
    )
    return spark.read.parquet(f"{out_dir}/raw_features"), status


def ingest_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feature table of the landed report pages: one row per landed report."""
    files = SourceTables(spark, tables_dir).report_pages()
    features, _ = ingest_landed(spark, files, run_dir(spark, "ingest_report_pages"))
    return features


def scan_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scan of the usable landed report files, superseded files included."""
    return LD.scan_report_pages(SourceTables(spark, tables_dir).report_pages())


def invalid_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of landed report and label files, written and read back."""
    src = SourceTables(spark, tables_dir)
    path = f"{run_dir(spark, 'invalid_landed_files')}/quarantine"
    LD.invalid_landed_files(src.report_pages(), src.label_pages()).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and reports saved so far and the next offset to request."""
    files = SourceTables(spark, tables_dir).report_pages()
    return LD.ingest_progress(LD.report_file_status(files))


def take_pages_to_target(spark: SparkSession, tables_dir: str, target: int = 10_000) -> DataFrame:
    """Whole archived pages in offset order until the row target is reached."""
    reports = SourceTables(spark, tables_dir).reports()
    one = latest_copy(reports.select("report_id", "page_offset", "landed_at"))
    return P.take_pages_to_target(P.page_sizes(one), target)


def _landed_current(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Current landed pages in archive form (empty pages as markers), written and read back."""
    rows = LD.landed_report_rows(LD.explode_report_pages(files))
    current = LD.current_elements(rows, keep_empty_pages=True)
    path = f"{out_dir}/landed_pages"
    archive_rows(current, "landed").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_archive(spark: SparkSession, reports: DataFrame, files: DataFrame, out_dir: str) -> str:
    """Load the archive as pages, then upsert the landed pages into it.

    Returns the archive folder.  Applying the same landed pages again
    rewrites the same partitions with the same rows.
    """
    archive_dir = f"{out_dir}/archive"
    archived = archive_rows(
        latest_copy(reports.withColumn("copy_order", copy_order()).repartition("page_offset"), key=["page_offset", "report_id"]), "archive"
    )
    write_pages(archived, archive_dir)
    landed = _landed_current(spark, files, out_dir)
    write_pages(landed, archive_dir)
    return archive_dir


def archive_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged paged archive: a landed page replaces the archived page with its offset."""
    src = SourceTables(spark, tables_dir)
    archive_dir = merge_archive(spark, src.reports(), src.report_pages(), run_dir(spark, "archive"))
    return read_archive(spark, archive_dir).select(
        "report_id", "page_offset", "safetyreportid", "safetyreportversion", "source", "landed_at"
    )


def overlapping_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets both archived and landed, with report counts and the typical shift."""
    src = SourceTables(spark, tables_dir)
    archive = latest_copy(
        src.reports().select("report_id", "page_offset", "landed_at", "safetyreportid", "safetyreportversion")
    )
    rows = LD.explode_report_pages(src.report_pages())
    status = LD.file_status(rows)
    used = status.where(F.col("reason").isNull()).select("page_offset", "n_results")
    landed = LD.current_elements(rows).select(
        "page_offset",
        "position",
        F.col("element.safetyreportid").alias("safetyreportid"),
        LD.integer_text_value(F.col("element.safetyreportversion")).alias("safetyreportversion"),
    )
    return P.overlapping_pages(archive, landed, used)
