"""The paged report archive: one Parquet partition per page offset.

A page is replaced whole: landed pages are written with dynamic partition
overwrite, so only their offsets' partitions change and every other page
keeps its files.  A page that landed empty is stored as one marker row with
a null ``position``, so it still replaces the older page; readers drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.schemas import REPORT_FIELDS
from vigil.session import session_setting

# Columns of an archive row besides the nested report fields.
PAGE_COLUMNS = ["report_id", "page_offset", "position", "source", "landed_at"]
# Setting for the largest number of tasks that list a table's folders.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def archive_rows(reports: DataFrame, source: str) -> DataFrame:
    """Shape report rows (one per report id, or page markers) as archive rows."""
    position = (
        F.col("position") if "position" in reports.columns else (F.col("report_id") - F.col("page_offset"))
    )
    return reports.select(
        "report_id",
        "page_offset",
        position.cast("int").alias("position"),
        F.lit(source).alias("source"),
        "landed_at",
        *REPORT_FIELDS,
    )


def write_pages(rows: DataFrame, archive_dir: str) -> None:
    """Replace the pages present in ``rows``; other pages keep their files.

    ``rows`` should already be hash-partitioned by ``page_offset`` (the copy
    choice and the latest-file choice both are), so each page is written by
    one task as one file.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("page_offset")
        .parquet(archive_dir)
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report rows of an archive written by :func:`write_pages` (markers dropped).

    Spark lists each folder in a task of its own and sends every task the
    whole list of folders, so that listing all pages would take a time that
    grows with their square.  Here a few tasks share the folders.
    """
    with session_setting(spark, LISTING_TASKS, str(spark.sparkContext.defaultParallelism)):
        found = spark.read.parquet(archive_dir)
    rows = found.where(F.col("position").isNotNull())
    return rows.withColumn("page_offset", F.col("page_offset").cast("bigint"))
