"""Page-level views of the report archive and of landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.ranking import running_totals
from vigil.schemas import PAGE_SIZE


def page_sizes(archive: DataFrame) -> DataFrame:
    """Rows per archived page: page_offset, reports (report ids already distinct)."""
    return archive.groupBy("page_offset").agg(F.count("*").alias("reports"))


def take_pages_to_target(pages: DataFrame, target: int = 10_000) -> DataFrame:
    """Whole pages in offset order until ``target`` rows are reached or an empty page appears.

    A page is taken while the rows of the earlier taken pages total less than
    ``target``; taking stops after the first page without rows; the last
    page is not trimmed.  Columns: page_offset, reports, rows_before.
    """
    cum = running_totals(pages.select("page_offset", "reports"), "page_offset", ["reports"])
    first_empty = pages.where(F.col("reports") == 0).agg(F.min("page_offset").alias("e")).first()["e"]
    staged = cum.select(
        "page_offset", "reports", (F.col("cum_reports") - F.col("reports")).alias("rows_before")
    )
    taken = staged.where(F.col("rows_before") < target)
    if first_empty is not None:
        taken = taken.where(F.col("page_offset") <= first_empty)
    return taken.select(
        F.col("page_offset").cast("bigint"),
        F.col("reports").cast("bigint"),
        F.col("rows_before").cast("bigint"),
    )


def overlapping_pages(archive: DataFrame, landed: DataFrame, landed_sizes: DataFrame) -> DataFrame:
    """Offsets present in the archive and among landed pages, and how far reports moved.

    ``archive``: report_id, page_offset, safetyreportid, safetyreportversion
    (one row per report id).  ``landed``: page_offset, position,
    safetyreportid, safetyreportversion of the used landed files.
    ``landed_sizes``: page_offset, n_results of the used landed files.
    """
    arch_pages = page_sizes(archive).withColumnRenamed("reports", "archived_reports")
    both = arch_pages.join(
        landed_sizes.select("page_offset", F.col("n_results").cast("bigint").alias("landed_reports")),
        on="page_offset",
    )
    pair = ["page_offset", "safetyreportid", "safetyreportversion"]
    a = archive.groupBy(*pair).agg(F.min(F.col("report_id") - F.col("page_offset")).alias("apos"))
    b = landed.groupBy(*pair).agg(F.min("position").alias("lpos"))
    common = a.join(b, on=pair).select("page_offset", (F.col("lpos") - F.col("apos")).cast("int").alias("shift"))
    shifts = common.groupBy("page_offset", "shift").agg(F.count("*").alias("n"))
    per_page = shifts.groupBy("page_offset").agg(
        F.sum("n").alias("common_reports"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("shift").alias("shift"))).alias("mode"),
    )
    return both.join(per_page, on="page_offset", how="left").select(
        "page_offset",
        "archived_reports",
        "landed_reports",
        F.coalesce("common_reports", F.lit(0)).cast("bigint").alias("common_reports"),
        F.col("mode.shift").alias("shift"),
    )


def missing_page_ranges(held: DataFrame, failed: DataFrame, page_size: int = PAGE_SIZE, block_pages: int = 100_000) -> DataFrame:
    """Unbroken runs of page offsets that nothing holds, up to the greatest held one.

    ``held`` and ``failed`` have ``page_offset``: offsets with a page, and those of files that could
    not be read. Columns: first_offset, last_offset, pages, failed_files (files within the run).
    Offsets are ordered within blocks of ``block_pages`` pages, and each block takes over the last
    held offset before it.
    """
    end = held.agg(F.expr(f"(max(page_offset) div {page_size} + 1) * {page_size}").alias("page_offset"))
    whole = held.select("page_offset").where(f"page_offset >= 0 and page_offset % {page_size} = 0").distinct()
    marks = whole.union(end.where("page_offset > 0")).select("page_offset", F.col("page_offset").alias("held"))
    marks = marks.union(failed.select("page_offset", F.lit(None).cast("bigint")))
    marks = marks.withColumn("block", F.expr(f"page_offset div {page_size * block_pages}"))

    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = marks.groupBy("block").agg(F.max("held").alias("last"))  # one row for many pages
    blocks = blocks.select("block", F.max("last").over(earlier.orderBy("block")).alias("carried"))
    before = F.max("held").over(earlier.partitionBy("block").orderBy("page_offset"))
    placed = marks.withColumn("before", before).join(F.broadcast(blocks), "block")
    placed = placed.select("page_offset", "held", F.coalesce("before", "carried", F.lit(-page_size)).alias("before"))

    gaps = placed.where(F.col("held") - F.col("before") > page_size).select(
        "before", (F.col("before") + page_size).alias("first_offset"), (F.col("held") - page_size).alias("last_offset")
    )
    inside = placed.where("held is null").select("before", "page_offset").join(gaps, "before")
    files = inside.where("page_offset between first_offset and last_offset").groupBy("before").agg(F.count("*").alias("files"))
    return gaps.join(files, "before", "left").select(
        "first_offset", "last_offset",
        F.expr(f"(last_offset - first_offset) div {page_size} + 1").alias("pages"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("failed_files"),
    )
