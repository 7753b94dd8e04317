"""Follow-up versions of reports, and the newest version of each case."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def follow_up_versions(sightings: DataFrame) -> DataFrame:
    """Report numbers seen in several versions: the one to keep and how many it supersedes.

    ``sightings`` has safetyreportid and safetyreportversion; rows with a null in either are
    ignored, and repeated sightings of a version count once.
    """
    known = sightings.where("safetyreportid is not null and safetyreportversion is not null")
    seen = known.groupBy("safetyreportid").agg(
        F.max("safetyreportversion").alias("kept_version"),
        (F.count_distinct("safetyreportversion") - 1).alias("superseded_versions"),
    )
    return seen.where("superseded_versions > 0")


def newest_versions(reports: DataFrame) -> DataFrame:
    """One row per safetyreportid: the highest version, then the latest landed_at, then the greatest report_id.

    A report without a number is a case of its own.
    """
    own = F.when(F.col("safetyreportid").isNull(), F.col("report_id"))
    newest = Window.partitionBy("safetyreportid", own).orderBy(
        F.desc_nulls_last("safetyreportversion"), F.desc_nulls_last("landed_at"), F.desc("report_id")
    )
    return reports.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")


def moved_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Reports that a merge added, moved to other ids or lost.

    Both tables have report_id, safetyreportid and safetyreportversion; the last two name a report,
    and rows with a null there are ignored. A report may have several ids. Listed are those whose
    ids differ, with the least id before and after.
    """
    name = ["safetyreportid", "safetyreportversion"]
    both = before.select(*name, "report_id", F.lit(True).alias("old")).union(after.select(*name, "report_id", F.lit(False)))
    places = both.where("safetyreportid is not null and safetyreportversion is not null").groupBy(*name, "report_id").agg(
        F.bool_or("old").alias("old"), F.bool_or(~F.col("old")).alias("new")
    )
    found = places.groupBy(*name).agg(
        F.min(F.when(F.col("old"), F.col("report_id"))).alias("old_report_id"),
        F.min(F.when(F.col("new"), F.col("report_id"))).alias("new_report_id"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"),
    )
    change = F.when(F.col("old_report_id").isNull(), "added").when(F.col("new_report_id").isNull(), "lost").otherwise("moved")
    return found.where("differs").select(*name, change.alias("change"), "old_report_id", "new_report_id")
