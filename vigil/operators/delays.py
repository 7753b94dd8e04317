"""How long patients had been taking a drug when their report arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.features import copy_order, latest_copy, with_drug_entries

# Eight digits; the year 0000 is none.
DATE_TEXT = r"^(?!0000)[0-9]{8}\z"


def date_value(text: Column) -> Column:
    """The date that a text writes as YYYYMMDD, else null ('20230230', ' 20230101' and null give null)."""
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(DATE_TEXT), parts.try_cast("date"))


def drug_start_delays(reports: DataFrame) -> DataFrame:
    """Exact quartiles of the days from a drug's start to the report's arrival, per drug key.

    A report gives one delay for each of its keys: from the earliest start that is not after its
    arrival. Equal delays of a drug are counted before its quartiles are taken, so a drug that a
    third of all reports carry costs one row for each different number of days.
    """
    staged = with_drug_entries(reports.select("report_id", "landed_at", copy_order().alias("copy_order"), "patient", "receivedate"))
    received, starts = date_value(F.col("receivedate")), F.col("patient.drug.drugstartdate")
    dated = F.transform("entries", lambda e, i: F.struct(
        e["is_suspect"].alias("is_suspect"), e["drug_key"].alias("drug_key"), F.date_diff(received, date_value(F.get(starts, i))).alias("days")
    ))
    one = latest_copy(staged.select("report_id", "landed_at", "copy_order", dated.alias("entries")))
    suspects = F.filter("entries", lambda e: e["is_suspect"])
    used = one.select("report_id", F.inline(F.when(F.size(suspects) > 0, suspects).otherwise(F.col("entries"))))
    delays = used.where("drug_key != '' and days >= 0").groupBy("report_id", "drug_key").agg(F.max("days").alias("days"))
    counts = delays.groupBy("drug_key", "days").agg(F.count("*").alias("n"))
    found = counts.groupBy("drug_key").agg(
        F.sum("n").alias("reports"), F.percentile("days", [0.25, 0.5, 0.75], F.col("n")).alias("q"), F.max("days").cast("bigint").alias("longest")
    )
    return found.select("drug_key", "reports", *[F.get("q", i).alias(name) for i, name in enumerate(("q25", "q50", "q75"))], "longest")
