"""Jobs on the drug keys of the archived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import enrich as E
from vigil.operators import features as FE
from vigil.operators import labels as L
from vigil.plans.tables import SourceTables
from vigil.sources.csv_io import pack_keys, unpack_keys
from vigil.sources.flag_cache import write_flag_cache
from vigil.sources.landed import explode_label_pages, file_status, quarantine, scan_label_docs
from vigil.session import run_dir


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.extract_report_features(SourceTables(spark, tables_dir).reports())


def extract_report_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature row of each distinct archived report, with its drug keys."""
    return _features(spark, tables_dir)


def drug_entry_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best normalized name key of every drug entry of every archived report."""
    return FE.drug_entry_keys(SourceTables(spark, tables_dir).reports()).drop("candidate")


def report_drug_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered distinct drug keys of each archived report."""
    return FE.report_drug_keys(SourceTables(spark, tables_dir).reports())


def drug_name_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw name text to key, with how many drug entries use it."""
    entries = FE.drug_entry_keys(SourceTables(spark, tables_dir).reports())
    return (
        entries.where(F.col("candidate").isNotNull())
        .groupBy(F.col("candidate").alias("raw_name"))
        .agg(F.min("drug_key").alias("drug_key"), F.count("*").alias("entries"))
    )


def drug_report_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge from each drug key to the reports that carry it."""
    return E.drug_report_index(_features(spark, tables_dir))


def key_report_counts(index: DataFrame) -> DataFrame:
    """Reports per key; keys are distinct per report, so a plain count suffices."""
    return index.groupBy("drug_key").agg(F.count("*").alias("reports"))


def top_drug_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys carried by the most reports (ties: key ascending)."""
    counts = key_report_counts(E.drug_report_index(_features(spark, tables_dir)))
    top = counts.orderBy(F.col("reports").desc(), F.col("drug_key").asc()).limit(k)
    w = Window.orderBy(F.col("reports").desc(), F.col("drug_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "drug_key", "reports")


def approx_top_drug_keys(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys carried by at least ``min_share`` of the reports, with counts and shares.

    Counts are exact: the grouped count aggregates map-side, so its shuffle
    holds one row per key and partition whatever the skew, which meets any
    error bound at the cost of one small exchange.
    """
    features = _features(spark, tables_dir)
    n = features.agg(F.count("*").alias("n"))
    counts = key_report_counts(E.drug_report_index(features))
    with_n = counts.withColumn("_k", F.lit(1)).join(
        F.broadcast(n.withColumn("_k", F.lit(1))), on="_k"
    )
    return with_n.where(F.col("reports") >= F.col("n") * min_share).select(
        "drug_key", "reports", (F.col("reports") / F.col("n")).alias("share")
    )


def approx_distinct_drug_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct non-empty report keys."""
    index = E.drug_report_index(_features(spark, tables_dir))
    return index.agg(F.approx_count_distinct("drug_key", rsd).cast("double").alias("distinct_keys"))


def drug_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct report keys, those already cached and those needing a lookup."""
    src = SourceTables(spark, tables_dir)
    keys = E.distinct_report_keys(_features(spark, tables_dir))
    return E.drug_key_coverage(keys, src.flag_cache())


def uncached_drug_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct report keys absent from the flag cache."""
    src = SourceTables(spark, tables_dir)
    keys = E.distinct_report_keys(_features(spark, tables_dir))
    return E.uncached_drug_keys(keys, src.flag_cache())


def pack_drug_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's keys pipe-joined for CSV, and split back."""
    keys = FE.report_drug_keys(SourceTables(spark, tables_dir).reports())
    return keys.select("report_id", pack_keys().alias("packed")).withColumn("unpacked", unpack_keys(F.col("packed")))


# ------------------------------------------------------------------ labels


def scan_label_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per label document of the usable landed label files; the others are listed in a quarantine table."""
    files = SourceTables(spark, tables_dir).label_pages()
    unusable = quarantine(file_status(explode_label_pages(files)), "label_pages")
    unusable.write.mode("errorifexists").parquet(f"{run_dir(spark, 'scan_label_docs')}/quarantine")
    return scan_label_docs(files)


def label_warning_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxed-warning decision of every label document."""
    return L.label_warning_flags(scan_label_docs(SourceTables(spark, tables_dir).label_pages()))


def _report_key_matches(spark: SparkSession, tables_dir: str, phrases: bool = False) -> DataFrame:
    src = SourceTables(spark, tables_dir)
    keys = E.distinct_report_keys(_features(spark, tables_dir))
    return L.match_drug_labels(keys, scan_label_docs(src.label_pages()), phrases=phrases)


def match_drug_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label that decides each distinct report key (exact name match)."""
    return _report_key_matches(spark, tables_dir).drop("warned_label_id")


def label_phrase_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deciding label when a key may match a run of words inside a label name."""
    return _report_key_matches(spark, tables_dir, phrases=True).drop("warned_label_id")


def label_match_priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys matched per name priority, and how many of those carry a warning."""
    return L.label_match_priority_counts(_report_key_matches(spark, tables_dir))


def priority_masked_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys left unflagged although a lower-priority matching label has a warning."""
    return L.priority_masked_warnings(_report_key_matches(spark, tables_dir))


def cache_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache entries that disagree with today's label decision."""
    src = SourceTables(spark, tables_dir)
    cache = src.flag_cache()
    matches = L.match_drug_labels(cache.select("drug_key"), scan_label_docs(src.label_pages()))
    index = E.drug_report_index(_features(spark, tables_dir))
    return E.cache_label_conflicts(cache, matches, index)


def refresh_flag_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshed cache, written as a new table and read back."""
    src = SourceTables(spark, tables_dir)
    cache = src.flag_cache()
    keys = E.distinct_report_keys(_features(spark, tables_dir))
    matches = L.match_drug_labels(E.uncached_drug_keys(keys, cache), scan_label_docs(src.label_pages()))
    path = f"{run_dir(spark, 'refresh_flag_cache')}/flag_cache"
    write_flag_cache(E.refresh_flag_cache(cache, keys, matches), path)
    return spark.read.parquet(path).select("drug_key", "flag", "source")
