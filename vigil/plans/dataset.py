"""The enriched adverse-event dataset and the jobs built directly on it.

``enrich`` is the core job: flatten the archive once, refresh the flag cache
with label decisions for the keys it does not know, back-fill the
boxed-warning flag and write the final table.  The feature rows are
persisted for the two passes that use them (key collection and back-fill),
so the archive is scanned once and the back-fill join reuses the
``report_id`` partitioning of the copy choice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import enrich as E
from vigil.operators.features import extract_report_features
from vigil.operators.labels import match_drug_labels
from vigil.operators.profile import hospitalization_by_flag
from vigil.plans.tables import SourceTables
from vigil.schemas import DATASET_COLUMNS, TARGET_COLUMN
from vigil.session import run_dir
from vigil.sources.flag_cache import write_flag_cache
from vigil.sources.landed import scan_label_docs


@dataclass
class EnrichedTables:
    """Paths and tables written by one enrichment run."""

    out_dir: str
    features: DataFrame
    dataset: DataFrame
    flags: DataFrame


def enrich(
    spark: SparkSession,
    features: DataFrame,
    label_files: DataFrame,
    cache: DataFrame,
    out_dir: str,
    max_broadcast_keys: int = E.MAX_BROADCAST_KEYS,
) -> EnrichedTables:
    """Write the raw feature table, refresh and write the flag cache, back-fill
    and write the final table.

    ``features`` are feature rows with ``drug_keys`` (one per report id).
    Writes ``<out_dir>/features``, ``<out_dir>/flag_cache`` and
    ``<out_dir>/dataset``.
    """
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features.write.mode("errorifexists").parquet(f"{out_dir}/features")
        keys = E.distinct_report_keys(features)
        new_keys = E.uncached_drug_keys(keys, cache)
        matches = match_drug_labels(new_keys, scan_label_docs(label_files))
        write_flag_cache(E.refresh_flag_cache(cache, keys, matches), f"{out_dir}/flag_cache")
        flags = spark.read.parquet(f"{out_dir}/flag_cache")
        dataset = E.backfill_boxed_warning(features, flags, max_broadcast_keys)
        dataset.write.mode("errorifexists").parquet(f"{out_dir}/dataset")
    finally:
        features.unpersist()
    return EnrichedTables(
        out_dir,
        spark.read.parquet(f"{out_dir}/features"),
        spark.read.parquet(f"{out_dir}/dataset"),
        flags,
    )


def enriched_tables(spark: SparkSession, tables_dir: str) -> EnrichedTables:
    """Run the enrichment over the archive of ``tables_dir``."""
    src = SourceTables(spark, tables_dir)
    out = run_dir(spark, "enrich")
    return enrich(spark, extract_report_features(src.reports()), src.label_pages(), src.flag_cache(), out)


def enrich_boxed_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final dataset: report_id and the twelve columns, boxed-warning flag back-filled."""
    return enriched_tables(spark, tables_dir).dataset.select("report_id", *DATASET_COLUMNS)


def final_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve dataset columns without report_id, as the profiling jobs read them."""
    return enrich_boxed_warning(spark, tables_dir).select(*DATASET_COLUMNS)


def hospitalization_by_boxed_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and hospitalizations per value of the boxed-warning flag."""
    return hospitalization_by_flag(enrich_boxed_warning(spark, tables_dir))


def drug_hospitalization_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drug key: reports carrying it, hospitalized among them, rate and the key's flag.

    The target does not change with enrichment, so the counts come from the
    raw feature table; the grouped count aggregates map-side, so the hot key
    costs no more than any other.
    """
    run = enriched_tables(spark, tables_dir)
    per_key = (
        run.features.select(TARGET_COLUMN, F.explode("drug_keys").alias("drug_key"))
        .groupBy("drug_key")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col(TARGET_COLUMN) == 1).alias("hospitalized"),
        )
    )
    return per_key.join(run.flags.select("drug_key", "flag"), on="drug_key", how="left").select(
        "drug_key",
        "reports",
        "hospitalized",
        (F.col("hospitalized") / F.col("reports")).alias("rate"),
        F.coalesce("flag", F.lit(0)).cast("int").alias("flag"),
    )
