"""Export, sampling and the end-to-end collection job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.features import extract_report_features, flatten_reports
from vigil.operators.profile import collection_summary
from vigil.plans.dataset import enrich
from vigil.plans.landing import merge_archive
from vigil.plans.tables import SourceTables
from vigil.schemas import DATASET_COLUMNS, DATASET_SCHEMA
from vigil.session import run_dir
from vigil.sources.archive import read_archive
from vigil.sources.csv_io import pack_keys, read_csv, write_csv

SAMPLE_SIZE = 100
SAMPLE_SEED = 42


def seeded_sample_rows(dataset: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same for the same input and seed.

    Rows are ranked by a seeded hash of their report id, so the choice does
    not depend on partitioning; the top-``n`` runs map-side.
    """
    rank = F.xxhash64(F.lit(seed), F.col("report_id"))
    return dataset.orderBy(rank, F.col("report_id")).limit(n)


def preview(dataset: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest report id, in that order."""
    return dataset.orderBy("report_id").limit(n)


def enriched_choice(spark: SparkSession, tables_dir: str, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of the final dataset for the few report ids that ``choose`` keeps; only those reports are enriched."""
    src = SourceTables(spark, tables_dir)
    ids = [r["report_id"] for r in choose(src.reports().select("report_id").distinct()).collect()]
    chosen = extract_report_features(src.reports().where(F.col("report_id").isin(ids)))
    run = enrich(spark, chosen, src.label_pages(), src.flag_cache(), run_dir(spark, "enriched_choice"))
    return run.dataset.select("report_id", *DATASET_COLUMNS)


def seeded_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of one hundred reports, written and read back."""
    return enriched_choice(spark, tables_dir, seeded_sample_rows)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten rows of the final dataset in ingest order."""
    return preview(enriched_choice(spark, tables_dir, preview))


def export_tables(
    spark: SparkSession, features: DataFrame, dataset: DataFrame, out_dir: str
) -> DataFrame:
    """Write the raw, final and sample tables as CSV; read the final file back.

    The raw file joins drug keys with '|'.  Returns the final rows read back
    with an explicit schema.
    """
    raw = features.select("report_id", *DATASET_COLUMNS, pack_keys("drug_keys").alias("drug_keys"))
    write_csv(raw, f"{out_dir}/csv/raw")
    write_csv(dataset.select("report_id", *DATASET_COLUMNS), f"{out_dir}/csv/final")
    write_csv(seeded_sample_rows(dataset.select("report_id", *DATASET_COLUMNS)), f"{out_dir}/csv/sample")
    return read_csv(spark, f"{out_dir}/csv/final", DATASET_SCHEMA)


def export_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final dataset after a CSV round trip."""
    src = SourceTables(spark, tables_dir)
    out = run_dir(spark, "export")
    run = enrich(spark, extract_report_features(src.reports()), src.label_pages(), src.flag_cache(), out)
    return export_tables(spark, run.features, run.dataset, out)


@dataclass
class CollectionRun:
    """Outputs of one end-to-end collection run."""

    out_dir: str
    archive_dir: str
    features: DataFrame
    dataset: DataFrame
    summary: DataFrame


def collect_dataset(spark: SparkSession, tables_dir: str) -> CollectionRun:
    """Merge landed pages into the archive, extract, enrich and export.

    Writes the merged archive, the raw feature table with drug keys, the
    refreshed flag cache, the final table, the CSV files and the seeded
    sample; returns them with the collection summary.  The raw feature table
    also keeps each report's number, version and landing time.  Follow-up
    versions sharing a report number stay separate rows.
    """
    src = SourceTables(spark, tables_dir)
    out = run_dir(spark, "collect")
    archive_dir = merge_archive(spark, src.reports(), src.report_pages(), out)
    merged = read_archive(spark, archive_dir)
    features = flatten_reports(merged, keep=["report_id", "safetyreportid", "safetyreportversion", "landed_at"])
    run = enrich(spark, features, src.label_pages(), src.flag_cache(), out)
    export_tables(spark, run.features, run.dataset, out)
    seeded_sample_rows(run.dataset).write.mode("errorifexists").parquet(f"{out}/sample")
    collection_summary(run.dataset, DATASET_COLUMNS).write.mode("errorifexists").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    return CollectionRun(out, archive_dir, run.features, run.dataset.select("report_id", *DATASET_COLUMNS), summary)


def build_adverse_event_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final dataset of the merged archive."""
    return collect_dataset(spark, tables_dir).dataset
