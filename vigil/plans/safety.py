"""Jobs on drugs and reactions reported together, drug start dates, report versions and missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import delays, enrich, features, labels, paging, signals, versions
from vigil.plans.export import collect_dataset
from vigil.plans.landing import MAX_BROADCAST_PAGES
from vigil.plans.tables import SourceTables
from vigil.schemas import DATASET_COLUMNS
from vigil.session import bounded_broadcast, run_dir
from vigil.sources import landed


def reaction_term_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitalization rate of the reports that name each reaction term."""
    return signals.reaction_term_rates(signals.report_terms(SourceTables(spark, tables_dir).reports()))


def drug_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of suspect drugs and the number of reports that carry both."""
    return signals.drug_pair_counts(features.report_drug_keys(SourceTables(spark, tables_dir).reports()))


def _stored_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs and reactions of each report, written and read back."""
    path = f"{run_dir(spark, 'report_terms')}/terms"
    signals.report_terms(SourceTables(spark, tables_dir).reports()).write.parquet(path)
    return spark.read.parquet(path)


def drug_reaction_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often each reaction is reported with a drug than without it."""
    return signals.drug_reaction_signals(_stored_terms(spark, tables_dir))


def drug_interaction_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reactions reported more often when two drugs are taken together than with either alone."""
    return signals.drug_interaction_signals(_stored_terms(spark, tables_dir))


def unwarned_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reactions reported with a drug although the warnings on its label don't name them."""
    terms = _stored_terms(spark, tables_dir)
    path = f"{run_dir(spark, 'unwarned_reactions')}/labels"
    landed.scan_label_texts(SourceTables(spark, tables_dir).label_pages()).write.parquet(path)
    texts = spark.read.parquet(path)
    return signals.unwarned_reactions(terms, labels.match_drug_labels(enrich.distinct_report_keys(terms), texts), texts)


def drug_start_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the days for which patients had taken each drug when their report arrived."""
    return delays.drug_start_delays(SourceTables(spark, tables_dir).reports())


def archive_merge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that merging the landed pages into the archive adds, moves or loses.

    Only ids and report numbers are compared; no archive is written.
    """
    source = SourceTables(spark, tables_dir)
    numbers = ["safetyreportid", "safetyreportversion"]
    ordered = source.reports().withColumn("copy_order", features.copy_order())
    before = features.latest_copy(ordered.select("report_id", "page_offset", *numbers, "landed_at", "copy_order"))
    path = f"{run_dir(spark, 'archive_merge_changes')}/landed"
    pages = landed.current_elements(landed.explode_report_pages(source.report_pages()), keep_empty_pages=True)
    landed.landed_report_rows(pages).select("report_id", "page_offset", *numbers).write.parquet(path)
    new = spark.read.parquet(path)
    replaced = bounded_broadcast(new.select("page_offset").distinct(), MAX_BROADCAST_PAGES)
    after = before.join(replaced, "page_offset", "left_anti").select("report_id", *numbers)
    return versions.moved_reports(before, after.union(new.where("report_id is not null").select("report_id", *numbers)))


def follow_up_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers seen in several versions across the archive and all landed pages."""
    source = SourceTables(spark, tables_dir)
    columns = ["safetyreportid", "safetyreportversion"]
    found = landed.scan_report_pages(source.report_pages()).select(columns)
    return versions.follow_up_versions(source.reports().select(columns).union(found))


def missing_page_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of page offsets that collection must request again."""
    source = SourceTables(spark, tables_dir)
    path = f"{run_dir(spark, 'missing_page_ranges')}/file_status"
    landed.report_file_status(source.report_pages()).select("page_offset", "reason").write.parquet(path)
    status = spark.read.parquet(path)
    held = source.reports().select("page_offset").union(status.where("reason is null").select("page_offset"))
    return paging.missing_page_ranges(held, status.where("reason in ('json', 'no_results')"))


def current_case_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final dataset with the newest version of each case only, written and read back."""
    run = collect_dataset(spark, tables_dir)
    numbers = ["safetyreportid", "safetyreportversion"]
    reports = run.features.select("report_id", *numbers, "landed_at")
    cases = versions.newest_versions(reports).drop("landed_at").join(run.dataset, "report_id")
    cases.select("report_id", *numbers, *[F.col(c) for c in DATASET_COLUMNS]).write.parquet(f"{run.out_dir}/cases")
    return spark.read.parquet(f"{run.out_dir}/cases")
