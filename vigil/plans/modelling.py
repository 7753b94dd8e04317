"""Modelling jobs over the final dataset: preparation, classifier, evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import drift
from vigil.operators import modelling as M
from vigil.operators.features import latest_copy
from vigil.operators.profile import category_codes
from vigil.operators.ranking import positions
from vigil.plans.dataset import enrich_boxed_warning
from vigil.plans.tables import SourceTables
from vigil.plans.streams import enriched_pages
from vigil.schemas import CATEGORICAL_COLUMNS, DATASET_COLUMNS, NUMERIC_COLUMNS
from vigil.session import run_dir

# F1 each collection-period fold must reach.
MIN_FOLD_F1 = 0.60


def impute_missing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final dataset with every missing feature filled."""
    return M.impute_missing_features(enrich_boxed_warning(spark, tables_dir))


def clip_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final dataset with skewed count features capped at their 99th percentile."""
    return M.clip_outliers(enrich_boxed_warning(spark, tables_dir))


def encode_categorical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal code of every categorical feature of every report."""
    dataset = enrich_boxed_warning(spark, tables_dir)
    path = f"{run_dir(spark, 'category_codes')}/codes"
    category_codes(dataset, CATEGORICAL_COLUMNS).write.mode("errorifexists").parquet(path)
    return M.encode_categories(dataset, spark.read.parquet(path))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'classifier')}/holdout_scores"
    M.hospitalization_classifier(enrich_boxed_warning(spark, tables_dir)).write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path)


def hospitalization_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out reports scored by a classifier trained on the other reports."""
    return _scored(spark, tables_dir)


def classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall, precision, F1 and PR-AUC on the held-out reports."""
    return M.classifier_evaluation(_scored(spark, tables_dir))


def new_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed reports of which the archive has no row with the same report number and version.

    One without either is always new.
    """
    known = SourceTables(spark, tables_dir).reports().select("safetyreportid", "safetyreportversion").distinct()
    landed = enriched_pages(spark, tables_dir, ["safetyreportid", "safetyreportversion"])
    return landed.join(known, ["safetyreportid", "safetyreportversion"], "left_anti")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column of the newly landed reports has moved from the archive."""
    return drift.feature_drift(enrich_boxed_warning(spark, tables_dir), new_reports(spark, tables_dir), DATASET_COLUMNS, NUMERIC_COLUMNS)


def rank_reports_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly landed reports, those likeliest to involve hospitalization first, for people to review.

    The model learns from the archive.
    """
    run = run_dir(spark, "review_list")
    # Both the scores and the list read the new reports, so the search for them runs once.
    new_reports(spark, tables_dir).write.parquet(f"{run}/new_reports")
    new = spark.read.parquet(f"{run}/new_reports")
    classifier = M.train_classifier(M.model_inputs(enrich_boxed_warning(spark, tables_dir)))
    scored = M.score(classifier, M.model_inputs(new)).select("report_id", "label", "score")
    listed = new.select("report_id", "safetyreportid").join(scored, "report_id")
    path = f"{run}/reports"
    positions(listed, [F.desc("score"), F.asc("report_id")]).write.parquet(path)
    return spark.read.parquet(path).select("report_id", "safetyreportid", "label", "score", F.col("position").cast("long").alias("position"))


def recall_threshold_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision threshold that still catches 80 percent of hospitalizations."""
    return M.recall_threshold_choice(_scored(spark, tables_dir))


def temporal_cross_validation(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Forward-chaining folds by collection time: train on earlier periods,
    test on the next one, and check that F1 stays at or above 0.60.

    The collection time of a report is when its page was fetched.  Period
    boundaries are approximate quantiles of that time.
    """
    src = SourceTables(spark, tables_dir)
    dataset = enrich_boxed_warning(spark, tables_dir)
    times = latest_copy(src.reports().select("report_id", "landed_at")).select(
        "report_id", F.unix_timestamp("landed_at").alias("t")
    )
    data = M.model_inputs(dataset).join(times, on="report_id")
    data = data.where(F.col("_label").isNotNull()).persist()
    try:
        probs = [i / (folds + 1) for i in range(1, folds + 1)]
        cuts = sorted(set(data.agg(F.percentile_approx("t", probs, 10_000).alias("q")).first()["q"] or []))
        results = []
        for i, start in enumerate(cuts):
            end = cuts[i + 1] if i + 1 < len(cuts) else None
            train = data.where(F.col("t") < start)
            test = data.where(F.col("t") >= start)
            if end is not None:
                test = test.where(F.col("t") < end)
            counts = train.agg(F.count_if(F.col("_label") == 1).alias("p"), F.count("*").alias("n")).first()
            if counts["p"] == 0 or counts["p"] == counts["n"]:
                continue
            scored = M.score(M.train_classifier(train), test)
            metrics = M.classifier_evaluation(scored)
            results.append(
                metrics.select(
                    F.lit(i + 1).alias("fold"),
                    F.timestamp_seconds(F.lit(start)).alias("test_from"),
                    (F.timestamp_seconds(F.lit(end)) if end is not None else F.lit(None).cast("timestamp")).alias("test_to"),
                    F.lit(counts["n"]).cast("bigint").alias("train_rows"),
                    F.lit(test.count()).cast("bigint").alias("test_rows"),
                    "positives", "recall", "precision", "f1", "pr_auc",
                    F.coalesce(F.col("f1") >= MIN_FOLD_F1, F.lit(False)).alias("f1_ok"),
                )
            )
        if not results:
            return spark.createDataFrame(
                [], "fold int, test_from timestamp, test_to timestamp, train_rows bigint, test_rows bigint, "
                "positives bigint, recall double, precision double, f1 double, pr_auc double, f1_ok boolean"
            )
        path = f"{run_dir(spark, 'temporal_cv')}/folds"
        reduce(DataFrame.unionByName, results).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    finally:
        data.unpersist()
