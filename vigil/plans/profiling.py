"""Profiling and quality jobs over the final dataset.

Each job profiles the twelve dataset columns (report_id left out) over a folder's tables.
Jobs whose result depends on the values of the boxed-warning flag run the enrichment first;
the others read the feature rows, which equal the final dataset but for that flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import profile as PR
from vigil.operators import quality as Q
from vigil.operators.features import extract_report_features
from vigil.plans.dataset import enrich_boxed_warning, final_dataset
from vigil.plans.tables import SourceTables
from vigil.schemas import CATEGORICAL_COLUMNS, DATASET_COLUMNS, DEFAULT_ROLES, NUMERIC_COLUMNS, TARGET_COLUMN

DESCRIBED_CATEGORIES = CATEGORICAL_COLUMNS + [TARGET_COLUMN]


def _unflagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve dataset columns with a boxed-warning flag of 0 everywhere; writes no table."""
    return extract_report_features(SourceTables(spark, tables_dir).reports()).select(*DATASET_COLUMNS)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each target class and the minority-share test."""
    return PR.class_distribution(_unflagged(spark, tables_dir))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percentage of every dataset column."""
    return PR.missing_value_profile(_unflagged(spark, tables_dir), DATASET_COLUMNS)


def columns_with_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the dataset columns that have nulls."""
    return PR.columns_with_missing(missing_value_profile(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric features."""
    return PR.describe_numeric(_unflagged(spark, tables_dir), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values, top value and frequency of the categorical columns."""
    return PR.describe_categorical(final_dataset(spark, tables_dir), DESCRIBED_CATEGORIES)


def numeric_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins and the median of each numeric feature."""
    return PR.numeric_histograms(_unflagged(spark, tables_dir), NUMERIC_COLUMNS)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve most frequent values of each categorical feature."""
    return PR.top_categories(final_dataset(spark, tables_dir), CATEGORICAL_COLUMNS)


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer code of every observed categorical value (null is -1)."""
    return PR.category_codes(final_dataset(spark, tables_dir), DESCRIBED_CATEGORIES)


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier row on all twelve columns."""
    return PR.duplicate_row_count(final_dataset(spark, tables_dir), DATASET_COLUMNS)


def duplicate_feature_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of the twelve columns shared by two or more reports."""
    return PR.duplicate_feature_groups(enrich_boxed_warning(spark, tables_dir), DATASET_COLUMNS)


def constraint_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fitness gate for classification."""
    return Q.constraint_checks(_unflagged(spark, tables_dir), DEFAULT_ROLES)


def readiness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final readiness verdict of the dataset."""
    return Q.readiness_report(final_dataset(spark, tables_dir), DEFAULT_ROLES)


def range_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the documented value domains."""
    return Q.range_consistency_checks(final_dataset(spark, tables_dir))


def approx_numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric features."""
    return PR.approx_numeric_quartiles(_unflagged(spark, tables_dir), NUMERIC_COLUMNS)


def hospitalization_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitalization rate for each value of each categorical feature."""
    return PR.hospitalization_by_category(
        enrich_boxed_warning(spark, tables_dir), CATEGORICAL_COLUMNS, TARGET_COLUMN
    )


def flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of reports flagged with a boxed-warning drug."""
    return PR.flag_rate(enrich_boxed_warning(spark, tables_dir))


def collection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection's closing summary as name-value rows."""
    return PR.collection_summary(enrich_boxed_warning(spark, tables_dir), DATASET_COLUMNS)


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role and type of every dataset column."""
    return PR.column_roles(_unflagged(spark, tables_dir), DEFAULT_ROLES)


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count per dataset column, with the row count."""
    return PR.schema_profile(_unflagged(spark, tables_dir))
