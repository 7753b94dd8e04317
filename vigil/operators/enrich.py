"""Boxed-warning enrichment: drug-key index, flag cache refresh and back-fill.

A drug key's flag is its cached value when the key is cached (zeros included;
stored decisions are never re-decided), else the warning of its deciding
label, else 0.  A report is flagged when any of its drug keys is flagged.

Plan shape: the report-key bridge is exploded from the feature rows, which
are already hash-partitioned by ``report_id``; the flagged keys are joined to
it by broadcast when their measured count allows, so that neither the hot
drug key nor the join back to the features needs another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.schemas import DATASET_COLUMNS
from vigil.session import bounded_broadcast

# Largest flag table joined by broadcast; beyond it the join shuffles and
# adaptive execution splits the hot keys.
MAX_BROADCAST_KEYS = 2_000_000


def drug_report_index(features: DataFrame) -> DataFrame:
    """Bridge (drug_key, report_id, key_position) from each report's drug keys."""
    return features.select(
        "report_id", F.posexplode("drug_keys").alias("key_position", "drug_key")
    ).select("drug_key", "report_id", F.col("key_position").cast("int").alias("key_position"))


def distinct_report_keys(features: DataFrame) -> DataFrame:
    """Distinct non-empty drug keys carried by any report."""
    return features.select(F.explode("drug_keys").alias("drug_key")).distinct()


def cache_keys(cache: DataFrame) -> DataFrame:
    return cache.select("drug_key").distinct()


def uncached_drug_keys(keys: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct report keys equal to no cached key (exact comparison)."""
    return keys.join(cache_keys(cache), on="drug_key", how="left_anti")


def drug_key_coverage(keys: DataFrame, cache: DataFrame) -> DataFrame:
    """distinct_keys, cached_keys, uncached_keys over the distinct report keys."""
    marked = keys.join(
        cache_keys(cache).withColumn("_cached", F.lit(True)), on="drug_key", how="left"
    )
    return marked.agg(
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_cached").isNotNull()).alias("cached_keys"),
        F.count_if(F.col("_cached").isNull()).alias("uncached_keys"),
    )


def refresh_flag_cache(cache: DataFrame, keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Every stored entry unchanged (source 'cache') plus a label decision for
    each uncached report key (source 'lookup'; no matching label gives 0).

    ``matches`` holds the label decision (``warning``) of at least every
    uncached key.  Running the refresh again on its output adds nothing.
    """
    stamp = F.col("cached_at") if "cached_at" in cache.columns else F.lit(None).cast("timestamp")
    stored = cache.select(
        "drug_key",
        F.col("flag").cast("int").alias("flag"),
        F.lit("cache").alias("source"),
        stamp.alias("cached_at"),
    )
    new = uncached_drug_keys(keys, cache).join(
        matches.select("drug_key", "warning"), on="drug_key", how="left"
    )
    looked_up = new.select(
        "drug_key",
        F.coalesce(F.col("warning"), F.lit(0)).cast("int").alias("flag"),
        F.lit("lookup").alias("source"),
        F.current_timestamp().alias("cached_at"),
    )
    return stored.unionByName(looked_up)


def cache_label_conflicts(
    cache: DataFrame, cache_matches: DataFrame, index: DataFrame
) -> DataFrame:
    """Cache entries whose flag differs from today's label decision, with the
    number of reports carrying each such key."""
    decided = cache.select("drug_key", F.col("flag").alias("cached_flag")).join(
        cache_matches.select("drug_key", "warning"), on="drug_key", how="left"
    ).select(
        "drug_key", "cached_flag", F.coalesce("warning", F.lit(0)).cast("int").alias("label_flag")
    )
    conflicts = decided.where(F.col("cached_flag") != F.col("label_flag"))
    # Counted before the join, so a frequent key is one row there.
    carried = index.groupBy("drug_key").agg(F.count("*").alias("reports"))
    return conflicts.join(carried, on="drug_key", how="left").select(
        "drug_key",
        F.col("cached_flag").cast("int").alias("cached_flag"),
        "label_flag",
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
    )


def backfill_boxed_warning(
    features: DataFrame, flags: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """The final dataset: report_id and the twelve columns, flag back-filled.

    Only 0 turns into 1; every report keeps its row and its other values.
    ``flags`` is the refreshed key-to-flag table; read it from storage so the
    size check is cheap.
    """
    flagged = bounded_broadcast(
        flags.where(F.col("flag") == 1).select("drug_key").distinct(), max_broadcast_keys
    )
    hits = (
        features.select("report_id", F.explode("drug_keys").alias("drug_key"))
        .join(flagged, on="drug_key", how="left_semi")
        .groupBy("report_id")
        .agg(F.lit(1).alias("_hit"))
    )
    joined = features.join(hits, on="report_id", how="left")
    return joined.select(
        "report_id",
        *[
            (F.coalesce(F.col("_hit"), F.col(c)).cast("int").alias(c) if c == "has_black_box_warning" else F.col(c))
            for c in DATASET_COLUMNS
        ],
    )
