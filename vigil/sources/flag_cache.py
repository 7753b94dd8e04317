"""The key-to-flag cache: saved label decisions, one row per drug key.

A cache is read, validated and extended, never rewritten in place: a refresh
writes a new table next to the old one, so a job never overwrites the cache
it is reading.  A missing cache counts as empty; a corrupt one raises.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.schemas import FLAG_CACHE_DDL


class CorruptCacheError(ValueError):
    """The flag cache cannot be trusted: bad schema, null or repeated keys, or bad flags."""


def empty_flag_cache(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FLAG_CACHE_DDL)


def validate_flag_cache(cache: DataFrame) -> DataFrame:
    """Raise :class:`CorruptCacheError` unless keys are unique and non-null and flags are 0 or 1."""
    missing = {"drug_key", "flag"} - set(cache.columns)
    if missing:
        raise CorruptCacheError(f"flag cache lacks columns {sorted(missing)}")
    row = cache.agg(
        F.count("*").alias("rows"),
        F.count_distinct("drug_key").alias("keys"),
        F.count_if(F.col("drug_key").isNull()).alias("null_keys"),
        F.count_if(~F.coalesce(F.col("flag").isin(0, 1), F.lit(False))).alias("bad_flags"),
    ).first()
    if row["null_keys"] or row["bad_flags"] or row["rows"] != row["keys"]:
        raise CorruptCacheError(
            f"flag cache is corrupt: {row['rows']} rows, {row['keys']} distinct keys, "
            f"{row['null_keys']} null keys, {row['bad_flags']} flags other than 0 or 1"
        )
    return cache


def read_flag_cache(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read a Parquet cache; a missing path gives an empty cache."""
    try:
        cache = spark.read.schema(FLAG_CACHE_DDL).parquet(path)
        if validate:
            validate_flag_cache(cache)
        return cache
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_flag_cache(spark)
        raise


def read_flag_cache_json(spark: SparkSession, path: str) -> DataFrame:
    """Import a cache saved as one JSON object from key to 0 or 1."""
    try:
        text = spark.read.option("wholetext", True).text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_flag_cache(spark)
        raise
    parsed = text.select(F.from_json("value", "map<string, int>").alias("m"), "value")
    bad = parsed.where(F.col("m").isNull()).limit(1).count()
    if bad:
        raise CorruptCacheError(f"flag cache {path} is not a JSON object of flags")
    cache = parsed.select(F.explode("m").alias("drug_key", "flag")).select(
        "drug_key", F.col("flag").cast("int").alias("flag"), F.current_timestamp().alias("cached_at")
    )
    return validate_flag_cache(cache)


def write_flag_cache(cache: DataFrame, path: str) -> None:
    """Write a cache table to a new path (never the one being read).

    Entries without a ``cached_at`` are stamped with the current time.
    """
    stamp = F.col("cached_at") if "cached_at" in cache.columns else F.lit(None).cast("timestamp")
    columns = [
        F.col("drug_key"),
        F.col("flag").cast("int").alias("flag"),
        F.coalesce(stamp, F.current_timestamp()).alias("cached_at"),
    ]
    if "source" in cache.columns:
        columns.append(F.col("source"))
    cache.select(*columns).write.mode("errorifexists").parquet(path)
