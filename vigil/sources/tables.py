"""Read the named Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.schemas import ARCHIVE_DDL, FLAG_CACHE_DDL, LANDED_FILES_DDL

TABLE_DDL = {
    "reports": ARCHIVE_DDL,
    "report_pages": LANDED_FILES_DDL,
    "label_pages": LANDED_FILES_DDL,
    "flag_cache": FLAG_CACHE_DDL,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Known tables are read with their explicit schema, so a missing column
    fails at once instead of reading as null.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    found = spark.read.parquet(path)
    if name not in TABLE_DDL:
        return found
    expected = spark.read.schema(TABLE_DDL[name]).parquet(path)
    missing = sorted(set(expected.columns) - set(found.columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return expected
