"""CSV interchange of the feature tables.

Files carry a header and no index column; a null is an empty field and an
empty string is written quoted, so the two stay distinct on the way back.
Spaces at a value's edges, line breaks, quotes and backslashes come back as they were.
Codes stay text, so '048' keeps its zeros and the country 'NA' is not null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker the reader treats as null; unquoted empty fields read as it, quoted
# empty fields as the empty string.
_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header (one folder of part files)."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema.

    Fails when the path is absent.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", _NULL_MARKER)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def pack_keys(keys_col: str = "drug_keys") -> F.Column:
    """Pipe-join a key list for CSV; no keys give the empty string."""
    return F.array_join(F.col(keys_col), "|")


def unpack_keys(packed: F.Column) -> F.Column:
    """Split a pipe-joined key list, trimming parts and dropping empty ones."""
    parts = F.transform(F.split(packed, r"\|"), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != F.lit(""))
