"""Running totals over an ordered table without a single-task window.

A window ordered over a whole table runs in one task.  Instead the order
column is cut into value ranges at approximate quantiles, each range gets
its running totals from a window partitioned by range, and the totals of
the earlier ranges (one row per range, a bounded table) are added back.
Rows with equal order values always share a range, so ties are summed
together as a RANGE frame would.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import run_dir

DEFAULT_RANGES = 256


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    descending: bool = False,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows whose order value comes at
    or before the row's own (ascending, or descending when asked).

    ``order_col`` must be numeric and not null.
    """
    key = F.col(order_col).cast("double")
    staged = df.withColumn("_key", -key if descending else key)
    probs = [i / ranges for i in range(1, ranges)]
    cut = staged.agg(F.percentile_approx("_key", probs, 10_000).alias("q")).first()["q"] or []
    splits = [float("-inf")] + sorted(set(float(v) for v in cut)) + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(staged)

    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    # One row per value range: at most ``ranges`` rows.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    within = Window.partitionBy("_range").orderBy("_key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.join(F.broadcast(offsets), on="_range")
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.sum(v).over(within) + F.col(f"_o_{v}"))
    return out.drop("_key", "_range", *[f"_o_{v}" for v in value_cols])


def positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order``, which must tell any two apart, without gaps.

    Rows are sorted into ranges and written with their range, so that counting
    and numbering see the same ones; each range is numbered on its own and
    goes on where the ranges before it end.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, "positions")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return ranged.join(F.broadcast(starts), "_range").withColumn(name, place).drop("_range", "_before")
