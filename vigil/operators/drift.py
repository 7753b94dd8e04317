"""How far the features of new reports have moved from those of the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import run_dir


RANGES = 256


def _greatest_gap(counts: DataFrame) -> DataFrame:
    """The greatest difference between the groups' shares of numbers up to a value, for each column.

    Shares add up over ranges of about as many values each, so no task sorts all values of a column.
    """
    values = counts.withColumn("x", F.col("value").cast("double"))
    cuts = values.groupBy("column_name").agg(F.percentile_approx("x", [i / RANGES for i in range(1, RANGES)], 10_000).alias("cuts"))
    ranged = values.join(F.broadcast(cuts), "column_name").withColumn("range", F.expr("size(filter(cuts, c -> c < x))")).drop("cuts")
    sides = ["old", "new"]
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("column_name", "range").agg(*[F.sum(f"n_{s}").alias(s) for s in sides])
    totals = totals.select("column_name", "range", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"before_{s}") for s in sides])
    within = Window.partitionBy("column_name", "range").orderBy("x")
    up_to = [(F.sum(f"n_{s}").over(within) + F.col(f"before_{s}")) / F.col(f"all_{s}") for s in sides]
    gaps = ranged.join(F.broadcast(totals), ["column_name", "range"]).select("column_name", F.abs(up_to[0] - up_to[1]).alias("gap"))
    return gaps.groupBy("column_name").agg(F.max("gap").alias("distance"))


def feature_drift(old: DataFrame, new: DataFrame, columns: list[str], numeric: list[str]) -> DataFrame:
    """For each column, the share of nulls in both groups and the distance of their other values.

    The distance is 0 for equal and 1 for disjoint distributions. For ``numeric`` columns it is
    the greatest difference of the shares up to a value, otherwise half the sum of the differences
    of each value's share. It is null when a group has no value, as a share is of an empty group.
    Both groups are counted by value first; only the counts are written and compared.
    """
    spark, path = old.sparkSession, run_dir(old.sparkSession, "feature_drift")
    texts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    both = [frame.select(F.lit(i).alias("is_new"), F.inline(F.array(*texts))) for i, frame in enumerate((old, new))]
    counts = both[0].union(both[1]).groupBy("column_name", "value").agg(
        F.count_if(F.col("is_new") == 0).alias("n_old"), F.count_if(F.col("is_new") == 1).alias("n_new")
    )
    counts.write.parquet(path)
    counts = spark.read.parquet(path)

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("value").isNull() == (kind == "missing"), F.col(f"n_{name}"))), F.lit(0)).alias(f"{kind}_{name}")

    named = spark.createDataFrame([(c,) for c in columns], "column_name string")
    totals = counts.groupBy("column_name").agg(*[total(name, kind) for name in ("old", "new") for kind in ("missing", "all")])
    known = counts.where("value is not null").join(F.broadcast(totals), "column_name").where("all_old > 0 and all_new > 0")
    gap = F.abs(F.col("n_old") / F.col("all_old") - F.col("n_new") / F.col("all_new"))
    is_number = F.col("column_name").isin(numeric)
    distances = known.where(~is_number).groupBy("column_name").agg((F.sum(gap) / 2).alias("distance")).union(_greatest_gap(known.where(is_number)))
    missing = [
        F.when(F.col(f"missing_{name}") + F.col(f"all_{name}") > 0, F.col(f"missing_{name}") / (F.col(f"missing_{name}") + F.col(f"all_{name}"))).alias(alias)
        for name, alias in (("old", "archive_missing"), ("new", "new_missing"))
    ]
    found = named.join(F.broadcast(totals), "column_name", "left").join(F.broadcast(distances), "column_name", "left")
    return found.select("column_name", *missing, "distance")
