"""Profiles of a feature table: classes, missing values, summaries, bins, codes.

Each profile is one wide aggregate over the table, or one grouped count over
``(column_name, value)`` pairs unpivoted from it.  Both aggregate map-side
first, so a value held by a third of all rows costs no more than any other;
only the small aggregated tables reach a window or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.ranking import running_totals
from vigil.schemas import DEFAULT_ROLES, ColumnRoles
from vigil.session import run_dir

# Accepted share of the minority class (class 1), bounds included.
MINORITY_SHARE_RANGE = (0.05, 0.25)


def _text(df: DataFrame, column: str) -> Column:
    """A column's values as text; integers in decimal."""
    return F.col(column).cast("string")


def unpivot_text(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Long form ``(*keep, column_name, value)`` with values as text; nulls kept."""
    keep = list(keep or [])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _text(df, c).alias("value")) for c in columns]
    )
    return df.select(*keep, F.inline(pairs))


def _column_list(df: DataFrame, columns: list[str]) -> DataFrame:
    schema = T.StructType(
        [T.StructField("column_name", T.StringType()), T.StructField("position", T.IntegerType())]
    )
    return df.sparkSession.createDataFrame(
        [(c, i + 1) for i, c in enumerate(columns)], schema
    )


def class_distribution(
    dataset: DataFrame,
    target: str = DEFAULT_ROLES.target,
    share_range: tuple[float, float] = MINORITY_SHARE_RANGE,
) -> DataFrame:
    """Rows and share of classes 0 and 1, and whether class 1's share is accepted.

    Shares divide by the rows with a non-null target; 0 when there are none.
    """
    lo, hi = share_range
    counts = dataset.agg(
        F.count_if(F.col(target) == 0).alias("c0"),
        F.count_if(F.col(target) == 1).alias("c1"),
        F.count(target).alias("known"),
    )
    def share(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c), F.col("known")), F.lit(0.0)).cast("double")
    ok = share("c1").between(lo, hi)
    rows = F.array(
        F.struct(F.lit(0).alias(target), F.col("c0").alias("reports"), share("c0").alias("share"), ok.alias("minority_ok")),
        F.struct(F.lit(1).alias(target), F.col("c1").alias("reports"), share("c1").alias("share"), ok.alias("minority_ok")),
    )
    return counts.select(F.inline(rows))


def missing_value_profile(dataset: DataFrame, columns: list[str], digits: int = 1) -> DataFrame:
    """Null count and percentage (half-even rounding) of every column, in column order."""
    stats = dataset.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").cast("bigint").alias("missing"),
                F.bround(F.try_divide(F.col(f"_m{i}") * 100.0, F.col("_rows")), digits)
                .cast("double")
                .alias("missing_pct"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.inline(rows))


def columns_with_missing(profile: DataFrame) -> DataFrame:
    """Rows of a missing-value profile with at least one null."""
    return profile.where(F.col("missing") > 0)


def describe_numeric(dataset: DataFrame, columns: list[str], digits: int = 2) -> DataFrame:
    """count, mean, std (n - 1), min, exact linear quartiles and max, nulls skipped."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    stats = dataset.agg(*aggs)

    def r(c: Column) -> Column:
        return F.round(c, digits).cast("double")

    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("count"),
                r(F.col(f"mean{i}")).alias("mean"),
                r(F.col(f"std{i}")).alias("std"),
                r(F.col(f"min{i}")).alias("min"),
                r(F.get(F.col(f"q{i}"), 0)).alias("q25"),
                r(F.get(F.col(f"q{i}"), 1)).alias("q50"),
                r(F.get(F.col(f"q{i}"), 2)).alias("q75"),
                r(F.col(f"max{i}")).alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.inline(rows))


def exact_quantiles(dataset: DataFrame, column: str, probabilities: list[float]) -> DataFrame:
    """``probability`` and ``value``: the quantiles that ``percentile`` gives, for columns of many distinct values.

    ``percentile`` holds all distinct values in one task.  Here they are counted by shuffle and
    written, and running totals over ranges of values tell where each quantile lies, so no task
    holds more than a range.  Nulls are skipped; without other values there are no rows.
    """
    spark, path = dataset.sparkSession, run_dir(dataset.sparkSession, "quantiles")
    values = dataset.select(F.col(column).cast("double").alias("x")).where("x is not null")
    values.groupBy("x").agg(F.count("*").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return spark.createDataFrame([], "probability double, value double")
    ranks = [(p, int(p * (total - 1)), p * (total - 1) % 1) for p in map(float, probabilities)]
    wanted = spark.createDataFrame(sorted({k for _, low, _ in ranks for k in (low, min(low + 1, total - 1))}), "long").toDF("rank")
    # A few ranks, each found in the one row whose values take it up.
    holds = (F.col("rank") < F.col("cum_n")) & (F.col("rank") >= F.col("cum_n") - F.col("n"))
    found = {r["rank"]: r["x"] for r in running_totals(counts, "x", ["n"]).join(F.broadcast(wanted), holds).select("rank", "x").collect()}
    rows = [(p, found[low] + part * (found[min(low + 1, total - 1)] - found[low]) if part else found[low]) for p, low, part in ranks]
    return spark.createDataFrame(rows, "probability double, value double")


def approx_numeric_quartiles(dataset: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles within a rank error of about n / accuracy, in bounded memory."""
    stats = dataset.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)
        ],
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.get(F.col(f"q{i}"), 0).alias("q25"),
                F.get(F.col(f"q{i}"), 1).alias("q50"),
                F.get(F.col(f"q{i}"), 2).alias("q75"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.inline(rows)).where(F.col("n") > 0).drop("n")


def value_counts(dataset: DataFrame, columns: list[str], null_as: str | None = None) -> DataFrame:
    """``(column_name, value, rows)`` for every value of every column.

    With ``null_as`` a null counts as that text; otherwise it stays null.
    """
    long = unpivot_text(dataset, columns)
    if null_as is not None:
        long = long.select("column_name", F.coalesce("value", F.lit(null_as)).alias("value"))
    return long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def describe_categorical(dataset: DataFrame, columns: list[str]) -> DataFrame:
    """count, unique, top (ties: smallest text) and freq per column, nulls ignored."""
    counts = value_counts(dataset, columns)
    known = F.col("value").isNotNull()
    per_column = counts.groupBy("column_name").agg(
        F.sum(F.when(known, F.col("rows"))).alias("count"),
        F.count_if(known).alias("unique"),
        F.min(F.when(known, F.struct((-F.col("rows")).alias("neg"), F.col("value").alias("value")))).alias("top"),
    )
    return (
        _column_list(dataset, columns)
        .join(per_column, on="column_name", how="left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
            F.col("top.value").alias("top"),
            (-F.col("top.neg")).cast("bigint").alias("freq"),
        )
    )


def top_categories(dataset: DataFrame, columns: list[str], k: int = 12, null_as: str = "nan") -> DataFrame:
    """The ``k`` most frequent values per column (null counted as ``null_as``)."""
    counts = value_counts(dataset, columns, null_as=null_as)
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "column_name", "value", F.col("rows").cast("bigint").alias("rows"), F.col("rank").cast("int")
    )


def category_codes(dataset: DataFrame, columns: list[str]) -> DataFrame:
    """Code of every observed value: its 0-based rank among the column's
    distinct non-null values (numeric order for numeric columns, code-point
    order for text), and -1 for null."""
    types = dict(dataset.dtypes)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _text(dataset, c).alias("value"),
                (F.col(c).cast("double") if types[c] != "string" else F.lit(None).cast("double")).alias("num"),
            )
            for c in columns
        ]
    )
    distinct = dataset.select(F.inline(pairs)).distinct()
    known = distinct.where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.col("num").asc_nulls_last(), F.col("value").asc())
    coded = known.select(
        "column_name", "value", (F.dense_rank().over(w) - 1).cast("int").alias("code")
    )
    nulls = distinct.where(F.col("value").isNull()).select(
        "column_name", "value", F.lit(-1).alias("code")
    )
    return coded.unionByName(nulls)


def numeric_histograms(dataset: DataFrame, columns: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins (half-open, the last closed) and the median per column.

    Edges and bin choice follow NumPy's uniform-bin histogram; a constant
    column v spans v - 0.5 to v + 0.5.  Columns without values give no rows.
    """
    stats = dataset.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)],
        *[F.percentile(F.col(c).cast("double"), 0.5).alias(f"med{i}") for i, c in enumerate(columns)],
    )
    per_column = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"lo{i}").alias("vmin"),
                        F.col(f"hi{i}").alias("vmax"),
                        F.col(f"med{i}").alias("median"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    ).where(F.col("vmin").isNotNull())
    same = F.col("vmin") == F.col("vmax")
    edges = per_column.select(
        "column_name",
        "median",
        F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))

    values = dataset.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                    for c in columns
                ]
            )
        )
    ).where(F.col("x").isNotNull())
    # Edges are a handful of rows, one per column.
    placed = values.join(F.broadcast(edges), on="column_name")
    last = bins - 1
    raw = ((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins)).cast("int")
    first_guess = F.when(raw >= bins, F.lit(last)).otherwise(raw)
    lower_edge = F.col("lo") + F.col("_b") * F.col("w")
    upper_edge = F.col("lo") + (F.col("_b") + 1) * F.col("w")
    placed = placed.withColumn("_b", first_guess)
    placed = placed.withColumn("_b", F.when(F.col("x") < lower_edge, F.col("_b") - 1).otherwise(F.col("_b")))
    placed = placed.withColumn(
        "_b",
        F.when((F.col("x") >= upper_edge) & (F.col("_b") != last), F.col("_b") + 1).otherwise(F.col("_b")),
    )
    counts = placed.groupBy("column_name", F.col("_b").alias("bin")).agg(F.count("*").alias("rows"))

    all_bins = edges.select("*", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("bin"))
    out = all_bins.join(counts, on=["column_name", "bin"], how="left")
    return out.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        F.when(F.col("bin") == last, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("median").cast("double").alias("median"),
    )


def duplicate_groups(dataset: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct combination of ``columns`` (nulls equal): copies, first_report_id."""
    aggs = [F.count("*").alias("copies")]
    if "report_id" in dataset.columns:
        aggs.append(F.min("report_id").alias("first_report_id"))
    return dataset.groupBy(*columns).agg(*aggs)


def duplicate_row_count(dataset: DataFrame, columns: list[str]) -> DataFrame:
    """rows, distinct_rows and duplicate_rows over ``columns``."""
    groups = duplicate_groups(dataset.select(*columns), columns)
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def duplicate_feature_groups(dataset: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations held by two or more reports, with copies and first_report_id."""
    return duplicate_groups(dataset, columns).where(F.col("copies") >= 2)


def hospitalization_by_category(dataset: DataFrame, columns: list[str], target: str) -> DataFrame:
    """reports, hospitalized and rate per value (null included) of each column."""
    long = unpivot_text(dataset, columns, keep=[target])
    return long.groupBy("column_name", "value").agg(
        F.count("*").alias("reports"),
        F.count_if(F.col(target) == 1).alias("hospitalized"),
    ).withColumn("rate", F.col("hospitalized") / F.col("reports"))


def flag_rate(dataset: DataFrame, flag: str = "has_black_box_warning") -> DataFrame:
    """reports, flagged and flagged_pct (null without rows)."""
    return dataset.agg(
        F.count("*").alias("reports"),
        F.count_if(F.col(flag) == 1).alias("flagged"),
    ).withColumn("flagged_pct", F.try_divide(F.col("flagged") * 100.0, F.col("reports")))


def hospitalization_by_flag(dataset: DataFrame, flag: str = "has_black_box_warning", target: str = DEFAULT_ROLES.target) -> DataFrame:
    """reports and hospitalized per flag value that occurs."""
    return dataset.groupBy(F.col(flag).cast("int").alias(flag)).agg(
        F.count("*").alias("reports"),
        F.count_if(F.col(target) == 1).alias("hospitalized"),
    )


def collection_summary(dataset: DataFrame, columns: list[str], target: str = DEFAULT_ROLES.target,
                       flag: str = "has_black_box_warning") -> DataFrame:
    """The collection's closing summary as (measure, value) rows."""
    stats = dataset.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(flag) == 1).alias("flagged"),
        F.count_if(F.col(target) == 0).alias("c0"),
        F.count_if(F.col(target) == 1).alias("c1"),
        F.count(target).alias("known"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(columns)],
    )

    def m(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))

    def pct(num: str, den: str) -> Column:
        return F.try_divide(F.col(num) * 100.0, F.col(den))

    rows = F.array(
        m("rows", F.col("rows")),
        m("flagged", F.col("flagged")),
        m("flagged_pct", pct("flagged", "rows")),
        m("class_0", F.col("c0")),
        m("class_1", F.col("c1")),
        m("class_0_pct", pct("c0", "known")),
        m("class_1_pct", pct("c1", "known")),
        *[m(f"missing:{c}", F.col(f"m{i}")) for i, c in enumerate(columns)],
    )
    return stats.select(F.inline(rows))


def column_roles(dataset: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Role and type of every column other than report_id, in column order."""
    fields = [f for f in dataset.schema.fields if f.name != "report_id"]
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("role", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    rows = [
        (f.name, i + 1, roles.role_of(f.name), f.dataType.simpleString())
        for i, f in enumerate(fields)
    ]
    return dataset.sparkSession.createDataFrame(rows, schema)


def schema_profile(dataset: DataFrame) -> DataFrame:
    """Type and non-null count per column other than report_id, with the row count."""
    fields = [f for f in dataset.schema.fields if f.name != "report_id"]
    stats = dataset.agg(
        F.count("*").alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").cast("bigint").alias("non_null"),
                F.col("_rows").cast("bigint").alias("rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return stats.select(F.inline(rows))
