"""Fitness gates of a feature table for classification.

Each gate is one aggregate turned into ``(check, value, ok)`` rows plus an
overall verdict.  A failed check is reported, never raised.  The readiness
gate derives every statistic from one grouping on all columns, so the
duplicate count, class shares and null counts come from the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.profile import MINORITY_SHARE_RANGE
from vigil.schemas import DEFAULT_ROLES, SERIOUSNESS_FIELDS, ColumnRoles

# Thresholds of the gates.
MIN_ROWS = 10_000
MIN_FEATURES = 8
MAX_MISSING_PCT = 80.0


def _check(name: str, value: Column, ok: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check"),
        value.cast("double").alias("value"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def _verdict(checks: list[Column]) -> Column:
    every = F.lit(True)
    for c in checks:
        every = every & c["ok"]
    return _check("all", every.cast("int"), every)


def _share(c1: Column, known: Column) -> Column:
    return F.coalesce(F.try_divide(c1, known), F.lit(0.0))


def constraint_checks(
    dataset: DataFrame,
    roles: ColumnRoles = DEFAULT_ROLES,
    min_rows: int = MIN_ROWS,
    min_features: int = MIN_FEATURES,
    share_range: tuple[float, float] = MINORITY_SHARE_RANGE,
) -> DataFrame:
    """rows, features, minority_share, numeric_columns, categorical_columns, all."""
    present = roles.present(dataset.columns)
    lo, hi = share_range
    t = F.col(roles.target)
    stats = dataset.agg(
        F.count("*").alias("rows"),
        F.count_if(t == 1).alias("c1"),
        F.count(t).alias("known"),
    )
    n_features = len(dataset.columns) - 1
    share = _share(F.col("c1"), F.col("known"))
    checks = [
        _check("rows", F.col("rows"), F.col("rows") >= min_rows),
        _check("features", F.lit(n_features), F.lit(n_features >= min_features)),
        _check("minority_share", share, share.between(lo, hi)),
        _check("numeric_columns", F.lit(len(present.numeric)), F.lit(len(present.numeric) >= 1)),
        _check("categorical_columns", F.lit(len(present.categorical)), F.lit(len(present.categorical) >= 1)),
    ]
    return stats.select(F.inline(F.array(*checks, _verdict(checks))))


def readiness_report(
    dataset: DataFrame,
    roles: ColumnRoles = DEFAULT_ROLES,
    min_rows: int = MIN_ROWS,
    min_features: int = MIN_FEATURES,
    share_range: tuple[float, float] = MINORITY_SHARE_RANGE,
    max_missing_pct: float = MAX_MISSING_PCT,
) -> DataFrame:
    """rows, features, minority_share, duplicates, max_missing_pct, mixed_types,
    no_leakage and all."""
    columns = list(dataset.columns)
    present = roles.present(columns)
    lo, hi = share_range
    groups = dataset.groupBy(*columns).agg(F.count("*").alias("_n"))
    n = F.col("_n")
    stats = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(roles.target) == 1, n)), F.lit(0)).alias("c1"),
        F.coalesce(F.sum(F.when(F.col(roles.target).isNotNull(), n)), F.lit(0)).alias("known"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), n)), F.lit(0)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    worst = F.greatest(*[F.col(f"_m{i}") for i in range(len(columns))]) if len(columns) > 1 else F.col("_m0")
    max_pct = F.try_divide(worst * 100.0, F.col("rows"))
    duplicates = F.col("rows") - F.col("distinct_rows")
    n_features = len(columns) - 1
    mixed = int(bool(present.numeric) and bool(present.categorical))
    leaks = [c for c in columns if c in SERIOUSNESS_FIELDS and c != roles.target]
    no_leak = int(not leaks)
    share = _share(F.col("c1"), F.col("known"))
    checks = [
        _check("rows", F.col("rows"), F.col("rows") >= min_rows),
        _check("features", F.lit(n_features), F.lit(n_features >= min_features)),
        _check("minority_share", share, share.between(lo, hi)),
        _check("duplicates", duplicates, duplicates == 0),
        _check("max_missing_pct", max_pct, max_pct < max_missing_pct),
        _check("mixed_types", F.lit(mixed), F.lit(mixed == 1)),
        _check("no_leakage", F.lit(no_leak), F.lit(no_leak == 1)),
    ]
    return stats.select(F.inline(F.array(*checks, _verdict(checks))))


def range_consistency_checks(dataset: DataFrame) -> DataFrame:
    """Rows breaking each documented value domain; a null breaks no rule."""
    rules = [
        ("age_range", (F.col("patient_age") < 0) | (F.col("patient_age") > 120)),
        ("suspects_le_drugs", F.col("nb_suspect_drugs") > F.col("nb_drugs")),
        ("outcome_domain", ~F.col("worst_reaction_outcome").between(1, 6)),
        ("sex_domain", ~F.col("patient_sex").isin("0", "1", "2")),
        ("qualification_domain", ~F.col("reporter_qualification").isin("1", "2", "3", "4", "5")),
        ("route_format", ~F.col("route_of_admin").rlike(r"^[0-9]{3}\z")),
        ("country_format", ~F.col("country").rlike(r"^[A-Z]{2}\z")),
    ]
    stats = dataset.agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.coalesce(test, F.lit(False))).alias(f"r{i}") for i, (_, test) in enumerate(rules)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"r{i}").cast("bigint").alias("violations"),
                F.col("rows").cast("bigint").alias("rows"),
            )
            for i, (name, _) in enumerate(rules)
        ]
    )
    return stats.select(F.inline(rows))
