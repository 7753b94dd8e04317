import math
import random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from hypothesis import strategies as st

from vigil.operators import profile as PR
from vigil.operators import quality as Q
from vigil.schemas import DATASET_COLUMNS, DATASET_SCHEMA


def _frame(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_quartiles_interpolate(spark):
    row = PR.describe_numeric(_frame(spark, [1.0, 2.0, 4.0, 10.0, None]), ["x"]).first()
    assert (row["count"], row["q25"], row["q50"], row["q75"]) == (4, 1.75, 3.0, 5.5)
    expected = pd.Series([1.0, 2.0, 4.0, 10.0, None]).describe().round(2)
    assert row["mean"] == expected["mean"] and row["std"] == expected["std"]


def test_all_null_and_single_value(spark):
    row = PR.describe_numeric(_frame(spark, [None, None]), ["x"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None
    assert PR.describe_numeric(_frame(spark, [3.0]), ["x"]).first()["std"] is None


def _hist(spark, values):
    rows = PR.numeric_histograms(_frame(spark, values), ["x"]).orderBy("bin").collect()
    return [r["rows"] for r in rows], rows


def test_constant_column_bins(spark):
    counts, rows = _hist(spark, [5.0, 5.0, 5.0])
    assert counts[15] == 3 and sum(counts) == 3
    assert rows[0]["lower"] == 4.5 and rows[-1]["upper"] == 5.5


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=400), min_size=1, max_size=60))
def test_histogram_matches_numpy(spark, values):
    counts, rows = _hist(spark, [float(v) for v in values])
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    expected, edges = np.histogram(values, bins=30, range=(lo, hi))
    assert counts == list(expected)
    assert rows[0]["median"] == float(np.median(values))


def test_class_share_bounds(spark):
    def ok(n1, n0):
        df = spark.createDataFrame([(1,)] * n1 + [(0,)] * n0 + [(None,)], "seriousnesshospitalization int")
        return {r["seriousnesshospitalization"]: r for r in PR.class_distribution(df).collect()}

    assert ok(5, 95)[1]["minority_ok"] and ok(25, 75)[0]["minority_ok"]
    assert not ok(26, 74)[1]["minority_ok"]
    none = ok(0, 0)
    assert none[0]["reports"] == 0 and none[1]["share"] == 0.0


def test_missing_profile_and_readiness_gate(spark):
    rows = [(None,)] * 8 + [(1.0,)] * 2
    df = spark.createDataFrame(rows, "x double")
    prof = PR.missing_value_profile(df, ["x"]).first()
    assert (prof["missing"], prof["missing_pct"]) == (8, 80.0)
    ds = spark.createDataFrame(
        [(None if i < 8 else 1.0, i, 0, 1, 1, "1", "1", "048", "US", 0, 0, 1 if i == 0 else 0) for i in range(10)],
        StructType(DATASET_SCHEMA.fields[1:]),
    )
    checks = {r["check"]: r for r in Q.readiness_report(ds).collect()}
    assert checks["max_missing_pct"]["value"] == 80.0 and not checks["max_missing_pct"]["ok"]
    assert checks["duplicates"]["value"] == 0 and checks["duplicates"]["ok"]
    assert checks["no_leakage"]["ok"] and checks["mixed_types"]["ok"]
    assert not checks["rows"]["ok"] and not checks["all"]["ok"] and checks["all"]["value"] == 0
    first = {r["check"]: r for r in Q.constraint_checks(ds).collect()}
    assert first["features"]["value"] == 11 and first["minority_share"]["value"] == 0.1


def test_categorical_profiles(spark):
    df = spark.createDataFrame(
        [("048", 1), ("05", 0), ("048", None), (None, 1), ("US", 1), ("us", 1)], "c string, f int"
    )
    desc = {r["column_name"]: r for r in PR.describe_categorical(df, ["c", "f"]).collect()}
    assert (desc["c"]["count"], desc["c"]["unique"], desc["c"]["top"], desc["c"]["freq"]) == (5, 4, "048", 2)
    assert (desc["f"]["top"], desc["f"]["freq"]) == ("1", 4)
    codes = {(r["column_name"], r["value"]): r["code"] for r in PR.category_codes(df, ["c", "f"]).collect()}
    assert codes[("c", "048")] == 0 and codes[("c", "05")] == 1 and codes[("c", None)] == -1
    assert codes[("c", "US")] == 2 and codes[("c", "us")] == 3 and codes[("f", "0")] == 0
    top = {(r["column_name"], r["value"]): r["rank"] for r in PR.top_categories(df, ["c"], k=2).collect()}
    assert top == {("c", "048"): 1, ("c", "05"): 2}
    with_nan = {r["value"] for r in PR.top_categories(df, ["c"], k=12).collect()}
    assert "nan" in with_nan


def test_all_null_categorical(spark):
    df = spark.createDataFrame([(None,), (None,)], "c string")
    row = PR.describe_categorical(df, ["c"]).first()
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (0, 0, None, None)


def test_duplicates_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (2, "a"), (3, "b")], "a int, b string")
    row = PR.duplicate_row_count(df, ["a", "b"]).first()
    assert (row["rows"], row["distinct_rows"], row["duplicate_rows"]) == (6, 3, 3)
    pdf = pd.DataFrame({"a": [1, 1, 2, 2, 2, 3], "b": [None, None, "a", "a", "a", "b"]})
    assert row["duplicate_rows"] == int(pdf.duplicated().sum())


def test_range_rules(spark):
    ds = spark.createDataFrame(
        [(-1.0, 1, 2, 7, "3", "6", "48", "us"), (50.0, 2, 1, 6, "2", "5", "048", "US"), (None,) * 8],
        "patient_age double, nb_drugs int, nb_suspect_drugs int, worst_reaction_outcome int, "
        "patient_sex string, reporter_qualification string, route_of_admin string, country string",
    )
    got = {r["rule"]: r["violations"] for r in Q.range_consistency_checks(ds).collect()}
    assert got == {"age_range": 1, "suspects_le_drugs": 1, "outcome_domain": 1, "sex_domain": 1,
                   "qualification_domain": 1, "route_format": 1, "country_format": 1}


def test_profiles_cover_dataset_columns():
    assert len(DATASET_COLUMNS) == 12


def test_exact_quantiles_equal_percentile(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, 1.0, rng.gauss(0, 1e6), rng.random()]),) for _ in range(5000)]
    data = spark.createDataFrame(rows, "x double")
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    expected = data.agg(F.percentile("x", shares)).first()[0]
    found = PR.exact_quantiles(data, "x", shares).collect()
    assert [r["probability"] for r in found] == shares
    assert all(math.isclose(r["value"], e, rel_tol=1e-12, abs_tol=1e-12) for r, e in zip(found, expected))
    assert PR.exact_quantiles(data.where("x is null"), "x", shares).count() == 0
