import json

from pyspark.sql import functions as F

from tests.helpers import archive_frame, drug, landed_frame, page_body, report
from vigil.operators import enrich as E
from vigil.operators.features import extract_report_features
from vigil.operators.labels import (
    label_match_priority_counts,
    label_warning_flags,
    match_drug_labels,
    priority_masked_warnings,
)
from vigil.sources.landed import scan_label_docs

# Invented label documents.
LABELS = [
    {"id": "a", "boxed_warning": [" "], "black_box_warning": "risk", "openfda": {"generic_name": "ZORVEX"}},
    {"id": "b", "openfda": {"brand_name": ["Zorvex XR"], "has_black_box_warning": ["yes"]}},
    {"id": "c", "openfda": {"has_black_box_warning": " yes"}, "generic_name": ["Kelbin"]},
    {"id": "d", "brand_name": "Kelbin", "boxed_warning": "Serious risk"},
    {"id": "e", "generic_name": "Brand Zorvex"},
    {"id": "f", "openfda": {"substance_name": ["Mulvo"]}, "boxed_warning": ["x"]},
]


def _docs(spark):
    files = landed_frame(spark, [("landing/labels/d/label_0.json", "2026-05-01 00:00:00", page_body(LABELS))])
    return scan_label_docs(files)


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "drug_key string")


def test_warning_signals(spark):
    flags = {r["label_id"]: r["warning"] for r in label_warning_flags(_docs(spark)).collect()}
    assert flags == {0: 1, 1: 1, 2: 0, 3: 1, 4: 0, 5: 1}


def test_priority_decides_even_without_warning(spark):
    matches = {r["drug_key"]: r for r in match_drug_labels(_keys(spark, ["ZORVEX", "KELBIN", "MULVO", "NONE"]), _docs(spark)).collect()}
    assert (matches["ZORVEX"]["label_id"], matches["ZORVEX"]["priority"]) == (0, 1)
    assert (matches["KELBIN"]["label_id"], matches["KELBIN"]["priority"], matches["KELBIN"]["warning"]) == (2, 3, 0)
    assert matches["MULVO"]["label_id"] is None
    assert matches["NONE"]["priority"] is None
    masked = priority_masked_warnings(match_drug_labels(_keys(spark, ["KELBIN"]), _docs(spark))).collect()
    assert [(r["drug_key"], r["chosen_label_id"], r["warned_label_id"]) for r in masked] == [("KELBIN", 2, 3)]


def test_phrase_matching(spark):
    keys = _keys(spark, ["ZORVEX", "XR", "BRAND", "ZORV"])
    exact = {r["drug_key"]: r["label_id"] for r in match_drug_labels(keys, _docs(spark)).collect()}
    phrase = {r["drug_key"]: r["label_id"] for r in match_drug_labels(keys, _docs(spark), phrases=True).collect()}
    assert exact == {"ZORVEX": 0, "XR": None, "BRAND": None, "ZORV": None}
    assert phrase == {"ZORVEX": 0, "XR": 1, "BRAND": 4, "ZORV": None}


def test_priority_counts_have_five_rows(spark):
    counts = label_match_priority_counts(match_drug_labels(_keys(spark, ["ZORVEX", "KELBIN", "NONE"]), _docs(spark)))
    got = {r["priority"]: (r["keys"], r["warned_keys"]) for r in counts.collect()}
    assert got == {1: (1, 1), 2: (0, 0), 3: (1, 0), 4: (0, 0), None: (1, 0)}


def test_cache_wins_and_backfill(spark):
    reports = archive_frame(
        spark,
        [
            report(1, drugs=[drug("1", product="zorvex"), drug("1", product="kelbin")], hosp="1"),
            report(2, drugs=[drug("1", product="kelbin")]),
            report(3, drugs=[drug("2", product="mulvo")]),
            report(4),
        ],
    )
    features = extract_report_features(reports)
    cache = spark.createDataFrame([("ZORVEX", 0), ("MULVO", 1), ("", 1)], "drug_key string, flag int")
    keys = E.distinct_report_keys(features)
    matches = match_drug_labels(E.uncached_drug_keys(keys, cache), _docs(spark))
    refreshed = E.refresh_flag_cache(cache, keys, matches)
    flags = {r["drug_key"]: (r["flag"], r["source"]) for r in refreshed.collect()}
    assert flags == {"ZORVEX": (0, "cache"), "MULVO": (1, "cache"), "": (1, "cache"), "KELBIN": (0, "lookup")}
    again = E.refresh_flag_cache(refreshed.drop("source"), keys, matches)
    assert again.count() == refreshed.count()
    dataset = E.backfill_boxed_warning(features, refreshed)
    got = {r["report_id"]: r["has_black_box_warning"] for r in dataset.collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0}
    assert dataset.count() == features.count()


def test_two_flagged_keys_give_one_row(spark):
    reports = archive_frame(spark, [report(1, drugs=[drug("1", product="a"), drug("1", product="b")])])
    flags = spark.createDataFrame([("A", 1), ("B", 1)], "drug_key string, flag int")
    rows = E.backfill_boxed_warning(extract_report_features(reports), flags).collect()
    assert len(rows) == 1 and rows[0]["has_black_box_warning"] == 1


def test_coverage_law(spark):
    keys = _keys(spark, ["A", "B", "C"])
    cache = spark.createDataFrame([("A", 1), ("Z", 0), ("b", 1)], "drug_key string, flag int")
    row = E.drug_key_coverage(keys, cache).first()
    assert (row["distinct_keys"], row["cached_keys"], row["uncached_keys"]) == (3, 1, 2)
