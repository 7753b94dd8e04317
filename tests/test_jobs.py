"""Jobs over a folder's tables, compared with plain Python over the final dataset."""

from collections import Counter, defaultdict

import pytest

from vigil.plans import dataset, export, keys, modelling, profiling
from vigil.schemas import CATEGORICAL_COLUMNS, DATASET_COLUMNS, NUMERIC_COLUMNS, TARGET_COLUMN


@pytest.fixture(scope="module")
def rows(spark, small_tables):
    return [r.asDict() for r in dataset.enrich_boxed_warning(spark, small_tables).collect()]


def test_flag_rate_and_summary(spark, small_tables, rows):
    flagged = sum(r["has_black_box_warning"] for r in rows)
    assert 0 < flagged < len(rows)
    rate = profiling.flag_rate(spark, small_tables).first()
    assert (rate["reports"], rate["flagged"]) == (len(rows), flagged)
    assert rate["flagged_pct"] == pytest.approx(100 * flagged / len(rows))
    summary = dict(map(tuple, profiling.collection_summary(spark, small_tables).collect()))
    assert (summary["rows"], summary["flagged"]) == (len(rows), flagged)
    assert summary["class_1"] == sum(r[TARGET_COLUMN] for r in rows)


def test_missing_values_and_schema(spark, small_tables, rows):
    missing = {c: sum(r[c] is None for r in rows) for c in DATASET_COLUMNS}
    found = {r["column_name"]: r["missing"] for r in profiling.columns_with_missing(spark, small_tables).collect()}
    assert found == {c: n for c, n in missing.items() if n}
    profile = profiling.schema_profile(spark, small_tables).collect()
    assert [(r["column_name"], r["non_null"], r["rows"]) for r in profile] == [(c, len(rows) - missing[c], len(rows)) for c in DATASET_COLUMNS]


def test_roles_cover_each_column_once(spark, small_tables):
    roles = {r["column_name"]: r["role"] for r in profiling.column_roles(spark, small_tables).collect()}
    assert list(roles) == DATASET_COLUMNS
    assert {c for c, r in roles.items() if r == "target"} == {TARGET_COLUMN}
    assert {c for c, r in roles.items() if r == "numeric"} == set(NUMERIC_COLUMNS)


def test_classes_and_numbers_follow_the_dataset(spark, small_tables, rows):
    classes = {r[TARGET_COLUMN]: r["reports"] for r in profiling.class_distribution(spark, small_tables).collect()}
    assert classes == Counter(r[TARGET_COLUMN] for r in rows)
    for found in profiling.describe_numeric(spark, small_tables).collect():
        values = [r[found["column_name"]] for r in rows if r[found["column_name"]] is not None]
        assert (found["count"], found["min"], found["max"]) == (len(values), min(values), max(values))


def test_repeated_feature_rows(spark, small_tables, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[c] for c in DATASET_COLUMNS)].append(r["report_id"])
    expected = {(*k, len(ids), min(ids)) for k, ids in groups.items() if len(ids) > 1}
    found = profiling.duplicate_feature_groups(spark, small_tables).select(*DATASET_COLUMNS, "copies", "first_report_id")
    assert set(map(tuple, found.collect())) == expected


def test_rates_by_category(spark, small_tables, rows):
    reports, hospitalized = Counter(), Counter()
    for r in rows:
        for c in CATEGORICAL_COLUMNS:
            key = c, None if r[c] is None else str(r[c])
            reports[key] += 1
            hospitalized[key] += r[TARGET_COLUMN]
    found = profiling.hospitalization_by_category(spark, small_tables).collect()
    assert {(r["column_name"], r["value"]): (r["reports"], r["hospitalized"]) for r in found} == {k: (n, hospitalized[k]) for k, n in reports.items()}


def test_sample_and_preview(spark, small_tables, rows):
    by_id = {r["report_id"]: r for r in rows}
    samples = [{r["report_id"]: r.asDict() for r in export.seeded_sample(spark, small_tables).collect()} for _ in range(2)]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert all(by_id[i] == r for i, r in samples[0].items())
    assert [r["report_id"] for r in export.preview_rows(spark, small_tables).collect()] == sorted(by_id)[:10]


def test_clipping_only_lowers_counts(spark, small_tables, rows):
    clipped = {r["report_id"]: r for r in modelling.clip_outliers(spark, small_tables).collect()}
    assert len(clipped) == len(rows)
    lowered = [r for r in rows if clipped[r["report_id"]]["nb_drugs"] < r["nb_drugs"]]
    assert 0 < len(lowered) <= 0.01 * len(rows)
    assert all(clipped[r["report_id"]]["patient_age"] == r["patient_age"] for r in rows)


def test_conflicting_cache_entries(spark, small_tables):
    carried = Counter(k for r in keys.report_drug_keys(spark, small_tables).collect() for k in r["drug_keys"])
    found = keys.cache_label_conflicts(spark, small_tables).collect()
    assert found and all(r["cached_flag"] != r["label_flag"] and r["reports"] == carried[r["drug_key"]] for r in found)


def test_packed_keys_come_back(spark, small_tables):
    carried = {r["report_id"]: r["drug_keys"] for r in keys.report_drug_keys(spark, small_tables).collect()}
    found = {r["report_id"]: (r["packed"], r["unpacked"]) for r in keys.pack_drug_keys(spark, small_tables).collect()}
    assert found == {i: ("|".join(k), [p.strip() for p in "|".join(k).split("|") if p.strip()]) for i, k in carried.items()}
