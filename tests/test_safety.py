"""Drugs and reactions reported together, report versions and missing pages (all values invented)."""

from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import archive_frame, drug, report
from vigil.operators import paging, signals, versions
from vigil.plans import safety


def _report(report_id, drugs, terms, hosp="2", **fields):
    made = report(report_id, drugs=[drug("1", product=d) for d in drugs], hosp=hosp, **fields)
    made["patient"]["reaction"] = [{"reactionmeddrapt": t} for t in terms]
    return made


@pytest.fixture(scope="module")
def terms(spark):
    reports = [
        _report(1, ["b", "a"], ["Rash", "Rash", None], hosp="1"),
        _report(2, ["a"], ["rash", "Rash"]),
        _report(3, ["c", "a", "b"], ["Fever"], hosp="1"),
        _report(4, [], []),
        _report(1, ["z"], ["Old"], landed_at="2020-01-01 00:00:00"),
        {"report_id": 5, "page_offset": 0, "landed_at": "2026-05-01 00:00:00"},
        _report(6, ["d"], ["Rash"]),
    ]
    return signals.report_terms(archive_frame(spark, reports)).cache()


def test_reaction_rates_count_a_report_once(terms):
    found = {tuple(r) for r in signals.reaction_term_rates(terms).collect()}
    assert found == {("Rash", 3, 1, 1 / 3), ("rash", 1, 0, 0.0), ("Fever", 1, 1, 1.0)}


def test_pairs_are_ordered_and_complete(terms):
    found = {tuple(r) for r in signals.drug_pair_counts(terms).collect()}
    assert found == {("A", "B", 2), ("A", "C", 1), ("B", "C", 1)}


def test_signals_compare_with_reports_without_the_drug(terms):
    found = {(r["drug_key"], r["reaction"]): r for r in signals.drug_reaction_signals(terms).collect()}
    rash = found["A", "Rash"]
    assert (rash["reports"], rash["drug_reports"], rash["reaction_reports"]) == (2, 3, 3)
    assert rash["prr"] == pytest.approx((2 / 3) / (1 / 3))  # 6 reports, 3 of them without A
    assert found["A", "Fever"]["prr"] is None
    assert len(found) == 7


def test_follow_ups_ignore_repeats_and_nulls(spark):
    seen = [("x", 1), ("x", 4), ("x", 4), ("y", 2), ("y", 2), (None, 1), (None, 2), ("z", None), ("z", 3), ("X", 9)]
    found = versions.follow_up_versions(spark.createDataFrame(seen, "safetyreportid string, safetyreportversion int"))
    assert [tuple(r) for r in found.collect()] == [("x", 4, 1)]


def test_newest_version_of_each_case(spark):
    rows = [(1, "x", 2, 5), (2, "x", 10, 1), (3, "x", None, 9), (4, None, 1, 1), (5, None, 1, 1), (6, "y", 1, 3), (7, "y", 1, 3), (8, "y", 1, 2)]
    frame = spark.createDataFrame(rows, "report_id long, safetyreportid string, safetyreportversion int, landed_at int")
    assert {r["report_id"] for r in versions.newest_versions(frame).collect()} == {2, 4, 5, 7}


@pytest.mark.parametrize("block_pages", [1, 3, 100_000])
def test_missing_pages_match_brute_force(spark, block_pages):
    held, failed = [600, 900, 900, 1800, 3000, 3950], [0, 300, 450, 900, 1200, 1500, 1501, 3300, 3900, 6000]
    missing = [o for o in range(0, max(held) + 1, 300) if o not in held]
    runs = []
    for offset in missing:
        if runs and offset - runs[-1][1] == 300:
            runs[-1][1] = offset
        else:
            runs.append([offset, offset])
    expected = {(a, b, (b - a) // 300 + 1, sum(a <= f <= b for f in failed)) for a, b in runs}
    frames = [spark.createDataFrame([(o,) for o in x], "page_offset long") for x in (held, failed)]
    assert {tuple(r) for r in paging.missing_page_ranges(*frames, block_pages=block_pages).collect()} == expected
    none = frames[0].where("false")
    assert paging.missing_page_ranges(none, frames[1]).count() == 0


def test_jobs_over_tables(spark, small_tables):
    from vigil.plans.keys import report_drug_keys

    pairs = Counter()
    for row in report_drug_keys(spark, small_tables).collect():
        pairs.update(combinations(sorted(row["drug_keys"]), 2))
    assert {(r[0], r[1]): r[2] for r in safety.drug_pair_counts(spark, small_tables).collect()} == pairs
    cases = safety.current_case_dataset(spark, small_tables)
    numbered = cases.where("safetyreportid is not null")
    assert cases.count() > 0 and numbered.count() == numbered.select("safetyreportid").distinct().count()
    assert safety.follow_up_versions(spark, small_tables).where("superseded_versions < 1").count() == 0
    assert safety.missing_page_ranges(spark, small_tables).where("pages != (last_offset - first_offset) / 300 + 1").count() == 0
    assert safety.drug_reaction_signals(spark, small_tables).where("reports > drug_reports").count() == 0
    assert safety.reaction_term_rates(spark, small_tables).where("rate > 1").count() == 0
