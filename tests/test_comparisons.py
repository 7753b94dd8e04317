"""Drug pairs, label warnings, start dates, merges and drift against plain Python (all values invented)."""

import random
import re
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import archive_frame, drug, report
from vigil.operators import delays, drift, signals, versions
from vigil.plans import landing, modelling, safety
from vigil.plans.tables import SourceTables

REACTIONS = ["Rash", "Renal failure", "Fever", "--"]


@pytest.fixture(scope="module")
def terms(spark):
    rng = random.Random(5)
    rows = [(i, rng.sample("ABCDE", rng.randrange(5)), rng.sample(REACTIONS, rng.randrange(4)), rng.randrange(2)) for i in range(300)]
    return spark.createDataFrame(rows, "report_id long, drug_keys array<string>, reactions array<string>, hospitalized int").cache()


def test_interactions_match_brute_force(terms):
    rows, expected = terms.collect(), {}

    def share(reports, reaction):
        return sum(reaction in r["reactions"] for r in reports) / len(reports)

    for a, b in combinations("ABCDE", 2):
        both = [r for r in rows if a in r["drug_keys"] and b in r["drug_keys"]]
        alone = [[r for r in rows if x in r["drug_keys"] and y not in r["drug_keys"]] for x, y in ((a, b), (b, a))]
        for reaction in REACTIONS:
            n = sum(reaction in r["reactions"] for r in both)
            if n >= 3 and all(alone) and share(both, reaction) > max(share(x, reaction) for x in alone):
                expected[a, b, reaction] = (n, len(both), share(both, reaction), *(share(x, reaction) for x in alone))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in signals.drug_interaction_signals(terms).collect()}
    assert found == expected and found


def test_a_reaction_never_named_with_one_drug_alone_still_counts(spark):
    rows = [(i, ["A", "B"], ["Rash"]) for i in range(3)] + [(3, ["A"], []), (4, ["B"], ["Fever"])]
    found = signals.drug_interaction_signals(spark.createDataFrame(rows, "report_id long, drug_keys array<string>, reactions array<string>"))
    assert [tuple(r) for r in found.collect()] == [("A", "B", "Rash", 3, 3, 1.0, 0.0, 0.0)]


def test_labels_name_reactions_by_whole_words(spark, terms):
    texts = {1: ["Acute renal-FAILURE.", "rashes"], 2: None, 3: ["fever\nrash", None, "renal", "failure"], 4: []}
    labels = spark.createDataFrame(
        [(i, t, None, ["Fever!"] if i == 4 else None) for i, t in texts.items()],
        "label_id long, warnings array<string>, boxed_warning array<string>, black_box_warning array<string>",
    )
    matches = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3), ("D", 4), ("E", None)], "drug_key string, label_id long")
    named = {1: {"Renal failure"}, 2: set(), 3: {"Fever", "Rash"}, 4: {"Fever"}}
    expected = {}
    for key, label in zip("ABCD", texts):
        for reaction in REACTIONS[:3]:
            reports = [r for r in terms.collect() if key in r["drug_keys"] and reaction in r["reactions"]]
            if reports and reaction not in named[label]:
                expected[key, reaction] = (label, len(reports), sum(r["hospitalized"] for r in reports))
    found = signals.unwarned_reactions(terms, matches, labels).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_start_delays_match_numpy(spark):
    def dated(product, start, role="1"):
        return drug(role, product=product) | {"drugstartdate": start}

    reports = [
        report(1, [dated("a", "20240105"), dated("a", "20240101"), dated("a", "20240201"), dated("b", "20230230")]) | {"receivedate": "20240110"},
        report(2, [dated("a", "20240110"), dated("c", "20200101", role="2")]) | {"receivedate": "20240110"},
        report(3, [dated("a", "20231231"), dated("b", None)]) | {"receivedate": "20240301"},
        report(4, [dated("a", "20231231")]) | {"receivedate": "2024031"},
        report(5, [dated("d", "00000101"), dated("", "20240101")]) | {"receivedate": "20240110"},
        report(6, None) | {"receivedate": "20240110"},
        report(7, [dated("c", "20240109", role="2"), dated("c", "20240108 ", role="2")]) | {"receivedate": "20240110"},
    ]
    found = {r["drug_key"]: tuple(r)[1:] for r in delays.drug_start_delays(archive_frame(spark, reports)).collect()}
    days = [9, 0, (date(2024, 3, 1) - date(2023, 12, 31)).days]
    assert found == {"A": (3, *np.quantile(days, [0.25, 0.5, 0.75]), max(days)), "C": (1, 1.0, 1.0, 1.0, 1)}


def test_moved_reports(spark):
    schema = "report_id long, safetyreportid string, safetyreportversion int"
    before = [(1, "same", 1), (2, "moved", 1), (3, "lost", 1), (4, "twice", 1), (5, "twice", 1), (6, None, 1), (7, "none", None)]
    after = [(1, "same", 1), (3, "moved", 1), (2, "same", 2), (5, "twice", 1)]
    found = {tuple(r) for r in versions.moved_reports(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()}
    assert found == {("moved", 1, "moved", 2, 3), ("lost", 1, "lost", 3, None), ("same", 2, "added", None, 2), ("twice", 1, "moved", 4, 5)}


def test_merge_changes_agree_with_the_merged_archive(spark, small_tables):
    places = [defaultdict(set), defaultdict(set)]
    frames = SourceTables(spark, small_tables).reports().dropDuplicates(["report_id"]), landing.archive_report_pages(spark, small_tables)
    for found, frame in zip(places, frames):
        for r in frame.select("safetyreportid", "safetyreportversion", "report_id").collect():
            if r[0] is not None and r[1] is not None:
                found[r[0], r[1]].add(r[2])
    old, new = places
    expected = {k: (min(old[k], default=None), min(new[k], default=None)) for k in [*old, *new] if old.get(k, set()) != new.get(k, set())}
    found = safety.archive_merge_changes(spark, small_tables).collect()
    assert {(r[0], r[1]): (r["old_report_id"], r["new_report_id"]) for r in found} == expected and expected


def test_drift_matches_plain_shares(spark):
    rng = random.Random(3)
    schema = "number double, kind string, flag int, never int"
    groups = [[(rng.choice([None, *range(top)]), rng.choice("abc"[:top]), rng.randrange(2), None) for _ in range(n)] for n, top in ((200, 3), (90, 5))]
    groups = [[(None if r[0] is None else float(r[0]), *r[1:]) for r in g] for g in groups]
    frames = [spark.createDataFrame(g, schema) for g in groups]
    found = {r["column_name"]: r for r in drift.feature_drift(*frames, ["number", "kind", "flag", "never"], ["number", "never"]).collect()}
    assert len(found) == 4
    for i, name in enumerate(("number", "kind", "flag")):
        old, new = ([r[i] for r in g if r[i] is not None] for g in groups)
        values = set(old) | set(new)
        if name == "number":
            expected = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in values)
        else:
            expected = sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in values) / 2
        assert found[name]["distance"] == pytest.approx(expected)
        assert found[name]["archive_missing"] == pytest.approx(1 - len(old) / 200)
    assert tuple(found["never"])[1:] == (1.0, 1.0, None)
    empty = {r["column_name"]: tuple(r)[1:] for r in drift.feature_drift(frames[0], frames[1].where("false"), ["kind", "number"], ["number"]).collect()}
    assert empty["kind"] == (0.0, None, None) and empty["number"][1:] == (None, None)


def test_new_jobs_over_tables(spark, small_tables):
    assert {r["column_name"] for r in modelling.feature_drift(spark, small_tables).where("distance between 0 and 1").collect()} >= {"nb_drugs", "country"}
    assert safety.drug_start_delays(spark, small_tables).where("q25 <= q50 and q50 <= q75 and q75 <= longest").count() > 0
    assert safety.drug_interaction_signals(spark, small_tables).where("reports < 3 or reports > pair_reports").count() == 0
    unwarned = safety.unwarned_reactions(spark, small_tables)
    known = {(r[0], r[1]): r[2] for r in safety.drug_reaction_signals(spark, small_tables).collect()}
    rows = unwarned.collect()
    assert rows and all(known[r["drug_key"], r["reaction"]] == r["reports"] and re.search(r"\w", r["reaction"]) for r in rows)
