"""Duplicate finders against brute force, on small rows made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import fingerprints, near_duplicates, passages, vectors
from vigil.llm.groups import components


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(30, 120))] for _ in range(12)]
    out = [None, "", " \n", "one", "ONE", "two words"]
    for _ in range(90):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        out.append(" ".join(text))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, family string")


def least_reachable(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    groups = least_reachable(sets, linked)
    for r in near_duplicates.near_duplicates(docs, 3, 85).collect():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), groups[r["doc_id"]], groups[r["doc_id"]] == r["doc_id"])


def test_repeated_windows_match_brute_force(docs, texts):
    seen, size = set(), 20
    rows = {r["doc_id"]: r for r in passages.remove_repeats(docs, size).collect()}
    for i, t in sorted(texts.items()):
        words = (t or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if window in seen:
                gone[k : k + size] = [True] * size
            seen.add(window)
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["kept"]) == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = np.concatenate([c + rng.normal(size=(20, 16)) * 0.25 for c in centres])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [])]
    found = {r["vec_id"]: r for r in vectors.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    links = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert len(found) == len(data) and (links <= linked.sum(axis=1)).all() and links.sum() >= 0.9 * linked.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(9001, 9006))


def test_equal_and_unusable_vectors(spark):
    rng = np.random.default_rng(8)
    rows = [[0.0, 0.0, 0.0]] * 2000 + [[1.0, 0.1, 0.0]] * 700 + [[1.0, 0.0, 0.0]] * 3 + [[0.0, 0.0, 1.0], [float("inf"), 0.0, 0.0]]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    unit = np.array([r if np.isfinite(r).all() and any(r) else [0.0] * 3 for r in rows])
    unit = unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    first = np.where(linked.any(axis=1), np.minimum(linked.argmax(axis=1), np.arange(len(rows))), np.arange(len(rows)))
    found = vectors.similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    for r in found:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (linked[i].sum(), first[i], first[i] == i)
    none = spark.createDataFrame([(i, [0.0]) for i in range(50)], "vec_id long, embedding array<double>")
    assert {(r["n_links"], r["kept"]) for r in vectors.similar_vectors(none).collect()} == {(0, True)}


@pytest.mark.parametrize("max_links", [0, 1000])
def test_components_by_rounds_and_at_once(spark, max_links):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, 3), (3, 49), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long"), max_links).collect()}
    assert found == {**{i: 10 for i in range(10, 31)}, 3: 3, 49: 3, 50: 3}


def test_fingerprints_within_a_radius(spark, docs):
    found = fingerprints.fingerprint_texts(docs.select("doc_id", "text"), ["text"]).withColumnRenamed("text", "fingerprint")
    prints = sorted({r["fingerprint"] for r in found.collect()})
    pairs = {(r["query"], r["fingerprint"]) for r in fingerprints.within_radius(found, found, 6).collect()}
    assert pairs == {(a, b) for a in prints for b in prints if (int(a, 16) ^ int(b, 16)).bit_count() <= 6}


def test_edits_are_compared_and_near_documents_counted(spark):
    # Texts made up for the test.
    long = " ".join(f"word{i}" for i in range(400))
    texts = {1: long, 20: long, 40: long + " more", 41: long + " else", 60: "", 61: "", 80: "another text", 100: "one of its kind here"}
    ids = list(texts)
    rows = [(i, n, texts[i], texts[i][:5]) for i, n in zip(ids, ids[1:] + ids[:1])]
    edits = spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string")
    found = {r["doc_id"]: r for r in fingerprints.compare_edits(edits, F.col("doc_id") % 20 == 0).collect()}
    assert sorted(found) == ids

    def distance(a, b):
        return (int(a, 16) ^ int(b, 16)).bit_count()

    for i, following, text, edited in rows:
        r = found[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        assert r["near_edited"] == 1 - distance(r["fingerprint"], r["edited_fingerprint"]) / 128
        assert r["near_next"] == 1 - distance(r["fingerprint"], found[following]["fingerprint"]) / 128
        near = [j for j in ids if distance(r["fingerprint"], found[j]["fingerprint"]) <= fingerprints.RADIUS]
        assert (r["n_near"], r["least_near_id"]) == ((len(near) - 1, min(near)) if i % 20 == 0 else (None, None))
    assert found[20]["n_near"] == 3 and found[100]["n_near"] == 0
    assert fingerprints.compare_edits(edits.where("false"), F.lit(True)).count() == 0


def test_empty_tables(docs, spark):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
