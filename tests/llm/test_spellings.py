"""Spelling variants against brute force, on words made up for the tests."""

import random

import pytest

from vigil.llm import spellings


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(11)
    words = {"".join(rng.choices("abß", k=rng.randint(1, 9))) for _ in range(500)}
    return {w: rng.randint(1, 60) for w in sorted(words | {"a" * 3000, "a" * 3001})}


def test_composition_lists_each_pair_once(vocabulary):
    words = sorted(vocabulary)
    pairs = [frozenset(p) for p in spellings.one_edit_pairs(spellings.Acceptor(words))]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((i, j)) for i in range(len(words)) for j in range(i) if one_edit(words[i], words[j])}


def test_acceptor_is_the_smallest():
    # Both words end in the same way, so their ends share states: start, after one letter, ..., end.
    assert len(spellings.Acceptor(["axyz", "bxyz"]).edges) == 5


@pytest.mark.parametrize("max_words", [3, 10_000])
def test_near_words_match_brute_force(spark, vocabulary, max_words):
    frame = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    found = [tuple(r) for r in spellings.near_words(frame, max_words).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, vocabulary[b]) for a in vocabulary for b in vocabulary if one_edit(a, b)}


def test_rare_spellings_lead_to_frequent_ones(spark):
    texts = ["Sentence " * 200, "sentense " * 30 + "ÉTÉ été", "sentensen " * 5 + "sentencf " * 5 + "rare12word", None, "", "unrelated " * 9]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, form string")
    found = {r["word"]: tuple(r)[1:] for r in spellings.spelling_variants(docs).collect()}
    assert found == {
        "sentence": (None, "sentence", 200, 2, None),
        "sentense": ("sentence", "sentence", 30, 2, 200),
        "sentensen": ("sentense", "sentence", 5, 1, 30),
        "sentencf": ("sentence", "sentence", 5, 1, 200),
        "unrelated": (None, "unrelated", 9, 0, None),
    }
    assert spellings.spelling_variants(docs.where("false")).count() == 0
