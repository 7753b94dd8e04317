"""Language identification on texts made up for the tests."""

import random

import pytest

from vigil.llm import languages
from vigil.llm.queries import document_languages

WORDS = {
    "en": "the and of that with which house water should night through there would have been over under small".split(),
    "de": "der und die nicht einen schön über straße zwischen haben wurde größer ich mich noch auch wasser nacht".split(),
    "es": "el los que para según niño señor agua noche entre había porque más pequeño también donde como una".split(),
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    return [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(4, 60))), lang) for i in range(600) for lang in [rng.choice(list(WORDS))]]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")


def test_held_out_documents_are_recognized(spark, rows, scratch):
    odd = [(1001, None, "en"), (1002, "", None), (1003, "12 !? 34", "de"), (1004, "über die straße", None), (1004, "über die straße", None), (1005, "the night " * 60_000, None)]
    frame(spark, rows + odd).write.parquet(f"{scratch}/documents.parquet")
    found = document_languages(spark, scratch).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {i: lang for i, _, lang in rows}
    held_out = [r for r in found if r["held_out"] and r["doc_id"] in truth]
    assert len(held_out) > 100 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) >= 0.98 * len(held_out)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found}
    assert got[1001] == got[1002] == got[1003] == ("und", 0.0)
    assert got[1004][0] == "de" and got[1005][0] == "en" and all(0 <= r["score"] <= 1 for r in found)


def test_counts_and_scores_follow_bayes(spark):
    model = languages.train(frame(spark, [(1, "ab", "x"), (2, "ab", "x"), (3, "b", "y")]))
    # "ab" has the letters a and b, the pairs " a", "ab" and "b ", and the triples " ab" and "ab ".
    assert model.languages == ["x", "y"] and (2.718281828**model.shares).round(3).tolist() == [0.667, 0.333]
    p = 0.1 * languages.SLOTS
    seen, unseen = (2 + 0.1) / (14 + p), 0.1 / (4 + p)
    both = (1 + 0.1) / (4 + p)  # "b" and "b " are in both texts, " b" and " b " are not
    odds = (2 / 3 * seen**7) / (1 / 3 * unseen**5 * both**2)
    score = languages.identify(frame(spark, [(9, "AB", None)]), model).first()
    assert score["lang_pred"] == "x" and abs(score["score"] - odds / (1 + odds)) < 1e-6


def test_nothing_learned_and_no_rows(spark, rows):
    model = languages.train(frame(spark, rows).where("lang is null"))
    found = languages.identify(frame(spark, rows[:3]), model).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * 3
    assert languages.identify(frame(spark, rows).where("false"), model).count() == 0
