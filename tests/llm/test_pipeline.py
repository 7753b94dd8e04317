"""Pipeline stages on null and repeated ids; all texts and credentials are made up for the tests."""

import corpus_pipeline


def texts_after(spark, stage, rows, folder=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted((r["doc_id"] or 0, r["text"]) for r in found.collect())


def words(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def test_quality_is_judged_row_by_row(spark, scratch):
    good = [(i, f"the story of day {i} went on and on as it was told", 1) for i in range(0, 200, 2)]
    poor = [(i, f"BUY!! {i} NOW!! CHEAP!! BUY!!", 0) for i in range(1, 200, 2)]
    table = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    table.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    rows = [(i, text) for i in (1, None) for text in (good[3][1], poor[3][1])]
    assert texts_after(spark, corpus_pipeline.keep_good_quality, rows, scratch) == [(0, good[3][1]), (1, good[3][1])]


def test_copies_are_dropped_row_by_row(spark):
    a, b, c, d = (words(x) for x in "abcd")
    rows = [(1, a), (1, b), (2, b), (5, c), (5, c), (None, d), (None, d)]
    assert texts_after(spark, corpus_pipeline.keep_one_of_near_duplicates, rows) == [(0, d), (1, a), (1, b), (5, c)]


def test_passages_are_cut_row_by_row(spark):
    a, b, c = (words(x) for x in "abc")
    rows = [(None, a), (1, b), (2, f"one {a} two"), (2, c), (2, f"three {b} four")]
    assert texts_after(spark, corpus_pipeline.remove_repeated_passages, rows) == [(0, a), (1, b), (2, c), (2, "one two"), (2, "three four")]


def test_secrets_are_masked_row_by_row(spark):
    rows = [(1, "password=hunter2hunter2 is old"), (1, "nothing to hide in these words"), (None, "so token=abcdefabcdef12"), (None, "plain")]
    expected = [(0, "plain"), (0, "so [secret]"), (1, "[secret] is old"), (1, "nothing to hide in these words")]
    assert texts_after(spark, corpus_pipeline.redact_secrets, rows) == expected


def test_all_stages_over_a_folder(spark, small_tables):
    given = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_duplicates", "repeated_passages", "secrets", "packing"]
    pieces = corpus_pipeline.run(spark, small_tables).collect()
    ids = {r["doc_id"] for r in pieces}
    assert 0 < len(ids) < given.count() and ids <= {r["doc_id"] for r in given.select("doc_id").collect()}
    filled = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= corpus_pipeline.SEQUENCE_TOKENS
