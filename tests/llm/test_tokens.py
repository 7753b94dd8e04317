"""Token operators against the tokenizers library, on small texts made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vigil.llm import bpe, packing, token_counts, token_files

TEXTS = [
    None, "", "  ", "it's they're 'sx '' !'s I'LL", "<|endoftext|> a <|endoftext|><|startoftext|>b", "12345 a1b2\n\n c \t", "ΣΑΣ İstanbul é",
    "日本語 テキスト　ok", "Ᲊ \U00010d50!", "a" * 300, "word " * 3000, "word " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")


def expected(name, end=None):
    library = Tokenizer.from_file(path(name))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return [np.array(x if end is None else [*x, end], "<u4").tobytes() for x in ids]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_match_the_library(docs):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in bpe.encode_texts(docs, path("word_bpe_49k.json")).collect()}
    for i, ids in enumerate(expected("word_bpe_49k.json")):
        assert bytes(rows[i]["ids"]) == ids
        assert rows[i]["decoded"] == library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_counts_match_the_library(docs):
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs, path("byte_bpe_50k.json")).collect()}
    assert [rows[i]["n_tokens"] for i in range(len(TEXTS))] == [len(x) // 4 for x in expected("byte_bpe_50k.json")]
    assert [rows[i]["n_bytes"] for i in range(len(TEXTS))] == [len((t or "").encode()) for t in TEXTS]


def test_shards_give_back_what_was_written(docs, scratch):
    shards = token_files.write_token_shards(docs, path("byte_bpe_50k.json"), 2, f"{scratch}/shards")
    rows = sorted(token_files.read_token_shards(shards).collect())
    assert [bytes(r["ids"]) for r in rows] == expected("byte_bpe_50k.json", 2)
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(r["ids"]) // 4 for r in rows])[:-1].tolist()]


def test_key_index_is_minimal_and_knows_foreign_keys():
    keys = np.arange(-500, 49_500, dtype=np.int64) * 7
    index = token_files.KeyIndex.build(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    assert (index.find(keys + 1) >= 0).sum() <= 1


def test_packing_keeps_every_id_and_leaves_no_gap(docs):
    pieces = packing.token_pieces(docs, path("word_bpe_49k.json"), 1, 64)
    rows = packing.pack_pieces(pieces, 64).collect()
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        texts[r["doc_id"]] = texts.get(r["doc_id"], b"") + bytes(r["ids"])
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert [zlib.crc32(texts[i]) for i in range(len(TEXTS))] == [zlib.crc32(x) for x in expected("word_bpe_49k.json", 1)]
    assert max(sequences.values()) <= 64


def test_filling_is_the_closest_possible():
    assert packing.closest_filling({30: 1, 20: 2, 7: 1}, 48) == {20: 2, 7: 1}
    assert packing.closest_filling({50: 3}, 48) == {}


def test_empty_tables(docs, scratch):
    none = docs.where("false")
    assert token_counts.count_tokens(none, path("byte_bpe_50k.json")).count() == 0
    assert token_files.read_token_shards(token_files.write_token_shards(none, path("byte_bpe_50k.json"), 2, f"{scratch}/x")).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, path("word_bpe_49k.json"), 1, 64), 64).count() == 0
