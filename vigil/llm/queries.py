"""The corpus operators applied to the tables of a folder.

Each function takes the session and the folder, and returns one row for each document,
vector or piece; ids, texts and files are reduced to counts and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, languages, near_duplicates, packing, passages, quality, secrets, token_counts, token_files, vectors
from vigil.session import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the token files written for the corpus, and their checksum."""
    folder = run_dir(spark, "token-shards")
    manifest = token_files.write_token_shards(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), 2, folder)
    stored = token_files.read_token_shards(manifest)
    return stored.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens that hold the whole corpus: the place of each piece."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), 1, 2048)
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(checked, 2048)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's ids and of the text they decode to."""
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a window of 1024 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scores = quality.score(docs, quality.train(docs, table(spark, tables_dir, "labels").where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts by pattern, and all spans as ``kind:start:end``."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(("assign", "access", "hex"))]
    base = F.sha2(F.expr(secrets.spans_text("filter(spans, s -> s.kind < 3)")).cast("binary"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), F.expr(secrets.spans_text("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 85 percent of their three-word shingles, grouped."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that a repeated run of 20 words covers, and a checksum of the rest."""
    found = passages.remove_repeats(table(spark, tables_dir, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.9, counted and grouped."""
    return vectors.similar_vectors(table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of those that have one."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
