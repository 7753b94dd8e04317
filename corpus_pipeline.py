"""Prepare a corpus of documents for language-model training.

Each stage takes the documents that the stage before it kept and writes what it keeps. All
but the last return the columns of the documents; the last returns token sequences.
Ids may be null or repeated: each row is a document of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import near_duplicates, packing, passages, quality, secrets
from vigil.llm.queries import table, tokenizer
from vigil.session import bounded_broadcast, run_dir

LEAST_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
END_OF_TEXT = 50256
MAX_BROADCAST_IDS = 1_000_000


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_own_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with ids that are unique and not null, in the order of the given ones.

    Usually these are the given ids. Otherwise the rows are sorted, numbered and written, so
    that every later read sees the same numbers. A null id comes first.
    """
    unclear = docs.groupBy(F.col("doc_id").cast("long").alias("id")).count().where("id is null or count > 1")
    if unclear.isEmpty():
        return docs
    path = run_dir(spark, "own-ids")
    order = [F.col("doc_id").cast("long"), F.xxhash64("text")]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _row_by_row(stage: Stage) -> Stage:
    """Let a stage that decides by ``doc_id`` decide for each row, and give the rows their ids back."""

    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = _with_own_ids(spark, docs.withColumn("_given_id", F.col("doc_id")))
        return stage(spark, own, sf_dir).withColumn("doc_id", F.col("_given_id")).select(docs.columns)

    return apply


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The documents with new texts, given as SQL, and the lengths that go with them."""
    columns = docs.columns
    docs = docs.withColumn("text", F.expr(text))
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, scores as poor."""
    return quality.keep(docs, quality.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")), LEAST_QUALITY)


@_row_by_row
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that shares 80 percent of its five-word shingles."""
    path = run_dir(spark, "copies")
    near_duplicates.near_duplicates(docs, shingle_words=5, percent=80).where("not kept").select("doc_id").write.parquet(path)
    copies = bounded_broadcast(spark.read.parquet(path), MAX_BROADCAST_IDS)
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@_row_by_row
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that stand in an earlier document; drop what is left empty.

    A text that loses words keeps the others with single spaces between them.
    """
    found = passages.remove_repeats(docs, window=50).where("n_removed > 0").select("doc_id", F.col("kept").alias("_kept"))
    found = found.dropDuplicates(["doc_id"])
    changed = _with_text(docs.join(found, "doc_id", "left").where("_kept is null or _kept != ''"), "coalesce(_kept, text)")
    return changed.select(docs.columns)


@_row_by_row
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials, keys and other random strings by a mark."""
    return _with_text(secrets.redact(docs, secrets.find_secrets(docs)), "text").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences; a row is one piece with its ids and its place."""
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), END_OF_TEXT, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
