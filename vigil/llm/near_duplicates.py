"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

Texts with equal shingle sets become one class at once, so a group of copies is one row from
then on. Classes that share a band of their signatures are candidates; candidates connected to
each other form a family. Every two texts of a family are compared on their full shingle
sets, in blocks of bounded size, and the links that hold are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import components, forest, in_blocks, whole_groups
from vigil.llm.minhash import bands, signatures
from vigil.llm.words import blocks, distinct_by_owner, find_words, mix, shingle_hashes
from vigil.session import run_dir

BLOCK_TEXTS = 64
BLOCK_SHINGLES = 1_000_000
"""Texts, and shingles, in half a block of a family, about."""
FILTER_WORDS = 1 << 19
"""Rows of 64 bits in the table that tells which texts to compare."""


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_by_owner(*shingle_hashes(find_words(texts, lower=True), size))


def _shared_counts(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many elements every two of ``n`` sets share."""
    _, column, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    common = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    column, owners = common[column[keep]], owners[keep]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    shared = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        has = np.zeros((n, width), dtype=np.float32)
        has[owners[part], column[part] - at] = 1
        shared += has @ has.T
    return shared


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id is in ``wanted``, and a few others.

    Ids are hashed to the bits of a table with at most ``FILTER_WORDS`` rows, which is broadcast.
    So most texts that nothing asks for are dropped where they are read, before any shuffle.
    """
    place = f"pmod(xxhash64(doc_id), {64 * FILTER_WORDS})"
    word, bit = f"{place} div 64 as word", f"int({place} % 64)"
    bits = wanted.selectExpr(word, f"shiftleft(1L, {bit}) as bit").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    marked = docs.selectExpr("*", word).join(F.broadcast(bits), "word")
    return marked.where(f"shiftrightunsigned(bits, {bit}) & 1 = 1").select(docs.columns)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than white space, with A-Z in lower case. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the least id linked to it, directly or not) and
    ``kept`` (true for that document alone) for each row. A text of fewer words than a shingle is
    one shingle; a text without words has none and is linked with nothing. Rows that repeat a
    ``doc_id`` count as one document. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            n = block.num_rows
            hashes, owners = _shingle_sets(block.column("text"), shingle_words)
            counts = np.bincount(owners, minlength=n)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)]) for h in (hashes, mix(hashes * np.uint64(7)))]
            ends = np.concatenate([[0], np.cumsum(counts)])
            sets = [pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums]
            keys = bands(signatures(hashes, owners, n)).view(np.int64)
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * keys.shape[1])
            columns = [block.column("doc_id"), pa.array(counts), *sets, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set1", "set2", "bands"])

    docs.mapInArrow(sign, "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    same = ["n_shingles", "set1", "set2"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("head"), F.min_by("bands", "doc_id").alias("bands"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    banded = classes.select("head", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("head").alias("first"), F.max("head").alias("last")).where("first < last")
    candidates = banded.join(shared, "band").where("head > first").select("head", "first").distinct()
    families = components(candidates).withColumnsRenamed({"node": "doc_id", "component": "family"})
    members = families.join(classes.selectExpr("head as doc_id", "n_shingles"), "doc_id")
    size = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    chunks = members.groupBy("family").agg(F.ceil(size).alias("chunks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, ["family", "low", "high"]):
            ids = np.asarray(block.column("doc_id"))
            hashes, owners = _shingle_sets(block.column("text").combine_chunks(), shingle_words)
            counts = np.bincount(owners, minlength=len(ids))
            both = _shared_counts(hashes, owners, len(ids)).astype(np.int64)
            rows, heads = forest(100 * both >= percent * (counts[:, None] + counts - both))
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[heads])], ["a", "b"])

    texts = _likely(docs, families).join(families, "doc_id")
    in_blocks(texts, "family", "doc_id", chunks).mapInArrow(compare, "a long, b long").write.parquet(f"{folder}/links")
    groups = components(spark.read.parquet(f"{folder}/links")).withColumnsRenamed({"node": "head"})
    heads = classes.select(*same, "head").join(groups, "head", "left").select(*same, F.coalesce("component", "head").alias("component"))
    found = signed.select("doc_id", *same).join(heads, same, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
