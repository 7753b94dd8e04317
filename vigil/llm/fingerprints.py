"""SimHash fingerprints of texts, and search within a Hamming radius.

Each distinct pair of neighbouring words votes on every bit, for or against by the bits of
its hash, with a weight that grows slowly with its count; a bit is set where the votes for
it prevail. Similar texts share most votes and so most bits.

Fingerprints within a radius are found by block tables: cut into radius + 2 blocks, two
such fingerprints agree on at least two, so a table for every two blocks, keyed by their
bits, holds both in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import blocks, find_words, mix, shingle_hashes
from vigil.session import run_dir

BITS = 128
TERM_WORDS = 2
RADIUS = 6
"""Bits in which the fingerprints of near copies differ at most: about what one changed word in 200 turns over."""


def simhash(texts: pa.Array) -> np.ndarray:
    """Fingerprints as rows of BITS / 8 bytes; a text without words has no bit set."""
    hashes, owners = shingle_hashes(find_words(texts), TERM_WORDS)
    out = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    if not len(hashes):
        return out
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])))
    counts = np.diff(np.append(first, len(hashes)))
    weights = (1 + np.log2(counts)).astype(np.uint8)
    hashes, owners = hashes[first], owners[first]
    votes = np.zeros((len(texts), BITS), dtype=np.int64)
    totals = np.bincount(owners, weights, len(texts))
    for at in range(0, len(hashes), 32768):
        part = slice(at, at + 32768)
        wide = np.stack([hashes[part], mix(hashes[part] ^ np.uint64(0xA5A5A5A55A5A5A5A))], axis=1)
        bits = np.unpackbits(wide.view(np.uint8), axis=1) * weights[part, None]
        begin = np.flatnonzero(np.append(True, np.diff(owners[part]) != 0))
        votes[owners[part][begin]] += np.add.reduceat(bits, begin, axis=0, dtype=np.int32)
    return np.packbits(2 * votes > totals[:, None], axis=1)


def fingerprint_texts(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each text column by its fingerprint in hexadecimal; other columns stay.

    A null text has the fingerprint of an empty one. Equal texts have equal fingerprints.
    """
    schema = docs.select([F.lit("").alias(c) if c in columns else F.col(c) for c in docs.columns]).schema

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, columns[0]):
            new = {c: pa.array([r.tobytes().hex() for r in simhash(block.column(c))], pa.string()) for c in columns}
            yield pa.RecordBatch.from_arrays([new.get(n, block.column(n)) for n in block.schema.names], block.schema.names)

    return docs.mapInArrow(replace, schema)


def _words(fingerprint: Column) -> list[Column]:
    """A hexadecimal fingerprint as 32-bit numbers."""
    return [F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long") for at in range(1, BITS // 4, 8)]


def hamming(one: Column, other: Column) -> Column:
    """Bits in which two hexadecimal fingerprints differ."""
    return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_words(one), _words(other))), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - hamming(one, other) / BITS


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int) -> DataFrame:
    """All pairs of distinct fingerprints of the two frames that differ in at most ``radius`` bits.

    Both frames have a column ``fingerprint``; its copies count once, so a group of equal
    texts adds one row to a table. Returns ``query``, ``fingerprint`` and ``distance``.
    """
    digits, parts = BITS // 4, radius + 2
    edges = [digits * i // parts for i in range(parts + 1)]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        block = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
        keys = [F.xxhash64(F.lit(i), F.lit(j), block[i], block[j]) for i, j in combinations(range(parts), 2)]
        distinct = frame.where("fingerprint is not null").select("fingerprint").distinct()
        return distinct.select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key"))

    pairs = tables(queries, "query").join(tables(fingerprints, "fingerprint"), "key").drop("key")
    return pairs.withColumn("distance", hamming(F.col("query"), F.col("fingerprint"))).where(F.col("distance") <= radius).distinct()


def count_near(queries: DataFrame, documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct ``fingerprint`` of the queries, the documents within the radius.

    ``documents`` has ``doc_id`` and ``fingerprint``. Returns ``n_near``, their number, and
    ``least_near_id``, the least of their ids. Equal fingerprints are counted before the search.
    """
    groups = documents.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    pairs = within_radius(queries, groups, radius).join(groups, "fingerprint")
    return pairs.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near"), F.min("least").alias("least_near_id"))


def compare_edits(edits: DataFrame, query: Column, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they and others are.

    ``edits`` has ``doc_id``, which is unique and not null, ``text``, ``edited`` and ``next_id``, the
    document to compare with; rows whose ``next_id`` is none of the ids go. For rows where ``query``
    holds, all documents are searched: ``n_near`` is the number of others within ``radius`` bits and
    ``least_near_id`` the least id within it, the row's own included. Both are null in other rows.
    """
    sized = edits.withColumns({"n_chars": F.char_length("text").cast("long"), "edited_sha256": F.sha2(F.col("edited").cast("binary"), 256)})
    path = run_dir(edits.sparkSession, "edited-fingerprints")
    fingerprint_texts(sized, ["text", "edited"]).withColumnsRenamed({"text": "fingerprint", "edited": "edited_fingerprint"}).write.parquet(path)
    found = edits.sparkSession.read.parquet(path)
    near = count_near(found.where(query), found.select("doc_id", "fingerprint"), radius)
    searched = found.where(query).select("doc_id", "fingerprint").join(near, "fingerprint").select("doc_id", F.col("n_near") - 1, "least_near_id")
    following = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(following, "next_id").join(searched.toDF("doc_id", "n_near", "least_near_id"), "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        "n_near", "least_near_id",
    )
