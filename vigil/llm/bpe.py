"""Byte-pair encoding by contiguous rank arrays, and decoding.

A pre-token is held as its parts and, beside them, the merge rank of every two adjacent
parts. The lowest rank is merged: one boundary is deleted, later parts move up, and only
the two neighbouring ranks are looked up again. Pre-tokens are short, so scanning the
whole array for the minimum beats a heap; here many pre-tokens take each step together,
one row each. A worker remembers the pre-tokens it has met.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vigil.llm.pretokens import BYTE_CHARACTERS, Splitter, worker_encoder
from vigil.llm.words import blocks

SHORT = 64
"""Bytes of a short pre-token; the library's own model, which uses a heap, takes longer ones."""

NO_RANK = np.int32(2**31 - 1)


class Merges:
    """Merge ranks of a vocabulary, looked up for whole arrays of part pairs."""

    def __init__(self, splitter: Splitter) -> None:
        vocabulary = splitter.model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in splitter.model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        results = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int32)
        order = np.argsort(keys)
        self.keys, self.ranks, self.results = keys[order], order.astype(np.int32), results[order]
        characters = [chr(BYTE_CHARACTERS.get(b, b)) for b in range(256)]
        self.inner = np.array([vocabulary[c] for c in characters], dtype=np.int32)
        self.final = np.array([vocabulary[c + splitter.suffix] for c in characters], dtype=np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging left with right; NO_RANK where they don't merge or a part is -1."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        known = (self.keys[at] == pair) & (right >= 0)
        return np.where(known, self.ranks[at], NO_RANK), np.where(known, self.results[at], -1)


def merge_rows(parts: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge each row of parts (padded with -1) as far as it goes."""
    done = np.full_like(parts, -1)
    rows = np.arange(len(parts))
    ranks, results = merges.look_up(parts[:, :-1], parts[:, 1:])
    columns = np.arange(parts.shape[1] - 1)
    while len(rows):
        at = ranks.argmin(axis=1)
        each = np.arange(len(rows))
        live = ranks[each, at] != NO_RANK
        if not live.all():
            done[rows[~live]] = parts[~live]
            rows, parts, ranks, results, at = (x[live] for x in (rows, parts, ranks, results, at))
            each = np.arange(len(rows))
        parts[each, at] = results[each, at]
        moved = columns[1:] > at[:, None]  # parts behind the deleted boundary move up by one
        parts[:, 1:-1] = np.where(moved, parts[:, 2:], parts[:, 1:-1])
        parts[:, -1] = -1
        moved = columns[:-1] >= at[:, None]
        for pairs, empty in ((ranks, NO_RANK), (results, -1)):
            pairs[:, :-1] = np.where(moved, pairs[:, 1:], pairs[:, :-1])
            pairs[:, -1] = empty
        for shift in (-1, 0):  # the merged part's pairs with its neighbours
            left = at + shift
            near = np.flatnonzero((left >= 0) & (left < len(columns)))
            left = left[near]
            ranks[near, left], results[near, left] = merges.look_up(parts[near, left], parts[near, left + 1])
    return done


@cache
def _merges(path: str) -> Merges:
    return Merges(worker_encoder(path, rank_array_ids).splitter)


def rank_array_ids(splitter: Splitter, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of pre-tokens, as a flat array, and how many each has."""
    merges = _merges(splitter.path)
    raw = [p.encode() for p in pieces]
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    lengths = np.zeros(len(raw), dtype=np.int64)
    found: list[np.ndarray] = []
    order: list[np.ndarray] = []
    least = 0
    for most in (4, 8, 12, 16, 24, 32, SHORT):
        group = np.flatnonzero((sizes > least) & (sizes <= most))
        least = most
        for at in range(0, len(group), 16384):
            rows = group[at : at + 16384]
            filled = np.arange(most) < sizes[rows][:, None]
            parts = np.full((len(rows), most), -1, dtype=np.int32)
            data = np.frombuffer(b"".join([raw[i] for i in rows.tolist()]), dtype=np.uint8)
            parts[filled] = merges.inner[data]
            parts[np.arange(len(rows)), sizes[rows] - 1] = merges.final[data[np.cumsum(sizes[rows]) - 1]]
            merged = merge_rows(parts, merges) if most > 1 else parts
            kept = merged >= 0
            lengths[rows] = kept.sum(axis=1)
            found.append(merged[kept].astype(np.uint32))
            order.append(np.repeat(rows, lengths[rows]))
    for i in np.flatnonzero(sizes > SHORT).tolist():
        text = raw[i].decode("latin-1").translate(BYTE_CHARACTERS)
        ids = np.array([t.id for t in splitter.tokenizer.model.tokenize(text)], dtype=np.uint32)
        lengths[i] = len(ids)
        found.append(ids)
        order.append(np.full(len(ids), i))
    if not found:
        return np.zeros(0, np.uint32), lengths
    return np.concatenate(found)[np.argsort(np.concatenate(order), kind="stable")], lengths


@cache
def _token_strings(path: str) -> pa.Array:
    tokenizer = worker_encoder(path, rank_array_ids).splitter.tokenizer
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])


def decode_block(path: str, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The texts that runs of ids decode to: their tokens joined by spaces.

    That is the decoding of a vocabulary that names no decoder of its own.
    """
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    tokens = _token_strings(path).take(pa.array(ids))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), tokens), " ")


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode the whole text of each document.

    ``tokenizer_path`` names a ``tokenizer.json`` of the kind that drops white space and
    marks word ends. Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``. A null or empty text has no ids and decodes to an empty text;
    repeated rows stay; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path, rank_array_ids)
        for block in blocks(batches):
            ids, counts = encoder.encode(block.column("text").fill_null("").to_pylist())
            ends = np.concatenate([[0], np.cumsum(counts)])
            raw = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            columns = [block.column("doc_id"), pa.array(counts), raw, decode_block(tokenizer_path, ids, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary, decoded string"
    )
