"""Remove passages that stand earlier in the corpus, found by FM-indexes over its repeats.

A window is a run of ``window`` words. Each window has an anchor: its lowest-hashed short run of
words. Equal windows have equal anchors, so only neighbourhoods of anchors that occur twice or
more can repeat. These segments are dealt to shards by anchor, equal ones merged to the earliest
on the way. Each shard indexes its segments and streams their windows through a backward
search, which yields every place of a window and so the earliest. Windows that are not the
earliest of their kind go, with all the words they cover.

An anchor that is very frequent is no key for a shard. There each window is a segment of its
own, keyed by all its words, so equal ones merge and different ones spread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.fm_index import FMIndex
from vigil.llm.pretokens import ragged
from vigil.llm.words import Words, blocks, find_words, mix
from vigil.session import run_dir

FREQUENT = 200
"""Occurrences from which an anchor's windows are keyed one by one."""
SHARD_WORDS = 400_000
"""Words in one index, about."""

NULL_ID = -(2**63) + 1

_STEP = 0x9E3779B97F4A7C15


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += words[k : k + n] * np.uint64(pow(_STEP, k + 1, 1 << 64))
    return mix(total)


def _anchor_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, and the anchor's hash."""
    size = max(1, window * 2 // 5)
    hashes = _run_hashes(words.hashes, size)
    reach = window - size + 1
    if len(hashes) < reach:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(hashes) - reach + 1
    lowest, place = hashes[:n].copy(), np.arange(n)
    for k in range(1, reach):
        lower = hashes[k : k + n] < lowest
        lowest[lower], place[lower] = hashes[k : k + n][lower], np.flatnonzero(lower) + k
    owners = words.owners()
    inside = np.flatnonzero(owners[:n] == owners[window - 1 : window - 1 + n])
    place, lowest, owners = place[inside], lowest[inside], owners[inside]
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (owners[1:] != owners[:-1]))) if len(inside) else inside
    return inside[first], np.diff(np.append(first, len(inside))), lowest[first]


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all lists, and each one's row; a null is an empty list."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    return np.asarray(column.flatten()), np.repeat(np.arange(len(column)), lengths)


def _search_shard(rows: list[pa.Table], window: int) -> pa.RecordBatch:
    """Windows that are the earliest of their kind, as runs, from segments with equal keys together."""
    table = pa.concat_tables(rows)
    keys, ids, texts, starts = (np.asarray(table.column(c)) for c in ("key", "id", "text_key", "start"))
    lengths = np.asarray(pc.binary_length(table.column("words").combine_chunks())) // 4
    edges = np.append(True, keys[1:] != keys[:-1])
    several = np.bincount(np.cumsum(edges) - 1)[np.cumsum(edges) - 1] > 1
    windows = lengths - window + 1
    first = np.cumsum(windows) - windows
    earliest = np.ones(int(windows.sum()), dtype=bool)
    if several.any():
        part = np.flatnonzero(several)
        words = np.frombuffer(b"".join(table.column("words").take(pa.array(part)).to_pylist()), np.uint32)
        index = FMIndex(words, lengths[part])
        begins = np.cumsum(lengths[part] + 1) - lengths[part] - 1
        segment = np.repeat(np.arange(len(part)), windows[part])
        offset = ragged(np.zeros(len(part), np.int64), windows[part])
        low, high = index.search(begins[segment] + offset + window, window)
        _, document = np.unique(np.stack([ids[part], texts[part]], axis=1), axis=0, return_inverse=True)
        place = np.full(len(index.text), np.iinfo(np.int64).max)
        own = (document.reshape(-1)[segment].astype(np.int64) << 32) + starts[part][segment] + offset
        place[begins[segment] + offset] = own
        place = np.append(place[index.positions], 0)
        ranges, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(ranges), np.int64)
        ends[which] = high
        least = np.minimum.reduceat(place, np.stack([ranges, ends], axis=1).ravel())[::2]
        earliest[first[part][segment] + offset] = own == least[which]
    owner = np.repeat(np.arange(len(lengths)), windows)
    at = np.flatnonzero(earliest)
    new = np.append(True, (np.diff(at) != 1) | (owner[at[1:]] != owner[at[:-1]])) if len(at) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    counts, run = np.diff(np.append(begin, len(at))), at[begin]
    start = starts[owner[run]] + run - first[owner[run]]
    return pa.RecordBatch.from_arrays([pa.array(ids[owner[run]]), pa.array(texts[owner[run]]), pa.array(start << 8 | counts)], ["id", "text_key", "run"])


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a window that also starts earlier in the corpus.

    Earlier is a smaller ``doc_id``, or an earlier place in the same text. Words are runs of
    characters other than white space. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    words left, joined by single spaces. A null or empty text has no words. A null ``doc_id``
    comes before all others. Equal rows count as one document, so both keep what one would;
    different texts with one ``doc_id`` are ordered by a hash. Other columns are ignored.
    ``window`` is at most 200 words.
    """
    if not 2 <= window <= 200:
        raise ValueError("window must be 2 to 200 words")
    spark = docs.sparkSession
    docs = docs.selectExpr(f"coalesce(cast(doc_id as long), {NULL_ID}L) as id", "coalesce(text, '') as text", "crc32(coalesce(text, '')) as text_key")

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block.column("text"))
            first, counts, anchors = _anchor_runs(words, window)
            owner = np.searchsorted(words.first, first, side="right") - 1
            runs = (first - words.first[owner]) << 9 | counts << 1
            rows = [block.column(c).take(pa.array(owner)) for c in ("id", "text_key")]
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), *rows, pa.array(runs)], ["anchor", "id", "text_key", "run"])

    anchors = docs.mapInArrow(anchor, "anchor long, id long, text_key long, run long")
    path = run_dir(spark, "repeated-anchors")
    often = anchors.groupBy("anchor").count().where("count > 1")
    often.selectExpr("anchor", f"if(count > {FREQUENT}, 1L, 0L) as frequent").write.parquet(path)
    marks = anchors.join(spark.read.parquet(path), "anchor").groupBy("id", "text_key").agg(F.collect_list(F.expr("run | frequent")).alias("marks"))
    marked = docs.join(marks, ["id", "text_key"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block.column("text"))
            marks, owner = _lists(block.column("marks"))
            starts, counts = marks >> 9, marks >> 1 & 0xFF
            single = (marks & 1) == 1
            each = np.where(single, counts, 1)
            starts = np.repeat(starts, each) + ragged(np.zeros(len(each), np.int64), each)
            counts, owner, single = np.repeat(np.where(single, 1, counts), each), np.repeat(owner, each), np.repeat(single, each)
            places, lengths = words.first[owner] + starts, counts + window - 1
            short = words.hashes.astype("<u4")
            raw = short[ragged(places, lengths)]
            bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * 4
            # A segment's key is its anchor, which its first window holds; a single window's is all its words.
            size = max(1, window * 2 // 5)
            hashes, whole = _run_hashes(words.hashes, size), _run_hashes(words.hashes, window)
            keys, at = whole[places], places[~single]
            lowest = hashes[at]
            for k in range(1, window - size + 1):
                lowest = np.minimum(lowest, hashes[at + k])
            keys[~single] = lowest
            segments = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
            rows = [block.column(c).take(pa.array(owner)) for c in ("id", "text_key")]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), segments, *rows, pa.array(starts)], ["key", "words", "id", "text_key", "start"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches):
            yield _search_shard(rows, window)

    # Both uses of the marked documents read the same columns and rows, so Spark shuffles the texts once.
    segments = marked.select("id", "text_key", "text", "marks").mapInArrow(cut, "key long, words binary, id long, text_key long, start long")
    merged = segments.groupBy("key", "words").agg(F.min(F.struct("id", "text_key", "start")).alias("at"))
    dealt = merged.select("key", "words", "at.*").repartition("key").sortWithinPartitions("key")
    earliest = dealt.mapInArrow(search, "id long, text_key long, run long").groupBy("id", "text_key").agg(F.collect_list("run").alias("earliest"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block.column("text"))
            gone = np.zeros(len(words.hashes) + 1, dtype=bool)
            for name, shift, value in (("marks", 9, True), ("earliest", 8, False)):
                runs, owner = _lists(block.column(name))
                gone[ragged(words.first[owner] + (runs >> shift), (runs >> shift - 8 & 0xFF))] = value
            change = np.zeros(len(words.hashes) + window + 1, dtype=np.int64)
            at = np.flatnonzero(gone)
            change[at] += 1
            change[at + window] -= 1
            covered = np.cumsum(change)[: len(words.hashes)] > 0
            removed = np.concatenate([[0], np.cumsum(covered)])
            removed = removed[words.first[1:]] - removed[words.first[:-1]]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(words.counts), pa.array(removed), _joined(words, ~covered)], ["id", "n_words", "n_removed", "kept"]
            )

    found = marked.join(earliest, ["id", "text_key"], "left").select("id", "text", "marks", "earliest")
    found = found.mapInArrow(keep, "id long, n_words long, n_removed long, kept string")
    return found.selectExpr(f"nullif(id, {NULL_ID}L) as doc_id", "n_words", "n_removed", "kept")


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    starts, lengths = words.starts[kept], (words.ends - words.starts)[kept]
    data = np.append(words.data, np.uint8(0x20))
    index = ragged(starts, lengths + 1)
    ends = np.cumsum(lengths + 1)
    index[ends - 1] = len(data) - 1
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    bounds = np.concatenate([[0], ends])[counts]
    text = data[index]
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1  # no space after a text's last word
    text = np.delete(text, last)
    bounds = bounds - np.concatenate([[0], np.cumsum(bounds[1:] > bounds[:-1])])
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)])


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Sorted segments in lots of about SHARD_WORDS words that never part equal keys."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column("key"))
        sizes = np.cumsum(np.asarray(pc.binary_length(batch.column("words"))) // 4)
        at = 0
        while at < len(keys):
            room = np.searchsorted(sizes, (sizes[at - 1] if at else 0) + max(0, SHARD_WORDS - size))
            cuts = np.flatnonzero(np.append(keys[1:] != keys[:-1], False)) + 1
            cuts = cuts[(cuts > at) & (cuts > room)]
            if held and size >= SHARD_WORDS and at == 0 and held[-1].column("key")[-1].as_py() != keys[0]:
                yield held
                held, size = [], 0
                continue
            to = int(cuts[0]) if len(cuts) else len(keys)
            held.append(pa.Table.from_batches([batch.slice(at, to - at)]))
            size += int(sizes[to - 1] - (sizes[at - 1] if at else 0))
            at = to
            if len(cuts):
                yield held
                held, size = [], 0
    if held:
        yield held
