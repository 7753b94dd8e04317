"""Token ids in binary shard files, with a minimal perfect hash index over document keys.

A shard holds the ids of a range of keys, in ascending order, as one run of unsigned 16-
or 32-bit little-endian integers. Its index maps each distinct key to a slot of its own,
with no space for the keys themselves: a slot holds a fingerprint, which tells a foreign
key from a stored one, and where the key's ids lie. The hash has levels of bits; a key
belongs to the first level where its bit is its alone, and its slot is the number of bits
set before. Finding a key takes the same few steps in a shard of any size.

File: 8 magic bytes, the length of a JSON header as 8 bytes, the header, then the arrays it
names, each with its type, length and position.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.pretokens import worker_encoder
from vigil.llm.words import blocks, mix

MAGIC = b"TOKSHRD1"
NULL_KEY = -(2**63)
BITS_PER_KEY = 2


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys, with 32-bit fingerprints."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray) -> None:
        self.sizes, self.bits, self.fingerprints = sizes, bits, fingerprints
        flags = np.unpackbits(bits, bitorder="little") if len(bits) else np.zeros(0, np.uint8)
        self.flags, self.ranks = flags, np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])

    @staticmethod
    def fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-max(64, BITS_PER_KEY * len(left)) // 8) * 8
            at = _position(left, len(sizes), size)
            taken = np.bincount(at.astype(np.int64), minlength=size)
            levels.append(taken == 1)
            sizes.append(size)
            left = left[taken[at] > 1]
        bits = np.packbits(np.concatenate(levels), bitorder="little") if levels else np.zeros(0, np.uint8)
        index = cls(np.array(sizes, dtype=np.int64), bits, np.zeros(len(keys), np.uint32))
        index.fingerprints[index._slots(keys)] = cls.fingerprint(keys)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, base = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = _position(keys[left], level, size).astype(np.int64) + base
            hit = self.flags[at] == 1
            slots[left[hit]] = self.ranks[at[hit]]
            left, base = left[~hit], base + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for a key that isn't stored."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == self.fingerprint(keys[known])
        return np.where(known, slots, -1)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """A file system that workers reach, for a folder as Spark writes it (``file:/x``, ``hdfs://h/x``)."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


class TokenShard:
    """Keyed access to the ids in one shard file."""

    def __init__(self, files: fs.FileSystem, path: str) -> None:
        self.file = files.open_input_file(path)
        if self.file.read(8) != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        self.base = 16 + (size := int.from_bytes(self.file.read(8), "little"))
        self.arrays = json.loads(self.file.read(size))
        self.index = KeyIndex(*(self.array(n) for n in ("level_sizes", "level_bits", "fingerprints")))
        self.entries = self.array("entries").reshape(-1, 2)
        self.row_ends = self.array("row_ends")

    def array(self, name: str, first: int = 0, last: int | None = None) -> np.ndarray:
        kind, length, at = self.arrays[name]
        width = np.dtype(kind).itemsize
        last = length if last is None else last
        return np.frombuffer(self.file.read_at((last - first) * width, self.base + at + first * width), dtype=kind).copy()

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each key; an absent key has none."""
        slots = self.index.find(keys)
        entries = np.where((slots >= 0)[:, None], self.entries[slots], 0) if len(self.entries) else np.zeros((len(keys), 2), np.int64)
        return entries[:, 0], entries[:, 1]

    def ids(self, row: int) -> np.ndarray:
        """The ids of a row, read from their place in the file."""
        return self.array("ids", int(self.row_ends[row]), int(self.row_ends[row + 1])).astype(np.uint32)


def _write_shard(folder: str, name: str, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> str:
    """Write under a name of this attempt, then rename, so that a repeated task does no harm."""
    distinct, first, repeats = np.unique(keys, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    entries = np.zeros((len(distinct), 2), dtype=np.int64)
    entries[index.find(distinct)] = np.stack([first, repeats], axis=1)
    arrays = {
        "level_sizes": index.sizes, "level_bits": index.bits, "fingerprints": index.fingerprints, "entries": entries.ravel(),
        "row_ends": np.concatenate([[0], np.cumsum(counts)]), "keys": distinct, "ids": ids,
    }
    header, at = {}, 0
    for key, value in arrays.items():
        header[key] = [value.dtype.str, len(value), at]
        at += value.nbytes
    text = json.dumps(header).encode()
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    attempt = f"{root}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(attempt) as out:
        out.write(MAGIC + len(text).to_bytes(8, "little") + text)
        for value in arrays.values():
            out.write(np.ascontiguousarray(value))
    files.move(attempt, f"{root}/{name}")
    return f"{folder}/{name}"


def write_token_shards(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode whole texts into shard files in ascending key order.

    Each document's ids end with ``end_id``; a null or empty text has that id alone. A null key
    sorts first. Returns the manifest, also kept in ``folder``: a row for each shard with its
    path, keys, ids, and the ids of all shards before it.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        width = "<u2" if max(end_id, encoder.splitter.tokenizer.get_vocab_size() - 1) < 2**16 else "<u4"
        keys, counts, ids = [], [], []
        for block in blocks(batches):
            new, sizes = encoder.encode(block.column("text").fill_null("").to_pylist())
            ids.append(np.insert(new, np.cumsum(sizes), end_id).astype(width))
            keys.append(block.column("doc_id").fill_null(NULL_KEY).to_numpy(zero_copy_only=False))
            counts.append(sizes + 1)
        if keys:
            part = TaskContext.get().partitionId()
            path = _write_shard(folder, f"shard-{part:08d}.tokens", *(np.concatenate(x) for x in (keys, counts, ids)))
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_rows": sum(map(len, keys)), "n_ids": int(sum(map(len, ids)))}])

    ordered = docs.selectExpr("cast(doc_id as long) as doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, "part long, path string, n_rows long, n_ids long").write.parquet(manifest)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(manifest).withColumn("ids_before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Every document's ids, looked up by key in the shards that a manifest lists.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, little-endian
    unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            files, path = _file_system(shard["path"])
            tokens = TokenShard(files, path)
            keys = tokens.array("keys")
            for at in range(0, len(keys), 256):
                rows = []
                for key, first, n in zip(keys[at : at + 256].tolist(), *(x.tolist() for x in tokens.rows(keys[at : at + 256]))):
                    for row in range(first, first + n):
                        start = shard["ids_before"] + int(tokens.row_ends[row])
                        rows.append((None if key == NULL_KEY else key, start, tokens.ids(row).astype("<u4").tobytes()))
                types = [pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["doc_id", "start", "ids"])

    spread = manifest.select("path", "ids_before").repartition(max(1, manifest.count()))  # a task for each shard
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
