"""Split whole blocks of texts into a tokenizer's pre-tokens, and encode each once.

Byte-pair encoding works on one pre-token at a time, so a text's ids follow from the
ids of its distinct pre-tokens. Splitting here is a comparison of neighbouring
character classes over a block's code points; a worker keeps the ids of the pre-tokens
it has met. Two kinds of ``tokenizer.json`` are known: byte-level ones, whose pre-tokens
carry a leading space, and ones with an end-of-word suffix, which drop white space and
fold case.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from vigil.llm.words import _power_table, mix

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
MAX_CACHED = 400_000
"""Pre-tokens whose ids one worker keeps; at this many it starts afresh."""

# Vocabularies write a byte as a visible character: itself if it is one, else the next from U+0100.
_visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_hidden = [b for b in range(256) if b not in _visible]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(_hidden)}
"""For ``str.translate`` of a pre-token's bytes read as Latin-1."""

_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def character_classes() -> np.ndarray:
    """The class of each code point, as white space, letter, number or other."""
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))
        table[code] = UNKNOWN if kind == "Cn" else kinds.get(kind[0], OTHER)
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


@dataclass
class Pieces:
    """Pre-tokens of a block: text i has ``first[i]:first[i + 1]``."""

    joined: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def strings(self, which: np.ndarray) -> list[str]:
        return [self.joined[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


class Splitter:
    """Normalizes and splits texts as the tokenizer in a ``tokenizer.json`` does."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = settings["model"]
        self.suffix = self.model.get("end_of_word_suffix") or ""
        self.drops_space = bool(self.suffix)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.classes = character_classes().copy()

    def parts(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Texts cut at special tokens: the parts, each one's text, and the special id after it or -1."""
        out, owners, after = [], [], []
        for i, text in enumerate(texts):
            cut = self.special_pattern.split(text) if self.special and "<" in text else [text]
            out += cut[::2]
            owners += [i] * len(cut[::2])
            after += [self.special[s] for s in cut[1::2]] + [-1]
        return out, np.array(owners, dtype=np.int64), np.array(after, dtype=np.int64)

    def normalized(self, text: str) -> str:
        if not self.drops_space:
            return text
        if text.isascii():
            return text.lower()
        if (self.classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == UNKNOWN).any():
            return self.tokenizer.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def learn_class(self, code: int) -> None:
        """Ask the tokenizer for the class of a character that Python's tables lack."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        alone = {LETTER: "a", OTHER: "!"}
        self.classes[code] = next((k for k, c in alone.items() if len(split(c + chr(code))) == 1), NUMBER)

    def split(self, texts: Sequence[str]) -> Pieces:
        texts = [self.normalized(t) for t in texts]
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        bounds = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(t) for t in texts], out=bounds[1:])
        n = len(codes)
        kind = self.classes[codes]
        if (kind == UNKNOWN).any():
            for code in np.unique(codes[kind == UNKNOWN]):
                self.learn_class(int(code))
            kind = self.classes[codes]
        edge = np.zeros(n + 3, dtype=bool)
        edge[bounds] = True
        kind = np.concatenate([kind, np.full(3, SPACE, np.uint8)])
        codes = np.concatenate([codes, np.zeros(3, np.uint32)])
        begins = edge.copy()
        begins[1:] |= kind[1:] != kind[:-1]
        if self.drops_space:
            begins |= kind == NUMBER
        else:
            # The last white space before a word stands alone, or leads the word if it is a space.
            last = np.flatnonzero((kind[:n] == SPACE) & (kind[1 : n + 1] != SPACE) & ~edge[1 : n + 1])
            begins[last] = True
            begins[last[codes[last] == 0x20] + 1] = False
        self._cut_contractions(codes, kind, edge, begins, n)
        starts = np.flatnonzero(begins[:n])
        ends = np.append(starts[1:], n)
        if self.drops_space:
            words = kind[starts] != SPACE
            starts, ends = starts[words], ends[words]
        values = codes[:n].astype(np.uint64) + np.uint64(1)
        values *= np.uint64(0x9E3779B97F4A7C15)
        values ^= values >> np.uint64(31)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, n)[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts]) if n else sums[:0]
        return Pieces(joined, starts, ends, hashes, np.searchsorted(starts, bounds))

    @staticmethod
    def _cut_contractions(codes: np.ndarray, kind: np.ndarray, edge: np.ndarray, begins: np.ndarray, n: int) -> None:
        """An apostrophe that begins a piece takes a following s, t, m, d, re, ve or ll."""
        at = np.flatnonzero((codes[:n] == 0x27) & begins[:n])
        at = at[(kind[at + 1] == LETTER) & ~edge[at + 1]]
        one, two = codes[at + 1], codes[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ~edge[at + 2] & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        taken = short | long
        begins[at[taken] + 1] = False
        begins[at[short] + 2] = True
        begins[at[long] + 3] = True


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] : starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class BlockEncoder:
    """Ids of whole texts, with a worker's cache of pre-tokens.

    ``encode_pieces`` gives the ids of pre-tokens that the cache lacks, as a flat array and
    the length of each.
    """

    def __init__(self, path: str, encode_pieces: Callable[[Splitter, list[str]], tuple[np.ndarray, np.ndarray]] | None = None) -> None:
        self.splitter = Splitter(path)
        self.encode_pieces = encode_pieces or library_ids
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.starts = np.zeros(1024, dtype=np.int64)
        self.lengths = np.zeros(1024, dtype=np.int64)
        self.ids = np.zeros(4096, dtype=np.uint32)
        self.used = 0

    def _slots_of(self, pieces: Pieces) -> np.ndarray:
        """The cache slot of every piece, after encoding the new ones."""
        distinct, example, inverse = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if len(self.slots) > MAX_CACHED:
            self._forget()
        keys = distinct.tolist()
        found = np.array([self.slots.get(k, -1) for k in keys], dtype=np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            ids, lengths = self.encode_pieces(self.splitter, pieces.strings(example[new]))
            begin, size = len(self.slots), len(self.slots) + len(new)
            if size > len(self.starts):
                self.starts, self.lengths = (np.concatenate([x, np.zeros(size, np.int64)]) for x in (self.starts, self.lengths))
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(self.used + len(ids), np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.lengths[begin:size] = lengths
            self.starts[begin:size] = self.used + np.cumsum(lengths) - lengths
            self.used += len(ids)
            found[new] = np.arange(begin, size)
            self.slots.update(zip((keys[i] for i in new.tolist()), range(begin, size)))
        return found[inverse]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and the number of each text's ids."""
        parts, owners, after = self.splitter.parts(texts)
        pieces = self.splitter.split(parts)
        slots = self._slots_of(pieces)
        lengths = self.lengths[slots]
        ids = self.ids[ragged(self.starts[slots], lengths)]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        part_ends = sums[pieces.first[1:]]
        counts = np.bincount(owners, np.diff(sums[pieces.first]) + (after >= 0), len(texts)).astype(np.int64)
        special = after >= 0
        if special.any():
            ids = np.insert(ids, part_ends[special], after[special].astype(np.uint32))
        return ids, counts


def library_ids(splitter: Splitter, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of pre-tokens from the tokenizers library's model."""
    encode = splitter.tokenizer.model.tokenize
    ids = [[t.id for t in encode(p.encode().decode("latin-1").translate(BYTE_CHARACTERS))] for p in pieces]
    lengths = np.array([len(x) for x in ids], dtype=np.int64)
    return np.array([i for x in ids for i in x], dtype=np.uint32), lengths


@cache
def worker_encoder(path: str, encode_pieces: Callable | None = None) -> BlockEncoder:
    """The encoder of this Python worker; its cache lives as long as the worker does."""
    return BlockEncoder(path, encode_pieces)
