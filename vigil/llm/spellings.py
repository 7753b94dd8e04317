"""Spelling variants in a corpus: words one edit apart, found by composing finite-state machines.

The words become the smallest automaton that accepts them. Composed with a transducer that
makes one edit, and with the same automaton again, it accepts the pairs of words one edit
apart; walking its states lists them. The words are cut into partitions that begin in one state:
those that agree in all letters outside a window, so that the edit lies inside it. At first the
window is either half of the word. Partitions with many words get their windows halved
again, down to a single letter, so that no task holds more than a bounded number of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import blocks
from vigil.session import run_dir

RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
"""A run of a-z and of the letters from U+00C0 to U+00FF, in UTF-8."""
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
"""For ``bytes.translate``: A-Z to lower case."""
MAX_WORDS = 10_000
"""Words in a partition, unless its window is a single letter."""
HELD_WORDS = 200_000
"""Distinct words that one task counts before it hands them on."""


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences, for every run of letters in the whole texts.

    Letters are A-Z, taken in lower case, a-z and those from U+00C0 to U+00FF. A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in held], pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        held: Counter[bytes] = Counter()
        for block in blocks(batches):
            for text in block.column("text").cast(pa.large_binary()).to_pylist():
                held.update(RUN.findall((text or b"").translate(LOWER)))
            if len(held) >= HELD_WORDS:
                yield rows()
                held.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest deterministic automaton that accepts the given words, which must be sorted and distinct.

    ``edges[s]`` leads from state s by letter to the next state and says how many of the words that s
    accepts come before those behind the edge. Their sum along a word's path is the word's number.
    """

    def __init__(self, words: list[str]) -> None:
        self.accepts: list[bool] = []
        self.edges: list[dict[str, tuple[int, int]]] = []
        self.sizes: list[int] = []
        self.known: dict[tuple, int] = {}
        path: list[list] = [[False, []]]  # states of the last word's letters, open for more edges
        last = ""
        for word in words:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            self._close(path, last, same)
            path += [[False, []] for _ in word[same:]]
            path[-1][0] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[list], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _state(self, accepts: bool, edges: list[tuple[str, int]]) -> int:
        """The state that accepts just these endings; equal ones are one state."""
        key = (accepts, *edges)
        state = self.known.get(key)
        if state is None:
            state = self.known[key] = len(self.edges)
            before, out = int(accepts), {}
            for letter, to in edges:
                out[letter] = (to, before)
                before += self.sizes[to]
            self.accepts.append(accepts)
            self.edges.append(out)
            self.sizes.append(before)
        return state


def one_edit_pairs(words: Acceptor, inner: int | None = None) -> Iterator[tuple[int, int]]:
    """Numbers of all two words that differ by one letter replaced, or one more in the first.

    Each pair comes once: an edit is made as far right as it can be. With ``inner``, letters follow
    the words, and none is added behind the first ``inner`` letters, where those could move it on.
    """
    accepts, edges = words.accepts, words.edges
    before, after = [(words.start, 0, 0)], []
    while before:
        state, number, depth = before.pop()
        out = list(edges[state].items())
        for at, (letter, (to, skipped)) in enumerate(out):
            one = number + skipped
            before.append((to, one, depth + 1))
            for _, (other, more) in out[at + 1 :]:
                after.append((to, other, one, number + more))
            if accepts[to] and accepts[state] and depth != inner:
                yield one, number
            for following, (end, more) in edges[to].items():
                if following != letter and following in edges[state]:
                    other, rest = edges[state][following]
                    after.append((end, other, one + more, number + rest))
        while after:
            left, right, one, two = after.pop()
            if accepts[left] and accepts[right]:
                yield one, two
            for letter, (end, more) in edges[left].items():
                if letter in edges[right]:
                    other, rest = edges[right][letter]
                    after.append((end, other, one + more, two + rest))


KEY = ["length", "first", "last", "outside"]
HALVES = "inline(array(struct(first, (first + last) div 2 as last), struct((first + last) div 2 as first, last)))"
OUTSIDE = "concat(left(word, first), right(word, length - last)) as outside"


def _partitions(words: DataFrame, max_words: int) -> DataFrame:
    """Deal words out by their letters outside a window from ``first`` to ``last``.

    Two words one edit apart meet in one partition of the shorter one's length; so a word belongs
    to those of its own length and to those of one letter less.
    """
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "word-partitions")
    size = "char_length(word)"
    left = words.selectExpr("word", "n", f"explode(array({size}, {size} - 1)) as length").where("length > 0")
    left = left.selectExpr("word", "n", "length", "0 as first", "length as last")
    done = None
    for turn in range(32):
        left = left.selectExpr("word", "n", "length", HALVES).where("first < last").selectExpr("*", OUTSIDE)
        crowded = left.where("last - first > 1").groupBy(*KEY).count().where(F.col("count") > max_words).drop("count")
        crowded.write.parquet(f"{folder}/{turn}")
        crowded = spark.read.parquet(f"{folder}/{turn}")
        if crowded.isEmpty():
            return done.unionByName(left) if done else left
        fit = left.join(crowded, KEY, "left_anti").select(left.columns)
        done = done.unionByName(fit) if done else fit
        left = left.join(crowded, KEY, "left_semi").select("word", "n", "length", "first", "last")
    raise ValueError("words are too long")


def near_words(words: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all distinct words one letter inserted, deleted or replaced apart."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[str, str, int]] = []
        for (length, first, last, outside), group in groupby(rows, itemgetter(0, 1, 2, 3)):
            _, _, _, _, inside, counts = zip(*group)
            if len(inside) == 1:
                continue
            size = last - first
            for i, j in one_edit_pairs(Acceptor(list(inside)), None if last == length else size):
                if len(inside[i]) > size and len(inside[j]) > size:
                    continue  # they also meet in a partition of their own length
                one, two = (outside[:first] + inside[k] + outside[first:] for k in (i, j))
                found += [(one, two, counts[j]), (two, one, counts[i])]
                if len(found) >= 10_000:
                    yield _near(found)
                    found = []
        yield _near(found)

    def _near(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

    inside = "substring(word, first + 1, char_length(word) - length + last - first) as inside"
    dealt = _partitions(words, max_words).selectExpr(*KEY, inside, "n")
    return dealt.repartition(*KEY).sortWithinPartitions(*KEY, "inside").mapInArrow(compare, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Lead each rare spelling to the frequent word that it is a variant of.

    Words are those of ``count_words`` with ``least_length`` letters and ``least_count`` occurrences or more.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Near words are one edit apart, and
    ``n_near`` counts them. The form is the most frequent near word (of equally frequent ones the first
    in code-point order) if it occurs ``ratio`` times as often as the word, which must be over 1, and
    else null. The root is where the forms lead, at last; a word without a form is its own root.
    Columns other than ``text`` are ignored; rows that repeat count again. No texts give no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "spellings")
    count_words(docs).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n")
    )
    formed.write.parquet(f"{folder}/forms")
    formed = spark.read.parquet(f"{folder}/forms")

    roots, turn = formed.where("form is not null").selectExpr("word", "form as root"), 0
    while True:
        roots.write.parquet(f"{folder}/roots-{turn}")
        roots = spark.read.parquet(f"{folder}/roots-{turn}")
        further = roots.selectExpr("word as root", "root as next")
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots, turn = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), turn + 1
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
