"""Grouping spelling variants: words that differ by one letter, each led to its commonest form.

Two such words share their first half or their second half.  Words are dealt to shards by
length and half, so that both meet, and each shard has its own index of bounded size: an
FM-index over its words with delimiters between them.  A search reads the shared half
exactly, from the delimiter on, and goes on across the other half with one letter allowed to
differ.  What it holds is never a list of words but an interval of ranks.  For shared second
halves, words are indexed and searched from their end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.near_duplicates import groups
from stridelake.session import ship_package
from stridelake.sinks.staging import staged

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words in the index of one shard.
SHARD = 50_000
_NONE = np.empty(0, np.int64)


class WordIndex:
    """FM-index of different words, given by their letters one after the other and their lengths.

    The prefixes of all words are ranked by their last letter, then the one before it, and so
    on back to the delimiter.  ``steps`` has every prefix's rank behind the letter that follows
    it, sorted; a binary search there leads from the interval of a prefix to that of a longer one."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        starts = np.cumsum(lengths + 1) - lengths - 1
        text = np.insert(letters, starts - np.arange(len(starts)), 0)  # each word behind its delimiter
        number = np.repeat(np.arange(len(lengths)), lengths + 1)
        depth = np.arange(len(text)) - starts[number]
        rank, span = np.unique(text, return_inverse=True)[1], 1
        while span <= lengths.max():
            before = np.zeros(len(text), np.int64)
            before[depth >= span] = rank[np.flatnonzero(depth >= span) - span] + 1
            rank, span = np.unique(rank * (len(text) + 1) + before, return_inverse=True)[1], 2 * span
        order = np.argsort(rank, kind="stable")
        following = np.append(text[1:], 0)[order]
        self.words, self.size, self.alphabet = len(lengths), len(text), np.unique(letters)
        self.steps = np.sort(following * self.size + np.arange(self.size))
        self.ended = number[order][following == 0]

    def step(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of prefixes longer by a letter; empty where there are none."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def replaced(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row and the interval of every prefix that goes on with a letter greater than the row's."""
        starts, own, at = np.unique(low, return_index=True, return_inverse=True)  # equal prefixes are followed once
        parent, follow = np.repeat(np.arange(len(starts)), len(self.alphabet)), np.tile(self.alphabet, len(starts))
        next_low, next_high = self.step(starts[parent], high[own][parent], follow)
        real = next_low < next_high
        parent, follow, next_low, next_high = parent[real], follow[real], next_low[real], next_high[real]
        first, count = np.searchsorted(parent, at), np.bincount(parent, minlength=len(starts))[at]
        row = np.repeat(np.arange(len(low)), count)
        child = np.arange(len(row)) + np.repeat(first - np.cumsum(count) + count, count)
        greater = follow[child] > letter[row]
        return row[greater], next_low[child[greater]], next_high[child[greater]]

    def one_off(self, asked: np.ndarray, exact: int, left_out: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``asked``, a matrix of letters, with the numbers of near words.

        These have a greater letter in one place behind the first ``exact``.  Or else, if ``left_out`` is
        given, one letter fewer, from that place on."""
        row, low = np.arange(len(asked)), np.zeros(len(asked), np.int64)
        high = low + self.words
        changed = (_NONE, _NONE, _NONE)
        for place, letter in enumerate(asked.T):
            at, at_low, at_high = changed
            changed = (at, *self.step(at_low, at_high, letter[at]))
            new = (_NONE, _NONE, _NONE)
            if left_out is None and place >= exact:
                i, new_low, new_high = self.replaced(low, high, letter[row])
                new = row[i], new_low, new_high
            elif left_out is not None and place >= left_out:
                # in a run of equal letters it does not matter which is left out
                fresh = (place == exact) | (letter[row] != asked[row, place - 1])
                new = row[fresh], low[fresh], high[fresh]
            changed = _open(*map(np.concatenate, zip(changed, new)))
            row, low, high = _open(row, *self.step(low, high, letter[row]))
            if not len(row) and not len(changed[0]):
                break
        at, low, high = changed
        at, low, _ = _open(at, *self.step(low, high, np.zeros(len(at), np.int64)))
        return at, self.ended[low]


def _open(row: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    some = low < high
    return row[some], low[some], high[some]


def _pairs_of_shard(rows: pa.Table) -> pa.RecordBatch:
    """All near pairs between the words of a shard and those in its index, in both directions."""
    words, n, base = rows["word"].to_pylist(), rows["n"].to_numpy(), rows["base"].to_numpy()
    backward = rows["backward"][0].as_py()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    read = "".join(w[::-1] for w in words) if backward else "".join(words)
    letters = np.frombuffer(read.encode("utf-32-le"), "<u4").astype(np.int64)
    starts, indexed = np.cumsum(lengths) - lengths, rows["indexed"].to_numpy(zero_copy_only=False)
    found = [(_NONE, _NONE)]
    if indexed.any():
        index, numbers = WordIndex(letters[np.repeat(indexed, lengths)], lengths[indexed]), np.flatnonzero(indexed)
        for shorter in np.unique(base).tolist():
            exact = shorter - shorter // 2 if backward else shorter // 2
            for length, left_out in ((shorter, None), (shorter + 1, exact if backward else exact + 1)):
                asked = np.flatnonzero((base == shorter) & (lengths == length))
                at, near = index.one_off(letters[starts[asked, None] + np.arange(length)], exact, left_out)
                found.append((asked[at], numbers[near]))
    a, b = map(np.concatenate, zip(*found))
    a, b = np.append(a, b), np.append(b, a)
    words = pa.array(words, pa.string())
    return pa.record_batch([words.take(pa.array(a)), words.take(pa.array(b)), pa.array(n[b])], names=["word", "near", "near_n"])


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of words that differ by one inserted, deleted or replaced
    code point; ``counts`` has ``word``, all different, and ``n``."""
    ship_package(counts.sparkSession)
    length = F.length("word")
    # a pair is found under the length of its shorter word: words of that length are indexed, longer ones only ask
    dealt = counts.select("word", "n", F.explode(F.array(length, length - 1)).alias("base"))
    dealt = dealt.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    half = F.floor(F.col("base") / 2).cast("int")
    shared = F.when(F.col("backward"), F.right("word", F.col("base") - half)).otherwise(F.left("word", half))
    dealt = dealt.withColumn("half", F.xxhash64("base", "backward", shared))
    # a half with too many words for one index has several, and all its words ask each of them
    crowded = dealt.where(length == F.col("base")).groupBy("half").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("blocks"))
    dealt = dealt.join(crowded.where("blocks > 1"), "half", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    dealt = dealt.select("*", block)
    own = F.pmod(F.xxhash64("word"), "blocks") == F.col("block")
    shards = max(1, -(-counts.count() // SHARD))
    shard = F.pmod(F.xxhash64("half", "block"), F.lit(shards)) * 2 + F.col("backward").cast("int")
    dealt = dealt.select(shard.alias("shard"), "word", "n", "base", "backward", ((length == F.col("base")) & own).alias("indexed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, ["shard"]):
            yield _pairs_of_shard(shard)

    spread = dealt.repartition(2 * shards, "shard").sortWithinPartitions("shard")
    return spread.mapInArrow(run, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of ``word, form`` lead in the end.  Every round doubles the steps taken."""
    found = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = staged(found.join(further, "root", "left"), "roots")
        found = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next IS NOT NULL").isEmpty():
            return found


def letter_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, word``: every run of Latin letters in every text, A-Z as small letters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    small = F.translate(F.col(text).cast("string"), upper, upper.lower())
    return documents.select(key, F.explode(F.regexp_extract_all(small, F.lit(LETTERS), F.lit(0))).alias("word"))


def variants(words: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every different word of ``shortest`` code points or more
    that occurs ``least`` times.

    Words are near if they differ by one code point.  The form of a word is its commonest near word, the
    first in code-point order of equals, if that is at least ``times`` as common as the word itself, else null.
    The root is where forms lead in the end: the word itself without a form.  Null words do
    not count; other columns are not read.
    """
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = staged(counts, "words")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    enough = -F.col("best.less") >= times * F.col("n")
    formed = counts.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    formed = staged(formed, "forms")
    led = formed.join(roots(formed.where("form IS NOT NULL")), "word", "left")
    return led.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
