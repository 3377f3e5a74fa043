"""Telling the language of texts by their words, and by letters where a word is new.

A known word counts by its log frequency in every language.  A new word counts by its
runs of four letters; if none of them is known, of three, and so on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.words import batches_of_bytes
from stridelake.session import ship_package

LONGEST = 4
UNKNOWN = "und"
_WORDS = regex.compile(r"\p{L}+").findall
_WORD_LIMIT = 300_000


class LanguageModel:
    """Log frequencies of words and letter runs; ``counts`` has ``(lang, word, n)``."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        zeros = lambda: np.zeros(len(place))
        words = defaultdict(zeros)
        runs = [defaultdict(zeros) for _ in range(LONGEST + 1)]
        for lang, word, n in counts:
            words[word][place[lang]] += n
            for length in range(1, LONGEST + 1):
                for run in letter_runs(word, length):
                    runs[length][run][place[lang]] += n
        self.words = _log_shares(words)
        self.runs = [_log_shares(r) for r in runs]

    def evidence(self, word: str) -> np.ndarray:
        """The log frequency of a word, or the mean of its longest known letter runs."""
        if word in self.words:
            return self.words[word]
        for length in range(LONGEST, 0, -1):
            known = [self.runs[length][r] for r in letter_runs(word, length) if r in self.runs[length]]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))


def letter_runs(word: str, length: int) -> list[str]:
    marked = f"<{word}>" if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def _log_shares(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    if not counts:
        return {}
    table = np.array(list(counts.values())) + 0.5
    return dict(zip(counts, np.log(table / table.sum(axis=0)).astype(np.float32)))


class _Evidence(dict):
    """Rows of a growing table with the evidence of each word met so far."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table = model, np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.model.evidence(word)
        self[word] = row
        return row

    def tell(self, text: str | None) -> tuple[str, float]:
        words = _WORDS((text or "").lower())
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self) > _WORD_LIMIT:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        mean = self.table[rows].mean(axis=0, dtype=np.float64)
        chances = np.exp(mean - mean.max())
        best = int(chances.argmax())
        return self.model.languages[best], float(chances[best] / chances.sum())


def even_shares(sizes: dict[str, int], most: int) -> dict[str, float]:
    """The share of each language's texts to take for ``most`` in all: as many of each language, or
    all that it has."""
    shares, left = {}, float(most)
    for i, (lang, n) in enumerate(sorted(sizes.items(), key=lambda item: (item[1], item[0]))):
        taken = min(n, left / (len(sizes) - i))
        shares[lang], left = taken / n, left - taken
    return shares


def fit(documents: DataFrame, text: str = "text", lang: str = "lang", most: int = 10_000) -> LanguageModel:
    """Learn all words of about ``most`` texts of a known language, chosen by a hash of the text.
    Rare languages are learned from all their texts, the others from as many each."""
    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    shares = even_shares({r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}, most)
    if not shares:
        return LanguageModel([])
    share = F.element_at(F.create_map(*[F.lit(x) for item in shares.items() for x in item]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 50)) < share * (1 << 50))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    counts = (
        sample.select("lang", F.explode_outer(words).alias("word"))
        .where("word IS NOT NULL")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
    )
    return LanguageModel([(r["lang"], r["word"], r["n"]) for r in counts.toArrow().to_pylist()])


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no
    language was learned.  Repeated rows are told each; other columns are left out."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = _Evidence(shared.value)
        for batch in batches:
            for part in batches_of_bytes(batch, text):
                told = [evidence.tell(t) for t in part.column(text).to_pylist()]
                yield pa.record_batch(
                    [part.column(key), pa.array([t[0] for t in told], pa.string()), pa.array([t[1] for t in told], pa.float64())],
                    names=[key, "lang_pred", "score"],
                )

    wanted = documents.select(F.col(key), F.col(text).cast("string").alias(text))
    return wanted.mapInArrow(run, f"`{key}` {wanted.schema[key].dataType.simpleString()}, lang_pred string, score double")
