"""Grading documents by ordinal regression on rated examples.

A document is a sparse vector of hashed words and marks.  One weight vector gives
its merit; ordered thresholds cut merit into grades: the probability of a grade of at
least ``k`` is the logistic function of merit minus threshold ``k``.  The model has a
fixed size, so it is broadcast; every document is scored in the task that reads it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.words import batches_of_bytes
from stridelake.session import ship_package

SLOTS = 1 << 20
_TOKENS = re.compile(r"\w+|[^\w\s]+").findall
_TOKEN_LIMIT = 500_000


class _Slots(dict):
    """The slot of every token met so far; emptied when it is full."""

    def __missing__(self, token: str) -> int:
        if len(self) > _TOKEN_LIMIT:
            self.clear()
        slot = crc32(token.encode()) % SLOTS
        if len(token) < 50:
            self[token] = slot
        return slot


def features(text: str, slots: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: damped counts of its tokens, scaled to length one."""
    counts = Counter(_TOKENS(text.lower()))
    total = sum(counts.values())
    for word, n in list(counts.items()):
        if len(word) > 4:
            counts[f"{word[:4]}-"] += n
    if total:
        counts[f"variety {10 * len(counts) // total} of {total.bit_length()}"] = total // 4  # repetitive texts stand out
    at = np.fromiter(map(slots.__getitem__, counts), np.int64, len(counts))
    values = np.log1p(np.fromiter(counts.values(), np.float64, len(counts)))
    return at, values / max(np.sqrt(values @ values), 1e-9)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None, slots: dict[str, int]) -> np.ndarray:
        """The probabilities of a grade of at least 1, 2, ..."""
        at, values = features(text or "", slots)
        return _logistic(self.weights[at] @ values - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: list[str | None], grades: list[int], passes: int = 8, rate: float = 1.0) -> GradeModel:
    """Maximum likelihood by adaptive gradient steps over rated texts, in a fixed order.
    Grades run from 0; with no rated text, or one grade only, all get even odds."""
    levels = max(grades, default=1) or 1
    model = GradeModel(np.zeros(SLOTS), np.linspace(-1, 1, levels) if levels > 1 else np.zeros(1))
    if len(set(grades)) < 2:
        return model
    slots, order = _Slots(), np.random.default_rng(0)
    rows = [features(t or "", slots) for t in texts]
    squares, squares_t = np.full(SLOTS, 1e-3), np.full(levels, 1e-3)
    at_least = np.array(grades)[:, None] >= np.arange(1, levels + 1)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            tail = _logistic(model.weights[at] @ values - model.thresholds)
            # likelihood of the grade is the difference of two neighbouring tails
            grade = grades[i]
            error = 0.0
            gap = np.zeros(levels)
            upper, lower = (tail[grade - 1] if grade else 1.0), (tail[grade] if grade < levels else 0.0)
            chance = max(upper - lower, 1e-6)
            if grade:
                gap[grade - 1] = upper * (1 - upper) / chance
            if grade < levels:
                gap[grade] = -lower * (1 - lower) / chance
            error = gap.sum()
            step = error * values
            squares[at] += step * step
            model.weights[at] += rate * step / np.sqrt(squares[at])
            squares_t += gap * gap
            model.thresholds -= 0.1 * rate * gap / np.sqrt(squares_t)
            model.thresholds = np.sort(model.thresholds)
    return model


def fit_on_sample(
    documents: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", most: int = 10_000
) -> GradeModel:
    """Fit on about ``most`` rated documents, chosen by a hash of their key.

    ``ratings`` holds ``key`` and ``grade`` (0 and up).  The sample is bounded, so its keys
    are broadcast to find the texts and the texts are fitted on the driver.
    """
    rated = ratings.where(F.col("grade").isNotNull() & F.col(key).isNotNull()).select(key, F.col("grade").cast("int"))
    share = min(1.0, most / max(rated.count(), 1))
    chosen = rated.where(F.pmod(F.xxhash64(F.lit("rated"), key), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = documents.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key).toArrow().sort_by(key)
    return fit(rows["_text"].to_pylist(), rows["grade"].to_pylist())


def grade(
    documents: DataFrame, model: GradeModel, carry: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """The columns ``carry``, then ``expected_grade`` and ``top_chance`` (the probability of the
    highest grade) of every document.  An empty or null text has merit zero, which well-fitted
    thresholds put below the highest grade.  Repeated rows are graded each; other columns are
    left out."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    carry = list(carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in batches:
            for part in batches_of_bytes(batch, "_text"):
                tails = np.array([shared.value.tails(t, slots) for t in part["_text"].to_pylist()])
                yield pa.record_batch(
                    [*(part[c] for c in carry), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                    names=[*carry, "expected_grade", "top_chance"],
                )

    wanted = documents.select(*carry, F.col(text).cast("string").alias("_text"))
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in wanted.schema[:-1])
    return wanted.mapInArrow(run, f"{columns}expected_grade double, top_chance double")
