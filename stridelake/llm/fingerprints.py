"""MinHash fingerprints of texts, their likeness, and groups of texts that match.

A text is its set of 5-word runs.  Each of many universal hash functions permutes the runs, and
the fingerprint keeps a byte of the least one under each.  Two texts agree in a place with the
chance of their Jaccard similarity, so the share of equal places measures it.  To find matches in a
corpus, fingerprints are cut into bands.  Texts that share a band are joined, and linked only
after a comparison of their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.near_duplicates import ROWS, bands_for, grouped, shingle_sets, sketch
from stridelake.llm.words import mix
from stridelake.session import ship_package

#: Texts match from this percentage of shared runs on; it sets the number of bands, and so of places.
PERCENT = 80
PLACES = bands_for(PERCENT) * ROWS


@cache
def hash_functions(count: int, seed: int = 1) -> np.ndarray:
    """Factors and summands of ``x -> (a * x + b) mod 2**64``, whose high bits are universal hashes
    of numbers below 2**32."""
    return np.random.default_rng(seed).integers(0, 2**64, (2, count), np.uint64)


def signatures(sets: list[np.ndarray], bands: int = PLACES // ROWS) -> np.ndarray:
    """One row per set (none may be empty): its least value under each hash function."""
    runs = np.concatenate(sets) >> np.uint64(32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), bands * ROWS), np.uint64)
    for place, (a, b) in enumerate(hash_functions(bands * ROWS).T):
        out[:, place] = np.minimum.reduceat(runs * a + b, starts)
    return out


def fingerprints(texts: pa.RecordBatch, column: str) -> np.ndarray:
    """A row of bytes for each text; zeros for one without words."""
    found = [np.zeros((0, PLACES), np.uint8)]
    for _, sets in shingle_sets(texts, column):
        full = [i for i, s in enumerate(sets) if len(s)]
        found.append(np.zeros((len(sets), PLACES), np.uint8))
        if full:
            found[-1][full] = mix(signatures([sets[i] for i in full])) >> np.uint64(56)
    return np.concatenate(found)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity, 0 to 1, of the rows of two arrays: the share of equal places, less those
    that are equal by chance."""
    by_chance = 1 / 256
    return np.maximum((np.mean(a == b, axis=1) - by_chance) / (1 - by_chance), 0.0)


def compare(rows: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """The rows with ``fingerprint``, the text's, in place of the text, and with ``<other>_fingerprint`` and
    ``near_<other>``, its likeness to the text, in place of every other text.

    Fingerprints are hexadecimal.  Equal texts have equal ones, and so have texts that differ only in white
    space or in the case of A-Z.  A text that is null or has no words has zeros only.  Repeated rows are
    compared each."""
    ship_package(rows.sparkSession)
    texts = [text, *others]
    plain = [f for f in rows.schema if f.name not in texts]
    carried = [f.name for f in plain]
    names = [*carried, "fingerprint", *(f"{o}_fingerprint" for o in others), *(f"near_{o}" for o in others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprints(batch, c) for c in texts]
            near = [pa.array(likeness(prints[0], p)) for p in prints[1:]]
            written = [pa.array([row.tobytes().hex() for row in p], pa.string()) for p in prints]
            yield pa.record_batch([*(batch[c] for c in carried), *written, *near], names=names)

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in plain]
    columns += [f"`{n}` string" for n in names[len(columns) : len(columns) + len(texts)]] + [f"`near_{o}` double" for o in others]
    return rows.withColumns({c: F.col(c).cast("string") for c in texts}).mapInArrow(run, ", ".join(columns))


def matches(documents: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_shingles, component_id, kept`` for every document: the smallest key that links between
    matching texts lead to, and whether it is the document's own.

    Texts match if their sets share ``percent`` of their union.  A text without words matches nothing.
    Keys are integers, null ones match nothing; other columns are not read."""
    return grouped(sketch(documents, key, text, bands_for(percent), signatures), documents, percent, key, text)
