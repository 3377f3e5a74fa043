"""Compressing vectors to short codes by product quantisation.

Vectors are cut into equal parts, and every part position has a codebook.  A vector's code
names the nearest entry of each codebook, one byte a part.  Codebooks start from the
first vectors and move to the means of the parts that they are nearest to.

Nearest entries are found by Orchard's search.  Every entry has a list of the others, nearest
first.  A part walks the list of its best entry so far, and jumps to the list of any entry
that is nearer.  Entries seen once are not measured again.  By the triangle inequality,
nothing beyond twice the current distance can be nearer, so the walk ends there.  All
arithmetic is in whole numbers, which makes results exact and independent of the partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.vector_search import quantised
from stridelake.session import ship_package

_AT_ONCE = 8192


class Codebook:
    """The entries of one part position, with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = _squares(entries[:, None] - entries[None])
        self.lists = np.argsort(between, axis=1, kind="stable")
        self.gaps = np.take_along_axis(between, self.lists, 1)
        self.along = np.argsort(entries[:, 0], kind="stable")

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry of each row, the lower one of equals, and the squared
        distance to it."""
        entries, size = self.entries, len(self.entries)
        # begin at an entry with a similar first component
        start = np.searchsorted(entries[self.along, 0], parts[:, 0])
        at = self.along[np.minimum(start, size - 1)]
        distance = _squares(parts - entries[at])
        seen = np.zeros((len(parts), size), bool)
        seen[np.arange(len(parts)), at] = True
        place = np.full(len(parts), -1)
        walking = np.arange(len(parts))
        while len(walking):
            place[walking] += 1
            walking = walking[place[walking] < size]
            walking = walking[self.gaps[at[walking], place[walking]] <= 4 * distance[walking]]
            entry = self.lists[at[walking], place[walking]]
            new = ~seen[walking, entry]
            row, entry = walking[new], entry[new]
            seen[row, entry] = True
            found = _squares(parts[row] - entries[entry])
            nearer = (found < distance[row]) | ((found == distance[row]) & (entry < at[row]))
            row = row[nearer]
            at[row], distance[row], place[row] = entry[nearer], found[nearer], -1
        return at, distance


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _in_parts(batches: Iterator[pa.RecordBatch], shape: tuple[int, int]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, each with its column ``v`` as rows of parts."""
    for batch in batches:
        for start in range(0, batch.num_rows, _AT_ONCE):
            piece = batch.slice(start, _AT_ONCE)
            yield piece, piece["v"].flatten().to_numpy().reshape(-1, *shape)


def _padded(rows: DataFrame, width: int) -> DataFrame:
    missing = width - F.size("v")
    return rows.withColumn("v", F.when(missing > 0, F.concat("v", F.array_repeat(F.lit(0).cast("long"), missing))).otherwise(F.col("v")))


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean, rounded down, of the parts nearest to it.
    Tasks send one sum for each entry; an entry that is nearest to none stays."""
    parts, size, width = codebooks.shape
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in shared.value]
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, size), np.int64)
        for _, vectors in _in_parts(batches, (parts, width)):
            for i, book in enumerate(books):
                at, _ = book.nearest(vectors[:, i])
                np.add.at(sums[i], at, vectors[:, i])
                counts[i] += np.bincount(at, minlength=size)
        place = np.flatnonzero(np.repeat(counts, width))
        columns = place, sums.ravel()[place], np.repeat(counts, width)[place]
        yield pa.record_batch(list(map(pa.array, columns)), names=["place", "total", "n"])

    partial = rows.select("v").mapInArrow(run, "place long, total long, n long")
    means = partial.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    moved = codebooks.copy()
    moved.reshape(-1)[means["place"].to_numpy()] = means["total"].to_numpy() // means["n"].to_numpy()
    return moved


def fit(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> np.ndarray:
    """Codebooks of whole numbers: ``parts`` by ``entries`` by components of a part.

    They start as the parts of the vectors with the smallest keys (null last) and move ``rounds``
    times.  With fewer vectors there are fewer entries, without vectors none.  At most 256
    entries fit into a byte."""
    ship_package(vectors.sparkSession)
    rows = quantised(vectors, key, vector, scale).select("id", "v")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(min(entries, 256)).collect()
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    codebooks = np.zeros((parts, len(first), width), np.int64)
    for i, row in enumerate(first):
        codebooks[:, i] = np.pad(np.array(row["v"], np.int64), (0, parts * width - len(row["v"]))).reshape(parts, width)
    for _ in range(rounds if first else 0):
        codebooks = _moved(_padded(rows, parts * width), codebooks)
    return codebooks


def encode(
    vectors: DataFrame, codebooks: np.ndarray, scale: int = 256, key: str = "vec_id", vector: str = "embedding", carry: Sequence[str] = ()
) -> DataFrame:
    """``<key>, <carry>, code, error`` for every vector: one byte for each part, and the squared
    distance, in units of ``1 / scale``, to the vector that the code stands for.

    Components are taken as whole multiples of ``1 / scale``, rounded down; squared distances must fit
    into 64 bits.  Vectors that are null or hold a null or a non-finite component are left out,
    shorter ones count as filled up with zeros.  Repeated rows are encoded each; columns not named in
    ``carry`` are not read.
    """
    ship_package(vectors.sparkSession)
    parts, _, width = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    kept = vectors.select(F.struct(key, *carry).alias("_row"), F.col(vector).alias("_vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in shared.value]
        for piece, whole in _in_parts(batches, (parts, width)):
            found = [book.nearest(whole[:, i]) for i, book in enumerate(books)]
            codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.record_batch([piece["id"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=["id", "code", "error"])

    rows = _padded(quantised(kept, "_row", "_vector", scale).select("id", "v"), parts * width)
    output = f"id {rows.schema['id'].dataType.simpleString()}, code binary, error long"
    return rows.mapInArrow(run, output).select("id.*", "code", "error")


def restored(code: bytes, codebooks: np.ndarray, scale: int = 256) -> np.ndarray:
    """The vector that a code stands for."""
    return codebooks[np.arange(len(codebooks)), np.frombuffer(code, np.uint8)].reshape(-1) / scale
