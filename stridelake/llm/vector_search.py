"""Exact search for the largest inner products of integer vectors.

Vectors are packed into blocks in the order of descending length.  A first pass over
the longest vectors gives every query a score that its answers must reach.  Then each
block of queries meets each block of candidates.  Within a block, candidates come in
descending length too, so the search stops where length alone rules the rest out;
before that, the inner product over the first axes of a rotation plus the product
of the remaining lengths (Cauchy-Schwarz) bounds each score, and only pairs that pass
are worked out exactly.  The rotation comes from the singular vectors of the longest
vectors, and has no influence on the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.session import ship_package
from stridelake.sinks.staging import staged

#: Vectors in a block; queries and candidates meet block by block.
BLOCK = 16_384
_AT_ONCE = 1024
_PAIRS = 100_000


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the vector as whole multiples of ``1 / scale``, rounded down, and its
    ``length``.  Vectors that are null or hold a null or a non-finite component are left out."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    is_number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.where(F.col(vector).isNotNull() & F.forall(vector, is_number)).select(F.col(key).alias("id"), whole.alias("v"))
    square = F.aggregate("v", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)
    return rows.withColumn("length", F.sqrt(square))


def packed(rows: DataFrame, width: int, count: int) -> DataFrame:
    """Blocks of up to ``BLOCK`` vectors: ``block, top, ids, matrix``, longest vectors first.
    ``top`` is the greatest length in the block.  Short vectors are filled up with zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= BLOCK:
                yield block(held[:BLOCK])
                held = held[BLOCK:]
        if held:
            yield block(held)

    def block(held: list[dict]) -> pa.RecordBatch:
        matrix = np.zeros((len(held), width), np.int64)
        for i, row in enumerate(held):
            matrix[i, : len(row["v"])] = row["v"]
        ids = np.array([row["id"] for row in held], np.int64)
        return pa.RecordBatch.from_pylist([{"top": held[0]["length"], "ids": ids.tobytes(), "matrix": matrix.tobytes()}])

    spread = rows.repartitionByRange(max(1, -(-count // BLOCK)), F.desc("length"), "id")
    spread = spread.sortWithinPartitions(F.desc("length"), "id")
    return spread.mapInArrow(run, "top double, ids binary, matrix binary").withColumn(
        "block", F.monotonically_increasing_id()
    )


def best(
    queries: tuple[np.ndarray, np.ndarray],
    floors: np.ndarray,
    candidates: tuple[np.ndarray, np.ndarray],
    rotation: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of queries, ids and scores of all answers in one block that reach the floors;
    per query the ``k`` best, ties to the smaller id.  Raises the floors as it goes."""
    (query_ids, q), (ids, c) = queries, candidates
    head = max(1, rotation.shape[1] // 4)
    turned_q, turned_c = q @ rotation, c @ rotation
    rest = lambda x: np.sqrt((x[:, head:] ** 2).sum(axis=1))
    length_q, length_c = np.sqrt((turned_q**2).sum(axis=1)), np.sqrt((turned_c**2).sum(axis=1))
    rest_q, rest_c = rest(turned_q), rest(turned_c)
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(ids), _AT_ONCE):
        part = slice(start, start + _AT_ONCE)
        slack = 1e-6 * length_q * length_c[start] + 1e-6  # for rounding in the rotation
        open_ = np.flatnonzero(length_q * length_c[start] + slack >= floors)
        if not len(open_):
            break
        bound = turned_q[open_, :head] @ turned_c[part, :head].T + np.outer(rest_q[open_], rest_c[part])
        at_q, at_c = np.nonzero(bound + slack[open_, None] >= floors[open_, None])
        at_q, at_c = open_[at_q], at_c + start
        for i in range(0, len(at_q), _PAIRS):
            pair_q, pair_c = at_q[i : i + _PAIRS], at_c[i : i + _PAIRS]
            score = np.einsum("ij,ij->i", q[pair_q], c[pair_c])
            good = (score >= floors[pair_q]) & (ids[pair_c] != query_ids[pair_q])
            new = pair_q[good], ids[pair_c[good]], score[good]
            found = _top([np.concatenate(x) for x in zip(found, new)], k, floors)
    return found


def _top(found: list[np.ndarray], k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, ids, score = found
    order = np.lexsort((ids, -score, at))
    at, ids, score = at[order], ids[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    last = rank == k - 1
    floors[at[last]] = np.maximum(floors[at[last]], score[last])
    return at[rank < k], ids[rank < k], score[rank < k]


def _unpack(ids: bytes, matrix: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(matrix, np.int64).reshape(-1, width)


def largest_products(
    vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, <key>, score``: the ``k`` vectors with the largest inner product for each
    row that meets the SQL condition ``is_query``, itself left out; ties go to the smaller key.

    Components are taken as whole multiples of ``1 / scale``, rounded down; scores must fit into
    64 bits.  See ``quantised`` for vectors that take no part; nor do those with a null key.  Vectors of different widths are
    compared as if filled up with zeros.  Other columns are not read.
    """
    output = f"query_id long, rank int, `{key}` long, score long"
    spark = vectors.sparkSession
    ship_package(spark)
    asked = vectors.where(F.col(key).isNotNull()).withColumn("_asked", F.expr(is_query)).select(key, vector, "_asked")
    rows = quantised(asked, key, vector, scale)
    chosen = quantised(asked.where("_asked"), key, vector, scale)
    count, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    if not count or not width:
        return spark.createDataFrame([], output)
    blocks = staged(packed(rows, width, count), "vectors")
    numbers = [r["block"] for r in blocks.select("block").orderBy(F.desc("top"), "block").collect()]
    longest = blocks.where(F.col("block") == numbers[0]).first()
    first = _unpack(longest["ids"], longest["matrix"], width)
    sample = first[1][:4096].astype(np.float64)
    # right singular vectors, by falling singular value
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    shared = spark.sparkContext.broadcast((first, np.ascontiguousarray(axes)))

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, matrix), rotation = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                queries = _unpack(row["ids"], row["matrix"], width)
                floors = np.full(len(queries[0]), np.iinfo(np.int64).min)
                best(queries, floors, (ids[:4096], matrix[:4096]), rotation, k)
                yield pa.RecordBatch.from_pylist([{"q_ids": row["ids"], "q_matrix": row["matrix"], "floors": floors.tobytes()}])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = shared.value[1]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                queries = _unpack(row["q_ids"], row["q_matrix"], width)
                floors = np.frombuffer(row["floors"], np.int64).copy()
                at, ids, score = best(queries, floors, _unpack(row["ids"], row["matrix"], width), rotation, k)
                yield pa.record_batch([pa.array(queries[0][at]), pa.array(ids), pa.array(score)], names=["query_id", key, "score"])

    sets = packed(chosen, width, chosen.count()).select("ids", "matrix")
    sets = staged(sets.mapInArrow(with_floors, "q_ids binary, q_matrix binary, floors binary"), "queries")
    pairs = sets.withColumn("_block", F.explode(F.lit(numbers))).join(blocks, F.col("_block") == F.col("block"))
    found = pairs.select("q_ids", "q_matrix", "floors", "ids", "matrix").mapInArrow(search, f"query_id long, `{key}` long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
