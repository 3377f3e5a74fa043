"""Vector codes against plain nearest-entry searches and means."""

import math
from hashlib import sha256

import numpy as np
import pytest

from stridelake.llm import queries, vector_codes


def plain_nearest(part, entries):
    distances = [sum((int(x) - int(y)) ** 2 for x, y in zip(part, e)) for e in entries]
    return distances.index(min(distances)), min(distances)


@pytest.mark.parametrize("spread", [2, 40, 10**6])
def test_the_search_finds_the_first_nearest_entry(spread):
    draw = np.random.default_rng(spread)
    entries, parts = draw.integers(-spread, spread, (64, 3)), draw.integers(-2 * spread, 2 * spread, (700, 3))
    entries[40], entries[41] = entries[3], entries[3]  # equal entries: the first one counts
    at, distance = vector_codes.Codebook(entries).nearest(parts)
    assert list(zip(at.tolist(), distance.tolist())) == [plain_nearest(p, entries) for p in parts]


def plain_codes(rows, parts, size, rounds, width):
    """Codebooks and codes by loops over all vectors and entries."""
    kept = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, ([math.floor(256 * x) for x in v] + [0] * parts * width)[: parts * width]) for i, v in kept]
    cut = lambda v, p: v[p * width : (p + 1) * width]
    first = sorted(whole, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:size]
    books = [[cut(v, p) for _, v in first] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [plain_nearest(cut(v, p), book)[0] for _, v in whole]
            for e in set(near):
                own = [cut(v, p) for (_, v), n in zip(whole, near) if n == e]
                book[e] = [sum(c) // len(own) for c in zip(*own)]
    found = []
    for i, v in whole:
        near = [plain_nearest(cut(v, p), book) for p, book in enumerate(books)]
        found.append((i, bytes(e for e, _ in near), sum(d for _, d in near)))
    return books, found


def test_codes_equal_plain_quantisation(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [math.nan] * 8), (1003, [math.inf] * 8), (1004, [0.5]), (1005, [])]
    rows += [(None, [1.0] * 8), (7, rows[7][1]), (7, rows[7][1])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, code string, v int").repartition(5)
    codebooks = vector_codes.fit(vectors, parts=4, entries=20)
    books, found = plain_codes(rows, 4, 20, 2, 2)
    assert codebooks.tolist() == books
    got = vector_codes.encode(vectors, codebooks).collect()
    assert sorted(((r.vec_id, bytes(r.code), r.error) for r in got), key=str) == sorted(found, key=str)
    near = vector_codes.restored(found[0][1], codebooks)
    assert ((near * 256 - np.floor(256 * np.array(rows[0][1]))) ** 2).sum() == found[0][2]


def test_no_and_few_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_codes.encode(none, vector_codes.fit(none)).collect() == []
    one = spark.createDataFrame([(1, [0.25] * 16)], none.schema)
    assert [(r.vec_id, bytes(r.code), r.error) for r in vector_codes.encode(one, vector_codes.fit(one)).collect()] == [(1, bytes(16), 0)]


def test_the_report_sums_up_losses_by_label(spark, workdir):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=16).tolist(), pick) for i, pick in enumerate([0, 1, None, 1, None] * 30)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    books, found = plain_codes([r[:2] for r in rows], 16, 64, 2, 1)
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    lost = lambda label: sum(error for i, _, error in found if rows[i][2] == label)
    want = {(i, code.hex(), error, lost(rows[i][2]), digest) for i, code, error in found}
    assert set(map(tuple, queries.compressed_vectors(spark, workdir).collect())) == want
