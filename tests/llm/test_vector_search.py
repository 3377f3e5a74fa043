"""Exact vector search against all pairs."""

import math

import numpy as np

from stridelake.llm import vector_search


def all_pairs(rows, every, k):
    whole = {
        i: [math.floor(1024 * float(x)) for x in v]
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for i, q in whole.items():
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole.items() if j != i)
            found |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)}
    return found


def test_top_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 300)
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=12) * draw.exponential()).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(400)]  # one vector many times: ties go to the smaller id
    rows += [(3000, None), (3010, [None, 1.0]), (3020, [math.nan]), (3030, [math.inf]), (3040, []), (3050, [2.0]), (3060, [0.0] * 12)]
    vectors = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, length double")
    got = vector_search.largest_products(vectors, "vec_id % 10 = 0").collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == all_pairs(rows, 10, 10)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (None, [3.0])], "vec_id long, embedding array<double>")
    got = vector_search.largest_products(few, "vec_id = 0").collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 1024 * 2048)]
    assert vector_search.largest_products(few.limit(0), "true").collect() == []
