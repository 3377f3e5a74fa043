"""Fingerprints: likeness against the similarity of full sets, and matches against all pairs."""

import random

from stridelake.llm import fingerprints
from tests.llm.test_duplicates import documents, plain_components, shingles, some_words


def test_likeness_measures_similarity(spark):
    pick, rows = random.Random(4), []
    for i in range(60):
        words = some_words(pick, 400)
        kept = i * 400 // 60
        rows.append((" ".join(words), " ".join(words[:kept] + some_words(pick, 400 - kept)), i))
    texts = spark.createDataFrame(rows, "text string, other string, near_text int")
    off = []
    for r, (a, b, _) in zip(fingerprints.compare(texts, "text", ["other"]).orderBy("near_text").collect(), rows):
        a, b = shingles(a), shingles(b)
        off.append(abs(r.near_other - len(a & b) / len(a | b)))
    assert max(off) < 0.2 and sum(off) / len(off) < 0.05


def test_equal_and_empty_texts(spark):
    rows = [("One two  three", "one two\nthree"), ("one", "two"), (None, ""), (None, "a"), ("a " * 10_000, "a " * 20_000)]
    got = fingerprints.compare(spark.createDataFrame(rows, "text string, b string").coalesce(1), "text", ["b"]).collect()
    assert [round(r.near_b) for r in got] == [1, 0, 1, 0, 1]
    assert [r.fingerprint == r.b_fingerprint for r in got] == [True, False, True, False, True]
    assert set(got[2].fingerprint) == {"0"}


def test_matches_lose_no_link(spark):
    pick = random.Random(9)
    origins, rows = [some_words(pick, 100) for _ in range(3)], {0: None, 1: "", 2: "a b", 3: "A b"}
    for i in range(150):
        words = list(pick.choice(origins))
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = f"x{pick.random()}"
        rows[10 + i * 7 % 150] = " ".join(words)
    got = fingerprints.matches(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain_components(rows, 80)
    assert fingerprints.matches(documents(spark, rows).limit(0)).collect() == []
