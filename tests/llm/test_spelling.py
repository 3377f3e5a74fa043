"""Spelling variants against a comparison of all words."""

import random
from collections import Counter, defaultdict

import pytest

from stridelake.llm import spelling


def plain_variants(words, shortest=5, least=3):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= shortest and n >= least}
    near = defaultdict(set)
    for w in counts:
        letters = {c for v in counts for c in v}
        for i in range(len(w) + 1):
            changed = {w[:i] + c + w[i:] for c in letters} | {w[:i] + w[i + 1 :]} | {w[:i] + c + w[i + 1 :] for c in letters if i < len(w)}
            near[w] |= {v for v in changed if v in counts and v != w}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("shard", [50_000, 60])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD", shard)
    pick = random.Random(shard)
    stems = ["aaaaa", "ababab", "señal", "straße", "résumé", "letters", "ÿÿÿÿÿÿ", "a" * 300] + ["".join(pick.choices("abc", k=pick.randint(5, 9))) for _ in range(60)]
    words = [None, "", "abcd", "x"] * 3
    for stem in stems:
        words += [stem] * pick.choice([3, 6, 12, 40])
        for _ in range(6):
            i, c = pick.randrange(len(stem)), pick.choice("abcé")
            words += [pick.choice([stem[:i] + stem[i + 1 :], stem[:i] + c + stem[i:], stem[:i] + c + stem[i + 1 :]])] * pick.choice([1, 3, 7])
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(5)
    got = list(map(tuple, spelling.variants(rows).collect()))
    assert len(got) == len(set(got))
    assert set(got) == plain_variants(words)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([("abcdef",)], "word string")).collect() == []


def test_runs_of_letters(spark):
    texts = spark.createDataFrame([(1, "It's ÉTÉ, Été_2"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(texts).collect()] == [(1, w) for w in ("it", "s", "ÉtÉ", "Été")]
