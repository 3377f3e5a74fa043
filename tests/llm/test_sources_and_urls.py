"""Source mixing and URL filtering against plain-Python rules, on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import pytest

from stridelake.llm import source_mix, url_filter

DOCUMENTS = "doc_id long, source string, text string, size string, _name int"


def documents(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "extra", 1) for row in rows], DOCUMENTS)


def water_filled(sizes, weights, epochs):
    """Clamp and reshare, round by round."""
    budget, capped = sum(sizes.values()), set()
    while True:
        left = budget - sum(epochs * sizes[s] for s in capped)
        open_weight = sum(weights[s] for s in sizes if s not in capped)
        target = {s: epochs * sizes[s] if s in capped else left * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > epochs * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_fills_targets_with_whole_documents(spark):
    rows = [(i, ["a", "b", "c", None][0 if i % 3 else i % 4], "w " * (1 + i % 17)) for i in range(2000)]
    rows += [(5000, "tiny", "one two"), (5001, "void", None), (5002, "void", " \n ")]
    docs = documents(spark, rows)
    mixed, _ = source_mix.mix(docs, source_mix.cycling_weights(docs))
    got = mixed.collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    weights = {s: 1 + i % 3 for i, s in enumerate(["a", "b", "c", "tiny", "void", None])}
    expected = water_filled(sizes, weights, 3)
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 17
    again, _ = source_mix.mix(docs.repartition(5), source_mix.cycling_weights(docs))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got), key=str)


def test_mix_of_nothing_is_empty(spark):
    docs = documents(spark, [])
    mixed, _ = source_mix.mix(docs, source_mix.cycling_weights(docs))
    assert mixed.collect() == []


RULES = {"org/": True, "example.org/es/": False, "example.org/en/1": False, "com/de/": False}


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [
        r
        for r in RULES
        if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])
    ]
    return host, path, max(fits, key=len, default=None)


def test_urls_follow_the_longest_rule_and_models_decide_the_rest(spark):
    # made-up addresses; rejected ones share a look that the models can learn
    urls = [f"https://news{i}.example.org/fr/story-{i}" for i in range(150)]
    urls += [f"http://cheap-bets{i}.example.com/de/win{i}" for i in range(150)]
    urls += [f"https://news{i}.site.net/fr/story-{i}" for i in range(20)]
    urls += [f"http://cheap-bets{i}.site.net/de/win{i}" for i in range(20)]
    urls += [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/x?y#z", "https://example.org/en/12", "https://org"]
    urls += ["x://a.org/\n/b", "x://Ärger.ORG/p://q", "http://a.example.org?x=/es/", "https://notexample.org/es/1"] * 2
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == plain_rule(url), url
        if got[i].rule:
            assert got[i].verdict == ("allow" if RULES[got[i].rule] else "block")
    assert all(got[i].verdict == "allow" for i in range(300, 320))
    assert all(got[i].verdict == "block" for i in range(320, 340))


def plain_ratio(url, counts):
    padded, logs = "\0" * 5 + url, []
    for i in range(5, len(padded)):
        chances = [1 / 256, 1 / 256]
        for order in range(6):
            context = padded[i - order : i]
            chances = [(c[context + padded[i]] + 4 * p) / (c[context, "any"] + 4) for c, p in zip(counts, chances)]
        logs.append(math.log(chances[1] / chances[0]))
    return sum(logs) / len(logs)


def test_url_counts_stay_apart_however_many_there_are(spark):
    pick = random.Random(9)
    urls = [("".join(pick.choices("abcdefghijklmnop/.-", k=60)), pick.random() < 0.5) for _ in range(5000)]
    counts = [Counter(), Counter()]
    for url, accepted in urls:
        padded = "\0" * 5 + url
        for i in range(5, len(padded)):
            for order in range(6):
                counts[accepted][padded[i - order : i + 1]] += 1
                counts[accepted][padded[i - order : i], "any"] += 1
    got = url_filter.count(spark.createDataFrame(urls, "url string, accepted boolean"))
    for url, _ in urls[:50]:
        assert url_filter.ratio(url, got) == pytest.approx(plain_ratio(url, counts), rel=1e-4, abs=1e-5)


def test_urls_without_any_labelled_address(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in url_filter.judge(pages, RULES).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), RULES).collect() == []
