"""Near duplicates and repeated passages against plain comparisons of all documents."""

import random
import re

import pytest

from stridelake.llm import near_duplicates, repeated_passages

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark, rows):
    """Texts by number with extra columns whose names the operators use themselves."""
    data = [(i, t, "extra", 1) for i, t in rows.items()]
    return spark.createDataFrame(data, "doc_id long, text string, spans string, id int").repartition(6)


def some_words(pick, n):
    return [f"w{pick.randint(0, 10**6)}" for _ in range(n)]


def shingles(text):
    words = re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows, percent):
    sets, parent = {i: shingles(t) for i, t in rows.items()}, {i: i for i in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in rows:
        for j in rows:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i), root(i) == i) for i in rows}


@pytest.mark.parametrize("block", [1000, 15])
def test_near_duplicates_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    pick = random.Random(6)
    rows = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO", 5: "ÄB c", 6: "äb c", 7: "a b c d e", 8: "a b c d e f"}
    origins = [some_words(pick, 120) for _ in range(4)]
    for i in range(250):  # copies with up to a tenth of the words changed, around the limit
        words = list(pick.choice(origins))
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = f"x{pick.random()}"
        rows[100 + i * 7 % 250] = pick.choice([" ", "\n"]).join(words)
    common = " ".join(some_words(pick, 60))
    rows |= {1000 + i: common + " " + " ".join(some_words(pick, pick.randint(0, 60))) for i in range(80)}
    rows |= {2000 + i: rows[100] for i in range(50)}
    got = near_duplicates.near_duplicates(documents(spark, rows), 85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain_components(rows, 85)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(documents(spark, {1: "a"}).limit(0)).collect() == []


def plain_removal(rows):
    words, first = {i: re.findall(WORD, t or "") for i, t in sorted(rows.items())}, {}
    for i, w in words.items():
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s : s + 50]), i)
    result = {}
    for i, w in words.items():
        gone = {p for s in range(len(w) - 49) if first[tuple(w[s : s + 50])] < i for p in range(s, s + 50)}
        result[i] = len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)
    return result


def test_repeated_passages_are_removed_to_the_word(spark):
    pick = random.Random(7)
    passages = [some_words(pick, n) for n in (49, 50, 51, 75, 140, 400)]
    rows = {1: None, 2: "", 3: " \n ", 4: "a " * 49, 5: "a " * 300, 6: "a\n" * 120, 7: "é ñ " * 40, 8: "é ñ " * 60}
    for i in range(300):
        parts = [some_words(pick, pick.choice([0, 1, 30, 200]))]
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(passages)
            a = pick.randint(0, 20) if pick.random() < 0.5 else 0
            parts += [passage[a:], some_words(pick, pick.choice([0, 1, 20]))]
        rows[10 + i * 11 % 300] = pick.choice([" ", "\n", "\t "]).join(sum(parts, []))
    rows[900], rows[901] = rows[17], rows[17]
    got = repeated_passages.remove_repeated(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == plain_removal(rows)
    assert repeated_passages.remove_repeated(documents(spark, rows).limit(0)).collect() == []


def test_texts_without_a_key_stand_alone(spark):
    text = " ".join(f"w{i}" for i in range(60))
    texts = spark.createDataFrame([(None, text), (None, text), (4, text), (9, text)], "doc_id long, text string")
    groups = near_duplicates.near_duplicates(texts).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in groups), key=str) == [(4, 4, True), (9, 4, False), (None, None, True), (None, None, True)]
    removed = repeated_passages.remove_repeated(texts).collect()
    assert sorted(((r.doc_id, r.n_removed) for r in removed), key=str) == [(4, 0), (9, 60), (None, 0), (None, 0)]
