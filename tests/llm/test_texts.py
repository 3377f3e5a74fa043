"""BPE, language identification, quality rules and grades on small rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stridelake.llm import bpe, language_id, quality_grades, quality_rules

ODD_TEXTS = [
    None, "", " ", "\n\n \t", "a" * 50_000, "word " * 20_000, "don't WE'LL 12½ Ⅷ\u00a0\u2003x  y\r\n", "é ñ 日本語 한국 😀👨‍👩",
    "a<|endoftext|> b<|endoftext|><|endoftext|", "\x00\x1c\x1f\x85\u200b\ufeff", "same", "same",
]


def texts(spark, rows):
    """Numbered texts with extra columns whose names the operators use themselves."""
    data = [(i, t, "extra", 0.5) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, ids string, score double")


def test_bpe_gives_the_ids_and_texts_of_the_tokenizers_library(spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(1)
    rows = ODD_TEXTS + ["".join(pick.choice("aeinrst 'é\n.0") for _ in range(60)) for _ in range(500)]
    got = bpe.encode(texts(spark, rows), bpe.load(), decoded=True).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = plain.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.decoded == plain.decode(expected, skip_special_tokens=False) == (rows[r.doc_id] or "")


def test_bpe_rejects_a_vocabulary_with_two_merges_for_a_token():
    letters = {c: i for i, c in enumerate(["a", "b", "c", "ab", "bc", "abc"])}
    with pytest.raises(ValueError, match="two merges"):
        bpe.MergeAutomaton(letters, [("a", "b"), ("b", "c"), ("ab", "c"), ("a", "bc")], {})


def test_a_full_table_changes_no_result(monkeypatch):
    automaton = bpe.load()
    words = [f"unseen{i}words" for i in range(300)]
    expected = [bpe.Encoder(automaton).text(w) for w in words]
    monkeypatch.setattr(bpe, "_TABLE_LIMIT", len(automaton.next_node) + 20)
    monkeypatch.setattr(bpe, "_WORD_LIMIT", 3)
    encoder = bpe.Encoder(automaton)
    assert [encoder.text(w) for w in words] == expected


def test_languages_of_held_out_texts(spark):
    pick = random.Random(2)
    stems = {"xa": ["lor", "mik", "tan", "so"], "yb": ["ghu", "wem", "zip", "ka"]}  # made-up languages
    word = lambda lang: "".join(pick.choice(stems[lang]) for _ in range(pick.randint(1, 4)))
    sample = [(lang, " ".join(word(lang) for _ in range(30))) for lang in stems for _ in range(200)]
    known = spark.createDataFrame([*sample, (None, "lor"), ("xa", None)], "lang string, text string")
    model = language_id.fit(known)
    fresh = [(lang, " ".join(word(lang) for _ in range(5))) for lang in stems for _ in range(100)]
    told = {r.doc_id: r for r in language_id.identify(texts(spark, [t for _, t in fresh] + ODD_TEXTS), model).collect()}
    assert np.mean([told[i].lang_pred == lang for i, (lang, _) in enumerate(fresh)]) > 0.97
    for i, t in enumerate(ODD_TEXTS, len(fresh)):
        assert 0 <= told[i].score <= 1
        assert (told[i].lang_pred == "und") == (not any(c.isalpha() for c in t or ""))
    nothing = language_id.fit(known.limit(0))
    assert {r.lang_pred for r in language_id.identify(texts(spark, ["lor"]), nothing).collect()} == {"und"}


def test_rare_languages_are_learned_beside_a_large_one(spark):
    pick = random.Random(10)
    word = lambda letters: "".join(pick.choice(letters) for _ in range(6))
    large = [("xa", " ".join(word("abcdefgh") for _ in range(100))) for _ in range(1200)]  # made-up languages
    rare = " ".join(word("stuvwxyz") for _ in range(100))
    model = language_id.fit(spark.createDataFrame([*large, ("yb", rare)], "lang string, text string"), most=1100)
    told = language_id.identify(texts(spark, [rare, large[0][1], word("stuvwxyz")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in told} == {0: "yb", 1: "xa", 2: "yb"}
    assert set(rare.split()) <= set(model.words)


def test_texts_are_shared_out_evenly_among_languages():
    assert language_id.even_shares({"a": 1000, "b": 10, "c": 500}, 410) == {"b": 1.0, "c": 0.4, "a": 0.2}
    assert language_id.even_shares({"a": 3, "b": 1}, 10) == {"a": 1.0, "b": 1.0}


def plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_figures_and_verdicts(spark):
    pick = random.Random(3)
    word = lambda: pick.choice("the of and was with from that have".split()) + pick.choice(["", "", "ly", "s"])
    good = [" ".join(word() for _ in range(80)) for _ in range(100)]
    junk = [" ".join(pick.choice("#*$%") * 3 + str(pick.randint(0, 99)) for _ in range(80)) for _ in range(20)]
    mixed = [" ".join(pick.choice(["a", "b"]) for _ in range(n)) + "\nx y\nx y\n \n \n" for n in range(60)]
    rows = good + junk + mixed + ODD_TEXTS
    got = {r.doc_id: r for r in quality_rules.judge(texts(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        r, expected = got[i], plain_figures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.kept and r.base_failed)
    assert all(got[i].kept for i in range(100))
    assert not any(got[i].kept for i in range(100, 120))
    assert quality_rules.judge(texts(spark, []).limit(0)).collect() == []


def test_junk_stands_out_in_a_corpus_of_many_words(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("aeinrstlo") for _ in range(5))
    good = [" ".join(word() for _ in range(100)) for _ in range(1500)]
    # junk made up for the test
    junk = [" ".join(pick.choice(["$", "#|"]) + str(pick.randint(0, 9)) if i % 6 == 0 else word() for i in range(100)) for _ in range(30)]
    once_more = [f"{text}\nsame line\nsame line" for text in good[:5]]  # good texts that are not trusted
    got = {r.doc_id: r.kept for r in quality_rules.judge(texts(spark, good[5:] + once_more + junk)).collect()}
    assert np.mean([got[i] for i in range(1500)]) > 0.99 and all(got[i] for i in range(1495, 1500))
    assert not any(got[i] for i in range(1500, 1530))


def shuffled_bytes(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(os.path.getsize(os.path.join(at, f)) for d in folders for at, _, files in os.walk(str(d)) for f in files if f.startswith("shuffle_"))


def test_comparing_many_n_grams_leaves_little_on_disk(spark):
    pick = random.Random(6)
    rows = [" ".join(str(pick.randint(0, 9999)) for _ in range(400)) for _ in range(1000)]
    before = shuffled_bytes(spark)
    scores = {r.doc_id: r.score for r in quality_rules.judge(texts(spark, rows)).collect()}
    assert shuffled_bytes(spark) - before < sum(map(len, rows)) / 4
    at_once = quality_rules.judge(texts(spark, rows), ranges=1).collect()
    assert len(at_once) == len(rows) and all(abs(r.score - scores[r.doc_id]) < 1e-9 for r in at_once)


def test_verdicts_can_be_filtered_without_repeating_the_work(spark):
    long = texts(spark, ["word other " * 20_000])
    assert quality_rules.judge(long).where("NOT kept").count() == 1


def test_grades_of_held_out_texts(spark):
    pick = random.Random(4)
    marks = {0: "vile", 1: "$$$", 2: ""}  # made-up signs of the two lower grades
    text = lambda g: " ".join(pick.choice(["one", "two", "three", marks[g] or "four"]) for _ in range(40))
    rows = [(g, text(g)) for g in (0, 1, 2) for _ in range(200)]
    docs = texts(spark, [t for _, t in rows])
    ratings = spark.createDataFrame([*((i, g) for i, (g, _) in enumerate(rows)), (1, None)], "doc_id long, grade int")
    model = quality_grades.fit_on_sample(docs, ratings)
    assert (np.diff(model.thresholds) >= 0).all()
    fresh = [(g, text(g)) for g in (0, 1, 2) for _ in range(50)]
    got = {r.doc_id: r for r in quality_grades.grade(texts(spark, [t for _, t in fresh] + ODD_TEXTS), model).collect()}
    assert np.mean([round(got[i].expected_grade) == g for i, (g, _) in enumerate(fresh)]) > 0.95
    assert all(0 <= r.top_chance <= 1 for r in got.values()) and len(got) == len(fresh) + len(ODD_TEXTS)
    assert quality_grades.fit_on_sample(docs, ratings.limit(0)).tails("any", quality_grades._Slots()).tolist() == [0.5]
