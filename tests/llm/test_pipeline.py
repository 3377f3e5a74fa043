"""The pipeline from raw documents to tokens, stage by stage."""

import os

import numpy as np

import corpus_pipeline
from stridelake.llm import bpe, near_duplicates


def test_every_stage_works_on_what_the_one_before_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, texts = [], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == corpus_pipeline.COLUMNS, name
        docs = docs.cache()
        kept.append({r.doc_id for r in docs.collect()})
        texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept[0]) > len(kept[1]) == len(kept[2]) >= len(kept[3]) > 0
    assert all(after <= before for before, after in zip(kept, kept[1:]))
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    labels = bpe.load().labels
    assert {r.doc_id: b"".join(labels[i] for i in np.frombuffer(r.ids, "<u4").tolist()).decode() for r in tokens} == texts


def test_no_documents_give_no_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.collect() == []


def test_copies_that_share_four_fifths_are_left_out(spark):
    words = [f"w{i}" for i in range(104)]
    near = words[:50] + ["other", "words"] + words[52:80] + ["here"] + words[81:]  # 89 of 111 runs are shared
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, "something else")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 3]


def test_looser_limits_take_more_bands():
    assert [near_duplicates.bands_for(p) for p in (100, 85, 80)] == [1, 20, 28]


def test_rows_without_an_id_or_repeated_are_handled_one_by_one(spark):
    # made-up addresses
    rows = [(None, "write to a@b.co"), (None, "or to c@d.co"), (7, "mail e@f.co now"), (7, "mail e@f.co now"), (3, "mail e@f.co now"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    texts = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    masked = [(None, "write to [email]"), (None, "or to [email]"), *[(i, "mail [email] now") for i in (7, 7, 3)], (None, None)]
    assert texts(corpus_pipeline.mask_personal_data(spark, docs, "")) == sorted(masked, key=str)
    assert texts(corpus_pipeline.keep_one_of_each(spark, docs, "")) == sorted([rows[0], rows[1], rows[4], rows[5]], key=str)
