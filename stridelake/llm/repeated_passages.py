"""Removing passages that an earlier document has already.

A window is 50 consecutive words.  A word goes if a window over it also occurs in a
document with a smaller number.  Comparing all windows would shuffle one row for each
word, so windows are first told apart by their anchor, the least hash among their runs
of 25 words: equal windows have equal anchors.  Neighbouring windows with one anchor make
a stretch, about one for every 13 words.

* A stretch that an earlier document has word for word goes as a whole.
* Where an anchor has different stretches around it, the first document of each
  stretch is compared window by window.

Both are aggregations by hash, so a passage in very many documents is combined before it
is shuffled, and no task holds all documents that share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.words import batches_of_bytes, hashed_words, mix, rolling
from stridelake.session import ship_package
from stridelake.sinks.staging import staged

WINDOW = 50
_RUN = 25


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window, number of windows and content hash of each stretch."""
    if len(words) < WINDOW:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    anchors = _least(rolling(words, _RUN), WINDOW - _RUN + 1)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    counts = np.diff(np.append(starts, len(anchors)))
    # a stretch is told by its first and last window and all between them
    windows = mix(rolling(words, WINDOW))
    content = mix(np.add.reduceat(windows, starts) ^ mix(windows[starts] + counts.astype(np.uint64)))
    return anchors[starts].astype(np.int64), starts, counts, content.astype(np.int64)


def _by_text(rows: DataFrame, work, output: str) -> DataFrame:
    """Run ``work(part, words, starts)`` over slices of rows with a column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_bytes(batch, "text"):
                yield work(part, *hashed_words(part["text"]))

    return rows.mapInArrow(run, output)


def find_stretches(texts: DataFrame) -> DataFrame:
    """``id, anchor, start, windows, content`` for all stretches of ``id, text`` rows."""

    def work(part: pa.RecordBatch, words: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        found = [stretches(words[a:b]) for a, b in zip(starts, starts[1:])]
        ids = np.repeat(part["id"].to_numpy(), [len(f[0]) for f in found])
        columns = [np.concatenate([f[i] for f in found]).astype(np.int64) for i in range(4)]
        return pa.record_batch([ids, *columns], names=["id", "anchor", "start", "windows", "content"])

    return _by_text(texts, work, "id long, anchor long, start long, windows long, content long")


def find_windows(texts: DataFrame) -> DataFrame:
    """``id, start, window`` (its hash) for the windows in ``spans`` of ``id, text, spans`` rows."""

    def work(part: pa.RecordBatch, words: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        ids, places, hashes = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for id_, spans, a, b in zip(part["id"].to_pylist(), part["spans"].to_pylist(), starts, starts[1:]):
            at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in spans]))
            ids += [id_] * len(at)
            places.append(at)
            hashes.append(rolling(words[a:b], WINDOW)[at])
        columns = [pa.array(ids, pa.int64()), np.concatenate(places), np.concatenate(hashes).astype(np.int64)]
        return pa.record_batch(columns, names=["id", "start", "window"])

    return _by_text(texts, work, "id long, start long, window long")


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    gathered = spans.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return texts.join(gathered, "id", how)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``id, start, windows``: runs of windows that also occur in a document with a smaller id."""
    found = staged(find_stretches(texts), "stretches")
    owners = found.groupBy("anchor", "content").agg(F.min("id").alias("owner"), F.count("*").alias("n"))
    shared = staged(owners.groupBy("anchor").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).where("n > 1"), "anchors")
    owners = staged(owners.drop("n").join(shared.select("anchor", "kinds"), "anchor"), "owners")
    placed = found.join(owners, ["anchor", "content"])
    whole = placed.where("id > owner").select("id", "start", "windows")
    contested = placed.where("id = owner AND kinds > 1").select("id", "start", "windows")
    windows = staged(find_windows(_with_spans(texts, contested, "inner")), "windows")
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    single = windows.join(first, "window").where("id > first").select("id", "start", F.lit(1).cast("long").alias("windows"))
    return whole.unionByName(single)


def remove_repeated(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_words, n_removed, kept`` for every document; ``kept`` are the remaining words,
    joined by one space.

    Windows are judged on the texts as given, not on what is left of them.  Texts under
    50 words, null ones among them, lose nothing.  Keys are integers and name one
    document each; a text with a null key is compared with none and stays whole.  Other columns
    are not read.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    ship_package(documents.sparkSession)
    spans = staged(repeated_spans(texts.where("id IS NOT NULL")), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_bytes(batch, "text"):
                rows = []
                for id_, body, own in zip(part["id"].to_pylist(), part["text"].to_pylist(), part["spans"].to_pylist()):
                    words = (body or "").encode().split()
                    change = np.zeros(len(words) + 1, np.int64)
                    for span in own or ():
                        change[span["start"]] += 1
                        change[span["start"] + span["windows"] + WINDOW - 1] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    kept = [word for word, g in zip(words, gone.tolist()) if not g]
                    rows.append((id_, len(words), len(words) - len(kept), b" ".join(kept).decode()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
                yield pa.record_batch(columns, names=[key, "n_words", "n_removed", "kept"])

    joined = _with_spans(texts, spans, "left")
    return joined.mapInArrow(run, f"`{key}` long, n_words long, n_removed long, kept string")
