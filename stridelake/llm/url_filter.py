"""Filtering web addresses by rules and, where none fits, by character models.

Rules name a host and a path prefix.  Addresses that a rule accepts or rejects also
train two variable-order Markov models: the chance of a character is its share after
the longest context, smoothed by the next shorter one.  An address is judged by the
difference of its log-likelihoods under both models per character, against a
threshold set on labelled addresses that were held out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.words import batches_of_bytes, mix
from stridelake.session import ship_package

ORDER = 5
SMOOTHING = 4.0
_HELD_OUT = 5


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host(url: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_part(url, 1), upper, upper.lower())


def path(url: Column) -> Column:
    return _part(url, 2)


def matching_rule(rules: dict[str, bool], host: Column, path: Column) -> Column:
    """The longest rule (``host/path prefix``) that fits the host, or a domain above it, and the path."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, prefix = rule.partition("/")
        inside = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fitting.append(F.when(inside & F.startswith(path, F.lit(f"/{prefix}")), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _hashes(url: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the contexts and of the n-grams at every character, one row per order."""
    data = np.frombuffer(bytes(ORDER) + url.lower().encode(), np.uint8).astype(np.uint64)
    n = len(data) - ORDER
    context, contexts, grams = np.zeros(n, np.uint64), [], []
    for order in range(ORDER + 1):
        if order:
            context = mix(context + data[ORDER - order : ORDER - order + n] + np.uint64(order << 8))
        contexts.append(context)
        grams.append(mix(context + data[ORDER:] + np.uint64(1 << 20)))
    return np.array(contexts).view(np.int64), np.array(grams).view(np.int64)


class Counts:
    """How often each context and n-gram occurs in rejected and in accepted addresses."""

    def __init__(self, hashes: np.ndarray, rejected: np.ndarray, accepted: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.iinfo(np.int64).max)
        self.counts = np.zeros((2, len(self.hashes)), np.float32)
        self.counts[0, :-1], self.counts[1, :-1] = rejected[order], accepted[order]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        places = np.searchsorted(self.hashes, hashes)
        return self.counts[:, places] * (self.hashes[places] == hashes)


def count(labelled: DataFrame) -> Counts:
    """Counts over all rows of ``url, accepted``.  They have an entry for each different context and
    n-gram, so their size follows the variety of the addresses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batches_of_bytes(batch, "url", 1 << 19)):
            accepted = np.array(part["accepted"].to_pylist(), bool)
            found = [np.concatenate(_hashes(url), axis=None) for url in part["url"].to_pylist()]
            if found:
                hashes, places = np.unique(np.concatenate(found), return_inverse=True)
                sides = np.repeat(accepted, list(map(len, found)))
                counts = [np.bincount(places[sides == side], minlength=len(hashes)) for side in (False, True)]
                yield pa.record_batch([pa.array(hashes), *map(pa.array, counts)], names=["hash", "rejected", "accepted"])

    partial = labelled.select("url", "accepted").mapInArrow(run, "hash long, rejected long, accepted long")
    total = partial.groupBy("hash").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).toArrow()
    return Counts(*(total[name].to_numpy() for name in ("hash", "rejected", "accepted")))


def ratio(url: str | None, counts: Counts) -> float:
    """Mean log-likelihood ratio of accepted to rejected per character; 0 for no characters."""
    if not url:
        return 0.0
    contexts, grams = map(counts.of, _hashes(url))
    chances = np.full((2, contexts.shape[2]), 1 / 256)
    for order in range(ORDER + 1):
        chances = (grams[:, order] + SMOOTHING * chances) / (contexts[:, order] + SMOOTHING)
    return float(np.log(chances[1] / chances[0]).mean())


def score(rows: DataFrame, counts: Counts) -> DataFrame:
    """Add ``score`` to rows with a column ``url``."""
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [ratio(url, shared.value) for url in batch["url"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{columns}, score double")


def calibrate(scored: DataFrame) -> float:
    """The threshold with the fewest errors on both sides, each as a share of its side."""
    bins = (
        scored.groupBy(F.round(F.least(F.greatest("score", F.lit(-20.0)), F.lit(20.0)), 2).alias("score"))
        .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
        .orderBy("score")
        .collect()
    )
    accepted, rejected = sum(b["accepted"] for b in bins), sum(b["rejected"] for b in bins)
    if not accepted or not rejected:
        return 0.0
    best, threshold, lost, barred = 1.0, bins[0]["score"], 0, 0
    for this, following in zip(bins, bins[1:]):
        lost, barred = lost + this["accepted"], barred + this["rejected"]
        errors = lost / accepted + 1 - barred / rejected
        if errors < best:
            best, threshold = errors, (this["score"] + following["score"]) / 2
    return threshold


def judge(pages: DataFrame, rules: dict[str, bool], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict`` (allow or block) and ``score`` for every page.

    ``rules`` maps ``host/path prefix`` to whether it accepts.  A null address, or one without
    ``://``, has an empty host and path and is left to the models; an address without characters
    scores 0.  Without labelled addresses of both kinds the threshold is 0.  Repeated rows are
    judged each; other columns are left out.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(key), F.col(url).cast("string").alias("url"))
    rows = rows.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    rows = rows.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    accepts = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit(True)))
    labelled = rows.select("url", accepts.alias("accepted")).where("accepted IS NOT NULL")
    held_out = F.pmod(F.xxhash64("url"), F.lit(_HELD_OUT)) == 0
    counts = count(labelled.where(~held_out))
    threshold = calibrate(score(labelled.where(held_out), counts))
    verdict = F.when(F.coalesce(accepts, F.col("score") >= threshold), "allow").otherwise("block")
    return score(rows, counts).select(key, "host", "path", "rule", verdict.alias("verdict"), "score")
