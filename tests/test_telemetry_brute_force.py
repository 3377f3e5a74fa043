"""Telemetry analytics against direct per-activity loops over the decoded records."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stridelake.plans import queries as q
from stridelake.plans import telemetry_analytics as ta
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def telemetry(spark):
    fit = q.fit_records(spark, data_dir("sf0.01")).cache()
    by_activity = defaultdict(list)
    for r in fit.collect():
        by_activity[r["activity_id"]].append(r.asDict())
    for rows in by_activity.values():
        rows.sort(key=lambda r: r["timestamp"])
    return fit, by_activity


def secs(a, b):
    return int((b - a).total_seconds())


def test_km_splits(telemetry):
    fit, acts = telemetry
    expected = {}
    for aid, rows in acts.items():
        rows = [r for r in rows if r["distance"] is not None]
        if not rows:
            continue
        top = int(max(r["distance"] for r in rows) // 1000)
        def first_at(x):
            return next(r["timestamp"] for r in rows if r["distance"] >= x)
        for k in range(1, top + 1):
            start = rows[0]["timestamp"] if k == 1 else first_at(1000 * (k - 1))
            expected[(aid, k)] = secs(start, first_at(1000 * k))
    got = {(r[0], r[1]): r[2] for r in ta.km_splits(fit).collect()}
    assert got == expected


def test_power_curve(telemetry):
    fit, acts = telemetry
    expected = {}
    for aid, rows in acts.items():
        power = {int(r["timestamp"].timestamp()): r["power"] for r in rows if r["power"] is not None}
        for w in (5, 60, 300, 1200):
            best = None
            for t in power:
                window = [power.get(t + i) for i in range(w)]
                if all(v is not None for v in window):
                    mean = sum(window) / w
                    best = mean if best is None or mean > best else best
            if best is not None:
                expected[(aid, w)] = best
    got = {(r[0], r[1]): r[2] for r in ta.power_curve(fit).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_best_efforts(telemetry):
    fit, acts = telemetry
    expected = {}
    for aid, rows in acts.items():
        rows = [r for r in rows if r["distance"] is not None]
        for target in (1000, 5000, 10000):
            best = None
            for j in range(len(rows)):
                for i in range(j):
                    if rows[j]["distance"] - rows[i]["distance"] >= target:
                        d = secs(rows[i]["timestamp"], rows[j]["timestamp"])
                        best = d if best is None or d < best else best
            if best is not None:
                expected[(aid, target)] = best
    got = {(r[0], r[1]): r[2] for r in ta.best_efforts(fit).collect()}
    assert got == expected


def test_moving_segments_and_spikes(telemetry):
    fit, acts = telemetry
    segments, spikes = {}, set()
    for aid, rows in acts.items():
        n = 0
        for i, r in enumerate(rows):
            if i == 0 or (r["timestamp"] - rows[i - 1]["timestamp"]) > dt.timedelta(seconds=10):
                n += 1
                segments[(aid, n)] = [r["timestamp"], r["timestamp"], 0]
            segments[(aid, n)][1] = r["timestamp"]
            segments[(aid, n)][2] += 1
        hr = [r for r in rows if r["heart_rate"] is not None]
        for a, b in zip(hr, hr[1:]):
            if b["timestamp"] - a["timestamp"] <= dt.timedelta(seconds=2) and abs(b["heart_rate"] - a["heart_rate"]) >= 30:
                spikes.add((aid, b["timestamp"], a["heart_rate"], b["heart_rate"]))
    got = {(r[0], r[1]): [r[2], r[3], r[4]] for r in ta.moving_segments(fit).collect()}
    assert got == segments
    assert {tuple(r) for r in ta.heart_rate_spikes(fit).collect()} == spikes


def test_best_efforts_with_decreasing_distance(spark):
    import random

    # made-up telemetry: distance with GPS-like drops back, plus a monotone activity
    rng = random.Random(9)
    rows, d = [], 0.0
    for s in range(900):
        d = max(0.0, d + rng.uniform(-8, 14))
        rows.append((1, s, d))
    rows += [(2, s, 4.0 * s) for s in range(600)]
    fit = spark.createDataFrame(rows, "activity_id long, s int, distance double").select(
        "activity_id",
        F.timestamp_add("SECOND", F.col("s"), F.lit("2024-09-17 06:43:10").cast("timestamp_ntz")).alias("timestamp"),
        "distance",
    )
    expected = {}
    by_act = defaultdict(list)
    for aid, s, dist in rows:
        by_act[aid].append((s, dist))
    for aid, recs in by_act.items():
        for target in (1000, 5000, 10000):
            best = None
            for j in range(len(recs)):
                for i in range(j):
                    if recs[j][1] - recs[i][1] >= target:
                        gap = recs[j][0] - recs[i][0]
                        best = gap if best is None or gap < best else best
            if best is not None:
                expected[(aid, target)] = best
    got = {(r[0], r[1]): r[2] for r in ta.best_efforts(fit).collect()}
    assert got == expected
