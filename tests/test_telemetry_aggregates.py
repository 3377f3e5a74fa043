"""Telemetry aggregates and approximate jobs against direct computations over the
decoded records and listings."""

import math
from collections import defaultdict

import pytest
from stridelake.plans import queries as q
from stridelake.plans import telemetry_analytics as ta
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def records(spark):
    fit = q.fit_records(spark, data_dir("sf0.01")).cache()
    rows = [r.asDict() for r in fit.collect()]
    return fit, rows


def by_activity(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["activity_id"]].append(r)
    for v in out.values():
        v.sort(key=lambda r: r["timestamp"])
    return out


def test_zones_and_intensity(records):
    fit, rows = records
    zones = defaultdict(int)
    totals = defaultdict(int)
    weeks = defaultdict(lambda: [0, set()])
    for r in rows:
        hr = r["heart_rate"]
        if hr is None:
            continue
        zone = 1 + sum(hr >= f for f in (115, 135, 155, 175))
        zones[(r["activity_id"], zone)] += 1
        totals[r["activity_id"]] += 1
        if hr >= 140:
            year, week, _ = r["timestamp"].date().isocalendar()
            weeks[(year, week)][0] += 1
            weeks[(year, week)][1].add(r["activity_id"])
    got = {(r[0], r[1]): (r[2], r[3]) for r in ta.hr_zone_time(fit).collect()}
    assert got == {k: (v, pytest.approx(v / totals[k[0]])) for k, v in zones.items()}
    got_weeks = {(r[0], r[1]): (r[2], r[3], r[4]) for r in ta.intensity_minutes_weekly(fit).collect()}
    assert got_weeks == {k: (v[0], pytest.approx(v[0] / 60), len(v[1])) for k, v in weeks.items()}


def test_speed_outliers_decoupling_and_climb(spark, records):
    fit, rows = records
    acts = by_activity(rows)
    outliers, decoupling, climb = {}, {}, {}
    for aid, rs in acts.items():
        speeds = [r["speed"] for r in rs if r["speed"] is not None]
        if len(speeds) >= 30:
            mean = sum(speeds) / len(speeds)
            sd = math.sqrt(sum((s - mean) ** 2 for s in speeds) / len(speeds))
            for r in rs:
                if r["speed"] is not None and sd > 0 and abs(r["speed"] - mean) > 4 * sd:
                    outliers[(aid, r["timestamp"])] = (r["speed"] - mean) / sd
        used = [r for r in rs if r["speed"] is not None and r["heart_rate"] is not None and r["heart_rate"] > 0]
        if len(used) >= 600:
            mid = used[0]["timestamp"] + (used[-1]["timestamp"] - used[0]["timestamp"]) / 2
            halves = [[r for r in used if r["timestamp"] < mid], [r for r in used if r["timestamp"] >= mid]]
            ef = [sum(r["speed"] for r in h) / len(h) / (sum(r["heart_rate"] for r in h) / len(h)) for h in halves]
            decoupling[aid] = (ef[0], ef[1], (ef[0] - ef[1]) / ef[0] * 100)
        alts = [r["altitude"] for r in rs if r["altitude"] is not None]
        if alts:
            steps = [b - a for a, b in zip(alts, alts[1:])]
            climb[aid] = (sum(s for s in steps if s > 0), sum(-s for s in steps if s < 0))
    got = {(r[0], r[1]): r[3] for r in ta.speed_outliers(fit).collect()}
    assert got.keys() == outliers.keys()
    for k, z in outliers.items():
        assert got[k] == pytest.approx(z)
    got_d = {r[0]: tuple(r[1:]) for r in ta.aerobic_decoupling(fit).collect()}
    assert got_d.keys() == decoupling.keys()
    for k, v in decoupling.items():
        assert got_d[k] == pytest.approx(v)
    got_c = {r[0]: (r[1], r[2]) for r in ta.telemetry_elevation_gain(fit, q.activities(spark, data_dir("sf0.01"))).collect()}
    assert got_c.keys() == climb.keys()
    for k, v in climb.items():
        assert got_c[k] == pytest.approx(v)


def test_approximate_percentiles_stay_in_band(records):
    fit, rows = records
    values = defaultdict(list)
    for r in rows:
        if r["heart_rate"] is not None:
            values[r["activity_id"]].append(r["heart_rate"])
    for r in ta.heart_rate_percentiles_approx(fit).collect():
        hrs = sorted(values[r["activity_id"]])
        n = len(hrs)
        assert r["samples"] == n
        band = max(1, 0.01 * n)
        for value, target in [(r["p50_hr"], 0.5 * n), (r["p95_hr"], 0.95 * n)]:
            first = hrs.index(value)
            last = n - 1 - hrs[::-1].index(value)
            assert first - band <= target <= last + 1 + band
