"""Combined telemetry and map tiles against plain loops."""

import datetime as dt
import math
import random

from stridelake.plans.combined import combined_telemetry, heatmap_tiles

START = dt.datetime(2023, 12, 31, 23, 59, 50)


def test_both_sources_make_one_table(spark):
    pick = random.Random(1)
    value = lambda: pick.choice([None, float(pick.randrange(9))])
    fit = [(1, START + dt.timedelta(seconds=s), *(value() for _ in range(7))) for s in range(20) if s % 3] + [(1, None, *[1.0] * 7)]
    details = [(a, START + dt.timedelta(milliseconds=700 * s), *(value() for _ in range(7))) for a in (1, 2) for s in range(40)] + [(2, None, *[1.0] * 7)]
    names = "activity_id long, timestamp timestamp_ntz, heart_rate double, {} double, {} double, {} double, {} double, position_lat double, position_lon double"
    got = combined_telemetry(
        spark.createDataFrame(fit, names.format("speed", "power", "distance", "altitude")),
        spark.createDataFrame(details, names.format("speed_mps", "power_w", "distance_m", "elevation_m")),
    ).collect()
    f = {r[:2]: r[2:] for r in fit if r[1]}
    d = {(a, t.replace(microsecond=0)): rest for a, t, *rest in sorted((r for r in details if r[1]), key=lambda r: r[:2])}
    want = {}
    for key in f.keys() | d.keys():
        a, b = f.get(key, (None,) * 7), d.get(key, (None,) * 7)
        place = next((tuple(s[5:]) for s in (a, b) if None not in s[5:]), (None, None))
        source = "both" if key in f and key in d else "fit" if key in f else "details"
        want[key] = (source, *(y if x is None else x for x, y in zip(a[:5], b[:5])), *place, key[1].year, key[1].month)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_tiles_at_every_zoom(spark):
    pick = random.Random(2)
    rows = [(pick.randrange(5), START + dt.timedelta(seconds=s), 46 + pick.random() / 50, pick.choice([7.5, -120.0]) + pick.random() / 50) for s in range(300)]
    rows += [(9, START, None, 1.0), (9, START, 1.0, None), (9, START, 86.0, 1.0), (8, START, -85.0, 179.999)]
    want = {}
    for a, t, lat, lon in rows:
        if lat is not None and lon is not None and abs(lat) <= 85.0511:
            for z in range(20):
                p = math.radians(lat)
                tile = z, math.floor((lon + 180) / 360 * 2**z), math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * 2**z)
                n, seen, last = want.get(tile, (0, set(), t))
                want[tile] = n + 1, seen | {a}, max(last, t)
    got = heatmap_tiles(spark.createDataFrame(rows, "activity_id long, timestamp timestamp_ntz, position_lat double, position_lon double")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (n, len(a), t) for k, (n, a, t) in want.items()}
