"""GPX files are read back with an XML parser and compared with the records they came from."""

import datetime as dt
import json
from pathlib import Path
from xml.etree import ElementTree

from stridelake.plans import queries as q
from stridelake.sinks.tracks import activity_names, gpx_tracks, write_gpx
from tests.conftest import data_dir

START = dt.datetime(2024, 3, 31, 1, 59, 58)
SPACE = {"g": "http://www.topografix.com/GPX/1/1"}
ODD_NAME = ' <Tour> & "Tal"\r\n\tzum Gipfel \U0001f6b5 \'1\', ]]> \\ #\x01 '


def read_back(text: str) -> tuple:
    track = ElementTree.fromstring(text.encode()).find("g:trk", SPACE)
    points = [
        (p.find("g:time", SPACE).text, float(p.get("lat")), float(p.get("lon")), getattr(p.find("g:ele", SPACE), "text", None))
        for p in track.findall("g:trkseg/g:trkpt", SPACE)
    ]
    return getattr(track.find("g:name", SPACE), "text", None), points


def item(place: int, activity: int, **fields) -> tuple:
    return f"home/bronze/activities/year=2024/month=03/day={place:02d}.json", 0, json.dumps({"activityId": activity} | fields)


def test_files_hold_names_and_points_exactly(spark, workdir):
    seconds = lambda n: START + dt.timedelta(seconds=n)
    rows = [(1, seconds(n), 46.5 - n / 1e7, -7.98765432, 500.2 + n if n % 2 else None) for n in (4, 0, 3, 1)]
    rows += [(1, None, 46.0, 7.0, 1.0), (1, seconds(9), None, 7.0, 1.0), (1, seconds(9), 90.5, 7.0, 1.0), (3, seconds(0), 1.0, None, 1.0)]
    rows += [(a, seconds(0), 0.0, 0.0, -0.001) for a in (2, 4, 5)]
    fit = spark.createDataFrame(
        rows, "activity_id long, timestamp timestamp_ntz, position_lat double, position_lon double, altitude double"
    )
    items = [item(1, 1, activityName="older"), item(2, 1, activityName=ODD_NAME), item(1, 2, activityName=12), item(1, 5, activityName="")]
    names = activity_names(spark.createDataFrame(items, "file_path string, item_pos int, payload string"))
    tracks = gpx_tracks(fit, names)
    got = {r["activity_id"]: r for r in tracks.collect()}
    kept = ODD_NAME.replace("\x01", "")
    assert {a: (r["name"], r["points"]) for a, r in got.items()} == {1: (kept, 4), 2: (None, 1), 4: (None, 1), 5: ("", 1)}
    name, points = read_back(got[1]["content"])
    assert name == kept
    assert [p[0] for p in points] == [f"{seconds(n).isoformat()}Z" for n in (0, 1, 3, 4)]
    for (_, lat, lon, height), n in zip(points, (0, 1, 3, 4)):
        assert abs(lat - (46.5 - n / 1e7)) < 1e-7 and abs(lon + 7.98765432) < 1e-7
        assert height is None if n % 2 == 0 else abs(float(height) - 500.2 - n) < 0.01

    write_gpx(tracks, f"{workdir}/gpx")
    files = {int(f.parent.name.removeprefix("activity_id=")): f.read_bytes().decode() for f in Path(workdir).rglob("*.gpx")}
    assert files == {a: r["content"] + "\n" for a, r in got.items()}


def test_every_located_activity_is_exported(spark):
    folder = data_dir("sf0.01")
    located = q.fit_records(spark, folder).where("timestamp IS NOT NULL AND position_lon IS NOT NULL AND abs(position_lat) <= 90")
    want = {r[0]: r[1] for r in located.groupBy("activity_id").count().collect()}
    rows = q.export_gpx_tracks(spark, folder).collect()
    assert {r["activity_id"]: r["points"] for r in rows} == want and len(rows) == len(want) > 0
    for row in rows[::25]:
        name, points = read_back(row["content"])
        assert (name or "") == (row["name"] or "") and len(points) == row["points"] and points == sorted(points, key=lambda p: p[0])
