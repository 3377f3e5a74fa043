"""Importing file trees, counting workouts once, and listing payload fields, on made-up input."""

import json
import os

import pytest
from stridelake.plans.activity_analytics import workouts_without_duplicates
from stridelake.plans.payload_fields import payload_field_inventory
from tests.fit_writer import encode

DAY = "home/bronze/{}/year=2025/month=04/day=09"
ITEMS = "file_path string, item_pos int, payload string"


def write(root, path, data):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "wb") as out:
        out.write(data)


def test_recordings_of_one_workout_count_once(spark):
    def item(i, home, kind, start, seconds):
        payload = {"activityId": i, "startTimeGMT": start and f"2025-04-09 {start}", "duration": seconds, "activityType": {"typeKey": kind}}
        return f"{home}/bronze/activities/year=2025/month=04/day=09.json", i, json.dumps(payload)

    rows = [
        item(1, "a", "running", "10:00:00", 600), item(2, "a", "running", "10:09:00", 900), item(3, "a", "running", "10:23:00", 700),
        item(4, "a", "cycling", "10:00:00", 600), item(5, "b", "running", "10:00:00", 600), item(6, "a", "running", "10:33:41", 600),
        item(7, "a", "running", None, 600), item(8, "a", None, "10:00:00", 600), item(9, "a", "running", "10:00:00", None),
    ]
    got = workouts_without_duplicates(spark.createDataFrame(rows, ITEMS)).collect()
    assert {r.activity_id: r.recordings for r in got} == {2: 3, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1}


def test_every_field_is_listed_with_its_types_and_days(spark):
    rows = [
        ("h/year=2025/month=04/day=09.json", 0, '{"a": 1, "b": [{"c": null}, {"c": "x"}, 2.5], "d e": {"f.g": true}}'),
        ("h/year=2025/month=05/day=01.json", 0, '{"a": 2, "b": []}'),
        ("h/year=2025/month=05/day=02.json", 0, "[1]"),
        ("h/year=2025/month=05/day=02.json", 1, "broken"),
    ]
    got = payload_field_inventory({"x": spark.createDataFrame(rows, ITEMS)}).collect()
    assert {(r.field, r.json_type, r.occurrences, r["items"], str(r.first_day), str(r.last_day)) for r in got} == {
        ("a", "number", 2, 2, "2025-04-09", "2025-05-01"),
        ("b", "array", 2, 2, "2025-04-09", "2025-05-01"),
        ("b[]", "object", 2, 1, "2025-04-09", "2025-04-09"),
        ("b[]", "number", 1, 1, "2025-04-09", "2025-04-09"),
        ("b[].c", "null", 1, 1, "2025-04-09", "2025-04-09"),
        ("b[].c", "string", 1, 1, "2025-04-09", "2025-04-09"),
        ("d e", "object", 1, 1, "2025-04-09", "2025-04-09"),
        ("d e.f.g", "boolean", 1, 1, "2025-04-09", "2025-04-09"),
    }
