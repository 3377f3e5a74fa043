"""Values at the edges of what recordings and payloads hold; all made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stridelake.functions.payload import epoch_millis_to_wall_clock
from stridelake.plans import models
from stridelake.plans import telemetry_analytics as telemetry

START = dt.datetime(2026, 3, 8, 2, 30)


def records(spark, rows):
    """``(activity, second, distance, speed, heart rate)`` as telemetry."""
    times = [(a, START + dt.timedelta(seconds=s), d, v, h) for a, s, d, v, h in rows]
    schema = "activity_id long, timestamp timestamp_ntz, distance double, speed double, heart_rate int"
    return spark.createDataFrame(times, schema)


def items(spark, payloads):
    rows = [("h/bronze/activities/year=2026/month=01/day=01.json", i, json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "file_path string, item_pos int, payload string")


def test_a_distance_that_is_just_covered_counts(spark):
    rows = [(1, 0, 0.0, 1.0, 90), (1, 10, 0.3, 1.0, 90), (1, 300, 1000.3, 1.0, 90)]
    assert [tuple(r) for r in telemetry.best_efforts(records(spark, rows)).collect()] == [(1, 1000, 290)]


def test_standing_still_in_the_first_half_has_no_decoupling(spark):
    rows = [(1, s, 0.0, 0.0 if s < 400 else 2.0, 100) for s in range(700)]
    (row,) = telemetry.aerobic_decoupling(records(spark, rows)).collect()
    assert row.ef_first == 0 and row.decoupling_pct is None


def test_minutes_do_not_depend_on_the_time_zone(spark):
    rows = records(spark, [(1, 31.5, 0.0, 1.0, 90)]).withColumnsRenamed({"speed": "speed_mps", "distance": "distance_m"})
    rows = rows.withColumn("elevation_m", F.lit(1.0))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.minute for r in telemetry.minute_downsample(rows).collect()] == [START]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(1e18,), (-1e18,), (1e300,), (0.0,)], "ms double")
    got = [r[0] for r in rows.select(epoch_millis_to_wall_clock("ms")).collect()]
    assert got == [None, None, None, dt.datetime(1970, 1, 1)]


def test_calories_without_any_heart_rate(spark):
    rows = [(i, "running", 600.0 + i, 2000.0 + i, None, None, 10.0, 100.0 + i) for i in range(60)]
    schema = "activity_id long, activity_type string, duration_sec double, distance_m double, avg_hr double, max_hr double, elevation_gain_m double, calories double"
    assert models.calorie_model(spark.createDataFrame(rows, schema)).count() == 60
