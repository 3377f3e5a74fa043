"""Telemetry of both sources in one table, and the map tiles that it visits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.operators.dedup import keep_last
from stridelake.operators.fit import wall_clock_at
from stridelake.sinks.staging import staged

#: FIT columns and the detail metrics that stand in where they are null.
STAND_INS = {"heart_rate": "heart_rate", "speed": "speed_mps", "power": "power_w", "distance": "distance_m", "altitude": "elevation_m"}
POSITION = ["position_lat", "position_lon"]
COMBINED = T.StructType(
    [T.StructField("activity_id", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()), T.StructField("source", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in (*STAND_INS, *POSITION)]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
DEEPEST_ZOOM = 19
#: The web map projection ends at this latitude.
LAST_LATITUDE = 85.0511


def combined_telemetry(fit: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per activity and second found in either table; ``source`` is fit, details or both.

    FIT values come first, detail metrics fill what is null.  Both coordinates come from one source.  Detail
    samples belong to the second they fall in, the last of several counts whole."""
    since = F.timestamp_diff("MICROSECOND", wall_clock_at(F.lit(0)), F.col("timestamp"))
    second = metrics.where("timestamp IS NOT NULL").withColumn("second", wall_clock_at(F.floor(since / 1_000_000)))
    second = keep_last(second, ["activity_id", "second"], ["timestamp"])
    values = lambda columns: F.struct(*[F.col(c).cast("double").alias(name) for name, c in columns.items()])
    place = {c: c for c in POSITION}
    both = fit.where("timestamp IS NOT NULL").select("activity_id", "timestamp", values({c: c for c in STAND_INS} | place).alias("f"))
    details = second.select("activity_id", F.col("second").alias("timestamp"), values(STAND_INS | place).alias("d"))
    both = both.join(details, ["activity_id", "timestamp"], "full_outer")
    f, d = F.col("f"), F.col("d")
    located = lambda s: s["position_lat"].isNotNull() & s["position_lon"].isNotNull()
    return both.select(
        "activity_id",
        "timestamp",
        F.when(d.isNull(), "fit").when(f.isNull(), "details").otherwise("both").alias("source"),
        *[F.coalesce(f[c], d[c]).alias(c) for c in STAND_INS],
        *[F.when(located(f), f[c]).when(located(d), d[c]).alias(c) for c in POSITION],
        F.year("timestamp").alias("year"),
        F.month("timestamp").alias("month"),
    )


def _tile(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Column and row of a position's tile at the deepest zoom."""
    size, p = 2**DEEPEST_ZOOM, F.radians(latitude)
    down = (1 - F.log(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2
    return F.floor((longitude + 180) / 360 * size).cast("int"), F.floor(down * size).cast("int")


def heatmap_tiles(fit: DataFrame) -> DataFrame:
    """``zoom, x, y, records, activities, last_visit`` for every map tile with a record, at zooms 0 to 19.

    Records are first counted by tile and activity at the deepest zoom, where most of them fall together; every other
    zoom adds up these counts, so no zoom reads the records again."""
    there = fit.where(F.col("position_lon").isNotNull() & (F.abs("position_lat") <= LAST_LATITUDE))
    x, y = _tile(F.col("position_lat"), F.col("position_lon"))
    visits = there.select("activity_id", "timestamp", x.alias("x"), y.alias("y")).groupBy("activity_id", "x", "y")
    visits = staged(visits.agg(F.count("*").alias("records"), F.max("timestamp").alias("last_visit")), "visits")
    zooms = visits.select("*", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_ZOOM))).alias("zoom"))
    up = lambda c: F.expr(f"shiftright({c}, {DEEPEST_ZOOM} - zoom)").alias(c)
    by_activity = zooms.select("activity_id", "zoom", up("x"), up("y"), "records", "last_visit").groupBy("zoom", "x", "y", "activity_id")
    by_activity = by_activity.agg(F.sum("records").alias("records"), F.max("last_visit").alias("last_visit"))
    return by_activity.groupBy("zoom", "x", "y").agg(
        F.sum("records").alias("records"), F.count("*").alias("activities"), F.max("last_visit").alias("last_visit")
    )
