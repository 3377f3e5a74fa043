"""Laps and sport legs of stored FIT objects, and the telemetry within each lap.

All of it starts from the messages of one decoding pass (``stridelake.operators.fit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.fit import records_from_decoded, wall_clock_at


def _of_last_object(decoded: DataFrame, kind: str) -> DataFrame:
    """The messages of a kind, of each activity only those in its last object that has any."""
    rows = decoded.where(F.col(kind).isNotNull()).select("path", "activity_id", "pos", f"{kind}.*")
    last = F.max("path").over(Window.partitionBy("activity_id"))
    return rows.withColumn("_last", last).where("path = _last").withColumn("start_time", wall_clock_at(F.col("start_seconds")))


def laps_from_decoded(decoded: DataFrame) -> DataFrame:
    """One row per lap; ``lap`` counts them in file order, from 1."""
    return _of_last_object(decoded, "lap").select(
        "activity_id",
        (F.col("pos") + 1).alias("lap"),
        "start_time",
        "elapsed_sec",
        "timer_sec",
        "distance_m",
        "avg_heart_rate",
        "max_heart_rate",
        "avg_power",
    )


def lap_telemetry(decoded: DataFrame) -> DataFrame:
    """``activity_id, lap, records, avg_heart_rate, max_speed, climb_m``: what the records from each lap's start to the
    next one's show.

    Lap starts and records of an activity are put in one order of time, and every record takes the last start
    before it; no ranges are joined.  Laps without a start are left out, and so are records before the first lap."""
    starts = laps_from_decoded(decoded).where("start_time IS NOT NULL").select("activity_id", F.col("start_time").alias("timestamp"), "lap")
    records = records_from_decoded(decoded).where("timestamp IS NOT NULL")
    records = records.select("activity_id", "timestamp", F.lit(True).alias("recorded"), "heart_rate", "speed", "altitude")
    both = starts.unionByName(records, allowMissingColumns=True)
    # a lap that starts with a record comes before it
    by_time = Window.partitionBy("activity_id").orderBy("timestamp", F.col("lap").asc_nulls_last())
    placed = both.withColumn("lap", F.last("lap", ignorenulls=True).over(by_time)).where("lap IS NOT NULL")
    before = Window.partitionBy("activity_id", "lap").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    step = F.col("altitude") - F.last("altitude", ignorenulls=True).over(before)
    return (
        placed.withColumn("_climb", F.when(F.col("altitude").isNotNull(), F.greatest(F.coalesce(step, F.lit(0.0)), F.lit(0.0))))
        .groupBy("activity_id", "lap")
        .agg(
            F.count("recorded").alias("records"),
            F.avg("heart_rate").alias("avg_heart_rate"),
            F.max("speed").alias("max_speed"),
            F.sum("_climb").alias("climb_m"),
        )
    )


def multisport_legs(decoded: DataFrame) -> DataFrame:
    """One row per session message of activities with two or more: the legs of a triathlon, for example, with the mean
    heart rate recorded during each.

    Starts, ends and records of an activity are put in one order of time.  Running sums at a leg's end less those at its
    start give its mean, so legs may overlap or leave gaps."""
    legs = _of_last_object(decoded, "session").withColumn("leg", F.col("pos") + 1)
    legs = legs.withColumn("_legs", F.count("*").over(Window.partitionBy("activity_id"))).where("_legs > 1")
    end = F.timestamp_add("MICROSECOND", F.round(F.col("elapsed_sec") * 1_000_000).cast("long"), F.col("start_time"))
    edges = legs.select("activity_id", "leg", F.explode(F.array(F.struct(F.col("start_time").alias("timestamp"), F.lit(-1).alias("sign")), F.struct(end.alias("timestamp"), F.lit(1).alias("sign")))).alias("edge"))
    edges = edges.select("activity_id", "leg", "edge.*").where("timestamp IS NOT NULL")
    records = records_from_decoded(decoded).where("timestamp IS NOT NULL").select("activity_id", "timestamp", "heart_rate")
    # records at an edge belong to what follows it
    before = Window.partitionBy("activity_id").orderBy("timestamp", F.col("leg").asc_nulls_last(), "sign")
    both = edges.unionByName(records, allowMissingColumns=True)
    summed = both.select("activity_id", "leg", "sign", F.sum("heart_rate").over(before).alias("beats"), F.count("heart_rate").over(before).alias("n"))
    signed = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("sign"))
    means = summed.where("leg IS NOT NULL").groupBy("activity_id", "leg").agg(
        F.when((F.count("*") == 2) & (signed("n") > 0), signed("beats") / signed("n")).alias("avg_heart_rate")
    )
    columns = ["activity_id", "leg", "sport", "start_time", "elapsed_sec", "timer_sec", "distance_m", "laps", "avg_heart_rate"]
    return legs.join(means, ["activity_id", "leg"], "left").select(*columns)
