"""How personal records fell over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.calendar import epoch_seconds
from stridelake.functions.payload import home_of
from stridelake.operators.fit_codec import ID_IN_PATH
from stridelake.operators.ordering import least_before_in_order, quantile_buckets
from stridelake.plans.telemetry_analytics import best_efforts
from stridelake.sinks.staging import staged

#: Efforts that are ordered in one task.
BUCKET = 100_000


def record_progression(fit: DataFrame, activities: DataFrame, fit_paths: DataFrame) -> DataFrame:
    """Efforts over 1, 5 and 10 km that beat all earlier ones of the same home and activity type.

    ``fit`` are telemetry records, ``fit_paths`` the paths of stored FIT objects, the last of which names an activity's home.
    Efforts of activities without a type are left out.  A busy home and type is split along time, so that no task has
    to hold all of it."""
    fit = staged(fit.select("activity_id", "timestamp", "distance"), "distances")
    started = fit.groupBy("activity_id").agg(F.min("timestamp").alias("started_at"))
    named = fit_paths.select("path", F.regexp_extract("path", ID_IN_PATH, 1).try_cast("long").alias("activity_id"))
    homes = named.where("activity_id IS NOT NULL").groupBy("activity_id").agg(home_of(F.max("path")).alias("home"))
    types = activities.where("activity_type IS NOT NULL").select("activity_id", "activity_type")
    efforts = best_efforts(fit).join(types, "activity_id").join(homes, "activity_id").join(started, "activity_id")
    efforts = staged(efforts, "efforts")
    seconds = epoch_seconds(F.col("started_at"))
    buckets = quantile_buckets(efforts, seconds, max(1, efforts.count() // BUCKET))
    keys = ["home", "activity_type", "target_m"]
    ordered = least_before_in_order(efforts, keys, buckets, ["started_at", "activity_id"], "best_seconds", "previous_seconds")
    beaten = F.col("previous_seconds").isNull() | (F.col("best_seconds") < F.col("previous_seconds"))
    return ordered.where(beaten).select(*keys, "activity_id", "started_at", "best_seconds", "previous_seconds")
