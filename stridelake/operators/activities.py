"""Stored summary items to the typed ``activities`` table.

Items are ``(file_path, item_pos, payload)``.  Every payload is parsed once against a
narrow declared schema, projected to the typed row, and deduplicated per activity
with the item greatest in ``(file_path, item_pos)`` winning whole.  One shuffle, no
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.payload import parse, wall_clock
from stridelake.operators.dedup import keep_last
from stridelake.schemas import ACTIVITIES, SUMMARY_MEASURES, SUMMARY_PAYLOAD


def typed_summaries(items: DataFrame) -> DataFrame:
    """One typed row per item with an integer ``activityId``; keeps ``file_path`` and
    ``item_pos`` as the version order."""
    j = F.col("j")
    start_local = wall_clock(j["startTimeLocal"])
    measures = [j[field].try_cast(T.DoubleType()).alias(column) for field, column in SUMMARY_MEASURES]
    return (
        items.select("file_path", "item_pos", parse("payload", SUMMARY_PAYLOAD).alias("j"))
        .where(j["activityId"].isNotNull())
        .select(
            "file_path",
            "item_pos",
            j["activityId"].alias("activity_id"),
            j["activityType"]["typeKey"].alias("activity_type"),
            start_local.alias("start_time_local"),
            wall_clock(j["startTimeGMT"]).alias("start_time_utc"),
            *measures,
            F.year(start_local).alias("year"),
            F.month(start_local).alias("month"),
        )
    )


def activities_from_items(items: DataFrame) -> DataFrame:
    """The ``activities`` table: one row per activity, the last stored version winning."""
    latest = keep_last(typed_summaries(items), ["activity_id"], ["file_path", "item_pos"])
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in ACTIVITIES.fields])
