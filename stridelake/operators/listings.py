"""Validation of listed activity summaries.

A listing row is valid when its payload has a non-null integer ``activityId`` and
the first ten characters of ``startTimeLocal`` form a real date ``yyyy-MM-dd``; that
date is the row's local day and names the day files the activity is filed under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.payload import LISTING_FIELDS, leading_date, parse, two_digits


def with_validity(listings: DataFrame) -> DataFrame:
    """Add ``activity_id``, ``day`` and ``reason`` (null for valid rows,
    ``missing_id`` or ``bad_date`` otherwise)."""
    j = parse("payload", LISTING_FIELDS)
    checked = listings.withColumn("_j", j).withColumn("activity_id", F.col("_j.activityId"))
    checked = checked.withColumn("day", leading_date(F.col("_j.startTimeLocal"))).drop("_j")
    reason = F.when(F.col("activity_id").isNull(), F.lit("missing_id")).when(F.col("day").isNull(), F.lit("bad_date"))
    return checked.withColumn("reason", reason)


def valid_listings(listings: DataFrame) -> DataFrame:
    return with_validity(listings).where(F.col("reason").isNull()).drop("reason")


def listing_rejects(listings: DataFrame) -> DataFrame:
    """Rows the ingest must skip, with their reason."""
    return (
        with_validity(listings)
        .where(F.col("reason").isNotNull())
        .select("run_id", "run_pos", "activity_id", "reason")
    )


def day_folder(data_root: Column, category: str, day: Column) -> Column:
    """``<root>/bronze/<category>/year=YYYY/month=MM/day=DD`` with zero padding."""
    return F.concat(
        data_root,
        F.lit(f"/bronze/{category}/year="),
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lit("/month="),
        two_digits(F.month(day)),
        F.lit("/day="),
        two_digits(F.dayofmonth(day)),
    )


def day_file(data_root: Column, category: str, day: Column) -> Column:
    """The JSON day file of ``category`` for a local day."""
    return F.concat(day_folder(data_root, category, day), F.lit(".json"))
