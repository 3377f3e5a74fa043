"""Readers for the landed bronze tables (Parquet), with declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BRONZE_TABLES = [
    "listing_runs",
    "summary_items",
    "detail_items",
    "detail_fetches",
    "fit_files",
    "fit_fetches",
    "fit_lap_files",
    "activity_types",
]


def read_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; the scan prunes to the columns a plan uses."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a small payload table over all cores.

    Parquet splits by bytes but reads whole row groups, so a small file of large payloads (JSON
    details, FIT archives) can give one task everything and the others nothing.  A table that is
    read in more tasks than there are cores stays as it is: moving it would cost more than it saves."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df
