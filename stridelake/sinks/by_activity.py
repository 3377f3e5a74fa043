"""Telemetry stored by activity, so that windows within an activity need no shuffle.

The silver tables are laid out by month, which suits updates and date filters.  Work on whole
activities (power curves, splits) has to gather each one first.  A copy in buckets of
activities does so once, for all later queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_by_activity(telemetry: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Write ``telemetry`` as the new catalog table ``table`` with its files in ``path``, and return it.

    All rows of an activity lie in one of ``buckets`` files, in order of time.  Choose as many buckets as
    give files of some hundred megabytes, and the same number for tables that are joined.  An existing
    table raises an error.  Spark still shuffles a union of two such tables."""
    writer = telemetry.repartition(buckets, "activity_id").write.format("parquet").option("path", path)
    writer.bucketBy(buckets, "activity_id").sortBy("activity_id", "timestamp").saveAsTable(table)
    return telemetry.sparkSession.table(table)
