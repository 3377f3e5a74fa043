"""Incremental upkeep of the silver tables after an ingest.

Every table notes the generation of its bronze store that it is complete up to.  An update finds the
activities in whatever was written since, works out their rows anew, and writes the months
in which these differ.  A table that notes nothing is rebuilt.  A stop at any point is mended by the
next update, and one without new data writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.operators.activities import activities_from_items
from stridelake.operators.dedup import keep_last
from stridelake.operators.fit import decode_objects, quarantine_from_decoded, records_from_decoded
from stridelake.operators.metrics import activity_metrics_from_items
from stridelake.plans import rebuild
from stridelake.plans.ingest import Lakehouse, ingest_run
from stridelake.schemas import SILVER_SCHEMAS, STORED_FIT_RECORDS
from stridelake.sinks.bronze import DayFileStore
from stridelake.sinks.silver import current_version, read_table, update_table
from stridelake.sinks.staging import staged


def _update_from_items(
    store: DayFileStore, path: str, schema: T.StructType, build: Callable[[DataFrame], DataFrame], seen: int, latest: int
) -> list[str]:
    ids = store.changed_ids(seen)
    return update_table(build(store.items_of(ids)), ids, path, schema, latest)


def _update_fit_records(lake: Lakehouse, silver_root: str, seen: int, latest: int) -> list[str]:
    """Decode the objects added since.  Stored objects never change, so the rows of their activities need
    only be compared with the new ones."""
    path = rebuild.table_path(silver_root, "fit_records")
    decoded = staged(decode_objects(lake.fit.read(after=seen)), "new-messages")
    new = records_from_decoded(decoded)
    ids = staged(new.select("activity_id").distinct(), "new-ids")
    known = read_table(lake.spark, path, STORED_FIT_RECORDS)
    months = [tuple(r) for r in known.join(ids, "activity_id", "left_semi").select("year", "month").distinct().collect()]
    there = F.lit(False)
    for year, month in months:
        there = there | (F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
    both = new.unionByName(known.where(there).join(ids, "activity_id", "left_semi"))
    written = update_table(keep_last(both, ["activity_id", "timestamp"], ["path"]), ids, path, STORED_FIT_RECORDS, latest)
    quarantine_from_decoded(decoded).write.mode("append").parquet(rebuild.table_path(silver_root, "_reports/fit_records_skipped"))
    return written


def update_silver(lake: Lakehouse, silver_root: str) -> DataFrame:
    """Bring the three tables up to date; returns ``table_name, months``, the number of months written."""
    details = lake.details, "activity_metrics", rebuild.rebuild_activity_metrics, activity_metrics_from_items
    summaries = lake.summaries, "activities", rebuild.rebuild_activities, activities_from_items
    objects = lake.fit, "fit_records", rebuild.rebuild_fit_records, None
    written = []
    for store, table, rebuild_table, build in (summaries, objects, details):
        path, latest = rebuild.table_path(silver_root, table), store.latest()
        seen = current_version(lake.spark, path).seen
        if seen is None:
            rebuild_table(store.read(), silver_root, latest)
            months = list(current_version(lake.spark, path).months)
        elif seen == latest:
            months = []
        elif build is None:
            months = _update_fit_records(lake, silver_root, seen, latest)
        else:
            months = _update_from_items(store, path, SILVER_SCHEMAS[table], build, seen, latest)
        written.append((table, len(months)))
    return lake.spark.createDataFrame(written, "table_name string, months int")


def nightly_update(
    lake: Lakehouse, silver_root: str, listings: DataFrame, detail_fetches: DataFrame, fit_fetches: DataFrame
) -> DataFrame:
    """Ingest what has landed, then update the silver tables; see ``update_silver``."""
    ingest_run(lake, listings, detail_fetches, fit_fetches)
    return update_silver(lake, silver_root)


def activity_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """What the silver tables hold of every activity: type, start and distance, rows of both kinds of samples, and mean
    heart rate."""
    activities = tables["activities"].select("activity_id", "activity_type", "start_time_local", "distance_m")
    metrics = tables["activity_metrics"].groupBy("activity_id").agg(F.count("*").alias("metric_rows"))
    records = tables["fit_records"].groupBy("activity_id").agg(F.count("*").alias("fit_rows"), F.avg("heart_rate").alias("fit_avg_hr"))
    joined = activities.join(metrics, "activity_id", "full_outer").join(records, "activity_id", "full_outer")
    return joined.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("metric_rows", "fit_rows")})
