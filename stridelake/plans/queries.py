"""Named jobs over a folder of landed bronze tables.

Each function takes a session and the folder holding the bronze Parquet tables
(``listing_runs``, ``summary_items``, ``detail_items``, ``detail_fetches``,
``fit_files``, ``fit_fetches``, ``activity_types``) and returns a DataFrame.
Jobs that must write (rebuilds) write below the session's checkpoint directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.activities import activities_from_items
from stridelake.operators.fit import decode_objects, fit_quarantine, fit_records_from_objects, quarantine_from_decoded
from stridelake.operators import laps
from stridelake.operators.listings import listing_rejects as rejected_listings
from stridelake.plans import activity_analytics as aa
from stridelake.plans import combined
from stridelake.plans import nightly
from stridelake.plans import records
from stridelake.plans import models
from stridelake.plans import telemetry_analytics as ta
from stridelake.plans.payload_fields import payload_field_inventory as field_inventory
from stridelake.plans.routes import similar_routes as route_pairs
from stridelake.plans.lakehouse import query as sql_query
from stridelake.plans.lakehouse import row_counts_by_year as count_rows_by_year
from stridelake.sinks import tracks
from stridelake.sinks.day_files import day_file_contents, write_day_files
from stridelake.schemas import SILVER_SCHEMAS
from stridelake.session import scratch_path, ship_package
from stridelake.sinks.staging import staged
from stridelake.sources.tables import read_bronze, spread

log = logging.getLogger(__name__)


def _payloads(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spread(read_bronze(spark, root, name))


def activities(spark: SparkSession, root: str) -> DataFrame:
    return activities_from_items(read_bronze(spark, root, "summary_items"))


def fit_records(spark: SparkSession, root: str) -> DataFrame:
    return fit_records_from_objects(_payloads(spark, root, "fit_files"))


# ---- rebuilds and SQL ---------------------------------------------------------------


# ---- analytics over activities ------------------------------------------------------


def activity_count_by_type(spark: SparkSession, root: str) -> DataFrame:
    return aa.count_by_type(activities(spark, root))


def rest_gaps(spark: SparkSession, root: str) -> DataFrame:
    return aa.rest_gaps(activities(spark, root))


def cumulative_distance_ytd(spark: SparkSession, root: str) -> DataFrame:
    return aa.cumulative_distance_ytd(activities(spark, root))


def training_time_profile(spark: SparkSession, root: str) -> DataFrame:
    return aa.training_time_profile(activities(spark, root))


def running_efficiency_trend(spark: SparkSession, root: str) -> DataFrame:
    return aa.running_efficiency_trend(activities(spark, root))


def eddington_number(spark: SparkSession, root: str) -> DataFrame:
    return aa.eddington_number(spark, activities(spark, root))


def weekly_distance_rank(spark: SparkSession, root: str) -> DataFrame:
    return aa.weekly_distance_rank(activities(spark, root))


def weekly_training_load(spark: SparkSession, root: str) -> DataFrame:
    return aa.weekly_training_load(activities(spark, root))


def year_over_year_distance(spark: SparkSession, root: str) -> DataFrame:
    return aa.year_over_year_distance(activities(spark, root))


def unknown_activity_types(spark: SparkSession, root: str) -> DataFrame:
    return aa.unknown_activity_types(activities(spark, root), read_bronze(spark, root, "activity_types"))


def parent_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return aa.parent_type_counts(activities(spark, root), read_bronze(spark, root, "activity_types"))


def indoor_outdoor_split(spark: SparkSession, root: str) -> DataFrame:
    return aa.indoor_outdoor_split(activities(spark, root), read_bronze(spark, root, "activity_types"))


def start_location_grid(spark: SparkSession, root: str) -> DataFrame:
    return aa.start_location_grid(activities(spark, root))


def first_last_by_type(spark: SparkSession, root: str) -> DataFrame:
    return aa.first_last_by_type(activities(spark, root))


def utc_offset_profile(spark: SparkSession, root: str) -> DataFrame:
    return aa.utc_offset_profile(activities(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return aa.null_profile(activities(spark, root))


def monthly_volume_by_type(spark: SparkSession, root: str) -> DataFrame:
    return aa.monthly_volume_by_type(activities(spark, root))


def volume_rollup(spark: SparkSession, root: str) -> DataFrame:
    return aa.volume_rollup(activities(spark, root))


def type_share_pivot(spark: SparkSession, root: str) -> DataFrame:
    return aa.type_share_pivot(activities(spark, root))


def longest_activities_top_k(spark: SparkSession, root: str) -> DataFrame:
    return aa.longest_activities_top_k(activities(spark, root), k=10)


def activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    return aa.activity_streaks(activities(spark, root))


def acute_chronic_load(spark: SparkSession, root: str) -> DataFrame:
    return aa.acute_chronic_load(activities(spark, root))


def overlapping_recordings(spark: SparkSession, root: str) -> DataFrame:
    return aa.overlapping_recordings(activities(spark, root))


# ---- analytics over telemetry and detail samples ------------------------------------


def heart_rate_spikes(spark: SparkSession, root: str) -> DataFrame:
    return ta.heart_rate_spikes(fit_records(spark, root))


def telemetry_elevation_gain(spark: SparkSession, root: str) -> DataFrame:
    return ta.telemetry_elevation_gain(fit_records(spark, root), activities(spark, root))


def gps_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    return ta.gps_bounding_boxes(fit_records(spark, root))


def intensity_minutes_weekly(spark: SparkSession, root: str) -> DataFrame:
    return ta.intensity_minutes_weekly(fit_records(spark, root))


def cadence_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ta.cadence_histogram(fit_records(spark, root), activities(spark, root))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return ta.speed_outliers(fit_records(spark, root))


def hr_zone_time(spark: SparkSession, root: str) -> DataFrame:
    return ta.hr_zone_time(fit_records(spark, root))


def summary_telemetry_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ta.summary_telemetry_reconciliation(fit_records(spark, root), activities(spark, root))


def aerobic_decoupling(spark: SparkSession, root: str) -> DataFrame:
    return ta.aerobic_decoupling(fit_records(spark, root))


def moving_segments(spark: SparkSession, root: str) -> DataFrame:
    return ta.moving_segments(fit_records(spark, root))


def heart_rate_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return ta.heart_rate_percentiles_approx(fit_records(spark, root))


def distinct_cells_approx(spark: SparkSession, root: str) -> DataFrame:
    return ta.distinct_cells_approx(fit_records(spark, root))


def power_curve(spark: SparkSession, root: str) -> DataFrame:
    return ta.power_curve(fit_records(spark, root))


def best_efforts(spark: SparkSession, root: str) -> DataFrame:
    return ta.best_efforts(fit_records(spark, root))


def km_splits(spark: SparkSession, root: str) -> DataFrame:
    return ta.km_splits(fit_records(spark, root))


def fit_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return fit_quarantine(_payloads(spark, root, "fit_files"))


def heatmap_tiles(spark: SparkSession, root: str) -> DataFrame:
    return combined.heatmap_tiles(fit_records(spark, root))


def _lap_messages(spark: SparkSession, root: str, *kinds: str) -> DataFrame:
    """The messages of all objects with laps, decoded once; skipped objects are logged and listed in a folder."""
    decoded = staged(decode_objects(_payloads(spark, root, "fit_lap_files"), kinds), "messages")
    report = scratch_path(spark, "skipped-objects")
    quarantine_from_decoded(decoded).write.parquet(report)
    log.info("skipped FIT objects are listed in %s", report)
    return decoded


def activity_laps(spark: SparkSession, root: str) -> DataFrame:
    return laps.laps_from_decoded(_lap_messages(spark, root, "lap"))


def lap_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return laps.lap_telemetry(_lap_messages(spark, root, "lap", "record"))


def multisport_legs(spark: SparkSession, root: str) -> DataFrame:
    return laps.multisport_legs(_lap_messages(spark, root, "session", "record"))


def record_progression(spark: SparkSession, root: str) -> DataFrame:
    return records.record_progression(fit_records(spark, root), activities(spark, root), read_bronze(spark, root, "fit_files"))


# ---- listings, ingest and stored bronze ---------------------------------------------


def listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejected_listings(read_bronze(spark, root, "listing_runs"))


def export_day_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored summary and detail items as JSON day files, written below a scratch folder."""
    items = read_bronze(spark, root, "summary_items").unionByName(_payloads(spark, root, "detail_items"))
    contents = day_file_contents(items)
    write_day_files(contents, scratch_path(spark, "export"))
    return contents


def export_gpx_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded track as a GPX file below a scratch folder, and the documents as rows."""
    names = tracks.activity_names(read_bronze(spark, root, "summary_items"))
    documents = staged(tracks.gpx_tracks(fit_records(spark, root), names), "gpx-documents")
    tracks.write_gpx(documents, scratch_path(spark, "gpx"))
    return documents


# Example of a user's SQL over the three silver views: per activity type, activities
# with their telemetry and detail-sample coverage.
EXAMPLE_SQL = """
SELECT a.activity_type,
       count(*) AS activities,
       sum(coalesce(f.records, 0)) AS fit_records,
       sum(coalesce(m.samples, 0)) AS metric_samples
FROM activities a
LEFT JOIN (SELECT activity_id, count(*) AS records FROM fit_records GROUP BY activity_id) f USING (activity_id)
LEFT JOIN (SELECT activity_id, count(*) AS samples FROM activity_metrics GROUP BY activity_id) m USING (activity_id)
GROUP BY a.activity_type
ORDER BY activities DESC
"""


# ---- learning, sampling and route matching ------------------------------------------


def stratified_activity_sample(spark: SparkSession, root: str) -> DataFrame:
    return models.stratified_sample(activities(spark, root), fraction=0.1)


def start_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.start_location_clusters(activities(spark, root))


def calorie_model(spark: SparkSession, root: str) -> DataFrame:
    return models.calorie_model(activities(spark, root))


def activity_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    return models.activity_type_classifier(activities(spark, root), fit_records(spark, root))


def similar_routes(spark: SparkSession, root: str) -> DataFrame:
    return route_pairs(fit_records(spark, root))


def workouts_without_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return aa.workouts_without_duplicates(read_bronze(spark, root, "summary_items"))


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return field_inventory(
        {"activities": read_bronze(spark, root, "summary_items"), "activity_details": _payloads(spark, root, "detail_items")}
    )
