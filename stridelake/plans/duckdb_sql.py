"""The same answers as the named jobs, stated as DuckDB SQL over the bronze tables.

These statements are an independent check: they compute each result straight
from the landed tables (registered as views under their own names) with a
different engine, and the tests compare them with the Spark jobs.  Only results
that SQL can state exactly have a statement here.
"""

from __future__ import annotations

from stridelake.schemas import KNOWN_METRIC_KEYS, METRIC_COLUMNS, METRIC_VALUE_COLUMNS

# The activities table from stored summary items: typed projection, then the item
# greatest in (file_path, item_pos) wins per activity.
ACTIVITIES = """
activities AS (
  SELECT activity_id, activity_type, start_time_local, start_time_utc, duration_sec, distance_m, avg_hr, max_hr,
         calories, elevation_gain_m, elevation_loss_m, start_lat, start_lon,
         CAST(year(start_time_local) AS INTEGER) AS year, CAST(month(start_time_local) AS INTEGER) AS month
  FROM (
    SELECT file_path, item_pos,
      CASE WHEN json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
           THEN CAST(json_extract(payload, '$.activityId') AS BIGINT) END AS activity_id,
      CASE WHEN json_type(payload, '$.activityType') = 'OBJECT'
           THEN json_extract_string(payload, '$.activityType.typeKey') END AS activity_type,
      CASE WHEN regexp_full_match(json_extract_string(payload, '$.startTimeLocal'),
                                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN TRY_CAST(json_extract_string(payload, '$.startTimeLocal') AS TIMESTAMP) END AS start_time_local,
      CASE WHEN regexp_full_match(json_extract_string(payload, '$.startTimeGMT'),
                                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN TRY_CAST(json_extract_string(payload, '$.startTimeGMT') AS TIMESTAMP) END AS start_time_utc,
      TRY_CAST(json_extract_string(payload, '$.duration') AS DOUBLE) AS duration_sec,
      TRY_CAST(json_extract_string(payload, '$.distance') AS DOUBLE) AS distance_m,
      TRY_CAST(json_extract_string(payload, '$.averageHR') AS DOUBLE) AS avg_hr,
      TRY_CAST(json_extract_string(payload, '$.maxHR') AS DOUBLE) AS max_hr,
      TRY_CAST(json_extract_string(payload, '$.calories') AS DOUBLE) AS calories,
      TRY_CAST(json_extract_string(payload, '$.elevationGain') AS DOUBLE) AS elevation_gain_m,
      TRY_CAST(json_extract_string(payload, '$.elevationLoss') AS DOUBLE) AS elevation_loss_m,
      TRY_CAST(json_extract_string(payload, '$.startLatitude') AS DOUBLE) AS start_lat,
      TRY_CAST(json_extract_string(payload, '$.startLongitude') AS DOUBLE) AS start_lon
    FROM summary_items
  ) typed
  WHERE activity_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY file_path DESC, item_pos DESC) = 1
)
"""

# Listing rows with their integer id and local day (null when invalid).
LISTINGS = """
checked AS (
  SELECT run_id, run_pos, listed_at, data_root, payload,
    CASE WHEN json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.activityId') AS BIGINT) END AS activity_id,
    CASE WHEN regexp_full_match(left(json_extract_string(payload, '$.startTimeLocal'), 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(left(json_extract_string(payload, '$.startTimeLocal'), 10) AS DATE) END AS day
  FROM listing_runs
),
valid AS (SELECT * FROM checked WHERE activity_id IS NOT NULL AND day IS NOT NULL)
"""


def over_activities(body: str) -> str:
    return f"WITH {ACTIVITIES} {body}"


def over_listings(body: str) -> str:
    return f"WITH {LISTINGS} {body}"


REBUILD_ACTIVITIES = over_activities("SELECT * FROM activities")

ACTIVITY_COUNT_BY_TYPE = over_activities(
    "SELECT activity_type, count(*) AS n FROM activities GROUP BY activity_type ORDER BY n DESC"
)

REST_GAPS = over_activities(
    """
SELECT activity_id, prev_id AS prev_activity_id,
       (epoch(start_time_utc) - epoch(prev_ts) - coalesce(prev_dur, 0)) / 3600.0 AS gap_hours
FROM (
  SELECT activity_id, start_time_utc,
         lag(activity_id) OVER w AS prev_id, lag(start_time_utc) OVER w AS prev_ts, lag(duration_sec) OVER w AS prev_dur
  FROM activities WHERE start_time_utc IS NOT NULL
  WINDOW w AS (ORDER BY start_time_utc, activity_id)
) WHERE prev_id IS NOT NULL
"""
)

CUMULATIVE_DISTANCE_YTD = over_activities(
    """
SELECT activity_id, year, start_time_local,
       sum(coalesce(distance_m / 1000.0, 0)) OVER (PARTITION BY year ORDER BY start_time_local, activity_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_km
FROM activities WHERE start_time_local IS NOT NULL
"""
)

TRAINING_TIME_PROFILE = over_activities(
    """
SELECT CAST(isodow(start_time_local) AS INTEGER) AS weekday, CAST(hour(start_time_local) AS INTEGER) AS hour,
       count(*) AS activities, sum(coalesce(duration_sec / 60.0, 0)) AS minutes
FROM activities WHERE start_time_local IS NOT NULL GROUP BY 1, 2
"""
)

RUNNING_EFFICIENCY_TREND = over_activities(
    """
SELECT year, month, count(*) AS runs, median(duration_sec / (distance_m / 1000.0)) AS median_pace
FROM activities
WHERE activity_type = 'running' AND avg_hr BETWEEN 135 AND 155 AND distance_m > 0
  AND duration_sec IS NOT NULL AND year IS NOT NULL
GROUP BY year, month
"""
)

EDDINGTON_NUMBER = over_activities(
    """
, daily AS (
  SELECT activity_type, CAST(start_time_local AS DATE) AS d, sum(coalesce(distance_m / 1000.0, 0)) AS km
  FROM activities WHERE start_time_local IS NOT NULL AND activity_type IN ('running', 'cycling') GROUP BY 1, 2
), ranked AS (
  SELECT activity_type, km, row_number() OVER (PARTITION BY activity_type ORDER BY km DESC) AS rn FROM daily
)
SELECT t.activity_type, CAST(coalesce(max(CASE WHEN km >= rn THEN rn END), 0) AS INTEGER) AS eddington,
       count(km) AS days_counted
FROM (VALUES ('running'), ('cycling')) t(activity_type) LEFT JOIN ranked USING (activity_type)
GROUP BY t.activity_type
"""
)

WEEKLY_DISTANCE_RANK = over_activities(
    """
SELECT iso_year, iso_week, distance_km, CAST(dense_rank() OVER (ORDER BY distance_km DESC) AS INTEGER) AS rank
FROM (
  SELECT CAST(isoyear(start_time_local) AS INTEGER) AS iso_year, CAST(week(start_time_local) AS INTEGER) AS iso_week,
         sum(coalesce(distance_m / 1000.0, 0)) AS distance_km
  FROM activities WHERE start_time_local IS NOT NULL GROUP BY 1, 2
)
"""
)

WEEKLY_TRAINING_LOAD = over_activities(
    """
SELECT CAST(isoyear(start_time_local) AS INTEGER) AS iso_year, CAST(week(start_time_local) AS INTEGER) AS iso_week,
       count(*) AS activities, sum(duration_sec / 3600.0) AS duration_h, sum(distance_m / 1000.0) AS distance_km
FROM activities WHERE start_time_local IS NOT NULL GROUP BY 1, 2
"""
)

YEAR_OVER_YEAR_DISTANCE = over_activities(
    """
, monthly AS (
  SELECT year, month, sum(coalesce(distance_m / 1000.0, 0)) AS distance_km FROM activities
  WHERE year IS NOT NULL GROUP BY 1, 2
)
SELECT m.year, m.month, m.distance_km, p.distance_km AS prev_distance_km,
       CASE WHEN p.distance_km IS NOT NULL AND p.distance_km <> 0
            THEN (m.distance_km - p.distance_km) / p.distance_km * 100 END AS change_pct
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
"""
)

UNKNOWN_ACTIVITY_TYPES = over_activities(
    """
SELECT activity_type, count(*) AS activities FROM activities
WHERE activity_type IS NOT NULL AND activity_type NOT IN (SELECT type_key FROM activity_types)
GROUP BY activity_type
"""
)

PARENT_TYPE_COUNTS = over_activities(
    """
SELECT t.parent_type_id, count(*) AS activities, count(DISTINCT a.activity_type) AS types
FROM activities a LEFT JOIN activity_types t ON a.activity_type = t.type_key
GROUP BY t.parent_type_id
"""
)

INDOOR_OUTDOOR_SPLIT = over_activities(
    """
SELECT a.year, count(*) FILTER (WHERE t.indoor) AS indoor, count(*) FILTER (WHERE NOT t.indoor) AS outdoor,
       count(*) FILTER (WHERE t.indoor IS NULL) AS unknown
FROM activities a LEFT JOIN activity_types t ON a.activity_type = t.type_key
GROUP BY a.year
"""
)

START_LOCATION_GRID = over_activities(
    """
SELECT floor(start_lat * 10) / 10 AS cell_lat, floor(start_lon * 10) / 10 AS cell_lon,
       count(*) AS activities, count(DISTINCT activity_type) AS types
FROM activities WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL GROUP BY 1, 2
"""
)

FIRST_LAST_BY_TYPE = over_activities(
    """
SELECT activity_type, count(*) AS activities,
       arg_min(activity_id, (start_time_local, activity_id)) AS first_activity_id,
       min(start_time_local) AS first_start,
       arg_max(activity_id, (start_time_local, activity_id)) AS last_activity_id,
       max(start_time_local) AS last_start
FROM activities WHERE activity_type IS NOT NULL AND start_time_local IS NOT NULL GROUP BY activity_type
"""
)

UTC_OFFSET_PROFILE = over_activities(
    """
SELECT CAST(trunc((epoch(start_time_local) - epoch(start_time_utc)) / 60) AS INTEGER) AS offset_min,
       count(*) AS activities, min(CAST(start_time_local AS DATE)) AS first_day,
       max(CAST(start_time_local AS DATE)) AS last_day
FROM activities WHERE start_time_local IS NOT NULL AND start_time_utc IS NOT NULL GROUP BY 1
"""
)

_NULL_COLUMNS = [
    "activity_id", "activity_type", "start_time_local", "start_time_utc", "duration_sec", "distance_m", "avg_hr",
    "max_hr", "calories", "elevation_gain_m", "elevation_loss_m", "start_lat", "start_lon", "year", "month",
]
NULL_PROFILE = over_activities(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
        f"CASE WHEN count(*) > 0 THEN (count(*) - count({c})) / count(*) END AS null_share FROM activities"
        for c in _NULL_COLUMNS
    )
)

MONTHLY_VOLUME_BY_TYPE = over_activities(
    """
SELECT year, month, activity_type, count(*) AS activities, sum(distance_m / 1000.0) AS distance_km,
       sum(duration_sec / 3600.0) AS duration_h, sum(elevation_gain_m) AS elevation_gain_m
FROM activities GROUP BY year, month, activity_type
"""
)

VOLUME_ROLLUP = over_activities(
    """
SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, month, count(*) AS activities, sum(distance_m / 1000.0) AS distance_km
FROM activities GROUP BY ROLLUP (year, month)
"""
)

TYPE_SHARE_PIVOT = over_activities(
    """
SELECT year,
  count(*) FILTER (WHERE activity_type = 'running') AS n_running,
  count(*) FILTER (WHERE activity_type = 'cycling') AS n_cycling,
  count(*) FILTER (WHERE activity_type = 'walking') AS n_walking,
  count(*) FILTER (WHERE activity_type IN ('lap_swimming', 'open_water_swimming')) AS n_swimming,
  count(*) FILTER (WHERE activity_type IS NULL OR activity_type NOT IN
                   ('running', 'cycling', 'walking', 'lap_swimming', 'open_water_swimming')) AS n_other,
  count(*) AS total,
  count(*) FILTER (WHERE activity_type = 'running') / count(*) AS running_share
FROM activities GROUP BY year
"""
)

LONGEST_ACTIVITIES_TOP_K = over_activities(
    """
SELECT activity_type, CAST(rank AS INTEGER) AS rank, activity_id, distance_m FROM (
  SELECT activity_type, activity_id, distance_m,
         row_number() OVER (PARTITION BY activity_type ORDER BY distance_m DESC, activity_id) AS rank
  FROM activities WHERE activity_type IS NOT NULL AND distance_m IS NOT NULL
) WHERE rank <= 10
"""
)

ACTIVITY_STREAKS = over_activities(
    """
, days AS (
  SELECT CAST(start_time_local AS DATE) AS day, count(*) AS n FROM activities
  WHERE start_time_local IS NOT NULL GROUP BY 1
), islands AS (
  SELECT day, n, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM days
)
SELECT min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days, sum(n) AS activities
FROM islands GROUP BY grp
"""
)

ACUTE_CHRONIC_LOAD = over_activities(
    """
, daily AS (
  SELECT CAST(start_time_local AS DATE) AS day, sum(coalesce(duration_sec / 60.0, 0)) AS load_min
  FROM activities WHERE start_time_local IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
), filled AS (
  SELECT cal.day, coalesce(daily.load_min, 0) AS load_min FROM cal LEFT JOIN daily USING (day)
), sums AS (
  SELECT day, load_min,
         sum(load_min) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS acute_min,
         sum(load_min) OVER (ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) / 4.0 AS chronic_min
  FROM filled
)
SELECT day, load_min, acute_min, chronic_min,
       CASE WHEN chronic_min <> 0 THEN acute_min / chronic_min END AS ratio FROM sums
"""
)

OVERLAPPING_RECORDINGS = over_activities(
    """
, spans AS (
  SELECT activity_id, activity_type, epoch(start_time_utc) AS s, epoch(start_time_utc) + duration_sec AS e
  FROM activities WHERE start_time_utc IS NOT NULL AND duration_sec IS NOT NULL AND activity_type IS NOT NULL
)
SELECT a.activity_id AS activity_id_a, b.activity_id AS activity_id_b, least(a.e, b.e) - greatest(a.s, b.s) AS overlap_sec
FROM spans a JOIN spans b ON a.activity_type = b.activity_type AND a.activity_id < b.activity_id
WHERE least(a.e, b.e) - greatest(a.s, b.s) >= 60
"""
)

LISTING_REJECTS = over_listings(
    """
SELECT run_id, run_pos, activity_id, CASE WHEN activity_id IS NULL THEN 'missing_id' ELSE 'bad_date' END AS reason
FROM checked WHERE activity_id IS NULL OR day IS NULL
"""
)

LATEST_LISTING_PER_ACTIVITY = over_listings(
    """
SELECT activity_id, run_id, run_pos, listed_at, data_root, payload FROM valid
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY run_id DESC, run_pos DESC) = 1
"""
)

RUN_COVERAGE = over_listings(
    """
SELECT run_id, any_value(data_root) AS data_root, any_value(listed_at) AS listed_at, count(*) AS rows,
       count(*) FILTER (WHERE activity_id IS NOT NULL AND day IS NOT NULL) AS valid_rows,
       count(DISTINCT activity_id) FILTER (WHERE activity_id IS NOT NULL AND day IS NOT NULL) AS activities,
       min(day) FILTER (WHERE activity_id IS NOT NULL) AS min_day,
       max(day) FILTER (WHERE activity_id IS NOT NULL) AS max_day
FROM checked GROUP BY run_id
"""
)

LISTING_DAY_COUNTS = over_listings(
    "SELECT data_root, day, count(*) AS rows, count(DISTINCT activity_id) AS activities FROM valid GROUP BY 1, 2"
)

LISTING_IN_DATE_RANGE = over_listings(
    "SELECT run_id, run_pos, activity_id, day FROM valid WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
)

LATE_LISTINGS = over_listings(
    """
SELECT run_id, count(*) AS valid_rows, count(*) FILTER (WHERE CAST(listed_at AS DATE) - day > 7) AS late_rows,
       CAST(max(CAST(listed_at AS DATE) - day) AS INTEGER) AS max_lag_days
FROM valid GROUP BY run_id
"""
)

REDATED_ACTIVITIES = """
SELECT activity_id, count(DISTINCT file_path) AS files, count(*) AS items, max(file_path) AS winner_path
FROM (
  SELECT file_path, CAST(json_extract(payload, '$.activityId') AS BIGINT) AS activity_id FROM summary_items
  WHERE json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
) GROUP BY activity_id HAVING count(DISTINCT file_path) >= 2
"""

ACTIVITY_NAME_SEARCH = """
WITH latest AS (
  SELECT CAST(json_extract(payload, '$.activityId') AS BIGINT) AS activity_id,
         json_extract_string(payload, '$.activityName') AS activity_name,
         json_extract_string(payload, '$.description') AS description
  FROM summary_items WHERE json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(payload, '$.activityId') AS BIGINT)
                             ORDER BY file_path DESC, item_pos DESC) = 1
)
SELECT activity_id, activity_name, coalesce(contains(lower(description), 'tempo'), false) AS in_description
FROM latest
WHERE coalesce(contains(lower(activity_name), 'tempo'), false) OR coalesce(contains(lower(description), 'tempo'), false)
"""

ACTIVITIES_MISSING_DETAILS = over_listings(
    """
, usable AS (
  SELECT DISTINCT activity_id FROM detail_fetches WHERE json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
)
SELECT data_root, activity_id, min(day) AS first_day FROM valid
WHERE activity_id NOT IN (SELECT activity_id FROM usable)
GROUP BY data_root, activity_id
"""
)

_HOME = "CASE WHEN strpos({p}, '/bronze/') > 0 THEN left({p}, strpos({p}, '/bronze/') - 1) ELSE {p} END"

HOME_ACTIVITY_TOTALS = f"""
WITH s AS (
  SELECT {_HOME.format(p="file_path")} AS home, count(DISTINCT file_path) AS summary_files, count(*) AS summary_items,
         count(DISTINCT CASE WHEN json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
                             THEN CAST(json_extract(payload, '$.activityId') AS BIGINT) END) AS summary_activities
  FROM summary_items GROUP BY 1
), d AS (
  SELECT {_HOME.format(p="file_path")} AS home, count(*) AS detail_items FROM detail_items GROUP BY 1
), f AS (
  SELECT {_HOME.format(p="path")} AS home, count(*) AS fit_objects FROM fit_files GROUP BY 1
)
SELECT coalesce(s.home, d.home, f.home) AS home,
       coalesce(summary_files, 0) AS summary_files, coalesce(summary_items, 0) AS summary_items,
       coalesce(summary_activities, 0) AS summary_activities, coalesce(detail_items, 0) AS detail_items,
       coalesce(fit_objects, 0) AS fit_objects
FROM s FULL OUTER JOIN d ON s.home = d.home FULL OUTER JOIN f ON coalesce(s.home, d.home) = f.home
"""

_KNOWN_KEYS = ", ".join(f"'{key}'" for key in KNOWN_METRIC_KEYS)

UNKNOWN_METRIC_KEYS = f"""
WITH declared AS (
  SELECT DISTINCT file_path, item_pos, CAST(json_extract(payload, '$.activityId') AS BIGINT) AS activity_id,
         json_extract_string(descriptor, '$.key') AS key
  FROM (
    SELECT file_path, item_pos, payload, unnest(json_extract(payload, '$.metricDescriptors[*]')) AS descriptor
    FROM detail_items
    WHERE json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT') AND json_type(payload, '$.metricDescriptors') = 'ARRAY'
  )
)
SELECT activity_id, key, count(*) AS items FROM declared
WHERE key IS NOT NULL AND key NOT IN ({_KNOWN_KEYS})
GROUP BY activity_id, key
"""


def _metric_value(key: str) -> str:
    index = f"i_{key}"
    return (
        f"CASE WHEN {index} >= 0 THEN TRY_CAST(json_extract_string(sample, '$.metrics[' || {index} || ']') AS DOUBLE) END"
    )


# The activity_metrics table from stored detail items: each payload's own descriptor
# layout (the last descriptor of a key wins), one row per sample, then the sample last
# in (file_path, item_pos, sample position) wins per (activity_id, timestamp).
METRICS = f"""
detail AS (
  SELECT file_path, item_pos, CAST(json_extract(payload, '$.activityId') AS BIGINT) AS activity_id,
         CASE WHEN json_type(payload, '$.metricDescriptors') = 'ARRAY' THEN json_extract(payload, '$.metricDescriptors') END AS descs,
         CASE WHEN json_type(payload, '$.activityDetailMetrics') = 'ARRAY' THEN json_extract(payload, '$.activityDetailMetrics') END AS samples
  FROM detail_items WHERE json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
),
descriptor AS (
  SELECT file_path, item_pos, d AS ordinal,
         json_extract_string(descs, '$[' || d || '].key') AS key,
         CASE WHEN json_type(descs, '$[' || d || '].metricsIndex') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(descs, '$[' || d || '].metricsIndex') AS BIGINT) END AS idx
  FROM (SELECT file_path, item_pos, descs, unnest(range(CAST(json_array_length(descs) AS BIGINT))) AS d FROM detail WHERE descs IS NOT NULL)
),
layout AS (
  SELECT file_path, item_pos,
         {", ".join(f"arg_max(idx, ordinal) FILTER (WHERE key = '{key}') AS i_{key}" for key in KNOWN_METRIC_KEYS)}
  FROM descriptor GROUP BY file_path, item_pos
),
sample AS (
  SELECT d.file_path, d.item_pos, d.activity_id, s AS sample_pos, json_extract(d.samples, '$[' || s || ']') AS sample
  FROM (SELECT *, unnest(range(CAST(json_array_length(samples) AS BIGINT))) AS s FROM detail WHERE samples IS NOT NULL) d
),
metric_rows AS (
  SELECT sample.file_path, sample.item_pos, sample.sample_pos, sample.activity_id,
         {", ".join(f"{_metric_value(key)} AS {column}" for key, column in METRIC_COLUMNS)}
  FROM sample LEFT JOIN layout USING (file_path, item_pos)
),
activity_metrics AS (
  SELECT activity_id,
         CASE WHEN timestamp IS NOT NULL THEN epoch_ms(CAST(trunc(timestamp) AS BIGINT)) END AS timestamp,
         {", ".join(METRIC_VALUE_COLUMNS)},
         CAST(year(epoch_ms(CAST(trunc(timestamp) AS BIGINT))) AS INTEGER) AS year,
         CAST(month(epoch_ms(CAST(trunc(timestamp) AS BIGINT))) AS INTEGER) AS month
  FROM metric_rows
  QUALIFY row_number() OVER (
    PARTITION BY activity_id, CAST(trunc(timestamp) AS BIGINT) ORDER BY file_path DESC, item_pos DESC, sample_pos DESC
  ) = 1
)
"""


def over_metrics(body: str) -> str:
    return f"WITH {METRICS} {body}"


REBUILD_ACTIVITY_METRICS = over_metrics("SELECT * FROM activity_metrics")

MINUTE_DOWNSAMPLE = over_metrics(
    """
SELECT activity_id, date_trunc('minute', timestamp) AS minute, count(*) AS samples,
       avg(heart_rate) AS avg_heart_rate, avg(speed_mps) AS avg_speed_mps, max(elevation_m) AS max_elevation_m,
       arg_max_null(distance_m, timestamp) AS last_distance_m
FROM activity_metrics WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""
)

METRICS_LONG_FORMAT = over_metrics(
    " UNION ALL ".join(
        f"SELECT activity_id, timestamp, '{c}' AS metric, {c} AS value FROM activity_metrics WHERE {c} IS NOT NULL"
        for c in METRIC_VALUE_COLUMNS
    )
)

METRIC_COVERAGE_BY_TYPE = f"WITH {ACTIVITIES}, {METRICS}, typed AS (" + """
  SELECT m.*, a.activity_type FROM activity_metrics m LEFT JOIN activities a USING (activity_id)
) """ + " UNION ALL ".join(
    f"SELECT activity_type, '{c}' AS metric, count(*) AS rows, count({c}) AS present, count({c}) / count(*) AS share "
    f"FROM typed GROUP BY activity_type"
    for c in METRIC_VALUE_COLUMNS
)


def _day_file(category: str) -> str:
    return (
        f"data_root || '/bronze/{category}/year=' || strftime(day, '%Y') || '/month=' || strftime(day, '%m')"
        " || '/day=' || strftime(day, '%d') || '.json'"
    )


def _merged_day_files(stored_table: str, upserts: str) -> str:
    """Upsert rows ``upserts(file_path, activity_id, payload, version, first_seen)`` into
    the day files of ``stored_table``: in touched files id-less items are dropped,
    repeated ids collapse (later content, earlier slot), upserts replace in place and
    new ids append in first-seen order; untouched files stay as stored."""
    return f"""
, touched AS (SELECT DISTINCT file_path FROM {upserts})
, collapsed AS (
  SELECT file_path, activity_id, arg_max(payload, item_pos) AS old, min(item_pos) AS slot FROM (
    SELECT file_path, item_pos, payload,
           CASE WHEN json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(payload, '$.activityId') AS BIGINT) END AS activity_id
    FROM {stored_table} WHERE file_path IN (SELECT file_path FROM touched)
  ) WHERE activity_id IS NOT NULL GROUP BY file_path, activity_id
)
, newest AS (
  SELECT file_path, activity_id, arg_max(payload, version) AS new, min(first_seen) AS first_seen
  FROM {upserts} GROUP BY file_path, activity_id
)
, merged AS (
  SELECT coalesce(c.file_path, n.file_path) AS file_path, coalesce(n.new, c.old) AS payload,
         row_number() OVER (PARTITION BY coalesce(c.file_path, n.file_path)
                            ORDER BY c.slot IS NULL, c.slot, n.first_seen) - 1 AS item_pos
  FROM collapsed c FULL OUTER JOIN newest n ON c.file_path = n.file_path AND c.activity_id = n.activity_id
)
SELECT file_path, CAST(item_pos AS INTEGER) AS item_pos, payload FROM merged
UNION ALL
SELECT file_path, item_pos, payload FROM {stored_table} WHERE file_path NOT IN (SELECT file_path FROM touched)
"""


INGEST_SUMMARIES = over_listings(
    f"""
, upserts AS (
  SELECT {_day_file("activities")} AS file_path, activity_id, payload,
         (run_id, run_pos) AS version, (run_id, run_pos) AS first_seen
  FROM valid
)"""
    + _merged_day_files("summary_items", "upserts")
)

INGEST_DETAILS = over_listings(
    f"""
, chosen AS (
  SELECT activity_id, arg_max(payload, (fetched_at, run_id, payload)) AS payload FROM detail_fetches
  WHERE json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT') GROUP BY activity_id
)
, listed AS (
  SELECT data_root, day, activity_id, min((run_id, run_pos)) AS first_seen FROM valid GROUP BY 1, 2, 3
)
, upserts AS (
  SELECT {_day_file("activity_details")} AS file_path, activity_id, f.payload, 0 AS version, first_seen
  FROM listed JOIN chosen f USING (activity_id)
)"""
    + _merged_day_files("detail_items", "upserts")
)

FIT_STORAGE_PROFILE = """
SELECT CAST(regexp_extract(path, '/year=([0-9]+)/', 1) AS INTEGER) AS year,
       CAST(regexp_extract(path, '/month=([0-9]+)/', 1) AS INTEGER) AS month,
       count(*) AS objects, sum(length) AS bytes,
       count(*) FILTER (WHERE hex(content) LIKE '504B0304%') AS zipped,
       count(*) FILTER (WHERE hex(content) NOT LIKE '504B0304%' AND substr(hex(content), 17, 8) = '2E464954') AS raw_fit,
       count(*) FILTER (WHERE hex(content) NOT LIKE '504B0304%' AND substr(hex(content), 17, 8) IS DISTINCT FROM '2E464954') AS other
FROM fit_files GROUP BY 1, 2
"""

DETAIL_PAYLOAD_PROFILE = f"""
WITH d AS (
  SELECT file_path, item_pos,
         CASE WHEN json_type(payload, '$.activityId') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.activityId') AS BIGINT) END AS activity_id,
         CASE WHEN json_type(payload, '$.metricDescriptors') = 'ARRAY' THEN json_extract(payload, '$.metricDescriptors') END AS descs,
         CASE WHEN json_type(payload, '$.activityDetailMetrics') = 'ARRAY' THEN json_extract(payload, '$.activityDetailMetrics') END AS samples
  FROM detail_items
)
SELECT file_path, item_pos, activity_id,
       CAST(coalesce(json_array_length(descs), 0) AS INTEGER) AS descriptors,
       CAST(coalesce(json_array_length(samples), 0) AS INTEGER) AS samples,
       CAST(coalesce((SELECT count(*) FROM (SELECT unnest(json_extract_string(descs, '$[*].key')) AS k)
                      WHERE k IS NULL OR k NOT IN ({_KNOWN_KEYS})), 0) AS INTEGER) AS unknown_keys,
       CAST(coalesce((SELECT count(*) FROM (SELECT unnest(json_extract(samples, '$[*]')) AS s)
                      WHERE coalesce(json_array_length(s, '$.metrics'), 0) < coalesce(json_array_length(descs), 0)), 0)
            AS INTEGER) AS short_samples
FROM d
"""

EXPORT_DAY_FILES = """
SELECT file_path, '[' || string_agg(payload, ',' ORDER BY item_pos) || ']' AS content
FROM (SELECT file_path, item_pos, payload FROM summary_items UNION ALL SELECT file_path, item_pos, payload FROM detail_items)
GROUP BY file_path
"""
