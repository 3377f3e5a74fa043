"""Declared schemas of the silver tables and of the raw payload fields they read.

Nothing is inferred: every read and every parse names its schema, so empty inputs
and cleared tables still have the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Detail metric keys and the activity_metrics columns they fill, in table order.
METRIC_COLUMNS: list[tuple[str, str]] = [
    ("directTimestamp", "timestamp"),
    ("sumDuration", "duration_sec"),
    ("sumElapsedDuration", "elapsed_duration_sec"),
    ("sumMovingDuration", "moving_duration_sec"),
    ("sumDistance", "distance_m"),
    ("sumAccumulatedPower", "accumulated_power_w"),
    ("directHeartRate", "heart_rate"),
    ("directSpeed", "speed_mps"),
    ("directGradeAdjustedSpeed", "grade_adjusted_speed_mps"),
    ("directVerticalSpeed", "vertical_speed_mps"),
    ("directPower", "power_w"),
    ("directDoubleCadence", "cadence_spm"),
    ("directRunCadence", "run_cadence_spm"),
    ("directBikeCadence", "bike_cadence_rpm"),
    ("directFractionalCadence", "fractional_cadence"),
    ("directStrideLength", "stride_length_cm"),
    ("directVerticalOscillation", "vertical_oscillation_cm"),
    ("directVerticalRatio", "vertical_ratio"),
    ("directGroundContactTime", "ground_contact_time_ms"),
    ("directGroundContactBalanceLeft", "ground_contact_balance_left"),
    ("directRespirationRate", "respiration_rate_brpm"),
    ("directBodyBattery", "body_battery"),
    ("directAvailableStamina", "available_stamina"),
    ("directPotentialStamina", "potential_stamina"),
    ("directPerformanceCondition", "performance_condition"),
    ("directCaloriesBurnRate", "calories_burn_rate"),
    ("directAirTemperature", "air_temperature_c"),
    ("directElevation", "elevation_m"),
    ("directLatitude", "position_lat"),
    ("directLongitude", "position_lon"),
]
KNOWN_METRIC_KEYS: list[str] = [key for key, _ in METRIC_COLUMNS]
# The 29 measure columns of activity_metrics (every metric except the timestamp).
METRIC_VALUE_COLUMNS: list[str] = [column for key, column in METRIC_COLUMNS if column != "timestamp"]

# Summary payload fields copied into activities as doubles, with their column names.
SUMMARY_MEASURES: list[tuple[str, str]] = [
    ("duration", "duration_sec"),
    ("distance", "distance_m"),
    ("averageHR", "avg_hr"),
    ("maxHR", "max_hr"),
    ("calories", "calories"),
    ("elevationGain", "elevation_gain_m"),
    ("elevationLoss", "elevation_loss_m"),
    ("startLatitude", "start_lat"),
    ("startLongitude", "start_lon"),
]


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


ACTIVITIES = _fields(
    [
        ("activity_id", T.LongType()),
        ("activity_type", T.StringType()),
        ("start_time_local", T.TimestampNTZType()),
        ("start_time_utc", T.TimestampNTZType()),
    ]
    + [(column, T.DoubleType()) for _, column in SUMMARY_MEASURES]
    + [("year", T.IntegerType()), ("month", T.IntegerType())]
)

FIT_RECORDS = _fields(
    [
        ("activity_id", T.LongType()),
        ("timestamp", T.TimestampNTZType()),
        ("heart_rate", T.IntegerType()),
        ("cadence", T.IntegerType()),
        ("speed", T.DoubleType()),
        ("power", T.IntegerType()),
        ("distance", T.DoubleType()),
        ("altitude", T.DoubleType()),
        ("position_lat", T.DoubleType()),
        ("position_lon", T.DoubleType()),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
    ]
)

# Stored rows also name the object that they come from, so that updates know which of two wins.
STORED_FIT_RECORDS = T.StructType([*FIT_RECORDS.fields, T.StructField("path", T.StringType())])

# What is kept of each kind of FIT message, in the column order of the decoder; laps and sessions
# without their own timestamp.
_LONG, _INT, _DOUBLE = T.LongType(), T.IntegerType(), T.DoubleType()
_TOTALS = [("start_seconds", _LONG), ("elapsed_sec", _DOUBLE), ("timer_sec", _DOUBLE), ("distance_m", _DOUBLE)]
FIT_MESSAGES: dict[str, T.StructType] = {
    "record": _fields([("epoch_seconds", _LONG), *((f.name, f.dataType) for f in FIT_RECORDS.fields[2:10])]),
    "lap": _fields([*_TOTALS, ("avg_heart_rate", _INT), ("max_heart_rate", _INT), ("avg_power", _INT)]),
    "session": _fields([*_TOTALS, ("sport", _INT), ("laps", _INT)]),
}

ACTIVITY_METRICS = _fields(
    [("activity_id", T.LongType()), ("timestamp", T.TimestampNTZType())]
    + [(column, T.DoubleType()) for column in METRIC_VALUE_COLUMNS]
    + [("year", T.IntegerType()), ("month", T.IntegerType())]
)

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "activities": ACTIVITIES,
    "fit_records": FIT_RECORDS,
    "activity_metrics": ACTIVITY_METRICS,
}

# Bronze frames: stored JSON items and stored binary objects.
ITEMS = _fields([("file_path", T.StringType()), ("item_pos", T.IntegerType()), ("payload", T.StringType())])
OBJECTS = _fields([("path", T.StringType()), ("length", T.LongType()), ("content", T.BinaryType())])

# Narrow parse schema of a summary payload: leaves are strings so a numeric string
# still casts to its number, and nothing unused is materialised.
SUMMARY_PAYLOAD = T.StructType(
    [
        T.StructField("activityId", T.LongType()),
        T.StructField("activityType", T.StructType([T.StructField("typeKey", T.StringType())])),
        T.StructField("startTimeLocal", T.StringType()),
        T.StructField("startTimeGMT", T.StringType()),
    ]
    + [T.StructField(field, T.StringType()) for field, _ in SUMMARY_MEASURES]
)

# Narrow parse schema of a detail payload.
DETAIL_PAYLOAD = T.StructType(
    [
        T.StructField("activityId", T.LongType()),
        T.StructField(
            "metricDescriptors",
            T.ArrayType(
                T.StructType([T.StructField("metricsIndex", T.IntegerType()), T.StructField("key", T.StringType())])
            ),
        ),
        T.StructField(
            "activityDetailMetrics",
            T.ArrayType(T.StructType([T.StructField("metrics", T.ArrayType(T.DoubleType()))])),
        ),
    ]
)

# The part of a detail payload that names its metrics.
DETAIL_KEYS = _fields(
    [("activityId", T.LongType()), ("metricDescriptors", T.ArrayType(_fields([("key", T.StringType())])))]
)
