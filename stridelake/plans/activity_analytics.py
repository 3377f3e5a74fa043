"""Training analytics over the ``activities`` table.

Every function takes the activities DataFrame (as rebuilt from stored summaries)
and returns a DataFrame.  Aggregations are partial-then-final; windows are either
keyed by small groups or run over per-day or per-week summaries whose size is
bounded by the calendar span, never over raw rows of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.calendar import epoch_seconds, iso_week, iso_weekday, iso_year
from stridelake.functions.payload import home_of
from stridelake.operators.activities import typed_summaries
from stridelake.operators.components import components
from stridelake.operators.dedup import keep_last
from stridelake.operators.ordering import previous_in_order, quantile_buckets, running_sum_in_order
from stridelake.schemas import ACTIVITIES
from stridelake.sinks.staging import staged


def _km():
    return F.col("distance_m") / 1000.0


def _bucket_count(df: DataFrame) -> int:
    """Buckets for order-dependent work: a few per core of the session."""
    return max(4, 4 * df.sparkSession.sparkContext.defaultParallelism)


def count_by_type(activities: DataFrame) -> DataFrame:
    """Activities per type, largest first; null type is its own group."""
    return activities.groupBy("activity_type").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"))


def rest_gaps(activities: DataFrame) -> DataFrame:
    """Hours of rest between each activity and the one before it in UTC start order."""
    started = activities.where(F.col("start_time_utc").isNotNull()).select(
        "activity_id",
        "start_time_utc",
        F.coalesce("duration_sec", F.lit(0.0)).alias("duration"),
    )
    with_prev = previous_in_order(
        started,
        keys=[],
        bucket=quantile_buckets(started, epoch_seconds(F.col("start_time_utc")), _bucket_count(activities)),
        order=["start_time_utc", "activity_id"],
        carry=["activity_id", "start_time_utc", "duration"],
    )
    gap = epoch_seconds(F.col("start_time_utc")) - epoch_seconds(F.col("prev_start_time_utc")) - F.col("prev_duration")
    return with_prev.where(F.col("prev_activity_id").isNotNull()).select(
        "activity_id", "prev_activity_id", (gap / 3600.0).alias("gap_hours")
    )


def cumulative_distance_ytd(activities: DataFrame) -> DataFrame:
    """Year-to-date kilometres at every activity, in (start_time_local, activity_id) order."""
    started = activities.where(F.col("start_time_local").isNotNull()).select(
        "activity_id", "year", "start_time_local", "distance_m"
    )
    out = running_sum_in_order(
        started,
        keys=["year"],
        bucket=quantile_buckets(started, epoch_seconds(F.col("start_time_local")), _bucket_count(activities)),
        order=["start_time_local", "activity_id"],
        value=F.coalesce(_km(), F.lit(0.0)),
        name="ytd_km",
    )
    return out.select("activity_id", "year", "start_time_local", "ytd_km")


def training_time_profile(activities: DataFrame) -> DataFrame:
    started = activities.where(F.col("start_time_local").isNotNull())
    return started.groupBy(
        iso_weekday(F.to_date("start_time_local")).alias("weekday"), F.hour("start_time_local").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("activities"),
        F.sum(F.coalesce(F.col("duration_sec") / 60.0, F.lit(0.0))).alias("minutes"),
    )


def exact_median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values for an even
    count), with the count as ``_count``.

    Values are counted by their whole part first; only those that share it with a middle
    value are ranked, so no task sorts a whole group."""
    whole = df.withColumn("_whole", F.floor(value))
    in_order = Window.partitionBy(*keys).orderBy("_whole")
    parts = whole.groupBy(*keys, "_whole").agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.withColumn("_up_to", F.sum("_n").over(in_order)).withColumn(
        "_count", F.sum("_n").over(Window.partitionBy(*keys))
    )
    low, high = F.floor((F.col("_count") + 1) / 2), F.ceil((F.col("_count") + 1) / 2)
    around = parts.where((F.col("_up_to") >= low) & (F.col("_up_to") - F.col("_n") < high))
    rank = F.row_number().over(Window.partitionBy(*keys, "_whole").orderBy(value)) + F.col("_up_to") - F.col("_n")
    middle = whole.join(around, [*keys, "_whole"]).withColumn("_r", rank).where(F.col("_r").between(low, high))
    return middle.groupBy(*keys).agg(F.first("_count").alias("_count"), F.avg(value).alias(name))


def running_efficiency_trend(activities: DataFrame) -> DataFrame:
    runs = activities.where(
        (F.col("activity_type") == "running")
        & F.col("avg_hr").between(135, 155)
        & (F.col("distance_m") > 0)
        & F.col("duration_sec").isNotNull()
        & F.col("year").isNotNull()
    ).select("year", "month", (F.col("duration_sec") / (F.col("distance_m") / 1000.0)).alias("pace"))
    med = exact_median(runs, ["year", "month"], "pace", "median_pace")
    return med.select("year", "month", F.col("_count").cast("bigint").alias("runs"), "median_pace")


def eddington_number(spark: SparkSession, activities: DataFrame) -> DataFrame:
    """Eddington number for running and cycling from daily kilometres per type."""
    sports = spark.createDataFrame([("running",), ("cycling",)], "activity_type string")
    daily = (
        activities.where(F.col("start_time_local").isNotNull() & F.col("activity_type").isin("running", "cycling"))
        .groupBy("activity_type", F.to_date("start_time_local").alias("day"))
        .agg(F.sum(F.coalesce(_km(), F.lit(0.0))).alias("km"))
    )
    ranked = daily.withColumn(
        "_r", F.row_number().over(Window.partitionBy("activity_type").orderBy(F.desc("km")))
    )
    per_type = ranked.groupBy("activity_type").agg(
        F.max(F.when(F.col("km") >= F.col("_r"), F.col("_r"))).alias("eddington"),
        F.count(F.lit(1)).alias("days_counted"),
    )
    return sports.join(per_type, "activity_type", "left").select(
        "activity_type",
        F.coalesce("eddington", F.lit(0)).cast("int").alias("eddington"),
        F.coalesce("days_counted", F.lit(0)).cast("bigint").alias("days_counted"),
    )


def _iso_week_columns(day):
    return [iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week")]


def weekly_distance_rank(activities: DataFrame) -> DataFrame:
    day = F.to_date("start_time_local")
    weeks = (
        activities.where(F.col("start_time_local").isNotNull())
        .groupBy(*_iso_week_columns(day))
        .agg(F.sum(F.coalesce(_km(), F.lit(0.0))).alias("distance_km"))
    )
    # one row per calendar week: bounded by the span of the data, not its volume
    return weeks.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("distance_km"))).cast("int"))


def weekly_training_load(activities: DataFrame) -> DataFrame:
    day = F.to_date("start_time_local")
    return (
        activities.where(F.col("start_time_local").isNotNull())
        .groupBy(*_iso_week_columns(day))
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.sum(F.col("duration_sec") / 3600.0).alias("duration_h"),
            F.sum(_km()).alias("distance_km"),
        )
    )


def year_over_year_distance(activities: DataFrame) -> DataFrame:
    monthly = (
        activities.where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum(F.coalesce(_km(), F.lit(0.0))).alias("distance_km"))
    )
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("distance_km").alias("prev_distance_km")
    )
    joined = monthly.join(prior, ["year", "month"], "left")
    change = F.when(
        F.col("prev_distance_km").isNotNull() & (F.col("prev_distance_km") != 0),
        (F.col("distance_km") - F.col("prev_distance_km")) / F.col("prev_distance_km") * 100.0,
    )
    return joined.select("year", "month", "distance_km", "prev_distance_km", change.alias("change_pct"))


def unknown_activity_types(activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    # the type lookup is a fixed, small table: broadcasting it is bounded
    lookup = F.broadcast(activity_types.select(F.col("type_key").alias("activity_type")))
    return (
        activities.where(F.col("activity_type").isNotNull())
        .join(lookup, "activity_type", "left_anti")
        .groupBy("activity_type")
        .agg(F.count(F.lit(1)).alias("activities"))
    )


def _with_type_info(activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    lookup = F.broadcast(
        activity_types.select(F.col("type_key").alias("activity_type"), "parent_type_id", "indoor")
    )
    return activities.join(lookup, "activity_type", "left")


def parent_type_counts(activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    typed = _with_type_info(activities, activity_types)
    return typed.groupBy("parent_type_id").agg(
        F.count(F.lit(1)).alias("activities"), F.count_distinct("activity_type").alias("types")
    )


def indoor_outdoor_split(activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    typed = _with_type_info(activities, activity_types)
    return typed.groupBy("year").agg(
        F.count_if(F.col("indoor") == F.lit(True)).alias("indoor"),
        F.count_if(F.col("indoor") == F.lit(False)).alias("outdoor"),
        F.count_if(F.col("indoor").isNull()).alias("unknown"),
    )


def start_location_grid(activities: DataFrame) -> DataFrame:
    located = activities.where(F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull())
    return located.groupBy(
        (F.floor(F.col("start_lat") * 10) / 10.0).alias("cell_lat"),
        (F.floor(F.col("start_lon") * 10) / 10.0).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("activities"), F.count_distinct("activity_type").alias("types"))


def first_last_by_type(activities: DataFrame) -> DataFrame:
    known = activities.where(F.col("activity_type").isNotNull() & F.col("start_time_local").isNotNull())
    agg = known.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("activities"),
        F.min(F.struct("start_time_local", "activity_id")).alias("_first"),
        F.max(F.struct("start_time_local", "activity_id")).alias("_last"),
    )
    return agg.select(
        "activity_type",
        "activities",
        F.col("_first.activity_id").alias("first_activity_id"),
        F.col("_first.start_time_local").alias("first_start"),
        F.col("_last.activity_id").alias("last_activity_id"),
        F.col("_last.start_time_local").alias("last_start"),
    )


def utc_offset_profile(activities: DataFrame) -> DataFrame:
    both = activities.where(F.col("start_time_local").isNotNull() & F.col("start_time_utc").isNotNull())
    offset = F.timestamp_diff("MINUTE", F.col("start_time_utc"), F.col("start_time_local")).cast("int")
    return both.groupBy(offset.alias("offset_min")).agg(
        F.count(F.lit(1)).alias("activities"),
        F.min(F.to_date("start_time_local")).alias("first_day"),
        F.max(F.to_date("start_time_local")).alias("last_day"),
    )


def null_profile(activities: DataFrame) -> DataFrame:
    columns = [f.name for f in ACTIVITIES.fields]
    counts = activities.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("s.nulls").alias("nulls"),
        F.when(F.col("_rows") > 0, F.col("s.nulls") / F.col("_rows")).alias("null_share"),
    )


def monthly_volume_by_type(activities: DataFrame) -> DataFrame:
    return activities.groupBy("year", "month", "activity_type").agg(
        F.count(F.lit(1)).alias("activities"),
        F.sum(_km()).alias("distance_km"),
        F.sum(F.col("duration_sec") / 3600.0).alias("duration_h"),
        F.sum("elevation_gain_m").alias("elevation_gain_m"),
    )


def volume_rollup(activities: DataFrame) -> DataFrame:
    rolled = activities.rollup("year", "month").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("activities"), F.sum(_km()).alias("distance_km")
    )
    level = F.when(F.col("_level") == 0, "month").when(F.col("_level") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "month", "activities", "distance_km")


# Sports with their own column in the yearly pivot; every other type counts as other.
PIVOT_SPORTS = {
    "running": ["running"],
    "cycling": ["cycling"],
    "walking": ["walking"],
    "swimming": ["lap_swimming", "open_water_swimming"],
}


def type_share_pivot(activities: DataFrame) -> DataFrame:
    sport = F.lit("other")
    for name, types in reversed(list(PIVOT_SPORTS.items())):
        sport = F.when(F.col("activity_type").isin(*types), F.lit(name)).otherwise(sport)
    pivoted = (
        activities.withColumn("_sport", sport)
        .groupBy("year")
        .pivot("_sport", [*PIVOT_SPORTS, "other"])
        .agg(F.count(F.lit(1)))
    )
    counts = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in [*PIVOT_SPORTS, "other"]}
    total = sum(counts.values(), F.lit(0).cast("bigint"))
    return pivoted.select(
        "year",
        *[counts[name].alias(f"n_{name}") for name in [*PIVOT_SPORTS, "other"]],
        total.alias("total"),
        (counts["running"] / total).alias("running_share"),
    )


def longest_activities_top_k(activities: DataFrame, k: int = 10) -> DataFrame:
    known = activities.where(F.col("activity_type").isNotNull() & F.col("distance_m").isNotNull())
    ranked = known.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("activity_type").orderBy(F.desc("distance_m"), "activity_id")),
    )
    return ranked.where(F.col("rank") <= k).select(
        "activity_type", F.col("rank").cast("int"), "activity_id", "distance_m"
    )


def activity_streaks(activities: DataFrame) -> DataFrame:
    """Runs of consecutive local start dates (gaps and islands over one row per date;
    the date table is bounded by the calendar span)."""
    days = (
        activities.where(F.col("start_time_local").isNotNull())
        .groupBy(F.to_date("start_time_local").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    island = F.date_sub(F.col("day"), F.row_number().over(Window.orderBy("day")).cast("int"))
    return (
        days.withColumn("_island", island)
        .groupBy("_island")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("n").alias("activities"),
        )
        .drop("_island")
    )


def acute_chronic_load(activities: DataFrame) -> DataFrame:
    """Daily load in minutes with 7-day acute and 28-day chronic sums, on a calendar
    with every day from the first to the last start date."""
    daily = (
        activities.where(F.col("start_time_local").isNotNull())
        .groupBy(F.to_date("start_time_local").alias("day"))
        .agg(F.sum(F.coalesce(F.col("duration_sec") / 60.0, F.lit(0.0))).alias("load_min"))
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").select("day", F.coalesce("load_min", F.lit(0.0)).alias("load_min"))
    # one row per calendar day: the window runs over the span of dates, not over activities
    by_day = Window.orderBy("day")
    acute = F.sum("load_min").over(by_day.rowsBetween(-6, 0))
    chronic = F.sum("load_min").over(by_day.rowsBetween(-27, 0)) / 4.0
    out = filled.select("day", "load_min", acute.alias("acute_min"), chronic.alias("chronic_min"))
    return out.withColumn(
        "ratio", F.when(F.col("chronic_min") != 0, F.col("acute_min") / F.col("chronic_min"))
    )


def overlapping_recordings(activities: DataFrame, min_overlap_sec: float = 60.0) -> DataFrame:
    """Pairs of same-type activities whose recorded spans overlap by at least
    ``min_overlap_sec``.

    Every overlapping pair has one member starting inside the other's span, so each
    span is matched only against activities starting inside it.  Spans are cut into
    time buckets sized to the span (one hour for spans up to 16 hours, doubling
    beyond), so a span yields at most about 17 buckets however long it is; starts
    are bucketed at each size in use and joined on ``(activity_type, size, bucket)``; pairs
    that share a bucket without overlapping are filtered out.
    """
    spans = activities.where(
        F.col("start_time_utc").isNotNull() & F.col("duration_sec").isNotNull() & F.col("activity_type").isNotNull()
    ).select(
        "activity_id",
        "activity_type",
        epoch_seconds(F.col("start_time_utc")).alias("s"),
        "duration_sec",
    ).withColumn("e", F.col("s") + F.col("duration_sec"))
    spans = staged(spans, "spans")  # read for the sizes in use and for both sides of the join
    hours = F.col("duration_sec") / 3600.0
    level = F.when(hours <= 16, F.lit(0)).otherwise(F.ceil(F.log2(hours / 16))).cast("int")
    width = F.pow(F.lit(2.0), F.col("level")) * 3600.0
    covering = (
        spans.where(F.col("duration_sec") > 0)
        .withColumn("level", level)
        .select(
            F.col("activity_id").alias("a_id"),
            "activity_type",
            "level",
            F.col("s").alias("a_s"),
            F.col("e").alias("a_e"),
            F.explode(
                F.sequence(F.floor(F.col("s") / width).cast("long"), F.floor(F.col("e") / width).cast("long"))
            ).alias("bucket"),
        )
    )
    # bucket sizes in use: one small value per doubling of the longest span
    levels = [r[0] for r in covering.select("level").distinct().collect()]
    starting = spans.select(
        F.col("activity_id").alias("b_id"),
        "activity_type",
        F.col("s").alias("b_s"),
        F.col("e").alias("b_e"),
        F.explode(F.array(*[F.lit(lv) for lv in levels] or [F.lit(0)])).alias("level"),
    ).withColumn("bucket", F.floor(F.col("b_s") / width).cast("long"))
    pairs = covering.join(starting, ["activity_type", "level", "bucket"]).where(
        (F.col("b_id") != F.col("a_id"))
        & (F.col("b_s") < F.col("a_e"))
        & ((F.col("b_s") > F.col("a_s")) | ((F.col("b_s") == F.col("a_s")) & (F.col("b_id") > F.col("a_id"))))
    )
    overlap = F.least("a_e", "b_e") - F.col("b_s")
    return pairs.where(overlap >= min_overlap_sec).select(
        F.least("a_id", "b_id").alias("activity_id_a"),
        F.greatest("a_id", "b_id").alias("activity_id_b"),
        overlap.alias("overlap_sec"),
    )


def workouts_without_duplicates(summary_items: DataFrame) -> DataFrame:
    """One row per workout: recordings of one home and type that overlap for a minute or more,
    directly or through others, count once.  The longest recording stands for the workout."""
    latest = keep_last(typed_summaries(summary_items), ["activity_id"], ["file_path", "item_pos"])
    recordings = latest.select(
        home_of("file_path").alias("home"), "activity_id", "activity_type", "start_time_utc", "duration_sec", "distance_m"
    )
    alike = F.when(F.col("activity_type").isNotNull(), F.struct("home", "activity_type"))
    pairs = overlapping_recordings(recordings.withColumn("activity_type", alike))
    joined = components(pairs.select(F.col("activity_id_a").alias("a"), F.col("activity_id_b").alias("b")))
    workouts = recordings.join(joined, F.col("activity_id") == F.col("node"), "left")
    longest = F.struct(F.coalesce("duration_sec", F.lit(float("-inf"))), -F.col("activity_id"))
    kept = F.struct("home", "activity_id", "activity_type", "start_time_utc", "duration_sec", "distance_m")
    return (
        workouts.groupBy(F.coalesce("component", "activity_id").alias("workout"))
        .agg(F.max_by(kept, longest).alias("kept"), F.count("*").alias("recordings"))
        .select("kept.*", "recordings")
    )
