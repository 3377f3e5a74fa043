"""Analytics over per-second telemetry (``fit_records``) and detail samples
(``activity_metrics``).

Per-activity windows are keyed by ``activity_id``: one activity's telemetry is
bounded by its recording length (one row per second), so no window partition grows
with the size of the data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.calendar import epoch_seconds, iso_week, iso_year
from stridelake.schemas import METRIC_VALUE_COLUMNS



def _by_time():
    return Window.partitionBy("activity_id").orderBy("timestamp")


def _seconds(ts):
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def heart_rate_spikes(fit: DataFrame, max_gap_s: int = 2, min_jump: int = 30) -> DataFrame:
    hr = fit.where(F.col("heart_rate").isNotNull()).select("activity_id", "timestamp", "heart_rate")
    with_prev = hr.select(
        "*",
        F.lag("heart_rate").over(_by_time()).alias("prev_hr"),
        F.lag("timestamp").over(_by_time()).alias("_prev_ts"),
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), F.col("timestamp"))
    return with_prev.where(
        F.col("prev_hr").isNotNull()
        & (gap <= max_gap_s * 1_000_000)
        & (F.abs(F.col("heart_rate") - F.col("prev_hr")) >= min_jump)
    ).select("activity_id", "timestamp", "prev_hr", "heart_rate")


def telemetry_elevation_gain(fit: DataFrame, activities: DataFrame) -> DataFrame:
    alt = fit.where(F.col("altitude").isNotNull()).select("activity_id", "timestamp", "altitude")
    diff = F.col("altitude") - F.lag("altitude").over(_by_time())
    steps = alt.select("activity_id", diff.alias("d"))
    per = steps.groupBy("activity_id").agg(
        F.coalesce(F.sum(F.when(F.col("d") > 0, F.col("d"))), F.lit(0.0)).alias("gain_m"),
        F.coalesce(F.sum(F.when(F.col("d") < 0, -F.col("d"))), F.lit(0.0)).alias("loss_m"),
    )
    summary = activities.select("activity_id", F.col("elevation_gain_m").alias("summary_gain_m"))
    return per.join(summary, "activity_id", "left")


def fit_vs_metrics_heart_rate(fit: DataFrame, metrics: DataFrame) -> DataFrame:
    f = fit.where(F.col("heart_rate").isNotNull()).select("activity_id", "timestamp", F.col("heart_rate").alias("f_hr"))
    m = metrics.where(F.col("heart_rate").isNotNull() & F.col("timestamp").isNotNull()).select(
        "activity_id", "timestamp", F.col("heart_rate").alias("m_hr")
    )
    diff = F.abs(F.col("f_hr") - F.col("m_hr"))
    return (
        f.join(m, ["activity_id", "timestamp"])
        .groupBy("activity_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.avg(diff).alias("mean_abs_diff"), F.max(diff).alias("max_abs_diff"))
    )


def gps_bounding_boxes(fit: DataFrame) -> DataFrame:
    located = fit.where(F.col("position_lat").isNotNull() & F.col("position_lon").isNotNull())
    return located.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("position_lat").alias("min_lat"),
        F.max("position_lat").alias("max_lat"),
        F.min("position_lon").alias("min_lon"),
        F.max("position_lon").alias("max_lon"),
    )


def intensity_minutes_weekly(fit: DataFrame, threshold_bpm: int = 140) -> DataFrame:
    day = F.to_date("timestamp")
    vigorous = fit.where(F.col("heart_rate") >= threshold_bpm)
    return (
        vigorous.groupBy(iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week"))
        .agg(F.count(F.lit(1)).alias("seconds"), F.count_distinct("activity_id").alias("activities"))
        .select("iso_year", "iso_week", "seconds", (F.col("seconds") / 60.0).alias("minutes"), "activities")
    )


def cadence_histogram(fit: DataFrame, activities: DataFrame, width: int = 5) -> DataFrame:
    types = activities.select("activity_id", "activity_type")
    with_type = fit.where(F.col("cadence").isNotNull()).select("activity_id", "cadence").join(
        types, "activity_id", "left"
    )
    bucket = (F.floor(F.col("cadence") / width) * width).cast("int")
    return with_type.groupBy("activity_type", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("records"))


def speed_outliers(fit: DataFrame, min_samples: int = 30, z_limit: float = 4.0) -> DataFrame:
    per_activity = Window.partitionBy("activity_id")
    speeds = fit.where(F.col("speed").isNotNull()).select(
        "activity_id",
        "timestamp",
        "speed",
        F.count(F.lit(1)).over(per_activity).alias("_n"),
        F.avg("speed").over(per_activity).alias("_mean"),
        F.stddev_pop("speed").over(per_activity).alias("_sd"),
    )
    z = (F.col("speed") - F.col("_mean")) / F.col("_sd")
    return speeds.where(
        (F.col("_n") >= min_samples)
        & (F.col("_sd") > 0)
        & (F.abs(F.col("speed") - F.col("_mean")) > z_limit * F.col("_sd"))
    ).select("activity_id", "timestamp", "speed", z.alias("z"))


# Heart-rate zone lower bounds in bpm, zones 2 to 5 (zone 1 is everything below).
HR_ZONE_FLOORS = [115, 135, 155, 175]


def hr_zone_time(fit: DataFrame) -> DataFrame:
    hr = F.col("heart_rate")
    zone = F.lit(1)
    for n, floor in enumerate(HR_ZONE_FLOORS, start=2):
        zone = F.when(hr >= floor, F.lit(n)).otherwise(zone)
    counted = fit.where(hr.isNotNull()).groupBy("activity_id", zone.alias("zone")).agg(
        F.count(F.lit(1)).alias("seconds")
    )
    total = F.sum("seconds").over(Window.partitionBy("activity_id"))
    return counted.select("activity_id", "zone", "seconds", (F.col("seconds") / total).alias("share"))


def summary_telemetry_reconciliation(fit: DataFrame, activities: DataFrame) -> DataFrame:
    per = fit.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("distance").alias("fit_distance_m"),
        F.timestamp_diff("SECOND", F.min("timestamp"), F.max("timestamp")).alias("fit_seconds"),
    )
    summary = activities.select(
        "activity_id", F.col("distance_m").alias("summary_distance_m"), F.col("duration_sec").alias("summary_duration_sec")
    )
    return per.join(summary, "activity_id").select(
        "activity_id",
        "records",
        "fit_distance_m",
        "fit_seconds",
        "summary_distance_m",
        "summary_duration_sec",
        (F.col("fit_distance_m") - F.col("summary_distance_m")).alias("distance_gap_m"),
    )


def aerobic_decoupling(fit: DataFrame, min_records: int = 600) -> DataFrame:
    per_activity = Window.partitionBy("activity_id")
    used = fit.where(F.col("speed").isNotNull() & (F.col("heart_rate") > 0)).select(
        "activity_id",
        "speed",
        "heart_rate",
        epoch_seconds(F.col("timestamp")).alias("t"),
    )
    framed = used.select(
        "*",
        F.count(F.lit(1)).over(per_activity).alias("_n"),
        ((F.min("t").over(per_activity) + F.max("t").over(per_activity)) / 2.0).alias("_mid"),
    ).where(F.col("_n") >= min_records)
    first = F.col("t") < F.col("_mid")
    halves = framed.groupBy("activity_id").agg(
        F.try_divide(F.avg(F.when(first, F.col("speed"))), F.avg(F.when(first, F.col("heart_rate")))).alias("ef_first"),
        F.try_divide(F.avg(F.when(~first, F.col("speed"))), F.avg(F.when(~first, F.col("heart_rate")))).alias("ef_second"),
    )
    return halves.withColumn(
        "decoupling_pct", F.try_divide(F.col("ef_first") - F.col("ef_second"), F.col("ef_first")) * 100.0
    )


def moving_segments(fit: DataFrame, max_gap_s: int = 10) -> DataFrame:
    gap = F.timestamp_diff("MICROSECOND", F.lag("timestamp").over(_by_time()), F.col("timestamp"))
    starts = fit.select("activity_id", "timestamp", F.coalesce(gap > max_gap_s * 1_000_000, F.lit(True)).alias("_new"))
    numbered = starts.withColumn(
        "segment",
        F.sum(F.col("_new").cast("int")).over(_by_time().rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    )
    return numbered.groupBy("activity_id", "segment").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("records")
    )


def heart_rate_percentiles_approx(fit: DataFrame, accuracy: int = 10000) -> DataFrame:
    hr = fit.where(F.col("heart_rate").isNotNull())
    return hr.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("heart_rate", 0.5, accuracy).cast("double").alias("p50_hr"),
        F.percentile_approx("heart_rate", 0.95, accuracy).cast("double").alias("p95_hr"),
    )


def distinct_cells_approx(fit: DataFrame, rsd: float = 0.01) -> DataFrame:
    located = fit.where(F.col("position_lat").isNotNull() & F.col("position_lon").isNotNull())
    cell = F.struct(
        F.floor(F.col("position_lat") * 1000).alias("a"), F.floor(F.col("position_lon") * 1000).alias("b")
    )
    return located.groupBy("year", "month").agg(
        F.approx_count_distinct(cell, rsd).cast("double").alias("cells_estimate")
    )


def power_curve(fit: DataFrame, windows: tuple[int, ...] = (5, 60, 300, 1200)) -> DataFrame:
    """Best mean power over runs of consecutive whole seconds that all have power.

    Each record ends at most one window per length: a range frame of ``w`` seconds
    ending at the record counts the powered seconds in it, and is a full window when
    that count is ``w`` (timestamps are unique per activity).
    """
    powered = fit.where(F.col("power").isNotNull()).select(
        "activity_id", _seconds(F.col("timestamp")).alias("sec"), "power"
    )
    by_sec = Window.partitionBy("activity_id").orderBy("sec")
    framed = powered.select(
        "activity_id",
        *[F.count(F.lit(1)).over(by_sec.rangeBetween(-(w - 1), 0)).alias(f"n{w}") for w in windows],
        *[F.sum("power").over(by_sec.rangeBetween(-(w - 1), 0)).alias(f"s{w}") for w in windows],
    )
    best = framed.groupBy("activity_id").agg(
        *[F.max(F.when(F.col(f"n{w}") == w, F.col(f"s{w}") / w)).alias(f"b{w}") for w in windows]
    )
    stacked = best.select(
        "activity_id",
        F.explode(F.array(*[F.struct(F.lit(w).alias("window_s"), F.col(f"b{w}").alias("v")) for w in windows])).alias(
            "x"
        ),
    )
    return stacked.where(F.col("x.v").isNotNull()).select(
        "activity_id", F.col("x.window_s").alias("window_s"), F.col("x.v").cast("double").alias("best_avg_power")
    )


def best_efforts(fit: DataFrame, targets: tuple[int, ...] = (1000, 5000, 10000)) -> DataFrame:
    """Fastest time to cover each target distance within an activity: the least
    ``t2 - t1`` over record pairs with ``t1 < t2`` and ``distance(t2) - distance(t1) >= target``.

    Activities whose distance never decreases in time (FIT distance is cumulative)
    use a range frame over distance: for every record ``j`` it finds the latest record
    with ``distance <= distance(j) - target``, which then also lies before ``j``.  The
    few activities whose distance does decrease are solved exactly per activity
    (``applyInPandas``; one activity's records are bounded by its recording length).
    """
    # FIT stores whole centimetres, which compare exactly
    rows = fit.where(F.col("distance").isNotNull()).select(
        "activity_id", F.round(F.col("distance") * 100).cast("long").alias("distance"), _seconds(F.col("timestamp")).alias("sec")
    )
    in_time = Window.partitionBy("activity_id").orderBy("sec")
    drops = rows.withColumn("_drop", F.coalesce(F.col("distance") < F.lag("distance").over(in_time), F.lit(False)))
    # both paths read this one frame, partitioned by activity: Spark reuses its shuffle
    flagged = drops.withColumn("_decreasing", F.max("_drop").over(Window.partitionBy("activity_id"))).drop("_drop")
    monotone = flagged.where(~F.col("_decreasing")).drop("_decreasing")
    irregular = flagged.where(F.col("_decreasing")).drop("_decreasing")

    by_dist = Window.partitionBy("activity_id").orderBy("distance")
    framed = monotone.select(
        "activity_id",
        "sec",
        *[F.max("sec").over(by_dist.rangeBetween(Window.unboundedPreceding, -100 * int(t))).alias(f"t{t}") for t in targets],
    )
    best = framed.groupBy("activity_id").agg(
        *[F.min(F.when(F.col(f"t{t}") < F.col("sec"), F.col("sec") - F.col(f"t{t}"))).alias(f"b{t}") for t in targets]
    )
    stacked = best.select(
        "activity_id",
        F.explode(F.array(*[F.struct(F.lit(t).alias("target_m"), F.col(f"b{t}").alias("v")) for t in targets])).alias(
            "x"
        ),
    )
    fast = stacked.where(F.col("x.v").isNotNull()).select(
        "activity_id", F.col("x.target_m").alias("target_m"), F.col("x.v").cast("bigint").alias("best_seconds")
    )
    exact = irregular.groupBy("activity_id").applyInPandas(
        lambda pdf: _best_efforts_exact(pdf, targets), "activity_id long, target_m int, best_seconds long"
    )
    return fast.unionByName(exact)


def _best_efforts_exact(pdf, targets):
    """One activity: for each record, the latest earlier record at or below
    ``distance - target`` is on a stack of right-to-left distance minima; a binary
    search over that stack finds it."""
    import bisect

    import pandas as pd

    ordered = pdf.sort_values("sec", kind="stable")
    secs = ordered["sec"].tolist()
    dists = ordered["distance"].tolist()
    best = {t: None for t in targets}
    stack_d: list[float] = []
    stack_t: list[int] = []
    for sec, dist in zip(secs, dists):
        for t in targets:
            k = bisect.bisect_right(stack_d, dist - 100 * t)
            if k and stack_t[k - 1] < sec:
                gap = sec - stack_t[k - 1]
                if best[t] is None or gap < best[t]:
                    best[t] = gap
        while stack_d and stack_d[-1] >= dist:
            stack_d.pop()
            stack_t.pop()
        stack_d.append(dist)
        stack_t.append(sec)
    aid = int(pdf["activity_id"].iloc[0])
    rows = [(aid, t, v) for t, v in best.items() if v is not None]
    return pd.DataFrame(rows, columns=["activity_id", "target_m", "best_seconds"])


def km_splits(fit: DataFrame) -> DataFrame:
    """Seconds per whole kilometre: ``T(x)`` is the first record at or past ``x`` metres.

    Records are reduced to the earliest time per kilometre bucket; ``T(1000k)`` is the
    earliest time over buckets ``>= k`` (a suffix minimum), so buckets skipped by a
    jump in distance still get their split.
    """
    rows = fit.where(F.col("distance").isNotNull()).select(
        "activity_id", "timestamp", F.floor(F.col("distance") / 1000).cast("long").alias("b")
    )
    buckets = rows.groupBy("activity_id", "b").agg(F.min("timestamp").alias("t_min"))
    by_b = Window.partitionBy("activity_id").orderBy("b")
    suffix = buckets.select(
        "activity_id",
        "b",
        F.min("t_min").over(by_b.rowsBetween(0, Window.unboundedFollowing)).alias("T"),
        F.lag("b").over(by_b).alias("prev_b"),
        F.min("t_min").over(Window.partitionBy("activity_id")).alias("T0"),
    )
    # every k in (prev_b, b] has T(1000k) = T of bucket b
    ks = suffix.where(F.col("b") >= 1).select(
        "activity_id",
        "T",
        "T0",
        F.explode(F.sequence(F.greatest(F.coalesce(F.col("prev_b") + 1, F.lit(1)), F.lit(1)), F.col("b"))).alias("km"),
    )
    by_k = Window.partitionBy("activity_id").orderBy("km")
    prev_t = F.coalesce(F.lag("T").over(by_k), F.col("T0"))
    return ks.select(
        "activity_id",
        F.col("km").cast("int").alias("km"),
        F.timestamp_diff("SECOND", prev_t, F.col("T")).alias("seconds"),
    )


def fit_metrics_asof_join(fit: DataFrame, metrics: DataFrame, tolerance_s: int = 30) -> DataFrame:
    """Each telemetry record with the latest metrics sample at or before it, at most
    ``tolerance_s`` earlier: both streams are unioned per activity and the last
    metrics sample is carried forward in time order (samples sort before records at
    the same instant)."""
    f = fit.select(
        "activity_id",
        "timestamp",
        F.lit(1).alias("_side"),
        F.col("heart_rate").alias("fit_heart_rate"),
        F.lit(None).cast("struct<ts:timestamp_ntz,hr:double>").alias("_m"),
    )
    m = metrics.where(F.col("timestamp").isNotNull()).select(
        "activity_id",
        "timestamp",
        F.lit(0).alias("_side"),
        F.lit(None).cast("int").alias("fit_heart_rate"),
        F.struct(F.col("timestamp").alias("ts"), F.col("heart_rate").alias("hr")).alias("_m"),
    )
    ordered = Window.partitionBy("activity_id").orderBy("timestamp", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = f.unionByName(m).withColumn("_last", F.last("_m", ignorenulls=True).over(ordered))
    within = F.col("_last.ts") >= F.timestamp_add("SECOND", F.lit(-tolerance_s), F.col("timestamp"))
    return carried.where(F.col("_side") == 1).select(
        "activity_id",
        "timestamp",
        "fit_heart_rate",
        F.when(within, F.col("_last.ts")).alias("metrics_timestamp"),
        F.when(within, F.col("_last.hr")).alias("metrics_heart_rate"),
    )


def minute_downsample(metrics: DataFrame) -> DataFrame:
    timed = metrics.where(F.col("timestamp").isNotNull())
    past_minute = (F.expr("extract(SECOND FROM timestamp)") * 1_000_000).cast("long")
    # plain subtraction keeps the wall clock whatever the session's time zone
    minute = F.timestamp_add("MICROSECOND", -past_minute, F.col("timestamp"))
    return timed.groupBy("activity_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("heart_rate").alias("avg_heart_rate"),
        F.avg("speed_mps").alias("avg_speed_mps"),
        F.max("elevation_m").alias("max_elevation_m"),
        F.max_by("distance_m", "timestamp").alias("last_distance_m"),
    ).withColumn("minute", F.col("minute").cast("timestamp_ntz"))


def metrics_long_format(metrics: DataFrame) -> DataFrame:
    stacked = metrics.select(
        "activity_id",
        "timestamp",
        F.explode(
            F.filter(
                F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in METRIC_VALUE_COLUMNS]),
                lambda x: x["value"].isNotNull(),
            )
        ).alias("x"),
    )
    return stacked.select(
        "activity_id", "timestamp", F.col("x.metric").alias("metric"), F.col("x.value").alias("value")
    )


def metric_coverage_by_type(metrics: DataFrame, activities: DataFrame) -> DataFrame:
    typed = metrics.join(activities.select("activity_id", "activity_type"), "activity_id", "left")
    counts = typed.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in METRIC_VALUE_COLUMNS]
    )
    stacked = counts.select(
        "activity_type",
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("present")) for c in METRIC_VALUE_COLUMNS])
        ).alias("x"),
    )
    return stacked.select(
        "activity_type",
        F.col("x.metric").alias("metric"),
        "rows",
        F.col("x.present").alias("present"),
        (F.col("x.present") / F.col("rows")).alias("share"),
    )
