"""Order-dependent helpers that stay spread out when one key is hot.

A plain ``lag`` over a window partitioned by a key puts every row of that key in
one task; a ``lag`` over the whole table puts everything in one task.  These
helpers split the order into buckets, compute inside buckets, and repair bucket
boundaries from a per-bucket summary that has one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for every ``c`` in ``carry``: the values of the row just before
    each row in ``order`` among rows with the same ``keys`` (null for the first).

    ``bucket`` must be monotone in ``order`` within a key (e.g. the day of a timestamp
    that leads ``order``).  Rows are windowed per ``keys + bucket``; the first row of a
    bucket takes the last row of the nearest earlier bucket from a per-bucket tail
    table, so no task ever holds more than one bucket of one key.
    """
    keys = list(keys)
    data = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    lagged = data
    for c in carry:
        lagged = lagged.withColumn(f"{prefix}{c}", F.lag(c).over(in_bucket))
    lagged = lagged.withColumn("_first", F.row_number().over(in_bucket) == 1)

    tails = (
        data.select(*keys, "_bucket", F.struct(*carry).alias("_carry"), F.struct(*order).alias("_order"))
        .groupBy(*keys, "_bucket")
        .agg(F.max_by("_carry", "_order").alias("_tail"))
    )
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    tails = tails.select(*keys, "_bucket", F.lag("_tail").over(by_bucket).alias("_prev_tail"))

    joined = _join_on_bucket(lagged, tails, keys)
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_first"), F.col("_prev_tail")[c]).otherwise(F.col(f"{prefix}{c}"))
        )
    return joined.drop("_bucket", "_first", "_prev_tail")


def running_sum_in_order(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` over rows with the same ``keys`` whose
    ``order`` is at most the row's own (itself included).  Computed per bucket plus
    the totals of earlier buckets, with the same monotonicity rule as above."""
    keys = list(keys)
    data = df.withColumn("_bucket", bucket).withColumn("_value", value)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    partial = data.withColumn("_running", F.sum("_value").over(in_bucket))
    totals = data.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0.0)).alias("_offset"))
    return (
        _join_on_bucket(partial, offsets, keys)
        .withColumn(name, F.col("_running") + F.col("_offset"))
        .drop("_bucket", "_value", "_running", "_offset")
    )


def least_before_in_order(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the least ``value`` among the rows before each row in ``order`` with the same ``keys``, null for
    the first.  Computed per bucket and with the least values of earlier buckets, as above."""
    keys = list(keys)
    data = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    partial = data.withColumn("_least", F.min(value).over(before))
    lowest = data.groupBy(*keys, "_bucket").agg(F.min(value).alias("_low"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lowest = lowest.select(*keys, "_bucket", F.min("_low").over(earlier).alias("_earlier"))
    joined = _join_on_bucket(partial, lowest, keys)
    return joined.withColumn(name, F.least("_least", "_earlier")).drop("_bucket", "_least", "_earlier")


def _join_on_bucket(rows: DataFrame, per_bucket: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of per-bucket values onto rows by ``keys + _bucket``, with the right
    side's key columns renamed and an explicit condition (a USING join on a bucket
    defined by an expression trips attribute binding in Spark's optimizer)."""
    renamed = per_bucket.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col("_bucket").alias("_r_bucket"),
        *[c for c in per_bucket.columns if c not in (*keys, "_bucket")],
    )
    condition = [rows[k] == renamed[f"_r_{k}"] for k in keys] + [rows["_bucket"] == renamed["_r_bucket"]]
    joined = rows.join(renamed, on=condition, how="left")
    return joined.drop(*[f"_r_{k}" for k in keys], "_r_bucket")


def quantile_buckets(df: DataFrame, value: Column, buckets: int, relative_error: float | None = None) -> Column:
    """A bucket number monotone in ``value`` that splits the rows of ``df`` into about
    ``buckets`` equal parts, so a busy day or month does not become one
    bucket.

    The bucket boundaries are approximate quantiles (one small job; only the boundary
    values reach the driver); the bucket of a row is the number of boundaries at or
    below its value, found by a balanced tree of comparisons."""
    if buckets <= 1:
        return F.lit(0)
    relative_error = relative_error or min(0.001, 0.25 / buckets)
    probe = df.select(value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    cuts = sorted(set(probe.approxQuantile("_v", [i / buckets for i in range(1, buckets)], relative_error)))
    return _count_at_or_below(value.cast("double"), cuts, 0)


def _count_at_or_below(v: Column, cuts: list[float], offset: int) -> Column:
    if not cuts:
        return F.lit(offset)
    mid = len(cuts) // 2
    return F.when(v < F.lit(cuts[mid]), _count_at_or_below(v, cuts[:mid], offset)).otherwise(
        _count_at_or_below(v, cuts[mid + 1 :], offset + mid + 1)
    )
