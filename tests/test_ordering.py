"""Bucketed order helpers against plain windows, with a hot key and a hot bucket."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stridelake.operators.ordering import previous_in_order, quantile_buckets, running_sum_in_order


def frame(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rng.randint(2, 40)  # key 1 holds a third of the rows
        ts = 1000 if i % 5 == 0 else rng.randint(0, 100_000)  # one instant holds a fifth
        rows.append((key, ts, i, rng.random()))
    return spark.createDataFrame(rows, "k int, ts long, id int, v double")


def test_previous_in_order_matches_lag(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = {r[0]: (r[1], r[2]) for r in df.select("id", F.lag("id").over(w), F.lag("v").over(w)).collect()}
    for bucket in [F.floor(F.col("ts") / 7000), quantile_buckets(df, F.col("ts"), 16)]:
        got = previous_in_order(df, ["k"], bucket, ["ts", "id"], ["id", "v"]).collect()
        assert {r["id"]: (r["prev_id"], r["prev_v"]) for r in got} == want


def test_running_sum_matches_window(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r[0]: r[1] for r in df.select("id", F.sum("v").over(w)).collect()}
    got = running_sum_in_order(df, ["k"], quantile_buckets(df, F.col("ts"), 16), ["ts", "id"], F.col("v"), "s")
    for r in got.collect():
        assert abs(r["s"] - want[r["id"]]) < 1e-9


def test_global_order_without_keys(spark):
    df = frame(spark)
    w = Window.orderBy("ts", "id")
    want = {r[0]: r[1] for r in df.select("id", F.lag("id").over(w)).collect()}
    got = previous_in_order(df, [], quantile_buckets(df, F.col("ts"), 8), ["ts", "id"], ["id"]).collect()
    assert {r["id"]: r["prev_id"] for r in got} == want
