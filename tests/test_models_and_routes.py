"""Route matching against a brute-force Jaccard, held-out accuracy of the learned
models, and the per-type sampling rate."""

import itertools
import random

from pyspark.sql import functions as F

from stridelake.plans import queries as q
from stridelake.plans.routes import cell_sets, similar_routes
from tests.conftest import data_dir


def test_similar_routes_finds_every_close_pair(spark):
    # made-up tracks: activities 1-3 share most cells, 4 is elsewhere, 5 overlaps 1 partly
    rng = random.Random(3)
    base = [(40.0 + i * 0.0011, -72.0 + i * 0.0007) for i in range(200)]
    rows = []
    for aid, keep in [(1, 1.0), (2, 0.97), (3, 0.92), (5, 0.6)]:
        for n, (lat, lon) in enumerate(base):
            if rng.random() < keep:
                rows.append((aid, lat + 0.00001, lon + 0.00001))
    rows += [(aid, lat, lon) for aid in (0, 7, 8) for a, lat, lon in list(rows) if a == 3]  # the same route again
    rows += [(4, 10.0 + i * 0.002, 20.0) for i in range(150)]
    rows += [(6, None, 20.0)]
    fit = spark.createDataFrame(rows, "activity_id long, position_lat double, position_lon double")
    got = {(r[0], r[1]): r[2] for r in similar_routes(fit).collect()}

    sets = {}
    for r in cell_sets(fit).collect():
        sets.setdefault(r[0], set()).add((r[1]["a"], r[1]["b"]))
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert got[(a, b)] == j
        if j < 0.7:
            assert (a, b) not in got
    assert len(got) == similar_routes(fit).count()
    assert got, "expected close pairs"


def test_calorie_model_beats_the_mean_on_held_out_activities(spark):
    folder = data_dir("sf0.1")
    scored = q.calorie_model(spark, folder)
    assert scored.count() == q.activities(spark, folder).count()
    assert scored.where("predicted_calories IS NULL").count() == 0
    stats = scored.where("held_out").agg(
        F.avg((F.col("calories") - F.col("predicted_calories")) ** 2).alias("mse"),
        F.var_pop("calories").alias("var"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats["n"] > 50
    assert stats["mse"] < stats["var"]


def test_type_classifier_beats_the_majority_class(spark):
    folder = data_dir("sf0.1")
    every = q.activity_type_classifier(spark, folder)
    assert every.count() == q.activities(spark, folder).count()
    assert every.where("predicted_type IS NULL").count() == 0
    scored = every.where("held_out")
    n = scored.count()
    accuracy = scored.where(F.col("activity_type") == F.col("predicted_type")).count() / n
    majority = scored.groupBy("activity_type").count().agg(F.max("count")).first()[0] / n
    assert accuracy > majority


def test_sample_takes_about_a_tenth_of_each_type(spark):
    folder = data_dir("sf0.1")
    every = q.activities(spark, folder).groupBy("activity_type").count().collect()
    sampled = {r[0]: r[1] for r in q.stratified_activity_sample(spark, folder).groupBy("activity_type").count().collect()}
    for row in every:
        if row["count"] >= 200:
            assert 0.05 <= sampled.get(row["activity_type"], 0) / row["count"] <= 0.15
    again = q.stratified_activity_sample(spark, folder).select("activity_id").collect()
    assert sorted(again) == sorted(q.stratified_activity_sample(spark, folder).select("activity_id").collect())


def test_start_clusters_assign_every_located_activity(spark):
    folder = data_dir("sf0.01")
    clusters = q.start_location_clusters(spark, folder)
    located = q.activities(spark, folder).where("start_lat IS NOT NULL AND start_lon IS NOT NULL").count()
    assert clusters.count() == located
    assert clusters.select("cluster").distinct().count() <= 8
