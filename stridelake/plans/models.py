"""Learning and sampling jobs over the silver tables, with Spark ML.

Training runs on executors (Spark ML estimators); the driver only holds fitted
model parameters.  Splits are deterministic hashes of ``activity_id`` so a result
can be reproduced and evaluated on held-out activities.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.sinks.staging import staged


def holdout_flag(seed: int = 7, test_share: float = 0.2):
    """True for the deterministic held-out share of activities."""
    bucket = F.abs(F.xxhash64(F.col("activity_id"), F.lit(seed))) % 10_000
    return bucket < int(test_share * 10_000)


def stratified_sample(activities: DataFrame, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """About ``fraction`` of the activities of every type (null type included): each
    activity is kept independently with probability ``fraction`` by a seeded hash, so
    every type is sampled at the same rate without a per-type count."""
    u = (F.abs(F.xxhash64(F.col("activity_id"), F.lit(seed))) % 1_000_000) / 1_000_000.0
    return activities.where(u < fraction)


def start_location_clusters(activities: DataFrame, k: int = 8, seed: int = 3) -> DataFrame:
    """Cluster start points with k-means (k-means|| initialisation, Lloyd iterations)."""
    points = activities.where(F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull()).select(
        "activity_id", "activity_type", "start_lat", "start_lon"
    )
    features = VectorAssembler(inputCols=["start_lat", "start_lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features", predictionCol="cluster").fit(features)
    centers = model.clusterCenters()
    center_rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)]
    spark = activities.sparkSession
    # k centers: a fixed, tiny table
    center_df = F.broadcast(spark.createDataFrame(center_rows, "cluster int, center_lat double, center_lon double"))
    assigned = model.transform(features).select(
        "activity_id", "activity_type", "start_lat", "start_lon", F.col("cluster").cast("int")
    )
    return assigned.join(center_df, "cluster").select(
        "activity_id", "activity_type", "start_lat", "start_lon", "cluster", "center_lat", "center_lon"
    )


CALORIE_FEATURES = ["duration_sec", "distance_m", "avg_hr", "max_hr", "elevation_gain_m"]


def calorie_model(activities: DataFrame, seed: int = 5) -> DataFrame:
    """Gradient-boosted trees from duration, distance, heart rate, climb and type to
    calories, trained on activities with recorded calories outside a held-out share.
    Every activity is scored: ``held_out`` marks recorded activities kept out of
    training (for evaluation); activities without recorded calories get an estimate."""
    data = activities.select(
        "activity_id",
        F.coalesce("activity_type", F.lit("unknown")).alias("type"),
        *[F.col(c).cast("double") for c in CALORIE_FEATURES],
        F.col("calories").alias("label"),
        (F.col("calories").isNotNull() & holdout_flag()).alias("held_out"),
    )
    data = staged(data, "calorie-features")  # every stage of the fit reads them
    training = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    recorded = training.agg(*[F.count(c).alias(c) for c in CALORIE_FEATURES]).first()
    measures = [c for c in CALORIE_FEATURES if recorded[c]]  # a column without any value has no median
    imputer = Imputer(inputCols=measures, outputCols=[f"{c}_f" for c in measures], strategy="median")
    indexer = StringIndexer(inputCol="type", outputCol="type_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["type_ix"], outputCols=["type_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in measures] + ["type_vec"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4, seed=seed)
    model = Pipeline(stages=[imputer, indexer, encoder, assembler, gbt]).fit(training)
    return model.transform(data).select(
        "activity_id",
        F.col("type").alias("activity_type"),
        F.col("label").alias("calories"),
        F.col("prediction").alias("predicted_calories"),
        "held_out",
    )


def telemetry_features(fit: DataFrame) -> DataFrame:
    """Per-activity summaries of per-second telemetry used as classifier features."""
    return fit.groupBy("activity_id").agg(
        F.avg("speed").alias("fit_avg_speed"),
        F.expr("percentile_approx(speed, 0.9, 1000)").alias("fit_p90_speed"),
        F.avg("cadence").alias("fit_avg_cadence"),
        F.avg("heart_rate").alias("fit_avg_hr"),
        F.avg("power").alias("fit_avg_power"),
        F.count("position_lat").alias("fit_positions"),
        F.count(F.lit(1)).alias("fit_records"),
    )


TYPE_FEATURES = [
    "duration_sec",
    "distance_m",
    "avg_hr",
    "max_hr",
    "elevation_gain_m",
    "fit_avg_speed",
    "fit_p90_speed",
    "fit_avg_cadence",
    "fit_avg_hr",
    "fit_avg_power",
    "fit_positions",
    "fit_records",
]


def activity_type_classifier(activities: DataFrame, fit: DataFrame, seed: int = 13) -> DataFrame:
    """Random forest from summary measures and telemetry summaries to the recorded
    activity type, trained outside a held-out share of typed activities.  Every
    activity is scored: ``held_out`` marks typed activities kept out of training;
    activities without a recorded type get a predicted one."""
    joined = activities.join(telemetry_features(fit), "activity_id", "left")
    data = joined.select(
        "activity_id",
        "activity_type",
        *[F.col(c).cast("double").alias(c) for c in TYPE_FEATURES],
        (F.col("activity_type").isNotNull() & holdout_flag()).alias("held_out"),
    ).na.fill(0.0, subset=[c for c in TYPE_FEATURES if c.startswith("fit_")])
    data = staged(data, "type-features")  # telemetry is decoded once, not for each stage of the fit
    imputer = Imputer(inputCols=TYPE_FEATURES, outputCols=[f"{c}_f" for c in TYPE_FEATURES], strategy="median")
    labels = StringIndexer(inputCol="activity_type", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in TYPE_FEATURES], outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed)
    training = data.where(F.col("activity_type").isNotNull() & ~F.col("held_out"))
    fitted = Pipeline(stages=[imputer, labels, assembler, forest]).fit(training)
    imputer_model, label_model, _, forest_model = fitted.stages
    names = label_model.labels
    scored = forest_model.transform(assembler.transform(imputer_model.transform(data)))
    predicted = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)
    return scored.select("activity_id", "activity_type", predicted.alias("predicted_type"), "held_out")
