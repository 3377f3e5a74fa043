"""Pairs of activities that covered nearly the same ground (Jaccard similarity of
visited 0.001-degree cells), found with prefix filtering.

Activities with the very same cells are one route, so a commute recorded a thousand times is
compared once.  Cells are ordered globally from rarest to most common.  Two sets with Jaccard at
least ``t`` must share a cell among the first ``|A| - ceil(t|A|) + 1`` cells of each,
so only routes sharing a rare prefix cell become candidates; popular cells
(a shared start area) never pair everyone with everyone.  Candidates get their
exact Jaccard from their whole cell sets, one row for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.sinks.staging import staged


def cell_sets(fit: DataFrame) -> DataFrame:
    located = fit.where(F.col("position_lat").isNotNull() & F.col("position_lon").isNotNull())
    cell = F.struct(
        F.floor(F.col("position_lat") * 1000).alias("a"), F.floor(F.col("position_lon") * 1000).alias("b")
    )
    return located.select("activity_id", cell.alias("cell")).distinct()


def routes_taken(fit: DataFrame) -> DataFrame:
    """``activity_id, route, cells``: ``route`` is the least activity with the same cells, each a
    number, in order."""
    number = F.col("cell.a") * 1_000_000 + F.col("cell.b")  # longitudes stay within 180,000 cells of 0
    sets = cell_sets(fit).groupBy("activity_id").agg(F.array_sort(F.collect_list(number)).alias("cells"))
    sets = sets.withColumn("_key", F.sha2(F.array_join(F.col("cells").cast("array<string>"), ","), 256))
    sets = staged(sets, "cell-sets")
    routes = sets.groupBy("_key").agg(F.min("activity_id").alias("route"))
    return sets.join(routes, "_key").select("activity_id", "route", "cells")


def _similar(routes: DataFrame, threshold: float) -> DataFrame:
    """``route_a, route_b, jaccard`` of different routes."""
    cells = routes.select("route", F.size("cells").alias("n"), F.explode("cells").alias("cell"))
    frequency = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("df"))
    by_rarity = Window.partitionBy("route").orderBy("df", "cell")
    ranked = cells.join(frequency, "cell").withColumn("r", F.row_number().over(by_rarity))
    prefix = ranked.where(F.col("r") <= F.col("n") - F.ceil(F.col("n") * threshold) + 1).select("route", "cell", "n")
    side = lambda s: prefix.select(F.col("route").alias(f"route_{s}"), "cell", F.col("n").alias(f"n_{s}"))
    close = (F.col("n_b") >= F.col("n_a") * threshold) & (F.col("n_a") >= F.col("n_b") * threshold)
    candidates = side("a").join(side("b"), "cell").where((F.col("route_a") < F.col("route_b")) & close)
    whole = lambda s: routes.select(F.col("route").alias(f"route_{s}"), F.col("cells").alias(f"cells_{s}"))
    pairs = candidates.select("route_a", "route_b").distinct().join(whole("a"), "route_a").join(whole("b"), "route_b")
    shared = F.size(F.array_intersect("cells_a", "cells_b"))
    jaccard = shared / (F.size("cells_a") + F.size("cells_b") - shared)
    return pairs.select("route_a", "route_b", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)


def similar_routes(fit: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``activity_id_a, activity_id_b, jaccard`` for every pair with a Jaccard of ``threshold`` or more."""
    taken = staged(routes_taken(fit), "routes")
    routes = taken.where("activity_id = route").select("route", "cells")
    same = routes.select(F.col("route").alias("route_a"), F.col("route").alias("route_b"), F.lit(1.0).alias("jaccard"))
    member = lambda s: taken.select(F.col("route").alias(f"route_{s}"), F.col("activity_id").alias(f"id_{s}"))
    pairs = _similar(routes, threshold).unionByName(same).join(member("a"), "route_a").join(member("b"), "route_b")
    return pairs.where((F.col("route_a") != F.col("route_b")) | (F.col("id_a") < F.col("id_b"))).select(
        F.least("id_a", "id_b").alias("activity_id_a"), F.greatest("id_a", "id_b").alias("activity_id_b"), "jaccard"
    )
