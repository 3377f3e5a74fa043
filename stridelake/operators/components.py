"""Connected components of a table of links, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.sinks.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``a, b`` links.

    Each round hangs every node's neighbours on the smallest of them, first the larger and
    then the smaller neighbours, which shortens all paths; it ends when a round changes
    nothing.  A node with very many links is aggregated before it is shuffled.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smallest = edges.where("a <> b").distinct()
        hung = _hang(smallest)
        edges = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(hung.select("a", F.col("low").alias("b")))
        edges = staged(edges.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _hang(edges: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of a node and its neighbours, to each of its edges."""
    low = edges.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_b"))
    return edges.join(low, F.col("a") == F.col("_a")).select("a", "b", F.least("_a", "_b").alias("low"))
