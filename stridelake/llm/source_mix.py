"""Mixing the sources of a corpus to target weights.

Each source gets a share of a word budget in proportion to its weight, but is
repeated a limited number of times at most; what a capped source cannot use goes to
the others, again by weight.  Everything here is DataFrame work: one narrow row for
each document and one for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.sinks.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Documents are drawn in the order of a 63-bit number; its first 12 bits are their bin.
_BIN_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)


def targets(sources: DataFrame, share: float, epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size, weight``).

    The budget is ``share`` of all sizes.  Clamping sources at ``epochs`` times their size
    and resharing the excess, until no source is above its cap, fills all sources to one
    common level per unit of weight.  Sources are clamped in the order of cap over weight,
    so the level after each clamping is a running sum, and the last one is the highest.
    """
    cap = F.col("source_size") * float(epochs)
    order = Window.orderBy(cap / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    left = budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("_level", left / weight_left)
    return levels.withColumn("target", F.least(cap, F.max("_level").over(everything) * F.col("weight"))).drop("_level")


def plan_mix(sized: DataFrame, weights: DataFrame, share: float = 1.0, epochs: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cut``.

    ``sized`` has ``source``, ``size`` and ``draw`` for every document, ``weights`` has ``source``
    and a positive ``weight``.  Each document is taken ``whole`` times, and once more if its
    draw is at most ``cut``.  The cut is where the running size reaches the rest of the target:
    found among 4,096 bins of a source first, then among the documents of one bin.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("_name"), F.col("weight").cast("double"))
    known = sizes.join(named, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    plan = targets(known, share, epochs).withColumn(
        "whole", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    )
    plan = staged(plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-plan")

    bin_of = F.shiftright("draw", 63 - _BIN_BITS)
    in_source = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = sized.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("bin_size"))
    bins = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(in_source), F.lit(0)))
    rests = plan.select(F.col("source").alias("_name"), "rest")
    edge = (
        bins.join(rests, F.col("source").eqNullSafe(F.col("_name")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("bin_size")))
        .select("_name", F.col("bin").alias("_bin"), (F.col("rest") - F.col("before")).alias("_room"))
    )
    at_edge = sized.join(edge, F.col("source").eqNullSafe(F.col("_name")) & (bin_of == F.col("_bin")))
    by_draw = at_edge.groupBy("_name", "_bin", "_room", "draw").agg(F.sum("size").alias("size"))
    up_to = Window.partitionBy("_name").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.sum("size").over(up_to) - F.col("size") / 2 <= F.col("_room")
    cuts = (
        by_draw.withColumn("_fits", fits)
        .groupBy("_name", "_bin")
        .agg(F.max(F.when(F.col("_fits"), F.col("draw"))).alias("_last"))
        .select("_name", F.coalesce("_last", F.shiftleft("_bin", 63 - _BIN_BITS) - 1).alias("cut"))
    )
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("_name")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """How often a mix takes each document, and the plan of ``plan_mix``.

    The first frame has ``key, source, size, source_size, target, copies``.  The same documents
    and seed give the same mix.  A null text has size 0; a null source is a source of its
    own; documents of a source without weight are left out; equal keys share their fate.
    Other columns are not read.
    """
    sized = staged(
        documents.select(
            F.col(key), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), draw(key, seed).alias("draw")
        ),
        "mix-sizes",
    )
    plan = staged(plan_mix(sized, weights, share, epochs), "mix-cuts")
    return take(sized, plan).select(key, "source", "size", "source_size", "target", "copies"), plan


def mixed_rows(documents: DataFrame, weights: DataFrame, share: float = 1.0, epochs: int = 3, seed: int = 0) -> DataFrame:
    """The documents as the mix takes them: each row as often as ``mix`` says, with its own columns."""
    _, plan = mix(documents, weights, share, epochs, seed)
    own = F.struct(*[F.col(c) for c in documents.columns])
    rows = documents.select(own.alias("own"), "source", draw("doc_id", seed).alias("draw"))
    taken = take(rows, plan.select("source", "whole", "cut")).where("copies > 0")
    return taken.select("own", F.explode(F.sequence(F.lit(1), "copies"))).select("own.*")


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan to rows with ``source`` and ``draw`` and add ``copies``."""
    named = plan.withColumnRenamed("source", "_name")
    copies = F.col("whole") + (F.col("draw") <= F.col("cut")).cast("long")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_name"))).withColumn("copies", copies).drop("_name")


def cycling_weights(documents: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, for the sources by code point, null last.
    The order is found over one row per source."""
    names = documents.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.withColumn("weight", (place - 1) % cycle + 1)
