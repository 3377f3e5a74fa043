"""Keep-last deduplication in an explicit order.

Spark rows have no inherent order, so "the last row wins" needs the order as data:
the caller passes the columns that rank versions (file path, item position,
sample position, run id, ...).  The winner is kept whole, nulls included.

``row_number() = 1`` over a window plans as a partial ``WindowGroupLimit`` before the
shuffle, so a key holding a large share of all rows is cut down to one row per map
task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (null is a key value): the row greatest in ``order``."""
    ranked = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") == 1).drop("_rank")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row least in ``order``."""
    ranked = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") == 1).drop("_rank")
