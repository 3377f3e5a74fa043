"""Materialising an intermediate result once, in the session's shared scratch area.

``Stage`` writes a DataFrame as Parquet below the checkpoint directory and reads it
back, cutting the lineage after a single computation (an RDD checkpoint would
compute an uncached plan twice).  The folder is removed when the stage is closed;
it is always one this run created.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.session import scratch_path

#: Up to so many short rows are sent to every task.
FEW = 1_000_000


class Stage:
    def __init__(self, df: DataFrame, name: str = "stage"):
        self.spark: SparkSession = df.sparkSession
        self.path = scratch_path(self.spark, name)
        df.write.parquet(self.path)
        self.frame = self.spark.read.schema(df.schema).parquet(self.path)

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> DataFrame:
        return self.frame

    def __exit__(self, *exc) -> None:
        self.close()


def staged(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written once as Parquet in the shared scratch area and read back, for results
    that are still to be read when the caller returns.  The folder stays until the session's
    JVM ends."""
    return Stage(df, name).frame


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of each query as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Staged keys for a join with large rows.  Up to a million are sent to every task, so that the large rows stay
    where they are; with more, Spark chooses the join."""
    return F.broadcast(keys) if keys.count() <= FEW else keys
