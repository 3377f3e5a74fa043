"""Continuous ingest with Structured Streaming.

Landed listing runs, detail payloads and FIT downloads arrive as Parquet files in landing
folders.  A file-source stream picks them up in arrival order and ``foreachBatch`` applies the
same idempotent merge as the batch ingest, so the stored result does not depend on how the
arrivals are cut into batches.  Progress lives in the stream's checkpoint: a restarted stream
resumes after the last committed batch, and a batch re-run after a crash merges to the same content.

Every merge compares its arrivals with the store, which costs much the same for one small file as for
thousands.  So a batch takes as many files as make up ``BATCH_BYTES``, unless told their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stridelake.plans.ingest import Lakehouse, ingest_fit_files, ingest_summaries, merge_fetches

LISTING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_pos", T.IntegerType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("data_root", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
DETAIL_FETCHES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("activity_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
FIT_FETCHES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("activity_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


BATCH_BYTES = 1 << 30


def _ingest(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    merge: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_batch: int | None,
) -> StreamingQuery:
    """Merge what has landed, batch by batch, and stop."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    source = spark.readStream.schema(schema).option(*limit).parquet(landing)
    return (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_listing_ingest(
    spark: SparkSession, landing: str, lake: Lakehouse, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Merge every landed listing file into the summary day files; processes what has
    landed (``availableNow``) and stops.  Call again to resume."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest_summaries(lake, batch)

    return _ingest(spark, landing, LISTING_RUNS, merge, checkpoint, files_per_batch)


def stream_fit_ingest(
    spark: SparkSession,
    landing: str,
    listings: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Store every landed FIT download whose object does not exist yet, insert-if-absent,
    with ``listings`` as the static source of listed activities."""

    def store(batch: DataFrame, batch_id: int) -> None:
        ingest_fit_files(lake, listings, batch)

    return _ingest(spark, landing, FIT_FETCHES, store, checkpoint, files_per_batch)


def stream_detail_ingest(
    spark: SparkSession,
    landing: str,
    listings: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """File every landed detail payload under the days that ``listings`` names for its activity.

    The lake's ledger of filed versions carries over from batch to batch: an older payload that arrives late
    replaces nothing, and added items stand in the order of their first listing.  Payloads without an
    id are quarantined."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_fetches(lake, listings, batch)

    return _ingest(spark, landing, DETAIL_FETCHES, merge, checkpoint, files_per_batch)
