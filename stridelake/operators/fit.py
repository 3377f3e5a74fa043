"""Stored FIT objects to the ``fit_records`` table, with bad objects isolated.

Decoding is the one step Spark has no built-in for.  It runs as a single
``mapInArrow`` over ``(path, content)``: every task unwraps and decodes its own
objects and emits Arrow batches of the wanted kinds of messages, plus one status row for every
object that yields none.  Everything after that (scaling checks, keep-last, partition
columns) is built-in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stridelake.operators import fit_codec
from stridelake.operators.dedup import keep_last
from stridelake.schemas import FIT_MESSAGES, FIT_RECORDS, STORED_FIT_RECORDS
from stridelake.session import ship_package

_BATCH_ROWS = 65536


def decoded_schema(kinds: Sequence[str]) -> T.StructType:
    """``path, activity_id, pos``, a struct for each kind, of which one is set, and ``reason``."""
    schema = T.StructType().add("path", T.StringType()).add("activity_id", T.LongType()).add("pos", T.IntegerType())
    for kind in kinds:
        schema = schema.add(kind, FIT_MESSAGES[kind])
    return schema.add("reason", T.StringType())


def _decode(path: str, content: bytes, schema: pa.Schema) -> pa.Table:
    """The messages of one object, or one row with the reason why there are none."""
    kinds, reason, parts = schema.names[3:-1], None, []
    activity_id = fit_codec.stem_id(path)
    if activity_id is None:
        reason = "bad_stem"
    else:
        try:
            found = fit_codec.messages(fit_codec.unwrap(content), kinds)
            parts = [_typed(path, activity_id, kind, rows, schema) for kind, rows in found.items() if len(rows)]
            reason = None if parts else f"no_{kinds[0]}s"
        except fit_codec.FitError as failure:
            reason = failure.reason
        except Exception:  # also a value that does not fit its column
            reason = "bad_file"
    if reason is not None:
        return pa.Table.from_pylist([{"path": path, "activity_id": activity_id, "reason": reason}], schema)
    return pa.concat_tables(parts)


def _typed(path: str, activity_id: int, kind: str, rows: np.ndarray, schema: pa.Schema) -> pa.Table:
    fields = list(schema.field(kind).type)
    columns = rows.T if kind == "record" else rows.T[1:]
    values = [pa.array(c, mask=np.isnan(c)).cast(f.type) for c, f in zip(columns, fields)]
    known = {
        "path": pa.repeat(pa.scalar(path, pa.string()), len(rows)),
        "activity_id": pa.repeat(pa.scalar(activity_id, pa.int64()), len(rows)),
        "pos": pa.array(np.arange(len(rows), dtype=np.int32)),
        kind: pa.StructArray.from_arrays(values, fields=fields),
    }
    return pa.table([known[f.name] if f.name in known else pa.nulls(len(rows), f.type) for f in schema], schema)


def decode_objects(objects: DataFrame, kinds: Sequence[str] = ("record",)) -> DataFrame:
    """One row per decoded message of these kinds, ``(path, pos)`` giving its order among those of its
    kind, plus one row with a ``reason`` for every object that contributes none."""
    ship_package(objects.sparkSession)
    decoded = decoded_schema(kinds)
    schema = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in decoded])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                held.append(_decode(path.as_py(), content.as_py() or b"", schema))
                size += held[-1].num_rows
                if size >= _BATCH_ROWS:
                    yield from pa.concat_tables(held).combine_chunks().to_batches(_BATCH_ROWS)
                    held, size = [], 0
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches(_BATCH_ROWS)

    return objects.select("path", "content").mapInArrow(run, decoded)


def wall_clock_at(seconds: Column) -> Column:
    """Epoch seconds as a zone-less UTC wall clock."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()))


def records_from_decoded(decoded: DataFrame) -> DataFrame:
    """The ``fit_records`` table from decoded rows: per ``(activity_id, timestamp)`` the
    record last in ``(path, pos)`` order wins.  ``path`` stays, as the last column."""
    rows = decoded.where("record IS NOT NULL").select("path", "activity_id", "pos", "record.*")
    rows = rows.withColumn("timestamp", wall_clock_at(F.col("epoch_seconds")))
    rows = rows.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp")})
    latest = keep_last(rows, ["activity_id", "timestamp"], ["path", "pos"])
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in STORED_FIT_RECORDS.fields])


def fit_records_from_objects(objects: DataFrame) -> DataFrame:
    return records_from_decoded(decode_objects(objects)).select(*FIT_RECORDS.names)


def quarantine_from_decoded(decoded: DataFrame) -> DataFrame:
    """Objects that contribute no telemetry rows, each with its reason."""
    return decoded.where(F.col("reason").isNotNull()).select("path", "reason")


def fit_quarantine(objects: DataFrame) -> DataFrame:
    return quarantine_from_decoded(decode_objects(objects))
