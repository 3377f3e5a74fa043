"""Inventory of the fields that stored raw payloads hold."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.payload import leading_date

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def fields_of(payload: str | None) -> Counter:
    """How often each ``(field, JSON type)`` occurs in a payload; nothing unless it is an object."""
    try:
        value = json.loads(payload or "")
    except (ValueError, RecursionError):
        return Counter()
    found, open_ = Counter(), [("", value)] if isinstance(value, dict) else []
    while open_:
        name, value = open_.pop()
        inner = [(f"{name}[]", v) for v in value] if isinstance(value, list) else []
        if isinstance(value, dict):
            inner = [(f"{name}.{k}" if name else k, v) for k, v in value.items()]
        found.update((n, _TYPES[type(v)]) for n, v in inner)
        open_ += [(n, v) for n, v in inner if isinstance(v, (dict, list))]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (category, field, kind, n, day)
            for category, day, payload in zip(*(batch[c].to_pylist() for c in ("category", "day", "payload")))
            for (field, kind), n in fields_of(payload).items()
        ]
        columns = list(zip(*rows)) if rows else [()] * 5
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.date32()]
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["category", "field", "json_type", "n", "day"]
        )


def payload_field_inventory(items: dict[str, DataFrame]) -> DataFrame:
    """One row per category, field and JSON type, with how many values and items have it and the
    first and last day of their files.  ``items`` maps a category to its stored items."""
    day = leading_date(F.regexp_replace(F.regexp_extract("file_path", r"year=\d+/month=\d+/day=\d+", 0), r"/?[a-z]+=", "-").substr(2, 10))
    parts = [rows.select(F.lit(name).alias("category"), day.alias("day"), "payload") for name, rows in items.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    counted = rows.mapInArrow(_count, "category string, field string, json_type string, n long, day date")
    return counted.groupBy("category", "field", "json_type").agg(
        F.sum("n").alias("occurrences"), F.count("*").alias("items"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
