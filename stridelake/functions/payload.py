"""Column expressions over raw JSON payloads: ids, dates, wall-clock times, canonical JSON.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The exact wall-clock form of start times in summaries.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

LISTING_FIELDS = T.StructType(
    [T.StructField("activityId", T.LongType()), T.StructField("startTimeLocal", T.StringType())]
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(payload: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON payload against a declared schema.

    A field whose JSON type does not fit its declared type is null (an ``activityId``
    declared BIGINT is null for ``"123"`` or ``1.5``); the other fields still parse.
    """
    return F.from_json(col_of(payload), schema)


def wall_clock(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp; any other text or an impossible
    date or time gives null.  Independent of the session time zone."""
    t = col_of(text)
    return F.when(t.rlike(WALL_CLOCK_PATTERN), t.try_cast(T.TimestampNTZType()))


def leading_date(text: Column | str) -> Column:
    """The date formed by the first ten characters, ``yyyy-MM-dd``; null when they are
    not a real date.  What follows them is not checked."""
    head = F.substring(col_of(text), 1, 10)
    return F.when(head.rlike(DATE_PATTERN), head.try_cast(T.DateType()))


def canonical_json(payload: Column | str) -> Column:
    """Canonical text of a JSON value: object keys sorted and numbers normalised, so two
    payloads equal as JSON values give the same text.  Strings are kept exactly."""
    return F.to_json(F.try_parse_json(col_of(payload)))


def payload_hash(payload: Column | str) -> Column:
    return F.sha2(canonical_json(payload), 256)


def epoch_millis_to_wall_clock(value: Column | str) -> Column:
    """Float epoch milliseconds, truncated to whole milliseconds, as a zone-less UTC
    wall clock; independent of the session time zone.  Times outside the years 1 to 9999
    are null."""
    millis = col_of(value).try_cast(T.LongType())
    millis = F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), millis)
    return F.timestamp_add("MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()))


def home_of(path: Column | str) -> Column:
    """The data root (home) of a bronze path: everything before ``/bronze/``."""
    return F.substring_index(col_of(path), "/bronze/", 1)


def two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")
