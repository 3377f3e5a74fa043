"""Export of recorded tracks as GPX 1.1, one file for each activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.payload import parse
from stridelake.sinks.text_files import write_texts

NAMED_PAYLOAD = T.StructType([T.StructField("activityId", T.LongType()), T.StructField("activityName", T.VariantType())])
#: Characters that no XML 1.0 document may hold, not even escaped.
FORBIDDEN = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
#: The escaped forms of markup, and of characters that would change when read back or break the line.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\n": "&#10;", "\r": "&#13;"}
HEAD = (
    "<?xml version='1.0' encoding='UTF-8'?>"
    "<gpx version='1.1' creator='stridelake' xmlns='http://www.topografix.com/GPX/1/1'><trk>"
)


def activity_names(summary_items: DataFrame) -> DataFrame:
    """``activity_id, name`` by the last stored item of each activity; a name that is not a string is null."""
    parsed = summary_items.select("file_path", "item_pos", parse("payload", NAMED_PAYLOAD).alias("j"))
    raw = F.col("j.activityName")
    text = F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string"))
    named = parsed.where("j.activityId IS NOT NULL").select(
        F.col("j.activityId").alias("activity_id"),
        F.struct(F.regexp_replace(text, FORBIDDEN, "").alias("name")).alias("named"),
        F.struct("file_path", "item_pos").alias("version"),
    )
    return named.groupBy("activity_id").agg(F.max_by("named", "version")["name"].alias("name"))


def _escaped(text: Column) -> Column:
    for plain, escape in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return text


def _point(p: Column) -> Column:
    height = F.when(p["altitude"].isNotNull(), F.format_string("<ele>%.2f</ele>", p["altitude"]))
    return F.concat(
        F.format_string("<trkpt lat='%.8f' lon='%.8f'>", p["position_lat"], p["position_lon"]),
        F.coalesce(height, F.lit("")),
        F.lit("<time>"),
        F.replace(p["timestamp"].cast("string"), F.lit(" "), F.lit("T")),
        F.lit("Z</time></trkpt>"),
    )


def gpx_tracks(fit: DataFrame, names: DataFrame) -> DataFrame:
    """``activity_id, name, points, content`` for every activity with a located record.

    ``content`` is a whole GPX document in one line.  An activity holds a record a second at most, so its
    points fit in a row; they travel as numbers and become text after the shuffle."""
    located = fit.where("timestamp IS NOT NULL AND position_lon IS NOT NULL AND position_lat BETWEEN -90 AND 90")
    point = F.struct("timestamp", *[F.col(c).cast("double").alias(c) for c in ("position_lat", "position_lon", "altitude")])
    tracks = located.groupBy("activity_id").agg(F.sort_array(F.collect_list(point)).alias("track"))
    title = F.coalesce(F.concat(F.lit("<name>"), _escaped(F.col("name")), F.lit("</name>")), F.lit(""))
    return tracks.join(names, "activity_id", "left").select(
        "activity_id",
        "name",
        F.size("track").cast("bigint").alias("points"),
        F.concat(
            F.lit(HEAD), title, F.lit("<trkseg>"), F.array_join(F.transform("track", _point), ""), F.lit("</trkseg></trk></gpx>")
        ).alias("content"),
    )


def write_gpx(tracks: DataFrame, target: str) -> None:
    """One file ``activity_id=<id>/part-*.gpx`` below ``target`` for each activity.

    The CSV writer can name its files; a document in one line and without double quotes passes through it
    unchanged."""

    def write(rows: DataFrame, options: dict) -> None:
        writer = rows.write.partitionBy("activity_id").option("extension", "gpx").option("sep", "\x01").option("encoding", "UTF-8")
        writer.option("escapeQuotes", "false").options(**options).csv(target)

    write_texts(tracks.select("activity_id", "content"), ["activity_id"], "content", target, "gpx", write)
