"""Export of stored items as JSON day files: one JSON array per file, in item order.

The export is a keyed aggregation per ``file_path`` (a day file holds one day of
one home); each file's content is written as one text object under its home,
category, year, month and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.sinks.text_files import write_texts


def day_file_contents(items: DataFrame) -> DataFrame:
    """``(file_path, content)``: the JSON array of each file's payloads in item order."""
    grouped = items.groupBy("file_path").agg(F.sort_array(F.collect_list(F.struct("item_pos", "payload"))).alias("s"))
    content = F.concat(F.lit("["), F.array_join(F.transform("s", lambda x: x["payload"]), ","), F.lit("]"))
    return grouped.select("file_path", content.alias("content"))


def write_day_files(contents: DataFrame, target: str) -> None:
    """Write one text object per day file below ``target`` as
    ``home=<home>/category=<category>/year=YYYY/month=MM/day=DD/part-*.txt``."""
    pattern = r"^(.*)/bronze/([^/]+)/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)\.json$"
    located = contents.select(
        F.regexp_extract("file_path", pattern, 1).alias("home"),
        F.regexp_extract("file_path", pattern, 2).alias("category"),
        F.regexp_extract("file_path", pattern, 3).alias("year"),
        F.regexp_extract("file_path", pattern, 4).alias("month"),
        F.regexp_extract("file_path", pattern, 5).alias("day"),
        F.col("content").alias("value"),
    )
    keys = ["home", "category", "year", "month", "day"]

    def write(rows: DataFrame, options: dict) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**options)
        writer.partitionBy(*keys).text(target)

    write_texts(located, keys, "value", target, "txt", write)
