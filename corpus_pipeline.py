"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's ``docs``; ``folder`` holds the labels.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import bpe, near_duplicates, personal_data, quality_grades, source_mix
from stridelake.llm.queries import ratings, table
from stridelake.sinks.staging import staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic or poor than good."""
    model = quality_grades.fit_on_sample(docs, ratings(table(spark, folder, "labels")))
    return quality_grades.grade(docs, model, carry=COLUMNS).where("top_chance >= 0.5").select(COLUMNS)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each in ``_row``, written once so that it stays the same; ``doc_id`` may
    be null or repeated."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out all but the first document of each group of near copies, which share 80% of their word runs."""
    rows = numbered(docs)
    groups = near_duplicates.near_duplicates(rows, percent=80, key="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    rows = numbered(docs)
    spans = personal_data.personal_data(rows, key="_row").where("size(spans) > 0").withColumnRenamed("spans", "_spans")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(personal_data.masked(F.col("text"), F.col("_spans")))
    joined = rows.join(spans, "_row", "left").withColumn("text", text)
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their weights."""
    return source_mix.mixed_rows(docs.select(COLUMNS), source_mix.cycling_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids, as little-endian 32-bit integers."""
    encoded = bpe.encode(docs, bpe.load())
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
