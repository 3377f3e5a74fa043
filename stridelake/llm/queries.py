"""The operators with production settings, each over a whole table of a folder.

Every job takes ``(spark, folder)``; the folder holds ``documents.parquet`` and so on.
Token ids and texts are reported as digests, so that runs can be compared.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import (
    bpe,
    language_id,
    near_duplicates,
    personal_data,
    quality_grades,
    quality_rules,
    repeated_passages,
    source_mix,
    url_filter,
    vector_codes,
    vector_search,
)
from stridelake.sinks.staging import staged

#: Hosts and path prefixes that are accepted or rejected whatever their addresses look like.
URL_RULES = {
    "org/": True,
    "example.org/es/": False,
    "example.org/en/1": False,
    "com/fr/": True,
    "com/de/": False,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to source weights 1, 2, 3, repeating; nothing is taken over 3 times."""
    documents = table(spark, folder, "documents")
    mixed, _ = source_mix.mix(documents, source_mix.cycling_weights(documents), share=1.0, epochs=3)
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject the address of every page, by rule or else by character models."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, among all others."""
    return vector_search.largest_products(table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text as byte-level BPE tokens and decode the tokens again."""
    encoded = bpe.encode(table(spark, folder, "documents"), bpe.load(), decoded=True)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def found_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail and network addresses, card and telephone numbers in every text."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.FORMATS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has already."""
    return repeated_passages.remove_repeated(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Tell the language of every text; a quarter of the documents, by a checksum of their
    number, is held out of the learning to measure accuracy."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    told = language_id.identify(documents, language_id.fit(documents.where(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85% of their 5-word shingles; one of each group is kept."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85)


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every text by plain rules and compare its n-grams with trusted texts."""
    return quality_rules.judge(table(spark, folder, "documents"))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 toxic, 1 poor, 2 good."""
    worth = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 1, 2).when(F.col("quality") == 0, 1)
    return labels.select("doc_id", worth.alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document by a model of the labelled ones; keep those more likely good than not."""
    documents = table(spark, folder, "documents")
    model = quality_grades.fit_on_sample(documents, ratings(table(spark, folder, "labels")))
    graded = quality_grades.grade(documents, model)
    return graded.withColumn("kept", F.col("top_chance") >= 0.5)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every vector to 16 bytes, and sum up what is lost for each label."""
    vectors = table(spark, folder, "embeddings")
    codebooks = vector_codes.fit(vectors)
    codes = staged(vector_codes.encode(vectors, codebooks, carry=["label"]), "codes")
    lost = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(lost, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
