"""Rules for the quality of texts, and a comparison with trusted texts.

Plain rules catch short and repetitive texts.  The others are judged by hashed word
n-grams: how much likelier they are among trusted texts than in the whole corpus, per
n-gram.  All of it is DataFrame work.  The counts are a table with a row for each n-gram,
so they stay apart however large the corpus is.  N-grams take several times the room of
their texts and are compared in ranges of their hashes, one after the other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.sinks.staging import shuffles_removed, staged

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8


def _spaced(text: Column) -> Column:
    """The text with a plain space for every white-space character."""
    for code in range(9, 14):
        text = F.replace(text, F.lit(chr(code)), F.lit(" "))
    return text


def word_hashes(text: Column) -> Column:
    hashes = F.transform(F.split(_spaced(text), " "), lambda w: F.xxhash64(w))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _paired(hashes: Column, step: int) -> Column:
    """The hash of each entry with the one ``step`` places later."""
    n = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(step + 1), n), lambda x, y: F.xxhash64(x, y))


def _settled(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once for each row.

    A plain column would be merged into later filters, and there into functions over its
    own elements, which work it out anew for every element.  A generator stops that."""
    return rows.select("*", F.inline_outer(F.array(F.struct(value.alias(name)))))


def _same(placed: Column, i: Column, j: Column) -> Column:
    return F.get(placed, i)["h"] == F.get(placed, j)["h"]


def _places_of_repeats(placed: Column) -> Column:
    """The places, in order, of the entries of sorted (hash, place) pairs with an equal neighbour."""
    last = F.size(placed) - 1
    twice = F.filter(
        placed, lambda x, i: ((i > 0) & _same(placed, i, i - 1)) | ((i < last) & _same(placed, i, i + 1))
    )
    return F.array_sort(F.transform(twice, lambda x: x["i"]))


def _covered(places: Column) -> Column:
    """Words covered by the windows at these places: each adds what the one before left open."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("at"))
    seen = F.aggregate(
        places,
        start,
        lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["at"])).alias("n"), at.alias("at")),
    )
    return seen["n"]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows_placed(pairs: Column) -> Column:
    """Sorted (hash, place) pairs of the runs of 8 words, if two of them are equal, else null."""

    def placed(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), pairs)

    # equal runs of 8 words have equal runs of 4, which few texts repeat
    fours = _paired(pairs, 2)
    return F.when(F.size(F.array_distinct(fours)) < F.size(pairs) - 2, _once(_paired(fours, 4), placed))


def measure(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, _row``, the rules' figures and ``grams``, the different hashed n-grams of one and two words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of markup and
    junk; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``,
    words inside a run of 8 words that occurs twice or more.  A null text counts as empty.
    Rows that share ``_row`` have the same key and text.
    """
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(key), text.alias("_text")).withColumn("_row", F.xxhash64(key, "_text"))
    rows = _settled(rows, "_words", word_hashes(F.col("_text")))
    rows = _settled(rows, "_pairs", _paired(F.col("_words"), 1))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    repeated = _once(_windows_placed(F.col("_pairs")), lambda placed: _covered(_places_of_repeats(placed)))
    return rows.select(
        key,
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - F.regexp_count("_text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _once(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_distinct(F.concat("_words", "_pairs")).alias("grams"),
    )


def fails_rules() -> Column:
    """Under 20 words, or over 30% of the words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def looks_trusted() -> Column:
    """Texts that stand for the target when no curated set is named: long enough, without
    junk characters or repeated lines."""
    return (F.col("n_words") >= 50) & (F.col("n_symbols") + F.col("n_dup_lines") == 0)


def summed_ratios(grams: DataFrame, share: float) -> DataFrame:
    """``_text, total, n``: the sum of the log ratios of a text's n-grams, and their number.

    ``grams`` has ``_text, gram`` for all n-grams to compare; ``_text`` is odd for trusted texts.
    ``share`` is that of trusted texts in all n-grams.  The text itself is left out of the counts; an
    n-gram that no other text has is as likely in both and adds 0."""
    grams = grams.repartition("gram")  # once, for the counts and for the texts that look them up
    trusted = F.col("_text").bitwiseAND(F.lit(1))
    counts = grams.groupBy("gram").agg(F.sum(trusted).alias("trusted"), F.count("*").alias("texts")).where("texts > 1")
    ratio = F.log((F.col("trusted") - trusted + share) / (F.col("texts") * share))
    return (
        grams.join(counts.hint("shuffle_hash"), "gram", "left")
        .groupBy("_text")
        .agg(F.sum(F.coalesce(ratio, F.lit(0.0))).alias("total"), F.count("*").alias("n"))
    )


def mean_ratios(measured: DataFrame, share: float, ranges: int) -> DataFrame:
    """``_text, mean``: the mean log ratio of every text's n-grams.

    All n-grams take several times the room of the texts, so they are compared in ``ranges`` of
    their hashes, one after the other, and what Spark shuffled for one range is removed before the next."""
    grams = measured.select("_text", F.explode_outer("grams").alias("gram")).where("gram IS NOT NULL")
    with shuffles_removed(measured.sparkSession):
        parts = [
            staged(summed_ratios(grams.where(F.pmod("gram", F.lit(ranges)) == i), share), "ratios") for i in range(ranges)
        ]
    return reduce(DataFrame.unionByName, parts).groupBy("_text").agg((F.sum("total") / F.sum("n")).alias("mean"))


def judge(
    documents: DataFrame,
    trusted: Column | None = None,
    threshold: float = -0.05,
    key: str = "doc_id",
    text: str = "text",
    ranges: int = 5,
) -> DataFrame:
    """The figures of ``measure`` with ``base_failed``, ``score`` and ``kept`` for every document.

    ``score`` is the mean log ratio of a text's different n-grams, counted over all other texts
    (0 without any n-gram or trusted text); a text is kept if it passes the plain rules and scores
    ``threshold`` or more.  The default keeps about 98 of 100 texts labelled as good, and hardly
    any with much markup.  ``trusted`` is a condition on the figures.  Repeated rows are judged each;
    other columns are left out.  More ``ranges`` of n-grams take less disk and more time.
    """
    trusted = F.coalesce(looks_trusted() if trusted is None else trusted, F.lit(False))
    measured = measure(documents, key, text)
    marked = F.shiftleft("_row", 1).bitwiseOR(trusted.cast("long"))
    measured = measured.withColumn("_text", marked).drop("_row")
    figures = staged(measured.withColumn("_n", F.size("grams")).drop("grams"), "figures")
    is_trusted = F.col("_text").bitwiseAND(F.lit(1)) == 1
    share = figures.agg(F.sum(F.when(is_trusted, F.col("_n")).otherwise(0)) / F.greatest(F.sum("_n"), F.lit(1))).first()[0]
    score = F.lit(0.0)
    if share:
        figures = figures.join(mean_ratios(measured, share, ranges), "_text", "left")
        score = F.coalesce("mean", score)
    return (
        figures.withColumn("score", score)
        .withColumn("base_failed", fails_rules())
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .drop("_text", "_n", "mean")
    )
