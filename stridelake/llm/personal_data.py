"""Finding personal data by formats, and by the contexts that such data keeps.

Addresses and numbers with a firm format are the seeds.  The word before a number
and its count of digits make a lexical pattern.  Patterns and the numbers found
in them form a graph: a pattern is good if most of its numbers are proven, and a number is
proven if it is a seed or a good pattern finds it.  Words that mostly stand elsewhere, such as
"the", make no pattern.  Once no more numbers get proven, good patterns mark further numbers that
no format matches, such as a telephone number without its plus sign.

All of it is DataFrame work.  Texts are read for their matches and to count their words; what
follows works on one short row for each match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.sinks.staging import staged

#: Kinds in their order, with the format of each.  Possessive quantifiers and the condition on
#: where a match starts keep the work linear in the text and do not change what matches.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Numbers of any format, which patterns may mark.
_NUMBER = r"[0-9]++(?:[\x20().-]{1,2}[0-9]++)*+"
_KINDS = [*FORMATS, "number"]
#: A word makes patterns if seeds follow it in this share of the places where it stands.
CLOSE = 0.01


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern, with the length and the end of the text before each."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(
        F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("value")), F.lit(1), F.size(found)),
        lambda m, i: F.struct(
            F.lit(_KINDS.index(kind)).alias("kind"),
            i.alias("i"),
            F.length(m["gap"]).alias("gap"),
            F.right(m["gap"], F.lit(40)).alias("before"),
            m["value"].alias("value"),
        ),
    )


def find_matches(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``row, <key>, kind, value, before, start, end`` for every match; a text without any has one
    row of nulls.  ``row`` tells rows with equal keys apart."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key), body.alias("_text"))
    none = F.array().cast("array<struct<kind:int,i:int,gap:int,before:string,value:string>>")
    digits = F.regexp_like("_text", F.lit("[0-9]"))
    parts = [
        F.when(F.contains("_text", F.lit("@")) if kind == "email" else digits, _matches(F.col("_text"), kind, pattern))
        for kind, pattern in [*FORMATS.items(), ("number", _NUMBER)]
    ]
    found = rows.select("row", key, F.explode_outer(F.concat(*[F.coalesce(p, none) for p in parts])).alias("m"))
    found = staged(found.select("row", key, "m.*"), "matches")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return found.select("row", key, "kind", "value", "before", (end - F.length("value")).alias("start"), end.alias("end"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if over 9; the sum ends in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """What a format leaves open: parts of an address up to 255, counts of digits, the check digit."""
    digits = _digits(value)
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (
        F.when(kind == 0, True)
        .when(kind == 1, small)
        .when(kind == 2, F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == 3, F.length(digits).between(10, 15))
        .otherwise(False)
    )


def word_counts(documents: DataFrame, text: str) -> DataFrame:
    """``word, n`` over all texts, in lower case."""
    words = F.regexp_extract_all(F.lower(F.col(text).cast("string")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _proven(links: DataFrame) -> int:
    return links.where("proven = 1").count()


def marked_numbers(matches: DataFrame, words: DataFrame, confidence: float, support: int) -> DataFrame:
    """``row, kind, start, end`` of numbers that no format matches but good patterns find.

    ``matches`` has a column ``valid``; ``words`` are the counts of all words.  A pattern needs
    ``support`` different seeds, and ``confidence`` is the least share of proven numbers among all
    that it finds, counting one more that is not.  A number is never proven by a pattern that
    needs it to become good.  Proof is passed on until no further number is proven.
    """
    word = F.lower(F.regexp_extract("before", r"([\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 1))
    told = matches.where("kind > 0 AND (valid OR kind = 4)").select(
        "row", "kind", "start", "end", word.alias("word"), _digits(F.col("value")).alias("digits"), "valid"
    )
    told = staged(told.where((F.length("digits") >= 7) & (F.length("digits") <= 19) & (F.col("word") != "")), "numbers")
    seeds = told.where("valid").select("row", F.col("start").alias("_start"), F.col("end").alias("_end"))
    loose = told.where("NOT valid").join(seeds, "row", "left")
    loose = loose.groupBy("row", "start", "end", "word", "digits").agg(
        F.bool_or((F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end"))).alias("covered")
    )
    loose = loose.where("covered IS NULL OR NOT covered").drop("covered").withColumn("size", F.length("digits"))

    near = told.where("valid").groupBy("word").agg(F.count("*").alias("near"))
    close = near.join(words, "word").where(F.col("near") >= CLOSE * F.col("n")).select("word")
    known = told.where("valid").join(staged(close, "close-words"), "word", "left_semi")
    known = known.select("kind", "word", "digits", F.lit(1).alias("proven"), F.lit(1).alias("seed"))
    pairs = known.select("kind", "word", F.length("digits").alias("size")).distinct()
    unseen = loose.select("word", "digits", "size").distinct().join(pairs, ["word", "size"])
    links = known.distinct().select("kind", "word", F.length("digits").alias("size"), "digits", "proven", "seed")
    links = staged(
        links.unionByName(unseen.select("kind", "word", "size", "digits", F.lit(0).alias("proven"), F.lit(0).alias("seed"))),
        "pattern-graph",
    )
    pattern = ["kind", "word", "size"]
    proven, before = _proven(links), None
    while proven != before:
        patterns = links.groupBy(*pattern).agg(
            (F.sum("proven") / (F.count("*") + 1)).alias("worth"), F.sum("seed").alias("seeds")
        )
        good = patterns.where((F.col("worth") >= confidence) & (F.col("seeds") >= support))
        numbers = links.join(good, pattern).select("kind", "digits", F.lit(1).alias("found")).distinct()
        links = links.join(numbers, ["kind", "digits"], "left").withColumn("proven", F.greatest("proven", F.coalesce("found", F.lit(0))))
        links = staged(links.select(*pattern, "digits", "proven", "seed"), "pattern-graph")
        proven, before = _proven(links), proven
    kinds = good.groupBy("word", "size").agg(F.max_by("kind", F.struct("worth", -F.col("kind"))).alias("kind"))
    return loose.join(kinds, ["word", "size"]).select("row", "kind", "start", "end")


def personal_data(
    documents: DataFrame, confidence: float = 0.8, support: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``<key>, spans`` for every document: ``start, kind, end, base`` in code points, end excluded,
    by start and then kind.

    ``base`` tells matches of a format from numbers marked by patterns.  A null text counts
    as empty and has no spans.  Repeated rows are searched each; other columns are not read.
    """
    matches = find_matches(documents, key, text)
    matches = staged(matches.withColumn("valid", F.coalesce(is_valid(F.col("kind"), F.col("value")), F.lit(False))), "found")
    base = matches.where("valid").select("row", "kind", "start", "end", F.lit(True).alias("base"))
    marked = marked_numbers(matches, word_counts(documents, text), confidence, support).withColumn("base", F.lit(False))
    spans = base.unionByName(marked).withColumn("span", F.struct("start", "kind", "end", "base"))
    every = matches.select("row", key, F.lit(None).cast(spans.schema["span"].dataType).alias("span"))
    keyed = every.unionByName(spans.select("row", F.lit(None).cast(matches.schema[key].dataType).alias(key), "span"))
    gathered = keyed.groupBy("row").agg(F.max(key).alias(key), F.array_sort(F.collect_list("span")).alias("spans"))
    named = F.transform(
        "spans",
        lambda s: F.struct(
            s["start"].alias("start"),
            F.element_at(F.array(*[F.lit(k) for k in FORMATS]), s["kind"] + 1).alias("kind"),
            s["end"].alias("end"),
            s["base"].alias("base"),
        ),
    )
    return gathered.select(key, named.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the later
    one replaces what the earlier ones left."""
    until = F.transform(
        spans, lambda s, i: F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda p: p["end"])), F.lit(0))
    )
    pieces = F.zip_with(
        spans,
        until,
        lambda s, at: F.concat(
            F.substr(text, (at + 1).cast("int"), F.greatest(s["start"] - at, F.lit(0)).cast("int")), F.lit("["), s["kind"], F.lit("]")
        ),
    )
    rest = F.substr(text, (F.array_max(F.transform(spans, lambda s: s["end"])) + 1).cast("int"))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)
