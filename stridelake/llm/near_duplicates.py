"""Finding near-duplicate documents: circulant MinHash, bands and exact comparison.

A document is its set of word shingles.  One permutation scatters the shingles, a second
one, shifted by 0, 1, 2, ..., gives every coordinate of the signature.  Documents whose
signatures agree on a whole band are candidates; a link is made only after comparing
the full sets.

Equal sets are merged first, so copies never meet each other.  In a group of near
copies, the document with the most company in all its bands is the hub, most likely the
original.  A group is compared where its sets are, in blocks of bounded size: all
with the hub first, then only pairs that this has not joined and whose signatures allow
a link.  Only links leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.words import batches_of_bytes, hashed_words, mix, rolling
from stridelake.operators.components import components
from stridelake.session import ship_package
from stridelake.sinks.staging import staged

SHINGLE = 5
#: Coordinates in a band, and the chance that a pair just similar enough shares no band.
ROWS, MISSED = 4, 5e-7
#: Documents of one group that a task compares with as many others at once.
BLOCK = 500
FILTER_BITS = 1 << 26


def shingle_sets(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The distinct shingle hashes of each text, sorted; a text shorter than a shingle is one."""
    for part in batches_of_bytes(batch, text):
        words, starts = hashed_words(part.column(text), lower=True)
        sets = []
        for start, end in zip(starts, starts[1:]):
            sets.append(np.unique(rolling(words[start:end], min(SHINGLE, max(1, int(end - start))))))
        yield part, sets


def bands_for(percent: int) -> int:
    """The fewest bands that miss a pair sharing ``percent`` of its union as seldom as ``MISSED``."""
    alike = (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1


def signatures(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One row per set (none may be empty): the least value of each shifted permutation."""
    scattered = mix(np.concatenate(sets) ^ np.uint64(0x5851F42D4C957F2D))
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), bands * ROWS), np.uint64)
    for shift in range(bands * ROWS):
        out[:, shift] = np.minimum.reduceat(mix(scattered + np.uint64(shift)), starts)
    return out


def sketch(
    documents: DataFrame, key: str, text: str, bands: int, sign: Callable[[list[np.ndarray], int], np.ndarray] = signatures
) -> DataFrame:
    """``id, n, set_a, set_b, bands, bytes``: set size, a 128-bit hash of the set, the hash of each
    band and a byte of each coordinate that ``sign`` gives.  For a text without words all but ``n`` is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in shingle_sets(batch, text):
                rows = [{"id": i, "n": len(s)} for i, s in zip(part.column(key).to_pylist(), sets)]
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    found = sign([sets[i] for i in full], bands)
                    hashed = mix(found.reshape(-1, bands, ROWS) + np.arange(bands * ROWS, dtype=np.uint64).reshape(bands, ROWS))
                    hashed = hashed.sum(axis=2).astype(np.int64)
                    small = (mix(found) >> np.uint64(56)).astype(np.uint8)
                    for i, band, byte in zip(full, hashed, small):
                        rows[i] |= {
                            "set_a": int(sets[i].sum().astype(np.int64)),
                            "set_b": int(mix(sets[i]).sum().astype(np.int64)),
                            "bands": band.tolist(),
                            "bytes": byte.tobytes(),
                        }
                yield pa.RecordBatch.from_pylist(rows, schema)

    ship_package(documents.sparkSession)
    schema = pa.schema(
        {"id": pa.int64(), "n": pa.int64(), "set_a": pa.int64(), "set_b": pa.int64(), "bands": pa.list_(pa.int64()), "bytes": pa.binary()}
    )
    wanted = documents.select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias(text))
    return wanted.mapInArrow(run, "id long, n long, set_a long, set_b long, bands array<long>, bytes binary")


def band_members(classes: DataFrame) -> DataFrame:
    """``band, id, company`` for bands shared by two sets or more; ``company`` is the size of all
    bands that a set is in."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(bands.join(sizes, "band"), "bands")
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    return members.join(company, "id")


def key_filter(ids: DataFrame) -> np.ndarray:
    """A bit for each hash of the ids: a filter of fixed size, which lets some others pass."""
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = ids.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(pmod(xxhash64(id), 64) as int)))").alias("bits"))
    found, bits = words.toArrow(), np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits


def full_sets(documents: DataFrame, ids: DataFrame, key: str, text: str) -> DataFrame:
    """``id, shingles``, the set as sorted 64-bit integers, of the given documents and of those
    that pass the filter with them.  Texts stay where they are read."""
    shared = documents.sparkSession.sparkContext.broadcast(key_filter(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["slot"].to_numpy()
            wanted = (shared.value[slots >> 6] >> (slots & 63)) & 1
            for part, sets in shingle_sets(batch.filter(pa.array(wanted == 1)), "text"):
                yield pa.record_batch([part["id"], pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "shingles"])

    named = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id IS NOT NULL")
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("slot")
    return named.select("id", "text", slot).mapInArrow(run, "id long, shingles binary")


def least_agreement(percent: int, bands: int) -> int:
    """The number of equal coordinates that linked sets fall short of once in a million times."""
    n, p, below = bands * ROWS, percent / 100, 0.0
    for k in range(n + 1):
        below += math.comb(n, k) * p**k * (1 - p) ** (n - k)
        if below > 1e-6:
            return k
    return n


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def links_of(rows: pa.Table, percent: int, least: int) -> pa.RecordBatch:
    """Links that join all linked documents of one block, or between two blocks, of a hub's group."""
    ids, own = rows["id"].to_numpy(), rows["own"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    sketches = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(len(ids), -1)
    n, joined = np.array(list(map(len, sets))), np.arange(len(ids))
    hub = int(np.flatnonzero(ids == rows["hub"][0].as_py())[0])
    block, other = rows["block"][0].as_py(), rows["other"][0].as_py()
    found = []

    def link(i: int, others: np.ndarray) -> None:
        others = others[joined[others] != joined[i]]
        others = others[100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])]
        for j in others[(sketches[others] == sketches[i]).sum(axis=1) >= least].tolist():
            if joined[i] != joined[j] and similar(sets[i], sets[j], percent):
                joined[joined == joined[j]] = joined[i]
                found.append((ids[i], ids[j]))

    link(hub, np.arange(len(ids)))
    left, right = np.flatnonzero(own == block), np.flatnonzero(own == other)
    for i in left.tolist():
        link(i, right[right > i] if block == other else right)
    a, b = zip(*found) if found else ((), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def group_links(members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links within the groups of hubs (``hub, id, size, bytes, shingles``).

    Large groups are dealt into blocks, and each task sees one block or a pair of them,
    always with the hub."""
    least = least_agreement(percent, bands_for(percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["hub", "block", "other"]):
            yield links_of(group, percent, least)

    last = F.ceil(F.col("size") / BLOCK).cast("int") - 1
    own = F.pmod(F.xxhash64("id"), last + 1).cast("int")
    pair = lambda a, b: F.struct(F.least(a, b).alias("block"), F.greatest(a, b).alias("other"))
    with_all = F.transform(F.sequence(F.lit(0), last), lambda b: pair(b, own))
    every = F.flatten(F.transform(F.sequence(F.lit(0), last), lambda a: F.transform(F.sequence(a, last), lambda b: pair(a, b))))
    pairs = F.explode(F.when(F.col("id") == F.col("hub"), every).otherwise(with_all)).alias("pair")
    dealt = members.select("hub", "id", "bytes", "shingles", own.alias("own"), pairs)
    dealt = dealt.select("hub", "id", "bytes", "shingles", "own", "pair.block", "pair.other")
    spread = dealt.repartition("hub", "block", "other").sortWithinPartitions("hub", "block", "other")
    return spread.mapInArrow(run, "a long, b long")


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys in sorted batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        columns = [table[k].to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        starts = [0, *change.tolist()]
        for start, end in zip(starts, starts[1:]):
            yield table.slice(start, end - start).combine_chunks()
        held = table.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held.combine_chunks()


def near_duplicates(documents: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_shingles, component_id, kept`` for every document.

    Documents are linked if their sets of 5-word shingles share ``percent`` of their union;
    letters A-Z count as lower case.  ``component_id`` is the smallest key that links lead to, and
    the document with that key is kept.  A null text, or one without words, has no
    shingles and is linked with nothing.  Keys are integers; a document without one stands alone and is
    kept.  Other columns are not read.
    """
    return grouped(sketch(documents, key, text, bands_for(percent)), documents, percent, key, text)


def grouped(sketches: DataFrame, documents: DataFrame, percent: int, key: str, text: str) -> DataFrame:
    """The documents by the links between them, from their sketches; see ``near_duplicates``."""
    sketches = staged(sketches, "sketches")
    sets = sketches.where("n > 0 AND id IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("id").alias("id"))
    sets = staged(sets, "sets")
    classes = sets.join(sketches.drop("set_a", "set_b"), "id").dropDuplicates(["id"])
    members = staged(band_members(classes), "members")

    hubs = members.groupBy("band").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("hub"))
    around = staged(members.join(hubs, "band").select("hub", "id").distinct(), "groups")
    sizes = around.groupBy("hub").agg(F.count("*").alias("size"))
    full = full_sets(documents, around.select("id").distinct(), key, text)
    details = around.join(sizes, "hub").join(classes.select("id", "bytes"), "id").join(full, "id")
    found = components(group_links(details, percent))
    named = sets.join(found, sets["id"] == found["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id")
    )
    joined = sketches.join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return joined.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
