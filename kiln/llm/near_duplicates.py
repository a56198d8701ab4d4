"""Near-duplicate documents by SuperMinHash signatures.

Signatures are cut into bands; documents with an equal band are candidates. In each
such bucket every member is compared with one member drawn at random, so a bucket of
n documents costs n comparisons. Since near copies meet in many buckets, they meet many
different members. Members left in different groups are then paired by their rarest
shingles, which large groups that merely resemble each other don't share. Candidates are
confirmed on their full shingle sets, and confirmed links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import BLANKS, UPPER
from kiln.session import new_work_dir
from kiln.tables import read_table

SKETCH = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>"
FULL = np.uint64(1 << 63)
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
BLANK_BYTES = np.isin(np.arange(256), list(BLANKS.encode()))
BYTE_VALUES = np.arange(1, 257, dtype=np.uint64)
BYTE_VALUES[list(UPPER.encode())] = BYTE_VALUES[list(UPPER.lower().encode())]


@dataclass(frozen=True)
class Matching:
    """``words`` per shingle, the least Jaccard similarity in percent, and the shape of the signature.

    With 40 bands of 5 values, two sets at 80 percent share no band once in ten million pairs.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def super_min_hash(elements: np.ndarray, size: int) -> np.ndarray:
    """The signature of a set of 64-bit hashes; ``size`` must be prime.

    Each element visits all places of the signature in an order of its own, its
    step ``j`` offering a value between j and j + 1. As a later step can't
    improve a place that is already filled, the walk ends once all are.
    """
    signature = np.full(size, FULL)
    x = elements.astype(np.uint64, copy=False)
    base = _mixed(x + np.uint64(0x9E3779B97F4A7C15))
    first = (base >> np.uint64(32)) % np.uint64(size)
    stride = (base & np.uint64(0xFFFFFFFF)) % np.uint64(size - 1) + np.uint64(1)
    step = 0
    while step < size:
        count = min(size - step, max(1, 3 * size // len(x)))
        j = np.arange(step, step + count, dtype=np.uint64)[:, None]
        place = (first + j * stride) % np.uint64(size)
        value = (j << np.uint64(32)) | (_mixed(base + j * np.uint64(0xD1342543DE82EF95)) >> np.uint64(32))
        np.minimum.at(signature, place.ravel(), value.ravel())
        step += count
        if signature.max() < np.uint64(step << 32):
            break
    return signature


def _prime_from(n: int) -> int:
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def word_hashes(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, start)`` of every word in UTF-8 bytes, A-Z read as a-z; no word crosses a row's start.

    A word's hash is the difference of two running sums of byte times power of an odd
    number, divided by the power at its start; all arithmetic is modulo 2 ** 64.
    """
    inside = ~BLANK_BYTES[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[row_starts] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    up, down = (np.cumprod(np.where(np.arange(len(data) + 1) > 0, np.uint64(base), np.uint64(1)))
                for base in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:-1], dtype=np.uint64)))
    return _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def text_shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its distinct runs of ``words`` words; a shorter text is one run, a blank one none.

    Texts are hashed together in blocks of about ``BLOCK`` bytes; a longer text is a block of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        first = last
        if not bounds[-1]:
            yield from [np.zeros(0, np.uint64)] * (len(bounds) - 1)
            continue
        start = offsets[last] - bounds[-1]
        hashes, at = word_hashes(data[start:offsets[last]], bounds)
        edges = np.searchsorted(at, bounds)
        stop = np.repeat(edges[1:], np.diff(edges))
        index = np.arange(len(hashes))
        runs = hashes.copy()
        for j in range(1, words):
            following = np.append(hashes, np.zeros(j, np.uint64))[j:]
            runs = _mixed(runs * np.uint64(BASE) + np.where(index + j < stop, following, np.uint64(0)))
        for low, high in zip(edges[:-1], edges[1:]):
            yield np.unique(runs[low:max(high - words + 1, min(low + 1, high))])


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``shingles``, the hashes of its distinct runs of ``words`` words."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(text_shingles(batch["text"], words))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, values)],
                                             names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sets, "doc_id long, shingles array<long>")


def sketches(docs: DataFrame, how: Matching) -> DataFrame:
    """Per document its set's size, a digest of the whole set, and one hash for each band of its signature."""
    size = _prime_from(how.bands * how.rows)
    salt = np.arange(1, how.bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def band_hashes(x: np.ndarray) -> np.ndarray:
        if not len(x):
            return np.zeros(0, np.int64)
        key = salt
        for column in super_min_hash(x, size)[:how.bands * how.rows].reshape(how.bands, how.rows).T:
            key = _mixed(key ^ column) + salt
        return key.view(np.int64)

    def digest(x: np.ndarray, seed: int) -> int:
        return int(_mixed(x ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(x), digest(x, 0), digest(x, 0xA5A5A5A5A5A5A5A5), band_hashes(x))
                    for x in text_shingles(batch["text"], how.words)]
            sizes, digests, digests2, bands = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, digests, digests2)),
                 pa.array(bands, pa.list_(pa.int64()))], names=[c.split()[0] for c in SKETCH.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, SKETCH)


def connected_groups(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, group)`` for every end of ``edges`` (a, b), the group being its smallest node.

    Each round takes the smallest label among the neighbours and then that label's own label,
    so long chains shrink by half. Rounds are written to ``folder``, which cuts their lineage.
    """
    spark = edges.sparkSession
    edges.select("a", "b").union(edges.select("b", "a")).distinct().write.parquet(f"{folder}/both")
    both = spark.read.parquet(f"{folder}/both")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")) \
        .select("node", F.least("node", "least").alias("group"), F.lit(True).alias("changed"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/labels{step}")
        labels = spark.read.parquet(f"{folder}/labels{step}")
        if labels.filter("changed").isEmpty():
            return labels.select("node", "group")
        step += 1
        near = both.join(labels.select(F.col("node").alias("b"), "group"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("low"))
        labels = lower.join(labels.select(F.col("node").alias("low"), F.col("group").alias("lowest")), "low") \
            .select("node", F.least("low", "lowest").alias("group"), (F.least("low", "lowest") != F.col("old")).alias("changed"))


def with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` with the group of either end as group_a and group_b; a node without links is its own group."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("group").alias(f"group_{end}")), end, "left") \
            .withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    return pairs


def joined_groups(groups: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``groups`` after further ``links`` (a, b). Whole groups are linked, so their members are not walked again."""
    edges = with_groups(links, groups).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).filter("a != b")
    joined = connected_groups(edges, folder)
    known = groups.join(joined.select(F.col("node").alias("group"), F.col("group").alias("lower")), "group", "left") \
        .select("node", F.coalesce("lower", "group").alias("group"))
    known.union(joined.join(groups, "node", "left_anti")).write.parquet(f"{folder}/all")
    return groups.sparkSession.read.parquet(f"{folder}/all")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def side(name):
        return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))

    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b") \
        .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both")) \
        .filter(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("a", "b")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """One row per set and ``key``, the rarest shingles of ``sets`` (doc_id, group, shingles).

    ``place`` is the number of rarer shingles in the set. Two sets that are ``percent`` similar
    share a key. This holds for any order of the shingles; by rarity, sets that share only common
    passages have no key in common.
    """
    shingles = sets.select("doc_id", "group", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("key"))
    counts = shingles.groupBy("key").agg(F.count("*").alias("sets"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("sets", "key")) - 1
    return shingles.join(counts, "key").select("key", "doc_id", "group", "n", place.alias("place")) \
        .filter(100 * (F.col("n") - F.col("place")) >= percent * F.col("n"))


def pairs_between_groups(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different groups that may be ``percent`` similar, from their rarest shingles.

    Under each key only the sets outside its largest group look for partners, so a
    large group costs nothing by itself. The first key that two sets share has all their
    common shingles at or after its places; a pair is made only where that leaves enough.
    """
    largest = keys.groupBy("key", "group").count().groupBy("key") \
        .agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")) \
        .filter("groups > 1").select("key", "largest")
    seekers = keys.join(largest, "key").filter("group != largest").drop("largest")
    others = keys.select("key", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "group", "n", "place")))
    most = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return seekers.join(others, "key").filter("group != other_group") \
        .filter((100 + percent) * most >= percent * (F.col("n") + F.col("other_n"))) \
        .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, how: Matching = Matching()) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets are at least ``percent``
    similar; ``component_id`` is the smallest doc_id that links reach and
    ``kept`` marks that document. A null or blank text is linked with nothing.
    Rows without a doc_id are left out.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketched = stored(sketches(docs, how), "sketches")
    # Documents with equal sets need no comparison: the smallest doc_id stands for all of them.
    equal = stored(sketched.filter("n_shingles > 0").groupBy("digest", "digest2", "n_shingles").agg(
        F.min("doc_id").alias("first")), "equal")
    single = sketched.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = single.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min_by(F.struct("doc_id", "n"), F.xxhash64("band", "doc_id")).alias("c"),
                                          F.count("*").alias("size")).filter("size > 1")
    meets = members.join(centres, "band").filter("doc_id != c.doc_id") \
        .filter(100 * F.least("n", "c.n") >= how.percent * F.greatest("n", "c.n")) \
        .groupBy(F.least("doc_id", "c.doc_id").alias("a"), F.greatest("doc_id", "c.doc_id").alias("b")) \
        .agg(F.count("*").alias("bands"))
    pairs = stored(meets, "pairs")
    shared = stored(members.join(centres.select("band"), "band", "left_semi"), "shared")
    ends = shared.select("doc_id").distinct()
    sets = stored(shingle_sets(docs.join(ends, "doc_id", "left_semi"), how.words).dropDuplicates(["doc_id"]), "sets")

    # First the likeliest link of each document, then what those links have not joined already.
    best = pairs.select(F.explode(F.array("a", "b")).alias("end"), "a", "b", "bands").groupBy("end") \
        .agg(F.max_by(F.struct("a", "b"), F.struct("bands", -F.col("a"))).alias("p")).select("p.*").distinct()
    groups = connected_groups(stored(_confirmed(best, sets, how.percent), "links0"), f"{folder}/groups0")

    apart = with_groups(pairs.join(best, ["a", "b"], "left_anti"), groups).filter("group_a != group_b")
    more = stored(_confirmed(stored(apart, "apart"), sets, how.percent), "links1")
    if not more.isEmpty():
        groups = joined_groups(groups, more, f"{folder}/groups1")

    # Last, members of one bucket that are still in different groups and have not been compared.
    grouped = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("band", "doc_id", F.coalesce("group", "doc_id").alias("group"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                        F.count("*").alias("size")).filter("low < high AND size > 2").select("band")
    left = stored(grouped.join(mixed, "band", "left_semi").select("doc_id", "group").distinct(), "left")
    keys = stored(rarest_shingles(sets.join(left, "doc_id"), how.percent), "keys")
    rest = pairs_between_groups(keys, how.percent).join(pairs, ["a", "b"], "left_anti")
    last = stored(_confirmed(stored(rest, "rest"), sets, how.percent), "links2")
    if not last.isEmpty():
        groups = joined_groups(groups, last, f"{folder}/groups2")
    component = F.coalesce("group", "first", "doc_id")
    return sketched.join(equal, ["digest", "digest2", "n_shingles"], "left") \
        .join(groups.withColumnRenamed("node", "first"), "first", "left") \
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on sets of two-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), Matching(words=2))


def keep_one_of_each(docs: DataFrame, how: Matching = Matching()) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Repeated rows of one doc_id are one document. Rows without a doc_id can't be grouped and stay.
    """
    groups = near_duplicate_groups(docs, how)
    kept = groups.filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]) \
        .unionByName(docs.filter(F.col("doc_id").isNull())).select(docs.columns)
