"""How quality filters overlap: what each one removes in every order they could run in.

Whether a text repeats an earlier one is found with radix tries over the full texts.
Every task first keeps one row per distinct text of its own rows, so a text copied a
million times is sent once per task. The rest is dealt to ranges of text, whose borders
are prefixes just long enough to tell neighbours apart, and one trie per range keeps
the smallest id at the end of each text. The other filters need a text alone, so a
document comes down to a mask of the filters it fails, and masks are counted.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.joins import join_null_safe
from kiln.tables import read_table

FILTERS = "ABCDE"
CAPITALS, SYMBOLS = bytes(range(65, 91)), b"#$%&*|"
# Texts of a range are held in memory together: about this many bytes, with a share for each text.
RANGE_BYTES, TEXT_BYTES = 64 << 20, 400
# Borders come from a sample: prefixes of so many bytes, so many for each range and in all.
BORDER_BYTES, SAMPLES_PER_RANGE, MOST_SAMPLES = 256, 32, 200_000
FIRSTS = "text binary, tag long, doc_id long"


def common_length(a: bytes, b: bytes, at: int) -> int:
    """How many bytes ``a`` shares with ``b`` from position ``at`` on."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Texts with the smallest id of each; starts that texts share are stored once.

    A node is ``[label, children by first byte, (id, tag) or None]``.
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.held = 0

    def insert(self, text: bytes, found: tuple[int, int]) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.held += len(text) - at + TEXT_BYTES
            elif not text.startswith(child[0], at):
                shared = common_length(child[0], text, at)
                upper = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                child = node[1][text[at]] = upper
                self.held += TEXT_BYTES
            node, at = child, at + len(child[0])
        node[2] = found if node[2] is None else min(node[2], found)

    def items(self) -> Iterator[tuple[bytes, tuple[int, int]]]:
        """Every text with its smallest id."""
        open_nodes = [(self.root, b"")]
        while open_nodes:
            node, before = open_nodes.pop()
            text = before + node[0]
            if node[2]:
                yield text, node[2]
            open_nodes.extend((child, text) for child in node[1].values())


def _rows(trie: TextTrie, with_text: bool, batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    texts, tags, ids, held = [], [], [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.binary()), "tag": pa.array(tags, pa.int64()),
                                           "doc_id": pa.array(ids, pa.int64())})

    for text, (doc_id, tag) in trie.items():
        texts.append(text if with_text else None)
        tags.append(tag)
        ids.append(doc_id)
        held += len(text) + TEXT_BYTES
        if held > batch_bytes:
            yield batch()
            texts, tags, ids, held = [], [], [], 0
    yield batch()


def first_texts(rows: DataFrame, last: bool) -> DataFrame:
    """One row with the smallest id for each distinct text of a partition.

    Unless ``last``, a full trie is emptied early, which may leave a text more than
    once; the ``last`` pass holds its whole range and drops the texts.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            for text, tag, doc_id in zip(batch["text"], batch["tag"].to_pylist(), batch["doc_id"].to_pylist()):
                trie.insert(text.as_py(), (doc_id, tag))
            if not last and trie.held > RANGE_BYTES:
                yield from _rows(trie, True)
                trie = TextTrie()
        yield from _rows(trie, not last)

    return rows.select("text", "tag", "doc_id").mapInArrow(gather, FIRSTS)


def text_borders(rows: DataFrame) -> list[tuple[bytes, int, int]]:
    """Ranges of text of about equal size, as ``(border, first range, ranges)``.

    A border is the shortest prefix above the sampled text before it. A start that so
    many texts share that they fill several ranges keeps those ranges, and its texts
    are dealt to them by their tags. The sample only decides how evenly the work is
    spread, not what is found.
    """
    spark = rows.sparkSession
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text") + TEXT_BYTES).alias("size")).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total["size"] or 0) // RANGE_BYTES + 1)
    every = max(1, total["n"] // min(SAMPLES_PER_RANGE * ranges, MOST_SAMPLES))
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select(
        F.substring("text", 1, BORDER_BYTES).alias("start"), (F.octet_length("text") + TEXT_BYTES).alias("size"))
    found = sorted((bytes(r["start"]), r["size"]) for r in sample.collect())
    step = max(1, sum(size for _, size in found) / ranges)
    borders, gone, used, before = [[b"", 0, 1]], 0, 1, b""
    for text, size in found:
        gone += size
        if gone >= used * step and used < ranges:
            border = text[:common_length(before, text, 0) + 1] if text != before else text
            if text == before or border <= borders[-1][0]:
                borders[-1][2] += 1
            else:
                borders.append([border, used, 1])
            used += 1
        before = text
    return [tuple(b) for b in borders]


def smallest_ids(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every distinct text, as ``(doc_id, tag)``."""
    texts = docs.select(F.encode("text", "UTF-8").alias("text"), "tag", "doc_id")
    borders = text_borders(texts)
    starts = [b[0] for b in borders]

    def with_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for text, tag in zip(batch["text"], batch["tag"].to_pylist()):
                _, first, ranges = borders[bisect_right(starts, text.as_py()) - 1]
                places.append(first + tag % ranges)
            yield batch.append_column("range", pa.array(places, pa.int32()))

    dealt = first_texts(texts, last=False).mapInArrow(with_range, f"{FIRSTS}, range int")
    n = borders[-1][1] + borders[-1][2]
    return first_texts(dealt.repartitionById(n, F.col("range")), last=True).select("doc_id", "tag")


def failing_masks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, tag, part, text) with ``mask`` instead of the text: bit i is set if it fails filter i of A to D."""
    def masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                text = value.as_py().encode()
                words = text.split()  # bytes split at ASCII white space only
                n_chars = len(value.as_py())
                found.append((len(words) < 50) + 2 * (100 * len(set(words)) < 65 * len(words))
                             + 4 * (100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * n_chars)
                             + 8 * (len(text) > len(text.translate(None, SYMBOLS))))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "tag": batch["tag"], "part": batch["part"],
                                              "mask": pa.array(found, pa.int32())})

    return docs.select("doc_id", "tag", "part", "text").mapInArrow(masks, "doc_id long, tag long, part string, mask int")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` by the filters they fail, with how many are labelled good and toxic."""
    tagged = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                         F.coalesce("text", F.lit("")).alias("text")).withColumn("tag", F.abs(F.xxhash64("text") % (1 << 60)))
    firsts = smallest_ids(tagged).withColumn("is_first", F.lit(True))
    marked = join_null_safe(failing_masks(tagged), firsts, ["doc_id", "tag"], "left")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    mask = F.col("mask") + F.when(F.col("is_first"), 0).otherwise(16)
    return marked.join(known, "doc_id", "left").groupBy("part", mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in every order, per ``part`` (the source; null: empty) and step.

    A: under 50 words. B: under 65 distinct words in a hundred. C: over 5 capitals A-Z
    in a hundred characters. D: holds one of ``#$%&*|``. E: the same text as a document
    with a smaller id. ``docs`` need doc_id, text and source, ``labels`` doc_id, quality
    and toxic. A null text is empty; repeated labels count once; a part without
    documents has no row. Other columns are ignored.
    """
    masks = mask_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("m"))
    steps = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(name) for name in order]
        steps += [("".join(order), i + 1, bits[i], sum(bits[:i])) for i in range(len(order))]
    plan = F.from_json(F.lit("[" + ",".join(f'["{o}",{s},{b},{g}]' for o, s, b, g in steps) + "]"), "array<array<string>>")
    rows = masks.select("part", "m", F.explode(plan).alias("s")).select(
        "part", "m", F.col("s")[0].alias("filter_order"), F.col("s")[1].cast("int").alias("step"),
        F.col("s")[2].cast("int").alias("own"), F.col("s")[3].cast("int").alias("earlier"))

    def total(test, value=lambda m: m["n"]) -> Column:
        return F.aggregate(F.filter("m", test), F.lit(0).cast("long"), lambda a, m: a + value(m))

    def fails(m, bits: str) -> Column:
        return m["mask"].bitwiseAND(F.col(bits)) != 0

    def removed(m) -> Column:
        return fails(m, "own") & ~fails(m, "earlier")

    # Of the filters that a document fails, each one comes first in an equal share of the 120 orders.
    in_all_orders = total(lambda m: fails(m, "own"), lambda m: (m["n"] * 120 / F.bit_count(m["mask"])).cast("long"))
    return rows.select(
        "part", "filter_order", "step", total(lambda m: ~fails(m, "own") & ~fails(m, "earlier")).alias("kept"),
        total(removed).alias("removed"), total(lambda m: fails(m, "own") & fails(m, "earlier")).alias("redundant"),
        total(lambda m: m["mask"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda m: m["good"]).alias("good_lost"), total(removed, lambda m: m["toxic"]).alias("toxic_lost"),
        in_all_orders.alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of the five filters over all documents."""
    return filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
