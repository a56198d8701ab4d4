"""Winnowing fingerprints of documents.

Every run of ``gram`` units is hashed, and of each ``window`` consecutive hashes the
smallest is kept, the rightmost on ties, together with its position. Two texts that
share a run of ``gram + window - 1`` units share a kept hash. A unit is a word; in
scripts that put no blanks between words, and in very short texts, it is a character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import let, words
from kiln.tables import read_table

GRAM = 5
WINDOW = 4
# Texts with fewer words are compared by their characters.
FEW_WORDS = 8
# Characters that are units of their own: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
SOLID_SCRIPTS = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def units(text: Column) -> Column:
    """Words of a text, or characters where words can't tell enough; none for null and blank texts."""
    def chosen(w):
        return F.when(F.size(w) < FEW_WORDS, F.filter(F.split(F.array_join(w, " "), ""), lambda c: c != "")).otherwise(w)

    return let(words(F.when(text.rlike(SOLID_SCRIPTS), F.regexp_replace(text, SOLID_SCRIPTS, " $0 ")).otherwise(text)), chosen)


def gram_hashes(text: Column, gram: int = GRAM) -> Column:
    """One 64-bit hash for each run of ``gram`` units; a shorter text is one run, an empty text none."""
    def hashes(w):
        runs = F.greatest(F.size(w) - gram + 1, F.least(F.size(w), F.lit(1)))
        return F.transform(F.slice(w, 1, runs), lambda first, i: F.xxhash64(
            first, *[F.get(w, i + j) for j in range(1, gram)]))

    return let(units(text), hashes)


def winnow(hashes: Column, window: int = WINDOW) -> Column:
    """The kept hashes as an array of ``(hash, position)``, by position.

    A hash is the rightmost minimum of some window when enough neighbours to
    its left are not smaller and the rest to its right are larger. Fewer hashes
    than a window form one window.
    """
    def kept_in(h, x, i):
        at = {j: F.get(h, i + j) for j in range(1 - window, window)}
        chosen = F.lit(False)
        for left in range(window):
            span = F.lit(True)
            for j in range(1, window - left):
                span = span & (at[j] > x)
            for j in range(1, left + 1):
                span = span & (at[-j] >= x)
            chosen = chosen | span
        return F.coalesce(chosen, F.lit(False))

    def pair(x, i):
        return F.struct(x.alias("hash"), i.alias("position"))

    def single(h):
        least = F.array_min(h)
        last = F.size(h) - F.array_position(F.reverse(h), least).cast("int")
        return F.when(F.size(h) > 0, F.array(pair(least, last))).otherwise(
            F.array().cast("array<struct<hash:bigint,position:int>>"))

    return let(hashes, lambda h: F.when(F.size(h) <= window, single(h)).otherwise(F.filter(
        F.transform(h, lambda x, i: F.when(kept_in(h, x, i), pair(x, i))), lambda p: p.isNotNull())))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Winnowed ``(hash, position)`` pairs of a text; null and blank texts have none."""
    return winnow(gram_hashes(text, gram), window)


def fingerprint_text(pairs: Column) -> Column:
    """A fingerprint as text: ``hash:position`` pairs, hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(pairs, lambda p: F.concat(
        F.hex(p["hash"]), F.lit(":"), p["position"].cast("string"))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of the kept hashes of two fingerprints; 1 for two empty ones."""
    def share(s):
        union = F.size(F.array_union(s["a"], s["b"]))
        return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(s["a"], s["b"])) / union)

    return let(F.struct(F.transform(a, lambda p: p["hash"]).alias("a"),
                        F.transform(b, lambda p: p["hash"]).alias("b")), share)


def next_in_order(docs: DataFrame, key: str, columns: dict[str, Column], ranges: int) -> DataFrame:
    """Each row with ``next_<name>`` of the row after it in descending ``key`` order, after the last the first.

    Rows are dealt to ranges of the key, found from its quantiles. The first row
    of a range is copied to the range before it, so every neighbour is found
    inside one range and each row is shuffled once. ``columns`` are computed
    after that shuffle. Only one key per range reaches the driver.
    """
    steps = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx(key, steps, 10_000).alias("q")).first()["q"] if ranges > 1 else None
    bounds = F.lit(sorted(set(cuts or [])) or [0])
    halvings = F.lit([1 << i for i in reversed(range(max(1, ranges.bit_length())))])
    bucket = F.aggregate(halvings, F.lit(0), lambda low, step: F.when(
        F.get(bounds, low + step - 1) < F.col(key), low + step).otherwise(low))
    firsts = [(r["b"], r["k"]) for r in docs.select(bucket.alias("b"), F.col(key).alias("k"))
              .groupBy("b").agg(F.max("k").alias("k")).collect() if r["k"] is not None]
    firsts.sort(reverse=True)
    before = {k: firsts[i - 1][0] for i, (_, k) in enumerate(firsts)}
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"))
    places = F.array(own)
    if before:
        guest_of = F.create_map(*[F.lit(x) for item in before.items() for x in item])
        places = F.when(F.col(key).isin(*before), F.array(own, F.struct(
            guest_of[F.col(key)].alias("bucket"), F.lit(True).alias("guest")))).otherwise(places)
    dealt = docs.withColumn("_at", F.explode(places)).repartition("_at.bucket").select(
        "*", F.col("_at.bucket").alias("_bucket"), *[c.alias(name) for name, c in columns.items()])
    order = Window.partitionBy("_bucket").orderBy("_at.guest", F.col(key).desc_nulls_last())
    return dealt.select("*", *[F.lead(name).over(order).alias(f"next_{name}") for name in columns]) \
        .filter(~F.col("_at.guest")).drop("_at", "_bucket")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose second half comes from the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = next_in_order(docs, "doc_id", {"own": F.col("text"), "kept": fingerprint(F.col("text"))}, ranges)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "kept", "next_kept",
        F.concat(F.left("text", F.length("text") - half), F.left("next_own", half)).alias("edited"))
    both = edited.select("*", fingerprint(F.col("edited")).alias("edited_kept"))
    return both.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("kept")).alias("fingerprint"),
        fingerprint_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))
