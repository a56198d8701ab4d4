"""Document quality rules: repetition counts and divergence from language references.

A language reference is the typical histogram of character classes and of common
words over documents of that language. A document passes when at least one
reference lies within the Jensen-Shannon distance allowed for each histogram.
All of it is built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import BLANKS, let, words
from kiln.tables import read_table

# The most frequent function words of English, French, German and Spanish.
COMMON_WORDS = tuple(dict.fromkeys(
    ("the of and to in is that it for was "
     "de la le et les des en un une que "
     "der die und von den mit das ist nicht ein "
     "el los y las por con una su para no").split()))
# Character classes of the first histogram, counted in this order; all other characters form one more class.
CHARACTER_CLASSES = (r"[a-z]++", r"[\x20\x09-\x0D]++", r"\p{Ll}++", r"\p{Lu}++", r"[.,;:'()\-]++")
SYMBOLS = r"[#*$%&|<>]++"


@dataclass(frozen=True)
class QualityLimits:
    """Parameters of the rules.

    ``min_words``: shorter documents fail; no histogram is compared below it.
    ``max_repeat_percent``: allowed share of words inside repeated 3-word windows.
    ``max_class_distance``, ``max_word_distance``: allowed Jensen-Shannon distances.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.187
    max_word_distance: float = 0.42


def class_histogram(text: Column) -> Column:
    """Shares of the character classes in a text, the last share being all other characters.

    Each class is counted in what the classes before it left over, so only the
    first pass reads the whole text.
    """
    def counted(rest, patterns):
        if not patterns:
            return F.array(F.length(rest))
        return let(F.regexp_replace(rest, patterns[0], ""), lambda left: F.concat(
            F.array(F.length(rest) - F.length(left)), counted(left, patterns[1:])))

    total = F.greatest(F.length(text), F.lit(1))
    return F.transform(counted(text, CHARACTER_CLASSES), lambda n: n / total)


def word_histogram(tokens: Column) -> Column:
    """Shares of each common word among the words of a text, the last share being all other words."""
    total = F.greatest(F.size(tokens), F.lit(1))
    return let(F.filter(tokens, lambda w: w.isin(*COMMON_WORDS)), lambda c: F.transform(
        F.concat(F.transform(F.array(*[F.lit(w) for w in COMMON_WORDS]),
                             lambda w: F.size(c) - F.size(F.array_remove(c, w))),
                 F.array(F.size(tokens) - F.size(c))), lambda n: n / total))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms of equal length."""
    def part(x, m):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text, the first one included.

    Windows are compared by a 64-bit hash. A few repeated windows are looked up
    one by one; with more, sorting brings equal windows together, so very long
    and very repetitive texts stay near-linear.
    """
    def spread(starts):
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def by_lookup(hashes, repeated):
        return spread(F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i)),
                               lambda i: i.isNotNull()))

    def by_order(windows):
        return spread(F.transform(F.filter(windows, lambda g, i: (g["h"] == F.get(windows, i - 1)["h"])
                                           | (g["h"] == F.get(windows, i + 1)["h"])), lambda g: g["i"]))

    def count(hashes):
        repeated = let(F.sort_array(hashes), lambda o: F.array_distinct(
            F.filter(o, lambda h, i: h == F.get(o, i - 1))))
        return let(repeated, lambda r: F.when(F.size(r) == 0, 0).when(F.size(r) <= 64, by_lookup(hashes, r)).otherwise(
            let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), by_order)))

    hashes = F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return let(hashes, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def language_references(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> list[tuple]:
    """One ``(language, class histogram, word histogram)`` per language of the ``lang`` column.

    Histograms hold the median share of each bin, which junk documents don't move, over all documents of the
    language with at least ``min_words`` words. Without labelled rows the list is empty. Medians come from a
    sketch whose rank is off by at most a thousandth.
    """
    n = len(CHARACTER_CLASSES) + 1
    size = n + len(COMMON_WORDS) + 1
    shares = docs.filter(F.col("lang").isNotNull()) \
        .select("lang", F.coalesce("text", F.lit("")).alias("text"), words(F.col("text")).alias("w")) \
        .filter(F.size("w") >= limits.min_words) \
        .select("lang", F.concat(class_histogram(F.col("text")), word_histogram(F.col("w"))).alias("h"))
    middle = shares.groupBy("lang").agg(F.array(*[
        F.percentile_approx(F.get("h", F.lit(i)), 0.5, 1000) for i in range(size)]).alias("h"))
    return [(r["lang"], *[[x / (sum(h) or 1.0) for x in h] for h in (r["h"][:n], r["h"][n:])])
            for r in middle.orderBy("lang").collect()]


def quality_columns(text: Column, references: list[tuple], limits: QualityLimits = QualityLimits()) -> Column:
    """A struct with the counts, both distances, ``base_failed`` and ``kept`` of a text.

    A null text has no words and fails. Distances are those of the nearest
    language, and null where nothing is compared: too few words, or no references.
    """
    text = F.coalesce(text, F.lit(""))

    def doubles(values):
        return F.array(*[F.lit(float(v)) for v in values])

    def nearest(c, v):
        distances = [F.struct(jensen_shannon(c, doubles(rc)).alias("c"), jensen_shannon(v, doubles(rv)).alias("v"),
                              F.lit(lang).alias("lang")) for lang, rc, rv in references]
        return F.array_min(F.transform(F.array(*distances), lambda d: F.struct(
            F.greatest(d["c"] / limits.max_class_distance, d["v"] / limits.max_word_distance).alias("excess"),
            d["lang"].alias("lang"), d["c"].alias("class_distance"), d["v"].alias("word_distance"))))

    def verdict(w):
        repeats = repeated_words(w)
        compared = F.when(F.size(w) >= limits.min_words, let(
            F.struct(class_histogram(text).alias("c"), word_histogram(w).alias("v")),
            lambda h: nearest(h["c"], h["v"]))) if references else F.lit(None).cast(
                "struct<excess:double,lang:string,class_distance:double,word_distance:double>")
        return F.struct(F.size(w).cast("long").alias("n_words"), repeats.cast("long").alias("n_repeat_words"),
                        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        compared.alias("nearest"))

    def result(s):
        failed = (s["n_words"] < limits.min_words) | (
            100 * s["n_repeat_words"] > limits.max_repeat_percent * s["n_words"])
        diverges = F.coalesce(s["nearest"]["excess"] > 1, F.lit(False))
        return F.struct(
            s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"), s["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"), (~failed & ~diverges).alias("kept"),
            s["nearest"]["lang"].alias("nearest_lang"), s["nearest"]["class_distance"].alias("class_distance"),
            s["nearest"]["word_distance"].alias("word_distance"))

    return let(let(words(text), verdict), result)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    found = quality_columns(F.col("text"), language_references(docs))
    return docs.select("doc_id", found.alias("q")).select("doc_id", "q.*")


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass the quality rules, with the columns they came with."""
    references = language_references(docs, limits)
    return docs.filter(quality_columns(docs["text"], references, limits)["kept"])
