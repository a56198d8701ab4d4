"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: the blank and U+0009 to U+000D.
BLANKS = " \t\n\u000b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row.

    A column expression named inside a lambda is evaluated again for every
    element; binding it to a lambda variable first keeps array code linear.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character untouched."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; empty for null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def with_text(docs: DataFrame, column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(docs[column], F.lit(""))


def spread_join(rows: DataFrame, facts: DataFrame, keys: Sequence[str], deal_by: Sequence[str], how: str = "left",
                copies: int = 64) -> DataFrame:
    """Join with a table of one row per key, however many rows share a key.

    The rows of a key are dealt to ``copies`` tasks by the columns ``deal_by``, and
    each of them gets its own copy of the key's one row.
    """
    copied = facts.withColumn("_task", F.explode(F.lit(list(range(copies)))))
    # Never null, so that no filter on it keeps Spark from reading a shuffle of ``rows`` again.
    dealt = rows.withColumn("_task", F.coalesce(F.pmod(F.hash(*deal_by), F.lit(copies)), F.lit(0)))
    return dealt.join(copied, [*keys, "_task"], how).drop("_task")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called that."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def labelled_sample(docs: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each non-null label, chosen by a hash of ``key``.

    The choice does not depend on partitioning, and a label with fewer rows is
    taken whole. Only the label counts reach the driver, one row per label.
    """
    labelled = docs.filter(F.col(label).isNotNull())
    scale = 1_000_000
    taken = F.lit(False)
    for row in labelled.groupBy(label).count().collect():
        share = min(1.0, rows_per_label / row["count"])
        taken = taken | ((F.col(label) == row[label])
                         & (F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(scale)) < int(share * scale)))
    return labelled.filter(taken)
