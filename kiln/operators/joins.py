"""Join building blocks.

None of these forces a broadcast: the right-hand tables here grow with the
data, so the physical strategy is left to Catalyst and adaptive execution,
which switches a sort-merge join to a broadcast hash join only after measuring
the built side at run time, and splits skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_default(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                      defaults: Mapping[str, object]) -> DataFrame:
    """Left outer equi-join; unmatched (or null) right columns get a default.

    Duplicate right keys fan out as in SQL. A null key on the left never
    matches, so such rows also take the defaults.
    """
    joined = left.join(right, on=on, how="left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def anti_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Rows of ``left`` whose key is null or absent from ``right``.

    The right keys are joined as they are. Made distinct first, they would tie both
    sides to one partitioning, and adaptive execution could no longer split the
    partition that holds all null keys or a busy one.
    """
    return left.join(right.select(on).filter(F.col(on).isNotNull()), on=on, how="left_anti")


def cogroup(frames: Mapping[str, DataFrame], key: str, value: str) -> DataFrame:
    """N-way cogroup: one row per key found in any input, one sorted list per input.

    The inputs are stacked with a tag column and grouped once, so there is a
    single shuffle however many inputs there are; a key absent from an input
    gets an empty list.
    """
    tagged = None
    for tag, frame in frames.items():
        part = frame.select(F.col(key), F.lit(tag).alias("_tag"), F.col(value).alias("_value"))
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs: list[Column] = [
        F.sort_array(F.collect_list(F.when(F.col("_tag") == tag, F.col("_value")))).alias(tag)
        for tag in frames
    ]
    return tagged.groupBy(key).agg(*aggs)


def distinct_set(df: DataFrame, keys: Sequence[str], value: str, name: str,
                 size_name: str) -> DataFrame:
    """Exact distinct set of ``value`` per key, sorted, and its size.

    Pairs are de-duplicated first (partially on the map side), so a hot key
    ships each distinct value once rather than once per row.
    """
    pairs = df.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    return (pairs.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(value)).alias(name))
            .withColumn(size_name, F.size(name)))


def cross_product(small: DataFrame, large: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """All pairs of rows of ``small`` and ``large`` (a cartesian product).

    Only for results that are a full grid by definition. The row count of
    ``small`` is measured first; under the limit it is broadcast so each
    partition of ``large`` pairs locally, otherwise Spark's cartesian product
    is used.
    """
    if small.count() <= broadcast_limit:
        return F.broadcast(small).crossJoin(large)
    return small.crossJoin(large)


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match each other; the right key columns are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        eq = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])
