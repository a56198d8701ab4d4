"""Projection, splitting, sampling and partition-level operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def java_split(text: Column, pattern: str) -> Column:
    """Split like Java's ``String.split``: trailing empty pieces are dropped.

    Empty pieces between separators stay; an empty text gives one empty piece.
    ``pattern`` is a regular expression matching one separator.
    """
    trimmed = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    pieces = F.split(trimmed, pattern, -1)
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(pieces))


def split_rows(df: DataFrame, col: str, pattern: str, pos_name: str = "pos",
               token_name: str = "token") -> DataFrame:
    """One row per token of ``col``, with its 0-based position (flatMap)."""
    return (df.select("*", F.posexplode(java_split(F.col(col), pattern)).alias(pos_name, token_name))
            .drop(col))


def keyed_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Bernoulli sample whose choice depends only on ``seed`` and the key columns.

    Unlike ``DataFrame.sample``, the kept rows do not depend on partitioning or
    on the order of rows, so reruns and copies of a row agree.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(fraction))


def with_partition_index(df: DataFrame, name: str = "partition") -> DataFrame:
    """Tag each row with the number of the partition that holds it."""
    return df.withColumn(name, F.spark_partition_id())


def resize_partitions(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change parallelism and keep every row: a round-robin shuffle, or coalesce."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_and_sort(df: DataFrame, n: int, partition_expr: Column,
                       order: Sequence[Column]) -> DataFrame:
    """Send each row to the partition ``partition_expr`` names (0..n-1), sort there.

    This is the scalable form of a secondary sort: no group is ever gathered
    into one value, each partition is sorted with spilling as needed.
    """
    return df.repartitionById(n, partition_expr).sortWithinPartitions(*order)


def map_batches(df: DataFrame, fn: Callable[[Iterator], Iterator], schema: str) -> DataFrame:
    """Apply a user function to the pandas batches of each partition."""
    return df.mapInPandas(fn, schema)
