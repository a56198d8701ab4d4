"""Grouped aggregates with map, list and label results.

Each aggregate first reduces rows to one row per (group, member) with an
ordinary partial/final aggregation, and only then builds the collection, so a
group's collection holds one entry per distinct member (channel, program)
rather than one per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_to_map(df: DataFrame, keys: Sequence[str], map_key: str, value: str,
               name: str = "durations") -> DataFrame:
    """Map from ``map_key`` to the summed ``value`` per group.

    Null map keys add no entry (a group of only such rows gets an empty map);
    null values count as 0.
    """
    per_key = (df.groupBy(*keys, map_key)
               .agg(F.sum(F.coalesce(F.col(value), F.lit(0))).cast("bigint").alias("_v")))
    entry = F.when(F.col(map_key).isNotNull(), F.struct(F.col(map_key).alias("key"), F.col("_v").alias("value")))
    return per_key.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias(name))


def merge_sum_maps(df: DataFrame, keys: Sequence[str], map_col: str, name: str | None = None) -> DataFrame:
    """Add maps key by key within each group; all-empty groups keep an empty map."""
    exploded = df.select(*keys, F.explode_outer(map_col).alias("_k", "_v"))
    return sum_to_map(exploded, keys, "_k", "_v", name or map_col)


def slot_vector(map_col: Column, slots: Sequence[int], unit: int = 60, sep: str = "||") -> Column:
    """For fixed slot keys, ceil(value / unit) or 0 when absent, joined by ``sep``.

    The ceiling is exact for totals below 2**53.
    """
    parts = []
    for slot in slots:
        v = F.coalesce(F.try_element_at(map_col, F.lit(slot).cast("bigint")), F.lit(0).cast("bigint"))
        up = F.when(v >= 0, F.floor((v + (unit - 1)) / unit)).otherwise(-F.floor(-v / unit))
        parts.append(up.cast("bigint").cast("string"))
    return F.concat_ws(sep, *parts)


def frequency_list(df: DataFrame, keys: Sequence[str], value: str, name: str = "freq") -> DataFrame:
    """[v1, n1, v2, n2, ...] as strings, most frequent first, ties by value.

    Null values are skipped; a group with only nulls gets an empty list.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    entry = F.when(F.col(value).isNotNull(),
                   F.struct((-F.col("_n")).alias("neg"), F.col(value).cast("string").alias("v"),
                            F.col("_n").alias("n")))
    ordered = counts.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    flat = F.flatten(F.transform("_e", lambda e: F.array(e["v"], e["n"].cast("string"))))
    return ordered.select(*keys, flat.alias(name))


def pick_valid_label(df: DataFrame, keys: Sequence[str], value: str, invalid_values: Sequence[str],
                     invalid_marker: str, name: str) -> DataFrame:
    """The greatest valid value per group, or '' when the group has none."""
    v = F.col(value)
    valid = v.isNotNull() & ~v.isin(*invalid_values) & ~v.contains(invalid_marker)
    return df.groupBy(*keys).agg(F.coalesce(F.max(F.when(valid, v)), F.lit("")).alias(name))


def ordered_concat(df: DataFrame, keys: Sequence[str], value: str, order: str, name: str,
                   sep: str = ",") -> DataFrame:
    """``GROUP_CONCAT(value ORDER BY order)``, plus the number of values."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return (df.groupBy(*keys).agg(entries.alias("_e"))
            .select(*keys, F.array_join(F.transform("_e", lambda e: e["v"]), sep).alias(name),
                    F.size("_e").cast("bigint").alias("n_keys")))


def row_maximum(cols: Sequence[str]) -> Column:
    """Greatest of the columns, or null when any of them is null."""
    all_present = None
    for c in cols:
        cond = F.col(c).isNotNull()
        all_present = cond if all_present is None else all_present & cond
    return F.when(all_present, F.greatest(*[F.col(c) for c in cols]))
