"""Running aggregates along an order that spread even one busy key over many tasks.

A plain window sorts all rows of a key in one task. Here each key's rows are cut
into chunks of the order; every chunk is scanned on its own, and a table with one
row per key and chunk carries the totals across the borders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import join_null_safe


class Running(NamedTuple):
    """What to carry along: ``kind`` ('sum', 'max' or 'min') of ``value`` within equal ``keys``."""

    keys: Sequence[str]
    kind: str
    value: Column


AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


def _combined(kind: str, a: Column, b: Column) -> Column:
    if kind == "sum":
        return F.coalesce(a + b, a, b)
    return F.greatest(a, b) if kind == "max" else F.least(a, b)


def running(df: DataFrame, order: str, chunk: Column, columns: Mapping[str, Running], backwards: bool = False,
            inclusive: bool = True) -> DataFrame:
    """``df`` with running aggregates over the rows up to each row in ``order``.

    ``chunk`` must not fall while ``order`` rises, and ``order`` must be unique
    within the keys. With ``backwards`` the rows from the last down to this one
    count; without ``inclusive`` this row itself doesn't. Nulls are skipped, and a
    total of nothing is null.
    """
    def directed(name: str) -> Column:
        return F.col(name).desc() if backwards else F.col(name).asc()

    values = {f"_value_{name}": column.value for name, column in columns.items()}
    staged = df.withColumns({"_chunk": chunk, **values})
    found = staged
    for name, (keys, kind, _) in columns.items():
        seen = (Window.partitionBy(*keys, "_chunk").orderBy(directed(order))
                .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
        found = found.withColumn(name, AGGREGATES[kind](f"_value_{name}").over(seen))
    for keys in {tuple(column.keys): None for column in columns.values()}:
        own = {name: column.kind for name, column in columns.items() if tuple(column.keys) == keys}
        before = Window.partitionBy(*keys).orderBy(directed("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
        carried = staged.groupBy(*keys, "_chunk").agg(
            *[AGGREGATES[kind](f"_value_{name}").alias(name) for name, kind in own.items()])
        carried = carried.select(*keys, "_chunk", *[
            AGGREGATES[kind](name).over(before).alias(f"_before_{name}") for name, kind in own.items()])
        found = join_null_safe(found, carried, [*keys, "_chunk"]).withColumns(
            {name: _combined(kind, F.col(name), F.col(f"_before_{name}")) for name, kind in own.items()})
    return found.drop("_chunk", *values, *[f"_before_{name}" for name in columns])
