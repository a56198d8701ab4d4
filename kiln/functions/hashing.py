"""Partition choice for keyed records, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_string_hash(key: Column) -> Column:
    """Java's ``String.hashCode``: sum of c_i * 31^(L-1-i) over UTF-16 code units, as a signed int.

    The key is encoded as UTF-16BE, so characters outside the basic plane
    contribute their two surrogate units.
    """
    hexed = F.hex(F.encode(key, "UTF-16BE"))
    units = F.length(hexed) / 4
    idx = F.sequence(F.lit(0), (units - 1).cast("int"))
    def unit(i):
        return F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint")

    h = F.aggregate(F.when(units > 0, idx).otherwise(F.array().cast("array<int>")), F.lit(0).cast("bigint"),
                    lambda acc, i: F.pmod(acc * 31 + unit(i), F.lit(1 << 32)))
    return F.when(h >= (1 << 31), h - (1 << 32)).otherwise(h)


def key_partition(key: Column, n: int) -> Column:
    """|hash| mod n with the absolute value taken in 64 bits; 0 for a null key."""
    return F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.abs(java_string_hash(key)), F.lit(n))).cast("int")
