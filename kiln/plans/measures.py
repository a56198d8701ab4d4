"""Row-wise measures over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators.aggregates import row_maximum as greatest_of
from kiln.tables import read_table

LINE_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def row_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest of four line measures per row; null if any measure is null."""
    lines = read_table(spark, data_dir, "lineitem")
    return lines.select("l_orderkey", "l_linenumber", greatest_of(LINE_MEASURES).alias("max_measure"))


ROW_MAXIMUM_SQL = """
SELECT l_orderkey, l_linenumber,
       CASE WHEN l_quantity IS NULL OR l_extendedprice IS NULL OR l_discount IS NULL OR l_tax IS NULL THEN NULL
            ELSE greatest(l_quantity, l_extendedprice, l_discount, l_tax) END AS max_measure
FROM lineitem
"""
