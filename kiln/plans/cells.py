"""Jobs over the wide-column mutation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import cells as C
from kiln.tables import read_table


def _ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_ops").select("seq", "op", "row_key", "family", "qualifier", "value")


def cells_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live cell after applying the whole mutation log in seq order."""
    return C.replay(_ops(spark, data_dir))


def latest_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk upsert of the puts: the latest written value of every cell."""
    return C.latest_puts(_ops(spark, data_dir))


LATEST_PUTS_SQL = """
SELECT row_key, family, qualifier, value, seq
FROM cell_ops WHERE op = 'put'
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) = 1
"""


def cell_get_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each get of the log answered as of its position: a row, a family or a column."""
    return C.get_results(_ops(spark, data_dir))


def cell_scan_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final state as one nested family -> qualifier -> value map per row key."""
    return C.nested_scan(cells_after_replay(spark, data_dir))


def cell_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys and cells of the final state."""
    return C.count_rows(cells_after_replay(spark, data_dir))


def counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new value returned by every counter increment."""
    return C.counter_values(_ops(spark, data_dir))


def cell_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each cell ever held, and the operations that set and ended it."""
    return C.value_history(read_table(spark, data_dir, "cell_ops"))
