"""Loading the platform tables and the de-duplication rules they need.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading goes
through ``spark.read.parquet`` so that column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


LINE_KEY = ["transaction_id", "line_no"]
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def _unique(df: DataFrame, key: list[str], columns) -> DataFrame:
    """Rows once per key, when rows sharing a key are identical copies.

    Projecting first and taking ``distinct`` keeps column pruning at the scan
    and plans a hash aggregate with map-side partial de-duplication.
    """
    if columns:
        df = df.select(*key, *[c for c in columns if c not in key])
    return df.distinct()


def purchase_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Purchase lines, each (transaction_id, line_no) once, with the given columns (all by default).

    Rows that share that key are identical delivery copies.
    """
    return _unique(read_table(spark, data_dir, "purchases"), LINE_KEY, columns)


def user_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """User homes with exact repeated rows collapsed."""
    return read_table(spark, data_dir, "user_homes").distinct()


def bus_records(spark: SparkSession, data_dir: str, topic: str | None = None,
                prefix: str | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
    """Message-bus records, each (topic, partition, offset) once, with the given columns (all by default).

    A redelivered record is an identical copy of the first delivery.
    """
    df = read_table(spark, data_dir, "topic_records")
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    if prefix is not None:
        df = df.filter(F.col("topic").startswith(prefix))
    return _unique(df, RECORD_KEY, columns)


def decoded(value: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))
