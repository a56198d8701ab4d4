"""Daily snapshot tables: replace one day, leave the others alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_day(df: DataFrame, root: str, day: str | dt.date, day_col: str = "day") -> None:
    """Write ``df``'s rows as the snapshot of ``day`` under ``root``/day=<day>.

    The day's folder is overwritten by the writer, so a rerun leaves one copy
    and an empty result clears the day; other days' folders are not touched.
    """
    day_text = day.isoformat() if isinstance(day, dt.date) else str(day)
    rows = df.filter(F.col(day_col) == F.lit(day_text).cast("date")).drop(day_col)
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{day_col}={day_text}")


def read_snapshots(spark: SparkSession, root: str, day_col: str = "day") -> DataFrame:
    """All days of a snapshot table, with the day restored from the folder names."""
    df = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/{day_col}=*")
    return df.withColumn(day_col, F.col(day_col).cast("date"))
