"""Exports of tables as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.session import new_work_dir
from kiln.sources.files import read_delimited, write_delimited
from kiln.tables import read_table

HOMES_SCHEMA = "user_id string, location_id string"


def export_user_homes(spark: SparkSession, data_dir: str, out_dir: str | None = None, sep: str = "\t") -> DataFrame:
    """Replace ``out_dir`` with user homes as tab-separated text and return the rows read back."""
    path = out_dir or new_work_dir(spark, "user-homes-tsv")
    write_delimited(read_table(spark, data_dir, "user_homes").select("user_id", "location_id"), path, sep)
    return read_delimited(spark, path, HOMES_SCHEMA, sep)
