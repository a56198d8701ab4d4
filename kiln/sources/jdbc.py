"""Relational sources and sinks over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Metastore tables read by the warehouse report, with the columns it uses.
METASTORE_QUERIES = {
    "meta_dbs": "SELECT DB_ID AS db_id, NAME AS name, OWNER_NAME AS owner_name, "
                "DB_LOCATION_URI AS db_location_uri FROM DBS",
    "meta_tbls": "SELECT TBL_ID AS tbl_id, DB_ID AS db_id, SD_ID AS sd_id, TBL_NAME AS tbl_name, "
                 "TBL_TYPE AS tbl_type, OWNER AS owner, CREATE_TIME AS create_time FROM TBLS",
    "meta_sds": "SELECT SD_ID AS sd_id, CD_ID AS cd_id, LOCATION AS location FROM SDS",
    "meta_partition_keys": "SELECT TBL_ID AS tbl_id, PKEY_NAME AS pkey_name, PKEY_TYPE AS pkey_type, "
                           "INTEGER_IDX AS integer_idx FROM PARTITION_KEYS",
    "meta_columns": "SELECT CD_ID AS cd_id, COLUMN_NAME AS column_name, TYPE_NAME AS type_name, "
                    "INTEGER_IDX AS integer_idx FROM COLUMNS_V2",
    "meta_partitions": "SELECT PART_ID AS part_id, TBL_ID AS tbl_id, SD_ID AS sd_id, PART_NAME AS part_name, "
                       "CREATE_TIME AS create_time FROM PARTITIONS",
}

# Tables large enough to read in parallel, split on their numeric key.
PARTITION_COLUMNS = {"meta_partitions": "part_id", "meta_columns": "cd_id", "meta_sds": "sd_id"}


def read_jdbc(spark: SparkSession, url: str, query: str, properties: Mapping[str, str],
              partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a query result; with a partition column the read is split into ranges."""
    def reader():
        return spark.read.format("jdbc").option("url", url).options(**properties)

    if partition_column is None:
        return reader().option("query", query).load()
    bounds = (reader().option("query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                                     f"FROM ({query}) q").load().first())
    if bounds is None or bounds["lo"] is None:
        return reader().option("query", query).load()
    return (reader().option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
            .option("numPartitions", str(num_partitions)).load())


def read_metastore(spark: SparkSession, url: str, properties: Mapping[str, str]) -> dict[str, DataFrame]:
    """The metastore tables the warehouse report needs, read from its database."""
    return {name: read_jdbc(spark, url, q, properties, PARTITION_COLUMNS.get(name))
            for name, q in METASTORE_QUERIES.items()}


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                batch_size: int = 1000, max_connections: int = 8) -> None:
    """Append rows in batches, with at most ``max_connections`` concurrent writers."""
    (df.coalesce(max_connections).write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**properties).mode("append").save())
