"""Message-bus stream sources with one column layout.

Every source yields ``topic, kafka_partition, kafka_offset, msg_key, value,
produced_ts``. ``kafka_source`` subscribes to a Kafka cluster; ``file_source``
reads a folder of Parquet files with the same columns, which is how recorded
topics are replayed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.hashing import key_partition
from kiln.streaming.batches import run_once_each
from kiln.tables import decoded

BUS_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, msg_key binary, value binary, "
              "produced_ts timestamp")
BUS_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "produced_ts"]


def max_records_per_batch(rate_per_partition: int, n_partitions: int, batch_seconds: float) -> int:
    """A per-partition rate cap as the per-batch total that Kafka's reader enforces."""
    return max(1, math.floor(rate_per_partition * n_partitions * batch_seconds))


def kafka_source(spark: SparkSession, brokers: str, topics: Sequence[str] | None = None,
                 pattern: str | None = None, starting: str = "earliest", rate_per_partition: int | None = None,
                 n_partitions: int | None = None, batch_seconds: float = 1.0) -> DataFrame:
    """Subscribe to topics (a list or a pattern) from ``starting`` with an optional rate cap."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("startingOffsets", starting).option("failOnDataLoss", "true"))
    reader = reader.option("subscribe", ",".join(topics)) if topics else reader.option("subscribePattern", pattern)
    if rate_per_partition is not None and n_partitions is not None:
        reader = reader.option("maxOffsetsPerTrigger",
                               str(max_records_per_batch(rate_per_partition, n_partitions, batch_seconds)))
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("key").alias("msg_key"), "value", F.col("timestamp").alias("produced_ts"))


def file_source(spark: SparkSession, path: str, topics: Sequence[str] | None = None,
                prefixes: Sequence[str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay recorded bus records from Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(BUS_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    cond = None
    for t in topics or []:
        c = F.col("topic") == t
        cond = c if cond is None else cond | c
    for p in prefixes or []:
        c = F.col("topic").startswith(p)
        cond = c if cond is None else cond | c
    return df.filter(cond) if cond is not None else df


def addressed(records: DataFrame, n_partitions: int) -> DataFrame:
    """Records ready to publish: key, value, the partition that the key names, and where each came from.

    The ``source`` header holds ``partition:offset`` of the record that was read.
    """
    key = F.when(F.col("msg_key").isNotNull(), decoded("msg_key"))
    source = F.concat_ws(":", "kafka_partition", "kafka_offset").cast("binary")
    return records.select(F.col("msg_key").alias("key"), "value", key_partition(key, n_partitions).alias("partition"),
                          F.array(F.struct(F.lit("source").alias("key"), source.alias("value"))).alias("headers"))


def kafka_publisher(brokers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Sends a batch's key and value, and its partition and headers if it has them, to a Kafka topic."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
    return publish


def recorded_publisher(path: str) -> Callable[[DataFrame, int], None]:
    """Records a topic as files: a folder per batch, overwritten if the batch runs again, and per partition."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        parts = ["partition"] if "partition" in batch.columns else []
        batch.write.mode("overwrite").partitionBy(*parts).parquet(f"{path}/batch={batch_id}")
    return publish


def run_publish(records: DataFrame, publish: Callable[[DataFrame, int], None], n_partitions: int, checkpoint: str):
    """Publish every record once, to the partition that its key names."""
    return run_once_each(records, lambda batch, batch_id: publish(addressed(batch, n_partitions), batch_id), checkpoint)
