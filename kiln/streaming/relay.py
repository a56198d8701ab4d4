"""Stream jobs that move bus records: replay to a table, and decode-archive-forward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.streaming.batches import run_once_each
from kiln.tables import decoded

RELAY_COLUMNS = ["kafka_partition", "kafka_offset", "msg_key", "text"]


def decode_messages(records: DataFrame) -> DataFrame:
    """Chat records with their text decoded as UTF-8 (invalid bytes become U+FFFD), otherwise unchanged."""
    return records.select("kafka_partition", "kafka_offset", "msg_key", decoded("value").alias("text"))


def relay_batch(archive_dir: str, forward):
    """foreachBatch sink: append the batch to the archive and forward it.

    The archive gets one folder per batch id, overwritten on replay, so every
    message is kept once even when a batch is re-run after a restart.
    ``forward(df, batch_id)`` publishes the batch as (key, value) pairs, for
    example through ``df.write.format("kafka")``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{archive_dir}/batch={batch_id}")
            forward(batch.select(F.col("msg_key").alias("key"), F.encode("text", "UTF-8").alias("value")),
                    batch_id)
        finally:
            batch.unpersist()
    return sink


def run_relay(records: DataFrame, archive_dir: str, forward, checkpoint: str):
    """Decode, archive and forward every record once; resumes from ``checkpoint``."""
    archive = relay_batch(archive_dir, forward)
    return run_once_each(records, lambda batch, batch_id: archive(decode_messages(batch), batch_id), checkpoint)


def run_replay(records: DataFrame, out_dir: str, checkpoint: str):
    """Copy a subscription's records to one folder per batch, reading to the end."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    query = (records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
