"""Streams that count every bus record once and keep their results in tables.

A topic partition numbers its records, so what was read before is remembered as
ranges of offsets: one range for each partition of a topic that arrives in order,
however long the stream runs. Results are tables of partial rows that can be merged
(sums, counts, sessions). Each micro-batch writes its own folder, named by its batch
id, so a batch that runs again after a stop replaces its rows and adds none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "kafka_partition"]
SEEN_SCHEMA = "topic string, kafka_partition int, first_offset bigint, last_offset bigint"
# How far behind the newest record of its partition a record may still come for the first time.
REACH = 1_000_000
# Every so many batches, one folder takes in the results of all before it.
FOLD_EVERY = 20


def in_offset_order(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Records and seen ranges side by side: ``reached`` is the last offset covered before each row."""
    old = seen.select(*PARTITION, F.col("first_offset").alias("kafka_offset"), F.col("last_offset").alias("until"),
                      F.lit(False).alias("is_record"))
    rows = records.withColumns({"until": F.col("kafka_offset"), "is_record": F.lit(True)})
    before = (Window.partitionBy(*PARTITION).orderBy("kafka_offset", "is_record")
              .rowsBetween(Window.unboundedPreceding, -1))
    return rows.unionByName(old, allowMissingColumns=True).withColumn("reached", F.max("until").over(before))


def first_deliveries(ordered: DataFrame) -> DataFrame:
    """The records that neither an earlier batch nor an earlier row of this one had."""
    new = F.col("is_record") & (F.col("reached").isNull() | (F.col("reached") < F.col("kafka_offset")))
    return ordered.filter(new).drop("until", "is_record", "reached")


def seen_ranges(ordered: DataFrame, reach: int = REACH) -> DataFrame:
    """The offset ranges seen so far. Gaps further than ``reach`` behind the newest record are closed."""
    newest = F.max("until").over(Window.partitionBy(*PARTITION))
    rows = ordered.select(*PARTITION, "kafka_offset", "until", "is_record", "reached", newest.alias("newest"))
    opens = F.col("reached").isNull() | ((F.col("kafka_offset") > F.col("reached") + 1)
                                         & (F.col("kafka_offset") > F.col("newest") - reach))
    upto = (Window.partitionBy(*PARTITION).orderBy("kafka_offset", "is_record")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("range", F.sum(opens.cast("int")).over(upto)).groupBy(*PARTITION, "range")
            .agg(F.min("kafka_offset").alias("first_offset"), F.max("until").alias("last_offset")).drop("range"))


def run_once_each(records: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, reach: int = REACH,
                  available_now: bool = True):
    """Read a stream to its end; ``handle(batch, batch_id)`` gets every record once, also after a restart.

    Without ``available_now`` the stream goes on in the background, with a batch each second.

    ``handle`` must overwrite what it wrote for the same batch id. The seen ranges lie
    in the checkpoint folder, one small table per batch. Records may come late and in
    any order within ``reach`` offsets; a bus that keeps the order of each partition
    needs no more than 0.
    """
    seen = f"{checkpoint}/seen"
    records.sparkSession.createDataFrame([], SEEN_SCHEMA).write.mode("ignore").parquet(f"{seen}/batch=-1")

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.schema(SEEN_SCHEMA).parquet(f"{seen}/batch={batch_id - 1}")
        ordered = in_offset_order(batch, before).persist()
        try:
            handle(first_deliveries(ordered), batch_id)
            seen_ranges(ordered, reach).coalesce(1).write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        finally:
            ordered.unpersist()

    writer = records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
    if available_now:
        query.awaitTermination()
    return query


class MergedTable:
    """A stored result made of mergeable rows, such as running totals.

    ``merge`` turns any rows of ``schema`` into one row per key. Reading merges the
    batches written since the last fold, so it stays quick on a long stream.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 fold_every: int = FOLD_EVERY):
        self.spark, self.path, self.schema, self.merge, self.fold_every = spark, path, schema, merge, fold_every
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch=-1")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's rows, replacing those that the same batch wrote before."""
        if batch_id % self.fold_every == self.fold_every - 1:
            rows = rows.unionByName(self._rows(batch_id))
        self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """One row per key over all batches."""
        return self.merge(self._rows())

    def _rows(self, before: int | None = None) -> DataFrame:
        rows = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        if before is not None:
            rows = rows.filter(F.col("batch") < before)
        folded = rows.filter(F.col("batch") % self.fold_every == self.fold_every - 1).agg(F.max("batch")).first()[0]
        return rows.filter(F.col("batch") >= (-1 if folded is None else folded)).drop("batch")
