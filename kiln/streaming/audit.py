"""Streaming audit of warehouse service logs from the message bus.

Records of topics starting with 'hive' or 'impala' are parsed into metastore
and catalog events, each record once. Events are put into runs that can be
folded on their own, as in the batch audits. A run is folded once the watermark
(24 hours behind the greatest event time seen) shows that no event can join it
any more; until then its events are held in a table, one folder per batch.
List-database events pass straight through. Each micro-batch writes its access
and load rows to one folder per batch id, overwritten on replay, so a restart
from the checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import audit
from kiln.operators.audit import ACCESS_SCHEMA, IDLE_GAP_US, LOAD_SCHEMA, READ_GAP_US, READ_KEYS, SPAN_KEYS
from kiln.plans.bus import CATALOG_AS_OF, catalog_events, metastore_events
from kiln.streaming.batches import run_once_each

LATENESS_US = 24 * 3_600_000_000
ACCESS_SCHEMA_TEXT = ACCESS_SCHEMA
LOAD_SCHEMA_TEXT = LOAD_SCHEMA
EVENT_SCHEMA = ("is_load boolean, kafka_partition int, kafka_offset bigint, cmd_type int, ugi string, db_name string, "
                "tbl_name string, kind string, thread_id string, event_time timestamp, day date")
EVENT_COLUMNS = [c.split(" ")[0] for c in EVENT_SCHEMA.split(", ")]
NEWEST_SCHEMA = "newest bigint"


def audit_events(records: DataFrame, as_of: dt.date = CATALOG_AS_OF) -> DataFrame:
    """Parsed events of both logs side by side."""
    reads = metastore_events(records.filter(F.col("topic").startswith("hive"))).withColumn("is_load", F.lit(False))
    loads = catalog_events(records.filter(F.col("topic").startswith("impala")), as_of).withColumn(
        "is_load", F.lit(True))
    return reads.unionByName(loads, allowMissingColumns=True).select(*EVENT_COLUMNS)


def audit_batch(access_dir: str, load_dir: str, held_dir: str, as_of: dt.date = CATALOG_AS_OF):
    """Handler of a batch: writes the rows of settled runs, and holds the events of the others for the next batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = spark.read.schema(EVENT_SCHEMA).parquet(f"{held_dir}/events/batch={batch_id - 1}")
        newest = spark.read.schema(NEWEST_SCHEMA).parquet(f"{held_dir}/newest/batch={batch_id - 1}").first()[0]
        events = audit_events(batch, as_of)
        if newest is not None:
            events = events.filter(F.unix_micros("event_time") > newest - LATENESS_US)
        events = events.persist()
        kept = []
        try:
            seen = events.agg(F.max(F.unix_micros("event_time"))).first()[0]
            newest = max((t for t in (newest, seen) if t is not None), default=None)
            until = (newest or 0) - LATENESS_US
            rows = events.unionByName(held)
            reads = audit.settled(audit.read_runs(rows.filter("NOT is_load")), READ_KEYS, READ_GAP_US, until).persist()
            loads = audit.settled(audit.span_runs(rows.filter("is_load")), SPAN_KEYS, IDLE_GAP_US, until).persist()
            kept = [reads, loads]
            access = audit.listings(events.filter("NOT is_load")).unionByName(
                audit.folded_reads(reads.filter("is_settled")))
            access.write.mode("overwrite").parquet(f"{access_dir}/batch={batch_id}")
            audit.folded_spans(loads.filter("is_settled")).write.mode("overwrite").parquet(
                f"{load_dir}/batch={batch_id}")
            (reads.unionByName(loads).filter("NOT is_settled").select(*EVENT_COLUMNS)
             .write.mode("overwrite").parquet(f"{held_dir}/events/batch={batch_id}"))
            spark.createDataFrame([(newest,)], NEWEST_SCHEMA).write.mode("overwrite").parquet(
                f"{held_dir}/newest/batch={batch_id}")
        finally:
            for rows in (events, *kept):
                rows.unpersist()
    return handle


def run_log_audit(records: DataFrame, checkpoint: str, access_dir: str, load_dir: str,
                  available_now: bool = True, as_of: dt.date = CATALOG_AS_OF):
    """Start (or resume from ``checkpoint``) the audit stream; with ``available_now`` run to the end."""
    spark, held = records.sparkSession, f"{checkpoint}/held"
    spark.createDataFrame([], EVENT_SCHEMA).write.mode("ignore").parquet(f"{held}/events/batch=-1")
    spark.createDataFrame([(None,)], NEWEST_SCHEMA).write.mode("ignore").parquet(f"{held}/newest/batch=-1")
    return run_once_each(records, audit_batch(access_dir, load_dir, held, as_of), checkpoint,
                         available_now=available_now)


def read_table_folders(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders of a sink table, without the batch column."""
    import os
    if not os.path.isdir(path) and "://" not in path:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[c.split(" ")[0] for c in schema.split(", ")])
