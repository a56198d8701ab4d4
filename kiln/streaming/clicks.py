"""Click totals and click sessions per user, kept current from the click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.plans.bus import click_columns, click_totals
from kiln.streaming.batches import MergedTable, run_once_each

TOTALS_SCHEMA = "uid string, total_clicks bigint, n_events bigint"
SESSIONS_SCHEMA = "uid string, session_start timestamp, session_end timestamp, n_events bigint, clicks double"
SESSION_GAP = "30 minutes"


def typed_clicks(records: DataFrame) -> DataFrame:
    """The clicks among bus records, typed, with the topic, partition and offset that number them.

    Typing comes before the records are put in order: it is the costliest step, and
    a batch is read by many tasks but put in order by one for each topic partition.
    """
    topic = "app_click"
    return click_columns(records.filter(F.col("topic") == topic)).withColumn("topic", F.lit(topic))


def totals_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, TOTALS_SCHEMA, lambda rows: rows.groupBy("uid").agg(
        F.sum("total_clicks").alias("total_clicks"), F.sum("n_events").alias("n_events")))


def run_click_totals(records: DataFrame, totals_dir: str, checkpoint: str):
    """Add each batch's clicks to the stored totals of their users."""
    table = totals_table(records.sparkSession, totals_dir)
    return run_once_each(typed_clicks(records),
                         lambda batch, batch_id: table.add(click_totals(batch), batch_id), checkpoint)


def stored_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Total clicks and counted events per user."""
    return totals_table(spark, totals_dir).read()


def single_clicks(clicks: DataFrame) -> DataFrame:
    """Each click with a user and a time as a session of its own."""
    counted = clicks.filter((F.col("uid") != "") & F.col("event_time").isNotNull())
    return counted.select("uid", F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"),
                          F.lit(1).cast("bigint").alias("n_events"),
                          F.coalesce("click_count", F.lit(0.0)).alias("clicks"))


def joined_sessions(sessions: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of a user that lie at most ``gap`` apart made one.

    Sessions of one day are joined first, which leaves few rows for the pass over
    all days however many clicks a user makes. As joined sessions can be joined
    again, this also adds new or late clicks to what is stored.
    """
    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
        reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        opens = reached.isNull() | (F.col("session_start") > reached + F.expr(f"INTERVAL {gap}"))
        numbered = rows.withColumn("_opens", opens.cast("int")).withColumn(
            "_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return numbered.groupBy(*keys, "_session").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("n_events").alias("n_events"), F.sum("clicks").alias("clicks"))

    days = joined(sessions.withColumn("_day", F.to_date("session_start")), "uid", "_day")
    return joined(days.drop("_session"), "uid").select("uid", "session_start", "session_end", "n_events", "clicks")


def sessions_table(spark: SparkSession, path: str, gap: str = SESSION_GAP) -> MergedTable:
    return MergedTable(spark, path, SESSIONS_SCHEMA, lambda rows: joined_sessions(rows, gap))


def run_click_sessions(records: DataFrame, sessions_dir: str, checkpoint: str, gap: str = SESSION_GAP):
    """Add each batch's clicks to the stored sessions, in whatever order the clicks arrive."""
    table = sessions_table(records.sparkSession, sessions_dir, gap)
    return run_once_each(typed_clicks(records),
                         lambda batch, batch_id: table.add(single_clicks(batch), batch_id), checkpoint)


def stored_sessions(spark: SparkSession, sessions_dir: str, gap: str = SESSION_GAP) -> DataFrame:
    """Every user's click sessions over all batches."""
    return sessions_table(spark, sessions_dir, gap).read()
