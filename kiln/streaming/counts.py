"""Word counts per time window and running match counts.

The transforms count a table or one micro-batch of a stream. Counts of different
batches add up, so a stream keeps them in a merged table and holds no counts in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.relational import java_split
from kiln.streaming.batches import MergedTable, run_once_each
from kiln.tables import decoded

# Separators of the sliding count: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\u000b\\f\\r]"


def messages(records: DataFrame) -> DataFrame:
    return records.select("kafka_partition", "kafka_offset", "msg_key", "produced_ts",
                          decoded("value").alias("text"))


def tumbling_word_count(msgs: DataFrame, size: str = "1 second") -> DataFrame:
    """Words split at single spaces, counted per tumbling event-time window."""
    words = msgs.select("produced_ts", F.explode(java_split(F.col("text"), " ")).alias("word"))
    counted = words.groupBy(F.window("produced_ts", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")


def sliding_word_count(msgs: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Words split at single white-space characters, counted per sliding window.

    Each word is sent once to the task of every hour in which a window of it starts,
    not once for each window, and is counted there.
    """
    length, step = F.expr(f"INTERVAL {size}"), F.expr(f"INTERVAL {slide}")
    slot = F.window("produced_ts", slide)["start"]
    hours = F.sequence(F.date_trunc("hour", F.col("slot") - length), F.date_trunc("hour", "slot"),
                       F.expr("INTERVAL 1 hour"))
    words = (msgs.select("produced_ts", "text", slot.alias("slot"))
             .select("produced_ts", "text", "slot", F.explode(hours).alias("hour"))
             .select("produced_ts", "slot", "hour", F.explode(java_split(F.col("text"), WHITESPACE)).alias("word")))
    starts = F.filter(F.sequence(F.col("slot"), F.col("slot") - length, -step),
                      lambda start: (start + length > F.col("produced_ts")) & (F.date_trunc("hour", start) == F.col("hour")))
    counted = (words.repartition("hour", "word").select("hour", "word", F.explode(starts).alias("window_start"))
               .groupBy("hour", "window_start", "word").agg(F.count(F.lit(1)).alias("n")))
    return counted.select("window_start", (F.col("window_start") + length).alias("window_end"), "word", "n")


def running_match_count(msgs: DataFrame, target: str) -> DataFrame:
    """How many messages equal ``target`` exactly, and how many were read."""
    return msgs.agg(F.coalesce(F.sum((F.col("text") == target).cast("bigint")), F.lit(0)).alias("n_matches"),
                    F.count(F.lit(1)).alias("n_seen"))


WORDS_SCHEMA = "window_start timestamp, window_end timestamp, word string, n bigint"
MATCHES_SCHEMA = "n_matches bigint, n_seen bigint"


def words_table(spark: SparkSession, path: str) -> MergedTable:
    """Stored word counts per window."""
    return MergedTable(spark, path, WORDS_SCHEMA, lambda rows: rows.groupBy("window_start", "window_end", "word").agg(
        F.sum("n").alias("n")))


def matches_table(spark: SparkSession, path: str) -> MergedTable:
    """Stored numbers of matches and of messages read."""
    return MergedTable(spark, path, MATCHES_SCHEMA, lambda rows: rows.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_matches", "n_seen")]))


def run_counts(records: DataFrame, count: Callable[[DataFrame], DataFrame], table: MergedTable, checkpoint: str):
    """Add ``count`` of each batch's messages to a stored table, every message once."""
    return run_once_each(records, lambda batch, batch_id: table.add(count(messages(batch)), batch_id), checkpoint)
