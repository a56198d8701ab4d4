"""Jobs over message-bus records: log parsing and audits, clicks, chat text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import dates as D
from kiln.functions.hashing import key_partition
from kiln.functions.logs import METASTORE_TIME_FORMAT, catalog_event, metastore_event, parsed, strict_time
from kiln.functions.text import is_clean_text, substring_count, text_lines, word_count, words
from kiln.operators import audit
from kiln.operators.relational import java_split
from kiln.session import new_work_dir
from kiln.tables import RECORD_KEY, bus_records, decoded

CATALOG_AS_OF = dt.date(2024, 4, 1)
# Epoch milliseconds of the years 1 to 9999.
CLICK_TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def metastore_events(records: DataFrame) -> DataFrame:
    """Typed metastore events from de-duplicated bus records."""
    return (parsed(records, metastore_event(decoded("value")), *RECORD_KEY)
            .select(*RECORD_KEY, "cmd_type", "ugi", "db_name", "tbl_name", "event_time",
                    F.to_date("event_time").alias("day")))


def catalog_events(records: DataFrame, as_of: dt.date = CATALOG_AS_OF) -> DataFrame:
    """Typed catalog events from de-duplicated bus records."""
    return parsed(records, catalog_event(decoded("value"), as_of), *RECORD_KEY)


def parse_metastore_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metastore audit records (topics starting 'hive') parsed into typed events."""
    return metastore_events(bus_records(spark, data_dir, prefix="hive", columns=("value",)))


def parse_catalog_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog daemon records (topics starting 'impala') parsed into typed events."""
    return catalog_events(bus_records(spark, data_dir, prefix="impala", columns=("value",)))


def written_table(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written as the table at ``path``, one folder per ``day``, and read back from there."""
    rows.write.mode("overwrite").partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def metastore_access_audit(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The access audit table: metastore accesses with read bursts collapsed and cancelled reads dropped.

    It is written to the folder ``table``, by default a new one.
    """
    events = parse_metastore_log(spark, data_dir).persist()
    try:
        return written_table(audit.metastore_access_audit(events), table or new_work_dir(spark, "access-audit"))
    finally:
        events.unpersist()


def catalog_load_audit(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The load audit table: metadata load spans per catalog thread with load and fetch durations.

    It is written to the folder ``table``, by default a new one.
    """
    events = parse_catalog_log(spark, data_dir).persist()
    try:
        return written_table(audit.catalog_load_audit(events), table or new_work_dir(spark, "load-audit"))
    finally:
        events.unpersist()


def normalize_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading time text of metastore log lines, strictly parsed, as 'yyyyMMddHHmmss'."""
    recs = bus_records(spark, data_dir, topic="hive_metastore_audit", columns=("value",))
    raw = F.substring(decoded("value"), 1, 23)
    stamp = F.date_format(strict_time(raw, METASTORE_TIME_FORMAT), "yyyyMMddHHmmss")
    return recs.select("kafka_partition", "kafka_offset", raw.alias("raw_time"), stamp.alias("stamp"))


def click_columns(records: DataFrame) -> DataFrame:
    """Click JSON (single quotes allowed) as typed columns.

    A field of another type, a value that isn't exactly one JSON object, and a time
    outside the years 1 to 9999 give nulls. The value is read as the first of two
    members of a list, so that text after the object can't go unnoticed.
    """
    members = F.from_json(F.concat(F.lit("["), decoded("value"), F.lit(",0]")), "array<variant>",
                          {"allowSingleQuotes": "true"})
    click = records.select("kafka_partition", "kafka_offset", "produced_ts", members.alias("m")).select(
        "kafka_partition", "kafka_offset", "produced_ts",
        F.when(F.size("m") == 2, F.get("m", F.lit(0))).alias("click"))

    def field(name: str, json_types: str, sql_type: str) -> Column:
        found = F.try_variant_get("click", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(found).rlike(f"^({json_types})"),
                      F.try_variant_get("click", f"$.{name}", sql_type))

    millis = field("event_time", "STRING", "string").try_cast("bigint")
    return click.select("kafka_partition", "kafka_offset", "produced_ts", field("uid", "STRING", "string").alias("uid"),
                        F.when(millis.between(*CLICK_TIME_RANGE), F.timestamp_millis(millis)).alias("event_time"),
                        field("os_type", "STRING", "string").alias("os_type"),
                        field("click_count", "BIGINT|DECIMAL|DOUBLE|FLOAT", "double").alias("click_count"))


def click_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click messages as (uid, event_time, os_type, click_count) columns."""
    recs = bus_records(spark, data_dir, topic="app_click", columns=("value", "produced_ts"))
    return click_columns(recs).drop("produced_ts")


def click_epoch_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click times as text, as a day stamp, and the day stamp back as epoch seconds."""
    c = click_json_columns(spark, data_dir)
    day_text = F.date_format("event_time", "yyyyMMdd")
    return c.select("kafka_partition", "kafka_offset",
                    F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSS").alias("event_text"),
                    day_text.alias("day_text"),
                    D.epoch_seconds_of_day(F.to_date(day_text, "yyyyMMdd")).alias("day_epoch"))


def click_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from a click to its arrival on the bus, in ms, whole seconds and whole minutes."""
    c = click_columns(bus_records(spark, data_dir, topic="app_click", columns=("value", "produced_ts")))
    end, start = F.col("produced_ts"), F.col("event_time")
    return c.select("kafka_partition", "kafka_offset", D.elapsed(end, start, 1).alias("lag_ms"),
                    D.elapsed(end, start, 1000).alias("lag_s"), D.elapsed(end, start, 60000).alias("lag_min"))


def countable_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks that count: a non-empty uid and a click count that, cut to a whole number, fits a long."""
    return (clicks.filter(F.col("uid") != "").select("uid", F.col("click_count").try_cast("bigint").alias("clicks"))
            .filter(F.col("clicks").isNotNull()))


def click_totals(clicks: DataFrame) -> DataFrame:
    return countable_clicks(clicks).groupBy("uid").agg(F.sum("clicks").alias("total_clicks"),
                                                       F.count(F.lit(1)).alias("n_events"))


def click_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click totals and counted events per uid over the whole click topic."""
    recs = bus_records(spark, data_dir, topic="app_click", columns=("value", "produced_ts"))
    return click_totals(click_columns(recs))


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat records once each, with their text decoded."""
    recs = bus_records(spark, data_dir, topic="chat_msgs", columns=("msg_key", "value", "produced_ts"))
    return recs.select("kafka_partition", "kafka_offset", "msg_key", "produced_ts", decoded("value").alias("text"))


def word_counts(messages: DataFrame) -> DataFrame:
    return (messages.select(F.explode(words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def line_counters(messages: DataFrame) -> DataFrame:
    """Lines with no words, 1 to 5 words, and more than 5, over all messages."""
    counts = F.transform(text_lines(F.col("text")), lambda line: word_count(line))
    per_msg = messages.select(
        F.size(F.filter(counts, lambda n: n == 0)).alias("e"),
        F.size(F.filter(counts, lambda n: (n >= 1) & (n <= 5))).alias("s"),
        F.size(F.filter(counts, lambda n: n > 5)).alias("l"))
    return per_msg.agg(F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("empty_lines"),
                       F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("short_lines"),
                       F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("long_lines"))


def write_word_counts(messages: DataFrame, out_dir: str) -> dict[str, int]:
    """Write 'word<TAB>n' lines to ``out_dir`` (replacing it) and return the line counters.

    The counters ride along the same pass over the messages through
    ``DataFrame.observe``, so the text is read once.
    """
    from pyspark.sql import Observation

    obs = Observation("line_counters")
    counts = F.transform(text_lines(F.col("text")), lambda line: word_count(line))
    observed = messages.withColumns({
        "_e": F.size(F.filter(counts, lambda n: n == 0)),
        "_s": F.size(F.filter(counts, lambda n: (n >= 1) & (n <= 5))),
        "_l": F.size(F.filter(counts, lambda n: n > 5))}).observe(
        obs, F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("short_lines"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("long_lines"))
    (word_counts(observed).select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
     .write.mode("overwrite").text(out_dir))
    return dict(obs.get)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    cut = F.length("value") - F.locate("\t", F.reverse("value"))
    return lines.select(F.substring("value", 1, cut).alias("word"),
                        F.substring("value", cut + 2, 1 << 30).cast("bigint").alias("n"))


def chat_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of chat messages, written as tab-separated text to ``out_dir``/words and read back.

    The line counters of the same pass are written as JSON to ``out_dir``/line_counters.
    """
    out_dir = out_dir or new_work_dir(spark, "chat-word-count")
    counters = write_word_counts(chat_messages(spark, data_dir), f"{out_dir}/words")
    spark.createDataFrame([counters]).coalesce(1).write.mode("overwrite").json(f"{out_dir}/line_counters")
    return read_word_counts(spark, f"{out_dir}/words")


def line_length_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of chat lines with no words, one to five words, and more than five."""
    return line_counters(chat_messages(spark, data_dir))


def term_occurrences(spark: SparkSession, data_dir: str, term: str = "data") -> DataFrame:
    """Per chat message, non-overlapping case-sensitive occurrences of ``term``."""
    m = chat_messages(spark, data_dir)
    return m.select("kafka_partition", "kafka_offset", substring_count(F.col("text"), term).alias("n"))


def flag_garbled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chat message: is it only CJK ideographs and printable ASCII without backslash."""
    m = chat_messages(spark, data_dir)
    return m.select("kafka_partition", "kafka_offset", is_clean_text(F.col("text")).alias("is_clean"))


def split_chat_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-delimited token of each chat message, with its position."""
    m = chat_messages(spark, data_dir)
    return m.select("kafka_partition", "kafka_offset",
                    F.posexplode(java_split(F.col("text"), " ")).alias("pos", "token"))


def topic_partition_assignment(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Target partition of each chat record when published with its key to n partitions."""
    recs = bus_records(spark, data_dir, topic="chat_msgs", columns=("msg_key",))
    key = F.when(F.col("msg_key").isNotNull(), decoded("msg_key"))
    return recs.select("kafka_partition", "kafka_offset", key_partition(key, n).alias("target_partition"))


def tumbling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat words (split at single spaces) per one-second tumbling window of bus time."""
    from kiln.streaming.counts import messages, tumbling_word_count as tumbling
    recs = bus_records(spark, data_dir, topic="chat_msgs", columns=("msg_key", "value", "produced_ts"))
    return tumbling(messages(recs))


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat words (split at white space) per five-second window sliding by one second."""
    from kiln.streaming.counts import messages, sliding_word_count as sliding
    recs = bus_records(spark, data_dir, topic="chat_msgs", columns=("msg_key", "value", "produced_ts"))
    return sliding(messages(recs))


def running_match_count(spark: SparkSession, data_dir: str, target: str = "Hello World") -> DataFrame:
    """Chat messages equal to ``target``, and all chat messages read."""
    from kiln.streaming.counts import messages, running_match_count as matches
    recs = bus_records(spark, data_dir, topic="chat_msgs", columns=("msg_key", "value", "produced_ts"))
    return matches(messages(recs), target)


def audit_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metastore user and day: audited table reads and the distinct tables they touched.

    Built on the access audit, so a burst of reads counts once and reads
    cancelled by a skipped partition add do not count.
    """
    reads = metastore_access_audit(spark, data_dir).filter(F.col("cmd_type") == 1)
    return (reads.groupBy("ugi", "day")
            .agg(F.count(F.lit(1)).alias("n_reads"),
                 F.count_distinct("db_name", "tbl_name").alias("n_tables")))


def table_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: catalog metadata loads, how many finished, and their load and fetch times in ms."""
    spans = catalog_load_audit(spark, data_dir).filter(F.col("cmd_type") == 1)
    finished = F.col("end_load").isNotNull()
    return (spans.groupBy("db_name", "tbl_name")
            .agg(F.count(F.lit(1)).alias("n_loads"), F.count_if(finished).alias("n_finished"),
                 F.max(F.when(finished, F.col("load_dura"))).alias("max_load_ms"),
                 F.sum(F.when(finished, F.col("load_dura"))).alias("total_load_ms"),
                 F.sum("fetch_dura").alias("total_fetch_ms")))


def metadata_age_at_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the catalog's metadata of a table were at each audited read of it; null where it had none."""
    return audit.metadata_age(metastore_access_audit(spark, data_dir), catalog_load_audit(spark, data_dir))
