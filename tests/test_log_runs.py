"""Log events are parsed once, and put into runs that can be folded on their own. All events here are made up."""

from pyspark.sql import functions as F

from kiln.operators import audit
from kiln.plans.bus import metastore_events


def test_lines_are_parsed_once_however_events_are_filtered(spark):
    lines = spark.createDataFrame([], "topic string, kafka_partition int, kafka_offset bigint, value binary")

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("get_table : db=")

    events = metastore_events(lines)
    assert parses(events) == parses(events.filter("cmd_type = 1 AND ugi = 'a'")) == 1


def test_a_busy_thread_has_a_run_for_each_load(spark):
    kinds = ["start_load", "end_load"] * 4
    rows = [("7", i * 60_000_000, i, kind) for i, kind in enumerate(kinds)]
    df = spark.createDataFrame(rows, "k string, at long, i long, kind string")
    runs = audit.with_runs(df, ["k"], [F.col("at"), F.col("i")], F.col("at"), 600_000_000, chunk_us=100_000_000,
                           starts=F.col("kind") == "start_load")
    assert sorted((r.i, r.run_start // 60_000_000) for r in runs.collect()) == [(i, i // 2 * 2) for i in range(8)]


def test_runs_are_settled_when_nothing_can_join_them(spark):
    rows = [("a", 1, 1), ("a", 5, 5), ("a", 5, 6), ("b", 2, 2), ("c", 9, 9)]
    runs = spark.createDataFrame(rows, "k string, run_start long, t long")
    got = {(r.k, r.t): r.is_settled for r in audit.settled(runs, ["k"], 3, 7).collect()}
    assert got == {("a", 1): True, ("a", 5): False, ("a", 6): False, ("b", 2): True, ("c", 9): False}
