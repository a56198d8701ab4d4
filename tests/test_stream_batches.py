"""Streams whose records come twice, late and out of order; all records are made up for these tests."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from kiln.streaming import batches, bus, clicks
from kiln.streaming.batches import MergedTable

NOON = dt.datetime(2024, 3, 1, 12)


def write_batch(spark, folder, i, rows):
    """One file of the recorded bus, read as the batch after those written before."""
    spark.createDataFrame(rows, bus.BUS_SCHEMA).coalesce(1).write.parquet(f"{folder}/n={i:03}")


def click(partition, offset, uid, minute):
    ms = int((NOON + dt.timedelta(minutes=minute)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    value = f'{{"uid": "{uid}", "event_time": "{ms}", "os_type": "iOS", "click_count": 1}}'
    return ("app_click", partition, offset, None, value.encode(), NOON)


def stored(spark, path):
    return sorted((r.uid, (r.session_start - NOON).seconds // 60, (r.session_end - NOON).seconds // 60, r.n_events)
                  for r in clicks.stored_sessions(spark, path).collect())


def test_late_click_joins_two_sessions(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / n) for n in ("bus", "sessions", "ckpt"))

    def read_on():
        clicks.run_click_sessions(bus.file_source(spark, f"{source}/*", max_files_per_trigger=1), out, ckpt)

    write_batch(spark, source, 0, [click(0, 0, "u", 0), click(0, 1, "u", 60), click(0, 2, "v", 0)])
    read_on()
    assert stored(spark, out) == [("u", 0, 0, 1), ("u", 60, 60, 1), ("v", 0, 0, 1)]
    write_batch(spark, source, 1, [click(0, 3, "u", 30), click(0, 1, "u", 60), click(0, 2, "v", 0)])
    read_on()
    assert stored(spark, out) == [("u", 0, 60, 3), ("v", 0, 0, 1)]
    read_on()
    assert stored(spark, out) == [("u", 0, 60, 3), ("v", 0, 0, 1)]


@pytest.mark.parametrize("run", [clicks.run_click_totals, clicks.run_click_sessions])
def test_clicks_are_typed_before_they_are_put_in_order(spark, tmp_path, monkeypatch, run):
    monkeypatch.setattr(clicks, "run_once_each", lambda records, handle, checkpoint: records)
    records = run(spark.createDataFrame([click(0, 0, "u", 0)], bus.BUS_SCHEMA), str(tmp_path / "out"), "")
    assert {"topic", "uid"} <= set(records.columns) and "value" not in records.columns


def test_sessions_split_just_beyond_the_gap(spark):
    t = [NOON, NOON + dt.timedelta(minutes=30), NOON + dt.timedelta(minutes=60, microseconds=1)]
    rows = [(f"u{i}", a, a, 1, 1.0) for i in range(1) for a in t]
    found = clicks.joined_sessions(spark.createDataFrame(rows, clicks.SESSIONS_SCHEMA)).collect()
    assert sorted(r.n_events for r in found) == [1, 2]


@pytest.mark.parametrize("seed", [1, 2])
def test_each_offset_counts_once_in_any_order(spark, seed):
    rng = random.Random(seed)
    offsets = [o for o in range(300) if o % 7]
    arrivals = offsets + rng.choices(offsets, k=80)
    rng.shuffle(arrivals)
    seen, taken = spark.createDataFrame([], batches.SEEN_SCHEMA), []
    for part in itertools.batched(arrivals, 100):
        records = spark.createDataFrame([("t", 0, o, None, b"", NOON) for o in part], bus.BUS_SCHEMA)
        ordered = batches.in_offset_order(records, seen)
        taken += [r.kafka_offset for r in batches.first_deliveries(ordered).collect()]
        seen = spark.createDataFrame(batches.seen_ranges(ordered).collect(), batches.SEEN_SCHEMA)
    assert sorted(taken) == offsets
    assert seen.count() == 43


def test_memory_stays_flat_on_an_ordered_stream(spark):
    """Every third offset is missing for good, yet one range remains once the gaps are out of reach."""
    seen, sizes = spark.createDataFrame([], batches.SEEN_SCHEMA), []
    for start in range(0, 50_000, 10_000):
        records = spark.range(start, start + 10_000).filter("id % 3 > 0").select(
            F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"))
        ordered = batches.in_offset_order(records, seen)
        seen = spark.createDataFrame(batches.seen_ranges(ordered, reach=30).collect(), batches.SEEN_SCHEMA)
        sizes.append(seen.count())
    assert max(sizes) <= 11


def test_merged_table_folds_and_replaces(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), "k string, n bigint",
                        lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fold_every=3)
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5, 5, 6):
        table.add(spark.createDataFrame([("a", 1), ("b", batch_id)], "k string, n bigint"), batch_id)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 7), ("b", 21)]
