"""Streams over records of which one partition lags far behind the other."""

import datetime as dt
import os

import pytest

from kiln.streaming import bus, clicks, counts, relay


@pytest.fixture
def lagging_bus(spark, tmp_path):
    """Four made-up records, one a file: the second partition is three hours behind; the last file is a redelivery."""
    noon = dt.datetime(2024, 3, 1, 12)
    click = b'{"uid": "u1", "event_time": "1709294400000", "os_type": "Android", "click_count": 2}'

    def folder(topic, value):
        path = tmp_path / topic
        for i, (partition, offset, hours) in enumerate([(0, 0, 0), (0, 1, 0), (1, 0, 3), (1, 1, 3), (1, 0, 3)]):
            row = (topic, partition, offset, None, value, noon - dt.timedelta(hours=hours))
            spark.createDataFrame([row], bus.BUS_SCHEMA).coalesce(1).write.parquet(str(path / f"n={i}"))
            for name in os.listdir(path / f"n={i}"):
                os.utime(path / f"n={i}" / name, (1_700_000_000 + i, 1_700_000_000 + i))
        return bus.file_source(spark, str(path / "*"), topics=[topic], max_files_per_trigger=1)

    return {"chat": folder("chat_msgs", b"Hello World"), "click": folder("app_click", click)}


def test_relay_keeps_late_messages(spark, lagging_bus, tmp_path):
    archive = str(tmp_path / "archive")
    relay.run_relay(lagging_bus["chat"], archive, bus.recorded_publisher(str(tmp_path / "to")), str(tmp_path / "c"))
    got = spark.read.parquet(archive).select("kafka_partition", "kafka_offset").collect()
    assert sorted(map(tuple, got)) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_click_totals_count_late_clicks(spark, lagging_bus, tmp_path):
    clicks.run_click_totals(lagging_bus["click"], str(tmp_path / "totals"), str(tmp_path / "c"))
    assert [tuple(r) for r in clicks.stored_totals(spark, str(tmp_path / "totals")).collect()] == [("u1", 8, 4)]


def test_counts_include_late_messages(spark, lagging_bus, tmp_path):
    words = counts.words_table(spark, str(tmp_path / "words"))
    counts.run_counts(lagging_bus["chat"], counts.tumbling_word_count, words, str(tmp_path / "c1"))
    assert words.read().agg({"n": "sum"}).first()[0] == 8
    matches = counts.matches_table(spark, str(tmp_path / "matches"))
    counts.run_counts(lagging_bus["chat"], lambda m: counts.running_match_count(m, "Hello World"), matches,
                      str(tmp_path / "c2"))
    assert tuple(matches.read().first()) == (4, 4)
