"""Values that logs and clicks may hold but that must not be read, made up for these tests."""

from pyspark.sql import functions as F

from kiln.functions import logs
from kiln.plans import bus


def test_times_need_every_digit(spark):
    rows = [("2024-03-01 00:53:00,331",), ("2024-03-01 00:53:00,33",), ("2024-03-01 0:53:00,331",),
            ("2024-03-01 00:53:00,331 ",), ("2024-13-01 00:53:00,331",), (None,)]
    times = spark.createDataFrame(rows, "t string").select(logs.strict_time(F.col("t"), logs.METASTORE_TIME_FORMAT))
    assert [r[0] is not None for r in times.collect()] == [True, False, False, False, False, False]


def test_extreme_clicks_are_skipped(spark):
    texts = ['{"uid": "a", "event_time": "9223372036854775807", "click_count": 2.9}',
             '{"uid": "a", "event_time": "0", "click_count": 1e30}', '{"uid": "a", "click_count": "NaN"}']
    records = spark.createDataFrame([(0, i, None, t.encode()) for i, t in enumerate(texts)],
                                    "kafka_partition int, kafka_offset long, produced_ts timestamp, value binary")
    clicks = bus.click_columns(records)
    assert [r["event_time"] is not None for r in clicks.orderBy("kafka_offset").collect()] == [False, True, False]
    assert [tuple(r) for r in bus.click_totals(clicks).collect()] == [("a", 2, 1)]


def test_clicks_of_another_shape_give_nulls(spark):
    good = '{"uid": "a", "event_time": "0", "os_type": "iOS", "click_count": 2}'
    texts = [good, good.replace('"', "'"), good + " ", '{"uid": 123, "event_time": 0, "os_type": {"x": 1}, "click_count": "2"}',
             good + " junk", good + "]", good + "," + good, "[" + good + "]", '"text"', "", '{"uid": null, "click_count": true}',
             '{"uid": "a"', '{"click_count": 1.5}']
    records = spark.createDataFrame([(0, i, None, t.encode()) for i, t in enumerate(texts)],
                                    "kafka_partition int, kafka_offset long, produced_ts timestamp, value binary")
    found = [(r.uid, r.event_time is not None, r.os_type, r.click_count)
             for r in bus.click_columns(records).orderBy("kafka_offset").collect()]
    assert found == [("a", True, "iOS", 2.0)] * 3 + [(None, False, None, None)] * 9 + [(None, False, None, 1.5)]
