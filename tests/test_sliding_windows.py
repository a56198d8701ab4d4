"""Sliding word counts of a made-up message."""

import datetime as dt

from kiln.streaming.counts import sliding_word_count


def test_sliding_windows_cross_the_hour_and_are_made_after_the_shuffle(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    msgs = spark.createDataFrame([(noon + dt.timedelta(seconds=1), "a a")], "produced_ts timestamp, text string")
    counts = sliding_word_count(msgs)
    assert sorted((r.window_start, r.n) for r in counts.collect()) == [
        (noon + dt.timedelta(seconds=s), 2) for s in range(-3, 2)]
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
