"""How many boxes watch a channel at the same time, from viewings with a start and an end.

Time that a box spends on a channel counts once, however many of its viewings
overlap, so viewings are first cut to the part not covered by earlier ones. Their
starts and ends then raise and lower the audience, and a running sum over those
steps gives it at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.scans import Running, running

HOUR_US = 3_600_000_000
BOX = ["channel_id", "mac"]


def watched_spans(viewings: DataFrame) -> DataFrame:
    """The time each box watched each channel, as ``(channel_id, mac, start, begin, end)`` in microseconds.

    ``start`` is that of a viewing; ``begin`` to ``end`` is the part that no earlier
    viewing of the box covers, and is empty (``begin`` = ``end``) where all is covered.
    Viewings without a channel or a positive duration don't count.
    """
    start = F.unix_micros("start_ts")
    counted = viewings.filter(F.col("channel_id").isNotNull() & (F.col("duration_s") > 0))
    counted = counted.groupBy("channel_id", "mac", start.alias("start")).agg(
        F.max(start + F.col("duration_s") * 1_000_000).alias("end"))
    covered = running(counted, "start", F.floor(F.col("start") / (24 * HOUR_US)),
                      {"covered": Running(BOX, "max", F.col("end"))}, inclusive=False)
    return covered.select(*BOX, "start", F.least("end", F.greatest("start", "covered")).alias("begin"), "end")


def peak_audience(viewings: DataFrame) -> DataFrame:
    """Per channel and UTC day, the largest audience at the start of a viewing, and the first time it is reached."""
    spans = watched_spans(viewings)
    steps = spans.select("channel_id", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.lit(False).alias("is_start")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("is_start")),
        F.struct(F.col("start").alias("at"), F.lit(0).alias("change"), F.lit(True).alias("is_start")))).alias("s"))
    moments = steps.groupBy("channel_id", "s.at").agg(F.sum("s.change").alias("change"),
                                                      F.max("s.is_start").alias("is_start"))
    audience = running(moments, "at", F.floor(F.col("at") / HOUR_US),
                       {"viewers": Running(["channel_id"], "sum", F.col("change"))})
    at = F.timestamp_micros("at")
    best = (audience.filter("is_start").groupBy("channel_id", F.to_date(at).alias("day"))
            .agg(F.min(F.struct((-F.col("viewers")).alias("fewer"), at.alias("at"))).alias("best")))
    return best.select("channel_id", "day", (-F.col("best.fewer")).alias("peak_viewers"), F.col("best.at").alias("peak_at"))


def hourly_ratings(viewings: DataFrame) -> DataFrame:
    """Per channel and clock hour: average audience, boxes reached and share of all viewing in that hour."""
    spans = watched_spans(viewings).filter(F.col("begin") < F.col("end"))
    hours = F.sequence(F.floor(F.col("begin") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US))
    parts = spans.select(*BOX, "begin", "end", F.explode(hours).alias("hour"))
    inside = F.least("end", (F.col("hour") + 1) * HOUR_US) - F.greatest("begin", F.col("hour") * HOUR_US)
    boxes = parts.groupBy("channel_id", "hour", "mac").agg(F.sum(inside).alias("watched"))
    rated = boxes.groupBy("channel_id", "hour").agg(F.sum("watched").alias("watched"), F.count("mac").alias("reach"))
    totals = rated.groupBy("hour").agg(F.sum("watched").alias("all_watched"))
    return rated.join(totals, "hour").select(
        "channel_id", F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"),
        (F.col("watched") / HOUR_US).alias("avg_audience"), "reach",
        (F.col("watched") / F.col("all_watched")).alias("share"))
