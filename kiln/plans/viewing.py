"""Set-top-box viewing jobs and the calendar periods of viewing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import dates as D
from kiln.operators.aggregates import (frequency_list, merge_sum_maps, pick_valid_label, slot_vector,
                                       sum_to_map)
from kiln.operators.audience import hourly_ratings, peak_audience
from kiln.operators.segments import segments
from kiln.session import new_work_dir
from kiln.tables import read_table

# Eleven channels of the monthly viewing vector, in slot order.
VECTOR_SLOTS = [1000001, 1000002, 1000030, 1000004, 1000005, 1000006, 1000007, 1000003, 1000014,
                1000009, 1000010]
# Program titles that carry no information, and the marker of mis-decoded text.
INVALID_PROGRAMS = ["unknown"]
GARBLED_MARKER = "xC"


def _viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tv_viewing")


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _viewing(spark, data_dir).select("view_day").distinct()


def week_periods(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Monday-to-Sunday bounds and the month-week label of each viewing day."""
    d = F.col("view_day")
    return _days(spark, data_dir).select(
        "view_day", D.week_monday(d, offset).alias("week_monday"),
        D.week_sunday(d, offset).alias("week_sunday"), D.week_label(d, offset).alias("week_label"))


WEEK_PERIODS_SQL = """
WITH d AS (SELECT DISTINCT view_day FROM tv_viewing),
m AS (SELECT view_day, CAST(date_trunc('week', view_day) AS DATE) AS mon FROM d)
SELECT view_day, mon AS week_monday, CAST(mon + INTERVAL 6 DAY AS DATE) AS week_sunday,
       strftime(mon, '%Y-%m') || '-' || CAST((day(mon) - 1) // 7 + 1 AS VARCHAR) AS week_label
FROM m
"""


def month_year_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month label, month bounds, previous month bounds and year bounds of each viewing day."""
    d = F.col("view_day")
    return _days(spark, data_dir).select(
        "view_day", D.month_label(d).alias("month_label"), D.month_first(d).alias("month_first"),
        D.month_last(d).alias("month_last"), D.month_first(d, -1).alias("prev_month_first"),
        D.month_last(d, -1).alias("prev_month_last"), D.year_first(d).alias("year_first"),
        D.year_last(d).alias("year_last"))


MONTH_YEAR_PERIODS_SQL = """
SELECT view_day, strftime(view_day, '%Y-%m') AS month_label,
       CAST(date_trunc('month', view_day) AS DATE) AS month_first, last_day(view_day) AS month_last,
       CAST(date_trunc('month', view_day) - INTERVAL 1 MONTH AS DATE) AS prev_month_first,
       CAST(date_trunc('month', view_day) - INTERVAL 1 DAY AS DATE) AS prev_month_last,
       CAST(date_trunc('year', view_day) AS DATE) AS year_first,
       make_date(year(view_day), 12, 31) AS year_last
FROM (SELECT DISTINCT view_day FROM tv_viewing)
"""


def period_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for days that open or close a week, month or year."""
    d = F.col("view_day")
    return _days(spark, data_dir).select(
        "view_day", D.is_monday(d).alias("is_monday"), D.is_sunday(d).alias("is_sunday"),
        D.is_first_of_month(d).alias("is_first_of_month"), D.is_last_of_month(d).alias("is_last_of_month"),
        D.is_last_of_year(d).alias("is_last_of_year"))


PERIOD_FLAGS_SQL = """
SELECT view_day, isodow(view_day) = 1 AS is_monday, isodow(view_day) = 7 AS is_sunday,
       day(view_day) = 1 AS is_first_of_month, view_day = last_day(view_day) AS is_last_of_month,
       month(view_day) = 12 AND day(view_day) = 31 AS is_last_of_year
FROM (SELECT DISTINCT view_day FROM tv_viewing)
"""


def reporting_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly cut-offs (epoch seconds of UTC midnight) and yesterday."""
    d = F.col("view_day")
    return _days(spark, data_dir).select(
        "view_day", D.epoch_seconds_of_day(D.sunday_on_or_before(d)).alias("week_cutoff"),
        D.epoch_seconds_of_day(D.previous_month_end(d)).alias("month_cutoff"),
        F.date_sub(d, 1).alias("yesterday"))


REPORTING_CUTOFFS_SQL = """
SELECT view_day,
       CAST(epoch(CAST(view_day - (isodow(view_day) % 7) * INTERVAL 1 DAY AS DATE)) AS BIGINT) AS week_cutoff,
       CAST(epoch(CAST(date_trunc('month', view_day) - INTERVAL 1 DAY AS DATE)) AS BIGINT) AS month_cutoff,
       CAST(view_day - INTERVAL 1 DAY AS DATE) AS yesterday
FROM (SELECT DISTINCT view_day FROM tv_viewing)
"""


def channel_day_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box and day, a map from channel to total seconds watched."""
    return sum_to_map(_viewing(spark, data_dir), ["mac", "view_day"], "channel_id", "duration_s")


def channel_month_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day channel maps rolled up to months by adding them key by key."""
    days = channel_day_durations(spark, data_dir).withColumn("month", D.month_label(F.col("view_day")))
    return merge_sum_maps(days, ["mac", "month"], "durations")


CHANNEL_MONTH_DURATIONS_SQL = """
WITH g AS (SELECT DISTINCT mac, strftime(view_day, '%Y-%m') AS month FROM tv_viewing),
s AS (SELECT mac, strftime(view_day, '%Y-%m') AS month, channel_id, CAST(sum(coalesce(duration_s, 0)) AS BIGINT) AS v
      FROM tv_viewing WHERE channel_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.mac, g.month, coalesce(map_from_entries(list(struct_pack(k := s.channel_id, v := s.v))
                                FILTER (WHERE s.channel_id IS NOT NULL)), MAP {}) AS durations
FROM g LEFT JOIN s ON s.mac = g.mac AND s.month = g.month GROUP BY g.mac, g.month
"""

CHANNEL_DAY_DURATIONS_SQL = """
WITH g AS (SELECT DISTINCT mac, view_day FROM tv_viewing),
s AS (SELECT mac, view_day, channel_id, CAST(sum(coalesce(duration_s, 0)) AS BIGINT) AS v
      FROM tv_viewing WHERE channel_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.mac, g.view_day, coalesce(map_from_entries(list(struct_pack(k := s.channel_id, v := s.v))
                                   FILTER (WHERE s.channel_id IS NOT NULL)), MAP {}) AS durations
FROM g LEFT JOIN s ON s.mac = g.mac AND s.view_day = g.view_day GROUP BY g.mac, g.view_day
"""

# SQL functions for the viewing aggregates, callable by name once registered:
# the day map sums (channel, seconds) entries, the month merge adds maps key by
# key, and the vector turns a month map into eleven minute counts.
VIEWING_SQL_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION channel_day_map(entries ARRAY<STRUCT<k: BIGINT, v: BIGINT>>)
RETURNS MAP<BIGINT, BIGINT>
RETURN map_from_arrays(
  array_distinct(transform(entries, e -> e.k)),
  transform(array_distinct(transform(entries, e -> e.k)),
            c -> aggregate(filter(entries, e -> e.k = c), CAST(0 AS BIGINT), (a, e) -> a + e.v)))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION channel_month_merge(maps ARRAY<MAP<BIGINT, BIGINT>>)
RETURNS MAP<BIGINT, BIGINT>
RETURN channel_day_map(transform(flatten(transform(maps, m -> map_entries(m))),
                                 e -> named_struct('k', e.key, 'v', e.value)))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION channel_vector(m MAP<BIGINT, BIGINT>)
RETURNS STRING
RETURN array_join(transform(array({slots}),
  c -> CAST(CASE WHEN coalesce(try_element_at(m, c), 0) >= 0
                 THEN (coalesce(try_element_at(m, c), 0) + 59) div 60
                 ELSE coalesce(try_element_at(m, c), 0) div 60 END AS STRING)), '||')""".format(
        slots=", ".join(f"CAST({s} AS BIGINT)" for s in VECTOR_SLOTS)),
]

# One query nesting the month merge over the day map. The innermost grouping
# sums seconds per (box, day, channel) first, so each collected list holds one
# entry per channel, never one per viewing row.
CHANNEL_MONTH_VECTOR_QUERY = """
SELECT mac, month, channel_vector(channel_month_merge(collect_list(durations))) AS vector
FROM (
  SELECT mac, view_day, date_format(view_day, 'yyyy-MM') AS month,
         channel_day_map(collect_list(CASE WHEN channel_id IS NOT NULL
                                           THEN named_struct('k', channel_id, 'v', secs) END)) AS durations
  FROM (SELECT mac, view_day, channel_id, CAST(sum(coalesce(duration_s, 0)) AS BIGINT) AS secs
        FROM {viewing} GROUP BY mac, view_day, channel_id)
  GROUP BY mac, view_day)
GROUP BY mac, month
"""


def register_viewing_functions(spark: SparkSession) -> None:
    for statement in VIEWING_SQL_FUNCTIONS:
        spark.sql(statement)


def channel_month_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly minutes per box over eleven fixed channels, as one '||'-joined string."""
    register_viewing_functions(spark)
    return spark.sql(CHANNEL_MONTH_VECTOR_QUERY, viewing=_viewing(spark, data_dir))


def channel_month_vector_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same vector through the DataFrame aggregates."""
    months = channel_month_durations(spark, data_dir)
    return months.select("mac", "month", slot_vector(F.col("durations"), VECTOR_SLOTS).alias("vector"))


CHANNEL_MONTH_VECTOR_SQL = """
WITH g AS (SELECT DISTINCT mac, strftime(view_day, '%Y-%m') AS month FROM tv_viewing),
s AS (SELECT mac, strftime(view_day, '%Y-%m') AS month, channel_id, CAST(sum(coalesce(duration_s, 0)) AS BIGINT) AS v
      FROM tv_viewing WHERE channel_id IS NOT NULL GROUP BY 1, 2, 3),
slots AS (SELECT * FROM (VALUES (1, 1000001), (2, 1000002), (3, 1000030), (4, 1000004), (5, 1000005),
          (6, 1000006), (7, 1000007), (8, 1000003), (9, 1000014), (10, 1000009), (11, 1000010)) t(pos, ch)),
cells AS (SELECT g.mac, g.month, slots.pos, coalesce(s.v, 0) AS v FROM g CROSS JOIN slots
          LEFT JOIN s ON s.mac = g.mac AND s.month = g.month AND s.channel_id = slots.ch)
SELECT mac, month, string_agg(CAST(CASE WHEN v >= 0 THEN (v + 59) // 60 ELSE -((-v) // 60) END AS VARCHAR), '||'
                              ORDER BY pos) AS vector
FROM cells GROUP BY mac, month
"""


def program_frequency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box, [program, count, ...] most frequent first, ties by program."""
    return frequency_list(_viewing(spark, data_dir), ["mac"], "program")


PROGRAM_FREQUENCY_LIST_SQL = """
WITH c AS (SELECT mac, program, count(*) AS n FROM tv_viewing GROUP BY 1, 2),
m AS (SELECT DISTINCT mac FROM tv_viewing)
SELECT m.mac, coalesce(flatten(list([c.program, CAST(c.n AS VARCHAR)] ORDER BY c.n DESC, c.program)
                               FILTER (WHERE c.program IS NOT NULL)), []) AS freq
FROM m LEFT JOIN c ON c.mac = m.mac GROUP BY m.mac
"""


def pick_valid_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box and day, the greatest title that is neither 'unknown' nor mis-decoded."""
    return pick_valid_label(_viewing(spark, data_dir), ["mac", "view_day"], "program", INVALID_PROGRAMS,
                            GARBLED_MARKER, "program")


PICK_VALID_PROGRAM_SQL = """
SELECT mac, view_day,
       coalesce(max(program) FILTER (WHERE program IS NOT NULL AND program <> 'unknown'
                                     AND NOT contains(program, 'xC')), '') AS program
FROM tv_viewing GROUP BY 1, 2
"""


def explode_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty 'key:value' piece of the ';'-separated attributes."""
    v = _viewing(spark, data_dir).select("mac", "start_ts", F.explode(F.split("attrs", ";", -1)).alias("piece"))
    parts = F.split(F.col("piece"), ":", -1)
    return (v.filter(F.col("piece") != "")
            .select("mac", "start_ts", F.get(parts, 0).alias("attr_key"),
                    F.nullif(F.get(parts, 1), F.lit("")).alias("attr_value")))


EXPLODE_ATTRS_SQL = """
SELECT mac, start_ts, split_part(piece, ':', 1) AS attr_key,
       nullif(CASE WHEN contains(piece, ':') THEN split_part(piece, ':', 2) END, '') AS attr_value
FROM (SELECT mac, start_ts, unnest(string_split(attrs, ';')) AS piece FROM tv_viewing WHERE attrs IS NOT NULL)
WHERE piece <> ''
"""


def viewing_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end (start plus duration) of each viewing row, as UTC text."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    v = _viewing(spark, data_dir)
    return v.select("mac", "start_ts", F.date_format("start_ts", fmt).alias("start_text"),
                    F.date_format(D.shift_seconds(F.col("start_ts"), F.col("duration_s")), fmt).alias("end_text"))


VIEWING_END_TIMES_SQL = """
SELECT mac, start_ts, strftime(timezone('UTC', start_ts), '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(timezone('UTC', start_ts) + coalesce(duration_s, 0) * INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S') AS end_text
FROM tv_viewing
"""


def box_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of each box's active range, with seconds watched (0 on gap days)."""
    v = _viewing(spark, data_dir)
    daily = v.groupBy("mac", F.col("view_day").alias("day")).agg(
        F.sum(F.coalesce(F.col("duration_s"), F.lit(0))).cast("bigint").alias("seconds"))
    ranges = daily.groupBy("mac").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = ranges.select("mac", F.explode(D.days_between(F.col("first"), F.col("last"))).alias("day"))
    return (calendar.join(daily, ["mac", "day"], "left")
            .select("mac", "day", F.coalesce(F.col("seconds"), F.lit(0).cast("bigint")).alias("seconds"),
                    D.week_label(F.col("day")).alias("week_label")))


BOX_ACTIVE_DAYS_SQL = """
WITH daily AS (SELECT mac, view_day AS day, CAST(sum(coalesce(duration_s, 0)) AS BIGINT) AS seconds
               FROM tv_viewing GROUP BY 1, 2),
r AS (SELECT mac, min(day) AS f, max(day) AS l FROM daily GROUP BY 1),
cal AS (SELECT mac, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM r),
m AS (SELECT cal.mac, cal.day, coalesce(daily.seconds, 0) AS seconds,
             CAST(date_trunc('week', cal.day) AS DATE) AS mon
      FROM cal LEFT JOIN daily ON daily.mac = cal.mac AND daily.day = cal.day)
SELECT mac, day, seconds, strftime(mon, '%Y-%m') || '-' || CAST((day(mon) - 1) // 7 + 1 AS VARCHAR) AS week_label
FROM m
"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per channel, exact row count and approximate median and 95th percentile of duration.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a
    popular channel never gathers its rows in one place; ``accuracy`` 10000
    bounds the rank error at 0.01% of n.
    """
    v = _viewing(spark, data_dir).filter(F.col("channel_id").isNotNull() & F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return (v.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("channel_id", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95")))


def channel_peak_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day, the most boxes watching at once when a viewing starts, and when that was."""
    return peak_audience(_viewing(spark, data_dir))


CHANNEL_PEAK_AUDIENCE_SQL = """
WITH v AS (SELECT DISTINCT channel_id, mac, start_ts, start_ts + duration_s * INTERVAL 1 SECOND AS end_ts
           FROM tv_viewing WHERE channel_id IS NOT NULL AND duration_s > 0),
s AS (SELECT DISTINCT channel_id, start_ts AS peak_at FROM v),
a AS (SELECT s.channel_id, s.peak_at, count(DISTINCT v.mac) AS peak_viewers
      FROM s JOIN v ON v.channel_id = s.channel_id AND v.start_ts <= s.peak_at AND v.end_ts > s.peak_at GROUP BY 1, 2)
SELECT channel_id, CAST(timezone('UTC', peak_at) AS DATE) AS day, peak_viewers, peak_at FROM a
QUALIFY row_number() OVER (PARTITION BY channel_id, day ORDER BY peak_viewers DESC, peak_at) = 1
"""


def channel_hour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average audience, reach and share of viewing of each channel in every clock hour."""
    return hourly_ratings(_viewing(spark, data_dir))


CHANNEL_HOUR_RATINGS_SQL = """
WITH v AS (SELECT DISTINCT channel_id, mac, epoch_us(start_ts) AS s, epoch_us(start_ts) + duration_s * 1000000 AS e
           FROM tv_viewing WHERE channel_id IS NOT NULL AND duration_s > 0),
c AS (SELECT *, max(e) OVER (PARTITION BY channel_id, mac ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS before FROM v),
p AS (SELECT channel_id, mac, greatest(s, coalesce(before, s)) AS s, e FROM c WHERE e > coalesce(before, s)),
h AS (SELECT channel_id, mac, s, e, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM p),
w AS (SELECT channel_id, h, sum(least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000)) AS t,
             count(DISTINCT mac) AS reach FROM h GROUP BY 1, 2)
SELECT channel_id, make_timestamptz(h * 3600000000) AS hour, t / 3600000000 AS avg_audience, reach,
       t / sum(t) OVER (PARTITION BY h) AS share
FROM w
"""


def viewing_shares(vectors: DataFrame) -> DataFrame:
    """Monthly viewing vectors with ``shares``, the part of the minutes each channel has; null if none has any."""
    minutes = F.transform(F.split("vector", r"\|\|"), lambda m: F.greatest(m.cast("double"), F.lit(0.0)))
    total = F.aggregate("minutes", F.lit(0.0), lambda a, m: a + m)
    shares = F.when(F.col("total") > 0, F.transform("minutes", lambda m: m / F.col("total")))
    return vectors.withColumn("minutes", minutes).withColumn("total", total).select("mac", "month", shares.alias("shares"))


def viewer_segments(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Boxes and months in ``k`` segments with similar viewing; null where nothing was watched on the fixed channels.

    The shares are stored first. Otherwise every filter and join on them would compute
    the month maps behind them again, once for each channel.
    """
    stored = new_work_dir(spark, "viewing-shares")
    viewing_shares(channel_month_vector(spark, data_dir)).write.parquet(stored)
    points = spark.read.schema("mac string, month string, shares array<double>").parquet(stored)
    return points.join(segments(points, "shares", k), "shares", "left").select("mac", "month", "segment")
