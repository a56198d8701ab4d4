import pytest

from kiln.plans import measures, viewing
from tests.oracle import assert_same

ORACLES = [
    "week_periods", "month_year_periods", "period_flags", "reporting_cutoffs", "channel_day_durations",
    "channel_month_durations", "channel_month_vector", "program_frequency_list", "pick_valid_program",
    "explode_attrs", "viewing_end_times", "box_active_days",
]


@pytest.mark.parametrize("name", ORACLES)
def test_viewing_query_matches_sql(spark, sf, name):
    assert_same(getattr(viewing, name)(spark, sf), sf, getattr(viewing, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ORACLES)
def test_viewing_query_on_odd_rows(spark, odd, name):
    assert_same(getattr(viewing, name)(spark, odd), odd, getattr(viewing, name.upper() + "_SQL"))


def test_vector_sql_and_frames_agree(spark, sf):
    a = sorted(tuple(r) for r in viewing.channel_month_vector(spark, sf).collect())
    b = sorted(tuple(r) for r in viewing.channel_month_vector_frames(spark, sf).collect())
    assert a == b


def test_row_maximum(spark, sf, odd):
    assert_same(measures.row_maximum(spark, sf), sf, measures.ROW_MAXIMUM_SQL)
    assert_same(measures.row_maximum(spark, odd), odd, measures.ROW_MAXIMUM_SQL)


def test_duration_quantiles_rank_error(spark, sf):
    from pyspark.sql import functions as F
    from kiln.tables import read_table
    got = {r.channel_id: r for r in viewing.approx_duration_quantiles(spark, sf).collect()}
    rows = (read_table(spark, sf, "tv_viewing")
            .filter(F.col("channel_id").isNotNull() & F.col("duration_s").isNotNull())
            .groupBy("channel_id").agg(F.sort_array(F.collect_list("duration_s")).alias("v")).collect())
    for r in rows:
        g = got[r.channel_id]
        n = len(r.v)
        assert g.n == n
        for p, q in ((g.p50, 0.5), (g.p95, 0.95)):
            lo = sum(1 for x in r.v if x < p)
            hi = sum(1 for x in r.v if x <= p)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_calendar_boundaries(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from kiln.functions import dates as D
    days = ["2018-01-01", "2018-01-07", "2018-02-04", "2018-02-05", "2018-04-01", "2019-01-01", "2024-02-29"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    got = {r.d.isoformat(): r.l for r in df.select("d", D.week_label(F.col("d")).alias("l")).collect()}
    assert got["2018-01-01"] == "2018-01-1"
    assert got["2018-01-07"] == "2018-01-1"
    assert got["2018-02-04"] == "2018-01-5"
    assert got["2018-02-05"] == "2018-02-1"
    assert got["2018-04-01"] == "2018-03-4"
    assert got["2019-01-01"] == "2018-12-5"
    flags = df.select("d", D.is_last_of_month(F.col("d")).alias("f")).collect()
    assert {r.d.isoformat(): r.f for r in flags}["2024-02-29"] is True


def test_days_between_guards_reversed_ranges(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from kiln.functions import dates as D
    df = spark.createDataFrame([(dt.date(2024, 1, 3), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), dt.date(2024, 1, 1))],
                               "a date, b date")
    sizes = [r.n for r in df.select(F.size(D.days_between(F.col("a"), F.col("b"))).alias("n")).collect()]
    assert sizes == [0, 1]
