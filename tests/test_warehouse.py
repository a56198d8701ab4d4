import math

import pytest

from kiln.operators import warehouse as W
from kiln.plans import warehouse
from tests.oracle import assert_same, duck_rows

ORACLES = ["table_catalog", "partition_catalog", "partition_key_lists", "location_usage", "partition_usage",
           "table_usage_report", "partition_usage_report", "warehouse_reconciliation", "storage_growth"]


@pytest.mark.parametrize("name", ORACLES)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_warehouse_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    n = assert_same(getattr(warehouse, name)(spark, d), d, getattr(warehouse, name.upper() + "_SQL"))
    assert n > 0


def test_replace_day_keeps_other_days(spark, sf, tmp_path):
    from pyspark.sql import functions as F
    from kiln.sources.snapshots import read_snapshots
    root = str(tmp_path / "report")
    rows = warehouse.partition_usage_rows(spark, sf, "2024-04-01")
    warehouse.publish_report(spark, rows, root, "2024-04-01")
    warehouse.publish_report(spark, warehouse.partition_usage_rows(spark, sf, "2024-04-02"), root, "2024-04-02")
    warehouse.publish_report(spark, rows, root, "2024-04-01")
    snap = read_snapshots(spark, root)
    n = rows.count()
    assert snap.filter(F.col("day") == "2024-04-01").count() == n
    assert snap.filter(F.col("day") == "2024-04-02").count() == n
    warehouse.publish_report(spark, rows.limit(0), root, "2024-04-01")
    snap = read_snapshots(spark, root)
    assert snap.filter(F.col("day") == "2024-04-01").count() == 0
    assert snap.filter(F.col("day") == "2024-04-02").count() == n


def test_only_tables_and_analyze_flags(spark, sf):
    from pyspark.sql import functions as F
    off = warehouse.partition_usage(spark, sf, analyze=False)
    assert off.filter(F.col("disk_usage_kb") != -1).count() == 0
    some = warehouse.partition_usage(spark, sf, only_tables=["ods.app_event_log"])
    other = some.filter(F.concat_ws(".", "db_name", "tbl_name") != "ods.app_event_log")
    assert other.filter(F.col("disk_usage_kb") != -1).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_storage_by_database_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert assert_same(warehouse.storage_by_database(spark, d), d, warehouse.STORAGE_BY_DATABASE_SQL) > 0


def test_idle_tables_have_no_reads_or_loads(spark, sf):
    from pyspark.sql import functions as F
    from kiln.plans import bus
    idle = warehouse.idle_tables(spark, sf)
    rows = idle.collect()
    report = warehouse.table_usage(spark, sf).filter(F.col("disk_usage_kb") > 0)
    active = {(r.db_name, r.tbl_name) for r in bus.metastore_access_audit(spark, sf)
              .filter("cmd_type = 1").collect()}
    active |= {(r.db_name, r.tbl_name) for r in bus.catalog_load_audit(spark, sf).filter("cmd_type = 1").collect()}
    want = {r.tbl_id for r in report.collect() if (r.db_name, r.tbl_name) not in active}
    assert {r.tbl_id for r in rows} == want
    assert len(rows) == len(want)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_storage_forecast_matches_sql(spark, request, which):
    """Forecasts reach 1e12 kilobytes, so they are compared to twelve digits, all else exactly."""
    d = request.getfixturevalue(which)
    found = warehouse.storage_forecast(spark, d)
    columns, expected = duck_rows(d, warehouse.STORAGE_FORECAST_SQL)
    assert found.columns == columns
    found, expected = sorted(map(tuple, found.collect())), sorted(expected)
    assert [r[:4] for r in found] == [r[:4] for r in expected] and found
    assert all(math.isclose(a[4], b[4], rel_tol=1e-12, abs_tol=1e-3) for a, b in zip(found, expected))


def test_forecast_of_short_and_falling_histories(spark):
    import datetime as dt
    day = dt.date(2024, 3, 1)
    reports = spark.createDataFrame(
        [(1, day, 10.0), (2, day, 100.0), (2, day + dt.timedelta(1), 90.0), (3, day, 5.0), (3, day + dt.timedelta(2), 7.0),
         (4, day, None), (3, day + dt.timedelta(9), None)], "tbl_id long, day date, disk_usage_kb double")
    found = {r.tbl_id: (r.last_day.day, r.target_day, r.forecast_kb) for r in W.storage_forecast(reports).collect()}
    target = dt.date(2024, 4, 2)
    assert found == {1: (1, target, 10.0), 2: (2, target, 0.0), 3: (3, target, pytest.approx(37.0))}
