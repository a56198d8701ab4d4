"""Age of catalog metadata at each table read, against a search through all loads and invalidations."""

import datetime as dt
from collections import Counter

import pytest

from kiln.operators.audit import metadata_age
from kiln.plans import bus

MILLISECOND = dt.timedelta(milliseconds=1)


def cut(time):
    return time and time.replace(microsecond=time.microsecond // 1000 * 1000)


def age_model(reads, loads):
    out = []
    for r in (r for r in reads if r.cmd_type == 1):
        at = cut(r.load_time)
        ends = [cut(x.end_load) for x in loads if x.cmd_type == 1 and x.end_load and cut(x.end_load) <= at
                and (x.db_name, x.tbl_name) == (r.db_name, r.tbl_name)]
        last = max(ends, default=None)
        if last and any(x.cmd_type == 0 and last < cut(x.start_load) <= at for x in loads):
            last = None
        out.append((r.ugi, r.db_name, r.tbl_name, at, last, last and (at - last) // MILLISECOND))
    return Counter(out)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ages_match_a_full_search(spark, request, which):
    d = request.getfixturevalue(which)
    expected = age_model(bus.metastore_access_audit(spark, d).collect(), bus.catalog_load_audit(spark, d).collect())
    assert Counter(map(tuple, bus.metadata_age_at_read(spark, d).collect())) == expected
    assert expected


def test_ties_and_invalidations(spark):
    """Audit rows made up for the test; times are seconds after noon."""
    def t(seconds):
        return dt.datetime(2024, 3, 1, 12) + dt.timedelta(seconds=seconds)

    reads = spark.createDataFrame(
        [(1, "u", "d", "t", t(s)) for s in (1, 10, 10, 50, 200, 300.0004, 4000)] + [(0, "u", None, None, t(10)),
                                                                                    (1, "u", "d", "other", t(60))],
        "cmd_type int, ugi string, db_name string, tbl_name string, load_time timestamp")
    loads = spark.createDataFrame(
        [(1, "d", "t", t(2), t(10)), (1, "d", "t", t(20), None), (0, None, None, t(200), None),
         (1, "d", "t", t(190), t(300.0009)), (0, None, None, t(250), t(251))],
        "cmd_type int, db_name string, tbl_name string, start_load timestamp, end_load timestamp")
    found = metadata_age(reads, loads)
    assert Counter(map(tuple, found.collect())) == age_model(reads.collect(), loads.collect())
    assert sorted(r.age_ms for r in found.collect() if r.age_ms is not None) == [0, 0, 0, 40_000, 3_700_000]
