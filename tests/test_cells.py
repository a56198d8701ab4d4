import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kiln.operators import cells as C
from kiln.plans import cells
from tests.oracle import assert_same, norm


def replay_model(ops):
    """Step-by-step replay: returns (final cells, counter results, get results)."""
    state = {}
    counters = []
    gets = []
    for o in sorted(ops, key=lambda r: r["seq"]):
        op, row, fam, qual, val, seq = o["op"], o["row_key"], o["family"], o["qualifier"], o["value"], o["seq"]
        if op == "put":
            state[(row, fam, qual)] = (val, seq)
        elif op == "delete":
            for k in [k for k in state if k[0] == row and (fam is None or k[1] == fam)
                      and (fam is None or qual is None or k[2] == qual)]:
                del state[k]
        elif op == "incr":
            cur = state.get((row, fam, qual))
            base = 0
            if cur is not None and cur[0] is not None:
                if not re.fullmatch(r"[+-]?[0-9]+", cur[0]):
                    raise ValueError("non-integer counter")
                base = int(cur[0])
            delta = int(val) if val is not None else 0
            new = base + delta
            state[(row, fam, qual)] = (str(new), seq)
            counters.append((seq, row, fam, qual, delta, new))
        elif op == "get":
            if fam is not None and qual is not None:
                cur = state.get((row, fam, qual))
                gets.append((seq, row, fam, qual, cur[0] if cur else None))
            else:
                for k, v in state.items():
                    if k[0] == row and (fam is None or k[1] == fam):
                        gets.append((seq, k[0], k[1], k[2], v[0]))
    final = [(k[0], k[1], k[2], v[0], v[1]) for k, v in state.items()]
    return final, counters, gets


def c(items):
    return Counter(tuple(norm(v) for v in r) for r in items)


@pytest.mark.parametrize("which", ["sf", "odd", "small"])
def test_cell_jobs_match_replay(spark, request, which):
    d = request.getfixturevalue(which)
    ops = pq.read_table(f"{d}/cell_ops.parquet").to_pylist()
    final, counters, gets = replay_model(ops)
    assert c(r for r in cells.cells_after_replay(spark, d).collect()) == c(final)
    assert c(cells.counter_values(spark, d).collect()) == c(counters)
    assert c(cells.cell_get_results(spark, d).collect()) == c(gets)
    rc = cells.cell_row_count(spark, d).collect()[0]
    assert (rc.n_rows, rc.n_cells) == (len({f[0] for f in final}), len(final))
    nested = cells.cell_scan_nested(spark, d).collect()
    assert [r.row_key for r in nested] == sorted({f[0] for f in final})
    flat = [(r.row_key, fam, q, v) for r in nested for fam, cols in r.data.items() for q, v in cols.items()]
    assert all(fam is not None and q is not None for _, fam, q, _ in flat)
    unnamed = [(r.row_key, *cell) for r in nested for cell in r.unnamed]
    assert all(fam is None or q is None for _, fam, q, _ in unnamed)
    assert c(flat + unnamed) == c(f[:4] for f in final)
    assert_same(cells.latest_puts(spark, d), d, cells.LATEST_PUTS_SQL)


def test_non_integer_counter_fails(spark):
    ops = spark.createDataFrame([
        (1, "put", "r1", "stats", "likes", "12 ", None),
        (2, "incr", "r1", "stats", "likes", "1", None),
    ], "seq long, op string, row_key string, family string, qualifier string, value string, op_ts timestamp")
    with pytest.raises(Exception):
        C.replay(ops).collect()


def test_delete_levels_and_gets(spark):
    rows = [
        (1, "put", "r1", "author", "name", "ann"), (2, "put", "r1", "author", "school", "mit"),
        (3, "put", "r1", "contents", "content", "text "), (4, "incr", "r1", "stats", "n", "5"),
        (5, "get", "r1", None, None, None), (6, "delete", "r1", "author", "name", None),
        (7, "get", "r1", "author", None, None), (8, "delete", "r1", "author", None, None),
        (9, "get", "r1", "author", "school", None), (10, "incr", "r1", "stats", "n", "-7"),
        (11, "delete", "r1", None, None, None), (12, "incr", "r1", "stats", "n", "2"),
        (13, "get", "r1", None, None, None), (14, "get", "r2", "x", "y", None),
    ]
    ops = spark.createDataFrame(rows, "seq long, op string, row_key string, family string, qualifier string, value string")
    final, counters, gets = replay_model([dict(zip(["seq", "op", "row_key", "family", "qualifier", "value"], r))
                                          for r in rows])
    assert c(C.replay(ops).collect()) == c(final)
    assert c(C.counter_values(ops).collect()) == c(counters)
    assert c(C.get_results(ops).collect()) == c(gets)
    assert (14, "r2", "x", "y", None) in gets


@pytest.mark.parametrize("chunk", [1, 37, 1000])
def test_chunked_timelines_match_replay(spark, sf, chunk):
    ops_df = spark.read.parquet(f"{sf}/cell_ops.parquet").select("seq", "op", "row_key", "family", "qualifier",
                                                                 "value")
    ops = pq.read_table(f"{sf}/cell_ops.parquet").to_pylist()
    final, counters, gets = replay_model(ops)
    assert c(C.replay(ops_df, chunk).collect()) == c(final)
    assert c(C.counter_values(ops_df, chunk).collect()) == c(counters)
    assert c(C.get_results(ops_df, chunk).collect()) == c(gets)


def test_cells_without_names_are_listed(spark):
    rows = [("r1", None, "q", "1"), ("r1", "f", None, "2"), ("r1", None, None, None), ("r2", "f", "q", None)]
    cells_df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string")
    first, second = C.nested_scan(cells_df).collect()
    assert (first.data, [tuple(u) for u in first.unnamed]) == ({}, [(None, None, None), (None, "q", "1"), ("f", None, "2")])
    assert (second.data, second.unnamed) == ({"f": {"q": None}}, [])
