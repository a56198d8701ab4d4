"""Cell value spans against a step-by-step replay, and rows with many deletes."""

import pyarrow.parquet as pq
import pytest

from kiln.operators import cells as C
from kiln.plans import cells
from tests.test_cells import c


def history_model(ops):
    """Every span, by walking the log and closing the cells that each operation reaches."""
    live, spans = {}, []

    def close(key, op):
        value, start = live.pop(key)
        spans.append((*key, value, start["seq"], start["op_ts"], op and op["seq"], op and op["op_ts"]))

    for op in sorted(ops, key=lambda r: r["seq"]):
        row, family, qualifier = key = op["row_key"], op["family"], op["qualifier"]
        if op["op"] == "delete":
            for k in [k for k in live if k[0] == row and (family is None or k[1] == family)
                      and (family is None or qualifier is None or k[2] == qualifier)]:
                close(k, op)
        elif op["op"] in ("put", "incr"):
            value = op["value"]
            if op["op"] == "incr":
                value = str(int(live[key][0] or 0 if key in live else 0) + int(value or 0))
            if key in live:
                close(key, op)
            live[key] = value, op
    for key in list(live):
        close(key, None)
    return spans


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_history_matches_replay(spark, request, which):
    d = request.getfixturevalue(which)
    expected = history_model(pq.read_table(f"{d}/cell_ops.parquet").to_pylist())
    found = cells.cell_value_history(spark, d).collect()
    assert c(found) == c(expected)
    final = cells.cells_after_replay(spark, d).collect()
    assert c(r[:4] + (r.valid_from_seq,) for r in found if r.valid_to_seq is None) == c(final)


def test_history_across_chunks(spark, small):
    ops = spark.read.parquet(f"{small}/cell_ops.parquet")
    expected = history_model(pq.read_table(f"{small}/cell_ops.parquet").to_pylist())
    assert c(C.value_history(ops, chunk_seq=7).collect()) == c(expected)


def test_many_deletes_of_a_wide_row_stay_linear(spark):
    """3,000 cells and 3,000 deletes of one row: nine million pairs, but only one event per write may appear."""
    n = 3000
    puts = [(i, "put", "r", "f", f"q{i}", "v") for i in range(n)]
    deletes = [(n + i, "delete", "r", None, None, None) for i in range(n)]
    ops = spark.createDataFrame(puts + deletes,
                                "seq long, op string, row_key string, family string, qualifier string, value string")
    states = C.timeline_states(ops)
    assert states.count() == 2 * n
    assert C.replay(ops).count() == 0
