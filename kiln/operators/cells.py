"""Bulk operations on a wide-column table given as a mutation log.

The log has one row per operation ``(seq, op, row_key, family, qualifier,
value)`` applied in ``seq`` order: ``put`` sets a cell, ``delete`` removes a
whole row (null family), a family (null qualifier) or one column, ``incr``
adds a decimal integer to a counter cell, ``get`` reads.

Instead of replaying operations one by one, every cell gets a timeline of the
events that touch it. Puts and covering deletes are *resets*; increments add
to a running sum. With one window per cell, the state after any event is

* no reset yet: present iff an increment happened, value = running sum;
* last reset a put: present, value = the put's value, or that value read as
  an integer plus the increments since;
* last reset a delete: present iff an increment happened since, value = the
  increments since.

A delete reaches a cell's timeline only where it ends a value, so a row with many
deletes and many cells adds at most one event per write. Reads are answered by
placing probe events on the same timelines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import join_null_safe
from kiln.operators.scans import Running, running

CELL = ["row_key", "family", "qualifier"]
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def known_cells(ops: DataFrame) -> DataFrame:
    """Every cell a put or increment ever wrote."""
    return ops.filter(F.col("op").isin("put", "incr")).select(*CELL).distinct()


def _ending_deletes(ops: DataFrame, chunk_seq: int, extra: Sequence[str] = ()) -> DataFrame:
    """For every write the next delete that covers its cell, as a delete of that cell alone.

    Later deletes find the cell gone already, so each write needs one row at most,
    however many deletes its row or family sees.
    """
    changes = ops.filter(F.col("op") != "get")
    mark = F.struct("seq", *extra)
    is_delete = F.col("op") == "delete"
    whole_row, whole_family = F.col("family").isNull(), F.col("family").isNotNull() & F.col("qualifier").isNull()
    found = running(changes, "seq", F.floor(F.col("seq") / chunk_seq), {
        "_row": Running(CELL[:1], "min", F.when(is_delete & whole_row, mark)),
        "_family": Running(CELL[:2], "min", F.when(is_delete & whole_family, mark)),
        "_column": Running(CELL, "min", F.when(is_delete & ~whole_row & ~whole_family, mark)),
    }, backwards=True)
    ends = found.filter(~is_delete).select(F.least("_row", "_family", "_column").alias("end"), *CELL)
    return ends.filter(F.col("end").isNotNull()).distinct().select("end.*", *CELL)


def _probes(ops: DataFrame, cells: DataFrame) -> DataFrame:
    """One probe per (get, cell it asks about); a named column is probed even if never written."""
    gets = ops.filter(F.col("op") == "get").select("seq", "row_key", "family", "qualifier")
    rows = gets.filter(F.col("family").isNull()).select("seq", "row_key").join(cells, "row_key")
    fams = (gets.filter(F.col("family").isNotNull() & F.col("qualifier").isNull())
            .select("seq", "row_key", "family").join(cells, ["row_key", "family"]))
    cols = gets.filter(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    out = None
    for frame, k in ((rows, "get_row"), (fams, "get_family"), (cols, "get_column")):
        part = frame.select("seq", *CELL, F.lit(k).alias("kind"))
        out = part if out is None else out.unionByName(part)
    return out


CHUNK_SEQ = 1_000_000


def timeline_states(ops: DataFrame, with_gets: bool = False, chunk_seq: int = CHUNK_SEQ,
                    extra: Sequence[str] = ()) -> DataFrame:
    """The state of each cell right after each event on its timeline.

    Columns: seq, row_key, family, qualifier, kind, delta, present, value,
    last_seq (seq of the put or increment that last set the cell), and the
    ``extra`` columns of the event's operation.

    The running state is a prefix scan over each cell's events. Windows are
    partitioned by (cell, chunk of ``chunk_seq`` log positions) rather than by
    cell, so one cell that takes a large share of all operations still
    spreads over tasks; a one-row-per-chunk summary carries the sums, the
    last reset and the last writer across chunk borders.
    """
    writes = ops.filter(F.col("op").isin("put", "incr")).select("seq", *CELL, F.col("op").alias("kind"), "value",
                                                                *extra)
    deletes = _ending_deletes(ops, chunk_seq, extra).select("seq", *CELL, F.lit("delete").alias("kind"),
                                                            F.lit(None).cast("string").alias("value"), *extra)
    events = writes.unionByName(deletes)
    if with_gets:
        events = events.unionByName(_probes(ops, known_cells(ops)), allowMissingColumns=True)
    is_incr = F.col("kind") == "incr"
    is_reset = F.col("kind").isin("put", "delete")
    # An increment without a value adds nothing but still writes the counter.
    delta = F.when(is_incr, F.coalesce(F.col("value").cast("bigint"), F.lit(0).cast("bigint")))
    events = events.withColumns({"delta": delta, "_chunk": F.floor(F.col("seq") / chunk_seq)})
    # Prefix scan per (cell, chunk of the log): running sums and the last reset inside the chunk.
    w = (Window.partitionBy(*CELL, "_chunk").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = events.withColumns({
        "_ls": F.coalesce(F.sum("delta").over(w), F.lit(0).cast("bigint")),
        "_lc": F.count("delta").over(w),
        "_lset": F.max(F.when(F.col("kind").isin("put", "incr"), F.col("seq"))).over(w)})
    local_reset = F.when(is_reset, F.struct((F.col("kind") == "put").alias("is_put"), F.col("value").alias("v"),
                                            F.col("_ls").alias("s"), F.col("_lc").alias("c")))
    local = local.withColumn("_lr", F.last(local_reset, ignorenulls=True).over(w))
    # One row per (cell, chunk) carries what earlier chunks leave behind.
    summary = local.groupBy(*CELL, "_chunk").agg(
        F.sum("delta").alias("_tot_s"), F.count("delta").alias("_tot_c"), F.max("_lset").alias("_max_set"),
        F.max_by(local_reset, F.when(is_reset, F.col("seq"))).alias("_last_reset"))
    before = Window.partitionBy(*CELL).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumns({
        "_s0": F.coalesce(F.sum("_tot_s").over(before), F.lit(0).cast("bigint")),
        "_c0": F.coalesce(F.sum("_tot_c").over(before), F.lit(0).cast("bigint")),
        "_set0": F.max("_max_set").over(before)})
    summary = summary.withColumn("_global_reset", F.when(F.col("_last_reset").isNotNull(), F.struct(
        F.col("_last_reset.is_put").alias("is_put"), F.col("_last_reset.v").alias("v"),
        (F.col("_s0") + F.col("_last_reset.s")).alias("s"), (F.col("_c0") + F.col("_last_reset.c")).alias("c"))))
    summary = summary.withColumn("_r0", F.last("_global_reset", ignorenulls=True).over(before))
    staged = join_null_safe(local, summary.select(*CELL, "_chunk", "_s0", "_c0", "_set0", "_r0"), [*CELL, "_chunk"])
    carried = F.when(F.col("_lr").isNotNull(), F.struct(
        F.col("_lr.is_put").alias("is_put"), F.col("_lr.v").alias("v"), (F.col("_s0") + F.col("_lr.s")).alias("s"),
        (F.col("_c0") + F.col("_lr.c")).alias("c"))).otherwise(F.col("_r0"))
    staged = staged.withColumns({"_s": F.col("_s0") + F.col("_ls"), "_c": F.col("_c0") + F.col("_lc"),
                                 "_set": F.greatest(F.col("_lset"), F.col("_set0"))})
    staged = staged.withColumn("_r", carried)
    since_s = F.col("_s") - F.coalesce(F.col("_r.s"), F.lit(0).cast("bigint"))
    since_c = F.col("_c") - F.coalesce(F.col("_r.c"), F.lit(0).cast("bigint"))
    # A put without a value leaves a counter at 0; any other non-integer text is an error.
    base_ok = F.col("_r.v").isNull() | F.col("_r.v").rlike(INTEGER_TEXT)
    base = F.coalesce(F.col("_r.v").cast("bigint"), F.lit(0).cast("bigint"))
    summed = F.when(base_ok, base + since_s).otherwise(
        F.raise_error(F.concat(F.lit("counter cell holds a non-integer value: "),
                               F.concat_ws(":", *[F.col(x) for x in CELL]))).cast("bigint"))
    present = (F.when(F.col("_r").isNull(), since_c > 0)
               .when(F.col("_r.is_put"), F.lit(True))
               .otherwise(since_c > 0))
    value = (F.when(F.col("_r").isNull(), since_s.cast("string"))
             .when(F.col("_r.is_put") & (since_c == 0), F.col("_r.v"))
             .when(F.col("_r.is_put"), summed.cast("string"))
             .otherwise(since_s.cast("string")))
    return staged.select("seq", *CELL, "kind", "delta", present.alias("present"),
                         F.when(present, value).alias("value"), F.col("_set").alias("last_seq"), *extra)


def replay(ops: DataFrame, chunk_seq: int = CHUNK_SEQ) -> DataFrame:
    """Every live cell after the whole log: value and seq of the op that last set it."""
    states = timeline_states(ops, chunk_seq=chunk_seq)
    last = states.groupBy(*CELL).agg(F.max_by(F.struct("present", "value", "last_seq"), F.col("seq")).alias("s"))
    return (last.filter(F.col("s.present"))
            .select(*CELL, F.col("s.value").alias("value"), F.col("s.last_seq").cast("bigint").alias("last_seq")))


def value_history(ops: DataFrame, chunk_seq: int = CHUNK_SEQ) -> DataFrame:
    """Every value each cell ever held: one row from the write that set it to the operation that ended it.

    A value ends with the cell's next write or the next delete that covers the
    cell; ``valid_to_seq`` and ``valid_to`` are null while it still stands.
    """
    states = timeline_states(ops, chunk_seq=chunk_seq, extra=["op_ts"])
    spans = running(states, "seq", F.floor(F.col("seq") / chunk_seq),
                    {"end": Running(CELL, "min", F.struct("seq", "op_ts"))}, backwards=True, inclusive=False)
    return spans.filter(F.col("kind") != "delete").select(
        *CELL, "value", F.col("seq").alias("valid_from_seq"), F.col("op_ts").alias("valid_from"),
        F.col("end.seq").alias("valid_to_seq"), F.col("end.op_ts").alias("valid_to"))


def latest_puts(ops: DataFrame) -> DataFrame:
    """Latest-write-wins upsert of the puts: value and seq of each cell's last put."""
    puts = ops.filter(F.col("op") == "put")
    return (puts.groupBy(*CELL).agg(F.max_by(F.struct("value", "seq"), F.col("seq")).alias("p"))
            .select(*CELL, "p.value", "p.seq"))


def counter_values(ops: DataFrame, chunk_seq: int = CHUNK_SEQ) -> DataFrame:
    """The value each increment returns: the counter right after it."""
    states = timeline_states(ops, chunk_seq=chunk_seq).filter(F.col("kind") == "incr")
    return states.select("seq", *CELL, "delta", F.col("value").cast("bigint").alias("new_value"))


def get_results(ops: DataFrame, chunk_seq: int = CHUNK_SEQ) -> DataFrame:
    """Answers of every get as of its position in the log.

    Whole-row and family gets return the present cells; a named-column get
    returns exactly one row, with a null value when the cell is absent.
    """
    states = timeline_states(ops, with_gets=True, chunk_seq=chunk_seq).filter(F.col("kind").startswith("get"))
    keep = (F.col("kind") == "get_column") | F.col("present")
    return (states.filter(keep)
            .select(F.col("seq").alias("get_seq"), *CELL, F.when(F.col("present"), F.col("value")).alias("value")))


def nested_scan(cells: DataFrame) -> DataFrame:
    """One row per row key, in key order: ``data``, family -> (qualifier -> value), and ``unnamed``.

    A map key can't be null, so cells without a family or a qualifier are listed in
    ``unnamed`` as (family, qualifier, value), nulls first.
    """
    named = F.col("family").isNotNull() & F.col("qualifier").isNotNull()
    families = cells.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.when(named, F.struct("qualifier", "value")))).alias("columns"),
        F.collect_list(F.when(~named, F.struct("family", "qualifier", "value"))).alias("unnamed"))
    return (families.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.when(F.size("columns") > 0, F.struct("family", "columns")))).alias("data"),
        F.sort_array(F.flatten(F.collect_list("unnamed"))).alias("unnamed")).orderBy("row_key"))


def count_rows(cells: DataFrame) -> DataFrame:
    """Number of row keys (not cells) and of cells."""
    return cells.agg(F.count_distinct("row_key").alias("n_rows"), F.count(F.lit(1)).alias("n_cells"))
