"""The two log-audit state machines, in batch form and as reusable steppers.

Metastore reads (per table): a read with nothing pending becomes pending; a
later read more than 1000 ms after the pending one emits it and takes its
place, a closer one is dropped; a skipped partition add emits the pending read
only if it is more than 1000 ms older, and clears it. At the end (or after
an idle gap) the pending read is emitted.

Catalog spans (per thread): an event more than 600 s after the thread's
previous event first emits any open span unfinished. A load start emits any
open span unfinished and opens a span; a load end closes the open span (and
is ignored with none open); any other event with none open opens a span
without a load start. A fetch start sets the span's fetch start; a fetch end
sets its end and duration (0 without a start). Only spans with a load start
are reported.

Batch form: an event gap longer than the machine's horizon always flushes
whatever is pending, so a key's events split at such gaps into independent
runs. Runs are numbered with window functions, hash-partitioned by (key,
run), sorted within partitions, and folded by the stepper in one pass over
each partition (``mapInPandas``), so work spreads over keys and over time
and no group is ever materialized. The streaming job drives the same
steppers from keyed state.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import join_null_safe
from kiln.operators.scans import Running, running

READ_GAP_US = 1_000_000
IDLE_GAP_US = 600_000_000
# numpy's number for a missing time.
NO_TIME = -(1 << 63)

ACCESS_COLUMNS = ["cmd_type", "ugi", "db_name", "tbl_name", "load_time", "day"]
ACCESS_SCHEMA = ("cmd_type int, ugi string, db_name string, tbl_name string, load_time timestamp, "
                 "day date")
LOAD_COLUMNS = ["thread_id", "cmd_type", "db_name", "tbl_name", "start_load", "end_load", "load_dura",
                "start_fetch", "end_fetch", "fetch_dura", "day"]
LOAD_SCHEMA = ("thread_id string, cmd_type int, db_name string, tbl_name string, start_load timestamp, "
               "end_load timestamp, load_dura bigint, start_fetch timestamp, end_fetch timestamp, "
               "fetch_dura bigint, day date")


def _ms(t_us: int) -> int:
    return t_us // 1000


class MetastoreReads:
    """Stepper for one table's read and partition events (times in microseconds)."""

    def __init__(self, pending: dict | None = None):
        self.pending = pending

    def step(self, e: dict) -> list[dict]:
        out = []
        p = self.pending
        if e["cmd_type"] == 1:
            if p is None:
                self.pending = e
            elif e["t"] - p["t"] > READ_GAP_US:
                out.append(p)
                self.pending = e
        elif e["cmd_type"] == 2:
            if p is not None and e["t"] - p["t"] > READ_GAP_US:
                out.append(p)
            self.pending = None
        return out

    def flush(self) -> list[dict]:
        out = [self.pending] if self.pending is not None else []
        self.pending = None
        return out

    def busy(self) -> bool:
        return self.pending is not None


class CatalogSpans:
    """Stepper for one thread's catalog events (times in microseconds)."""

    def __init__(self, span: dict | None = None, last_t: int | None = None):
        self.span = span
        self.last_t = last_t

    @staticmethod
    def _open(e: dict, start: int | None) -> dict:
        return {"thread_id": e["thread_id"], "cmd_type": e["cmd_type"], "db_name": e["db_name"],
                "tbl_name": e["tbl_name"], "start_load": start, "end_load": None, "start_fetch": None,
                "end_fetch": None, "fetch_dura": 0}

    def step(self, e: dict) -> list[dict]:
        out = []
        if self.last_t is not None and e["t"] - self.last_t > IDLE_GAP_US:
            out += self.flush()
        self.last_t = e["t"]
        kind = e["kind"]
        if kind == "start_load":
            out += self.flush()
            self.span = self._open(e, e["t"])
            return out
        if self.span is None:
            if kind == "end_load":
                return out
            self.span = self._open(e, None)
        s = self.span
        if kind == "end_load":
            s["end_load"] = e["t"]
            out.append(s)
            self.span = None
        elif kind == "start_fetch":
            s["start_fetch"] = e["t"]
        elif kind == "end_fetch":
            s["end_fetch"] = e["t"]
            s["fetch_dura"] = _ms(e["t"]) - _ms(s["start_fetch"]) if s["start_fetch"] is not None else 0
        return out

    def flush(self) -> list[dict]:
        out = [self.span] if self.span is not None else []
        self.span = None
        return out

    def busy(self) -> bool:
        return self.span is not None


def _times(values: Sequence[int | None]) -> pd.Series:
    """Microseconds since the epoch as times; None gives none."""
    return pd.Series(pd.array(values, dtype="Int64").to_numpy("int64", na_value=NO_TIME).view("datetime64[us]"))


def access_rows(emitted: list[dict]) -> pd.DataFrame:
    at = _times([e["t"] for e in emitted])
    return pd.DataFrame({
        "cmd_type": pd.Series([e["cmd_type"] for e in emitted], dtype="int32"),
        "ugi": pd.Series([e["ugi"] for e in emitted], dtype="object"),
        "db_name": pd.Series([e["db_name"] for e in emitted], dtype="object"),
        "tbl_name": pd.Series([e["tbl_name"] for e in emitted], dtype="object"),
        "load_time": at,
        "day": at.dt.date.astype("object"),
    })


def load_rows(spans: list[dict]) -> pd.DataFrame:
    spans = [s for s in spans if s["start_load"] is not None]
    start = _times([s["start_load"] for s in spans])
    return pd.DataFrame({
        "thread_id": pd.Series([s["thread_id"] for s in spans], dtype="object"),
        "cmd_type": pd.Series([s["cmd_type"] for s in spans], dtype="int32"),
        "db_name": pd.Series([s["db_name"] for s in spans], dtype="object"),
        "tbl_name": pd.Series([s["tbl_name"] for s in spans], dtype="object"),
        "start_load": start,
        "end_load": _times([s["end_load"] for s in spans]),
        "load_dura": pd.Series([_ms(s["end_load"]) - _ms(s["start_load"]) if s["end_load"] is not None else 0
                                for s in spans], dtype="int64"),
        "start_fetch": _times([s["start_fetch"] for s in spans]),
        "end_fetch": _times([s["end_fetch"] for s in spans]),
        "fetch_dura": pd.Series([s["fetch_dura"] for s in spans], dtype="int64"),
        "day": start.dt.date.astype("object"),
    })


EVENT_FIELDS = ["t", "kafka_partition", "kafka_offset", "cmd_type", "ugi", "db_name", "tbl_name", "kind",
                "thread_id"]


def events_of(pdf: pd.DataFrame, presorted: bool = False) -> list[dict]:
    """Event dicts from a pandas batch, in (time, partition, offset) order."""
    n = len(pdf)
    cols = {c: pdf[c].tolist() if c in pdf else [None] * n for c in EVENT_FIELDS}
    cols["t"] = [int(x) for x in cols["t"]]
    cols["cmd_type"] = [int(x) for x in cols["cmd_type"]]
    evs = [dict(zip(EVENT_FIELDS, row)) for row in zip(*[cols[c] for c in EVENT_FIELDS])]
    if not presorted:
        evs.sort(key=lambda e: (e["t"], e["kafka_partition"], e["kafka_offset"]))
    return evs


CHUNK_US = 3_600_000_000


def with_runs(events: DataFrame, keys: Sequence[str], order: Sequence[Column], time_us: Column,
              gap_us: int, chunk_us: int = CHUNK_US, starts: Column | None = None) -> DataFrame:
    """Add ``t`` and ``run_start``: the time of the first event of the event's run.

    A new run starts at a key's first event and after every gap > ``gap_us``. Events
    for which ``starts`` holds start one too if they are later than the event before.
    The window over events is partitioned by (key, time chunk), never by key
    alone, so a key holding a large share of all events still spreads over
    many tasks. Only a one-row-per-chunk summary is ordered per key: it says
    whether a chunk's first event opens a run (gap from the previous
    non-empty chunk's last event) and which run is still open when the chunk
    begins.
    """
    ev = events.withColumn("t", time_us).withColumns({
        "_chunk": F.floor(F.col("t") / chunk_us), "_starts": F.lit(False) if starts is None else starts})

    def opens(t: Column, before: Column, starting: Column) -> Column:
        return (t - before > gap_us) | (starting & (t > before))

    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    prev = F.lag("t").over(in_chunk)
    ev = ev.withColumn("_inner", F.when(prev.isNotNull() & opens(F.col("t"), prev, F.col("_starts")), F.col("t")))
    ev = ev.withColumn("_run_in", F.max("_inner").over(in_chunk.rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)))
    chunks = ev.groupBy(*keys, "_chunk").agg(F.min("t").alias("_first"), F.max("t").alias("_last"),
                                             F.max("_inner").alias("_inner_max"),
                                             F.min(F.struct(*order, "_starts"))["_starts"].alias("_begins"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carry_t = F.lag("_last").over(by_chunk)
    chunks = chunks.withColumn("_first_opens", carry_t.isNull() | opens(F.col("_first"), carry_t, F.col("_begins")))
    chunks = chunks.withColumn("_best", F.greatest(F.col("_inner_max"),
                                                   F.when(F.col("_first_opens"), F.col("_first"))))
    chunks = chunks.withColumn("_carry_run", F.max("_best").over(by_chunk.rowsBetween(Window.unboundedPreceding,
                                                                                       -1)))
    lead_run = F.when(F.col("_first_opens"), F.col("_first")).otherwise(F.col("_carry_run"))
    summary = chunks.select(*keys, "_chunk", lead_run.alias("_lead_run"))
    ev = join_null_safe(ev, summary, [*keys, "_chunk"])
    return (ev.withColumn("run_start", F.coalesce(F.col("_run_in"), F.col("_lead_run")))
            .drop("_chunk", "_starts", "_inner", "_run_in", "_lead_run"))


def _fold_sorted(batches, keys: Sequence[str], make_machine, to_rows):
    """Fold consecutive runs of a partition sorted by (keys, run_start, t, partition, offset).

    A run may continue across Arrow batches, so the machine and the current
    run key are carried from one batch to the next.
    """
    machine = None
    current = None
    for pdf in batches:
        if pdf.empty:
            continue
        run_keys = list(zip(*[pdf[k].tolist() for k in keys], pdf["run_start"].tolist()))
        events = events_of(pdf, presorted=True)
        out = []
        for rk, e in zip(run_keys, events):
            if rk != current:
                if machine is not None:
                    out += machine.flush()
                machine, current = make_machine(), rk
            out += machine.step(e)
        yield to_rows(out)
    if machine is not None:
        yield to_rows(machine.flush())


def _sorted_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition runs (not whole keys, so a busy key spreads out) and sort them in place."""
    n = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (runs.repartition(n, *keys, "run_start")
            .sortWithinPartitions(*keys, "run_start", "t", "kafka_partition", "kafka_offset"))


READ_KEYS = ["db_name", "tbl_name"]
SPAN_KEYS = ["thread_id"]
ORDER = ["event_time", "kafka_partition", "kafka_offset"]


def read_runs(events: DataFrame) -> DataFrame:
    """The reads and partition events of each table in runs that can be folded on their own."""
    return with_runs(events.filter(F.col("cmd_type").isin(1, 2)), READ_KEYS, [F.col(c) for c in ORDER],
                     F.unix_micros("event_time"), READ_GAP_US)


def span_runs(events: DataFrame) -> DataFrame:
    """The catalog events of each thread in runs that can be folded on their own.

    A load start ends whatever was open before it, so a thread that never rests has many runs.
    """
    return with_runs(events, SPAN_KEYS, [F.col(c) for c in ORDER], F.unix_micros("event_time"), IDLE_GAP_US,
                     starts=F.col("kind") == "start_load")


def folded_reads(runs: DataFrame) -> DataFrame:
    """Audited reads of whole runs."""
    runs = runs.select(*READ_KEYS, "run_start", "t", "kafka_partition", "kafka_offset", "cmd_type", "ugi")
    return _sorted_runs(runs, READ_KEYS).mapInPandas(
        lambda it: _fold_sorted(it, READ_KEYS, MetastoreReads, access_rows), ACCESS_SCHEMA)


def folded_spans(runs: DataFrame) -> DataFrame:
    """Load spans of whole runs."""
    runs = runs.select(*SPAN_KEYS, "run_start", "t", "kafka_partition", "kafka_offset", "cmd_type", "kind",
                       "db_name", "tbl_name")
    return _sorted_runs(runs, SPAN_KEYS).mapInPandas(
        lambda it: _fold_sorted(it, SPAN_KEYS, CatalogSpans, load_rows), LOAD_SCHEMA)


def listings(events: DataFrame) -> DataFrame:
    """List-database events as they are."""
    return events.filter(F.col("cmd_type") == 0).select(
        "cmd_type", "ugi", "db_name", "tbl_name", F.col("event_time").alias("load_time"), "day")


def metastore_access_audit(events: DataFrame) -> DataFrame:
    """Audited metastore accesses from parsed metastore events.

    List-database events pass through; reads and partition events are folded
    per (db_name, tbl_name).
    """
    return listings(events).unionByName(folded_reads(read_runs(events)))


def catalog_load_audit(events: DataFrame) -> DataFrame:
    """Catalog load spans per thread from parsed catalog events."""
    return folded_spans(span_runs(events))


def settled(runs: DataFrame, keys: Sequence[str], gap_us: int, until_us: int) -> DataFrame:
    """``runs`` with ``is_settled``: no event later than ``until_us`` can still change the event's run.

    That holds for all runs of a key but the last that started by then, and for
    that one too when it has been silent for ``gap_us``.
    """
    latest = runs.filter(F.col("run_start") <= until_us).groupBy(*keys).agg(
        F.max(F.struct("run_start", "t")).alias("_latest"))
    begun, silent = F.col("_latest.run_start"), F.col("_latest.t") + gap_us <= until_us
    is_settled = (F.col("run_start") < begun) | ((F.col("run_start") == begun) & silent)
    return (join_null_safe(runs, latest, list(keys), "left").withColumn("is_settled", F.coalesce(is_settled, F.lit(False)))
            .drop("_latest"))


def metadata_age(reads: DataFrame, loads: DataFrame) -> DataFrame:
    """Per audited table read, when the catalog last loaded that table's metadata, and their age in milliseconds.

    ``reads`` are rows of the access audit and ``loads`` of the load audit. Both are
    laid on one time line, where a read finds the latest finished load of its table
    and the latest invalidation, which discards the metadata of all tables. Something
    in the same millisecond as the read comes before it. The scans go minute by
    minute, so neither a busy table nor the invalidations gather in one task.
    """
    table, none = ["db_name", "tbl_name"], F.lit(None)
    steps = reads.filter(F.col("cmd_type") == 1).select(
        *table, "ugi", F.unix_millis("load_time").alias("at"), F.lit(1).alias("is_read"),
        none.cast("bigint").alias("loaded"), none.cast("bigint").alias("dropped"))
    known = F.col("db_name").isNotNull() & F.col("tbl_name").isNotNull()
    loaded = (F.col("cmd_type") == 1) & F.col("end_load").isNotNull() & known
    dropped = F.col("cmd_type") == 0
    at = F.unix_millis(F.when(dropped, F.col("start_load")).otherwise(F.col("end_load")))
    changes = loads.filter(loaded | dropped).select(
        *table, none.cast("string").alias("ugi"), at.alias("at"), F.lit(0).alias("is_read"),
        F.when(~dropped, at).alias("loaded"), F.when(dropped, at).alias("dropped"))
    line = steps.unionByName(changes).withColumn("place", F.col("at") * 2 + F.col("is_read"))
    seen = running(line, "place", F.floor(F.col("at") / 60_000), {
        "last_load": Running(table, "max", F.col("loaded")), "last_drop": Running([], "max", F.col("dropped"))})
    valid = F.when(F.col("last_drop").isNull() | (F.col("last_drop") <= F.col("last_load")), F.col("last_load"))
    return seen.filter(F.col("is_read") == 1).select(
        "ugi", *table, F.timestamp_millis("at").alias("read_time"), F.timestamp_millis(valid).alias("loaded_at"),
        (F.col("at") - valid).alias("age_ms"))
