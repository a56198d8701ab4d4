"""Plain-Python models of the bus jobs, used to check the Spark plans."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def records(data_dir, topic=None, prefix=None):
    t = pq.read_table(f"{data_dir}/topic_records.parquet").to_pylist()
    seen = set()
    out = []
    for r in t:
        if topic is not None and r["topic"] != topic:
            continue
        if prefix is not None and not r["topic"].startswith(prefix):
            continue
        k = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if k in seen:
            continue
        seen.add(k)
        r["text"] = bytes(r["value"]).decode("utf-8", errors="replace")
        r["produced_ts"] = r["produced_ts"].astimezone(UTC).replace(tzinfo=None)
        out.append(r)
    return out


def _last_after(fields, prefix):
    hits = [f for f in fields if f.startswith(prefix)]
    return hits[-1][len(prefix):] if hits else None


def parse_metastore(text):
    norm = text.replace("\t", " ")
    fields = re.split(" +", norm)
    try:
        ts = dt.datetime.strptime(fields[0] + " " + fields[1], "%Y-%m-%d %H:%M:%S,%f")
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}", fields[0] + " " + fields[1]):
            return None
    except (ValueError, IndexError):
        return None
    a = norm.find("HiveMetaStore.audit:")
    s = norm.find("HiveMetaStore:")
    if a >= 0 and "get_all_databases" in norm:
        return (0, None, None, None, ts)
    if a >= 0 and norm.find("get_table : db=", a + 20) >= 0 and norm.find("db=cloudera", a + 20) < 0:
        return (1, _last_after(fields, "ugi="), _last_after(fields, "db="), _last_after(fields, "tbl="), ts)
    if s >= 0 and norm.find("Not adding partition", s + 14) >= 0:
        db = _last_after(fields, "dbName:")
        tb = _last_after(fields, "tableName:")
        return (2, None, db.replace(",", "") if db is not None else None,
                tb.replace(",", "") if tb is not None else None, ts)
    return None


PHRASES = [("Invalidating all metadata", "start_load", 0), ("Invalidated all metadata", "end_load", 0),
           ("Loading metadata for:", "start_load", 1),
           ("Fetching partition metadata from the Metastore:", "start_fetch", 1),
           ("Fetched partition metadata from the Metastore:", "end_fetch", 1),
           ("Loaded metadata for:", "end_load", 1)]


def parse_catalog(text, as_of=dt.date(2024, 4, 1)):
    hit = next(((k, c) for p, k, c in PHRASES if p in text), None)
    if hit is None:
        return None
    fields = re.split(" +", text)
    if len(fields) < 3:
        return None
    mmdd = fields[0][-4:]
    if not re.fullmatch(r"\d{4}", mmdd) or not re.fullmatch(r"\d{2}:\d{2}:\d{2}\.\d{6}", fields[1]):
        return None
    try:
        d = dt.date(as_of.year, int(mmdd[:2]), int(mmdd[2:]))
        year = as_of.year - 1 if d > as_of else as_of.year
        ts = dt.datetime.strptime(f"{year}{mmdd} {fields[1]}", "%Y%m%d %H:%M:%S.%f")
    except ValueError:
        return None
    kind, cmd = hit
    db = tb = None
    if cmd == 1:
        last = fields[-1]
        db = last.split(".", 1)[0]
        tb = last.split(".", 1)[1] if "." in last else None
    return (fields[2], cmd, kind, db, tb, ts)


def metastore_audit(events):
    """events: (cmd_type, ugi, db, tbl, ts, partition, offset)."""
    out = [(0, u, d, t, ts, ts.date()) for c, u, d, t, ts, p, o in events if c == 0]
    by_table = {}
    for e in events:
        if e[0] in (1, 2):
            by_table.setdefault((e[2], e[3]), []).append(e)
    for evs in by_table.values():
        evs.sort(key=lambda e: (e[4], e[5], e[6]))
        pending = None
        for e in evs:
            if e[0] == 1:
                if pending is None:
                    pending = e
                elif (e[4] - pending[4]) > dt.timedelta(milliseconds=1000):
                    out.append(pending[:5] + (pending[4].date(),))
                    pending = e
            else:
                if pending is not None and (e[4] - pending[4]) > dt.timedelta(milliseconds=1000):
                    out.append(pending[:5] + (pending[4].date(),))
                pending = None
        if pending is not None:
            out.append(pending[:5] + (pending[4].date(),))
    return out


def _ms(t):
    return int((t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1))


def catalog_audit(events):
    """events: (thread, cmd, kind, db, tbl, ts, partition, offset)."""
    by_thread = {}
    for e in events:
        by_thread.setdefault(e[0], []).append(e)
    out = []
    for thread, evs in by_thread.items():
        evs.sort(key=lambda e: (e[5], e[6], e[7]))
        span = None
        prev = None
        spans = []
        for e in evs:
            th, cmd, kind, db, tb, ts = e[:6]
            if prev is not None and ts - prev > dt.timedelta(seconds=600) and span is not None:
                spans.append(span)
                span = None
            prev = ts
            if kind == "start_load":
                if span is not None:
                    spans.append(span)
                span = dict(cmd=cmd, db=db, tb=tb, sl=ts, el=None, sf=None, ef=None, fd=0)
                continue
            if span is None:
                if kind == "end_load":
                    continue
                span = dict(cmd=cmd, db=db, tb=tb, sl=None, el=None, sf=None, ef=None, fd=0)
            if kind == "end_load":
                span["el"] = ts
                spans.append(span)
                span = None
            elif kind == "start_fetch":
                span["sf"] = ts
            elif kind == "end_fetch":
                span["ef"] = ts
                span["fd"] = _ms(ts) - _ms(span["sf"]) if span["sf"] is not None else 0
        if span is not None:
            spans.append(span)
        for s in spans:
            if s["sl"] is None:
                continue
            ld = _ms(s["el"]) - _ms(s["sl"]) if s["el"] is not None else 0
            out.append((thread, s["cmd"], s["db"], s["tb"], s["sl"], s["el"], ld, s["sf"], s["ef"], s["fd"],
                        s["sl"].date()))
    return out


def click_json(text):
    try:
        obj = json.loads(text)
    except ValueError:
        try:
            obj = json.loads(text.replace("'", '"'))
        except ValueError:
            return None
    return obj if isinstance(obj, dict) else None
