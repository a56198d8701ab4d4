import datetime as dt
import re
from collections import Counter

import pytest

from kiln.plans import bus
from tests import bus_models as M
from tests.oracle import norm


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def want(items):
    return Counter(tuple(norm(v) for v in r) for r in items)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_parse_metastore_log(spark, request, which):
    d = request.getfixturevalue(which)
    exp = []
    for r in M.records(d, prefix="hive"):
        p = M.parse_metastore(r["text"])
        if p:
            exp.append((r["topic"], r["kafka_partition"], r["kafka_offset"]) + p + (p[-1].date(),))
    got = rows(bus.parse_metastore_log(spark, d))
    assert got == want(exp)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_parse_catalog_log(spark, request, which):
    d = request.getfixturevalue(which)
    exp = []
    for r in M.records(d, prefix="impala"):
        p = M.parse_catalog(r["text"])
        if p:
            exp.append((r["topic"], r["kafka_partition"], r["kafka_offset"]) + p)
    assert rows(bus.parse_catalog_log(spark, d)) == want(exp)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_metastore_access_audit(spark, request, which):
    d = request.getfixturevalue(which)
    evs = []
    for r in M.records(d, prefix="hive"):
        p = M.parse_metastore(r["text"])
        if p:
            evs.append(p + (r["kafka_partition"], r["kafka_offset"]))
    exp = M.metastore_audit(evs)
    assert rows(bus.metastore_access_audit(spark, d)) == want(exp)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_catalog_load_audit(spark, request, which):
    d = request.getfixturevalue(which)
    evs = []
    for r in M.records(d, prefix="impala"):
        p = M.parse_catalog(r["text"])
        if p:
            evs.append(p + (r["kafka_partition"], r["kafka_offset"]))
    exp = M.catalog_audit(evs)
    got = rows(bus.catalog_load_audit(spark, d))
    assert got == want(exp)
    assert sum(got.values()) > 0 or which == "odd"


def _audit_events(spark, lines):
    """Metastore events from made-up log lines, one per (time offset in ms, kind)."""
    base = dt.datetime(2024, 1, 5, 10, 0, 0)
    out = []
    for i, (ms, kind) in enumerate(lines):
        t = base + dt.timedelta(milliseconds=ms)
        stamp = t.strftime("%Y-%m-%d %H:%M:%S,") + f"{t.microsecond // 1000:03d}"
        if kind == "read":
            text = f"{stamp} INFO HiveMetaStore.audit: ugi=etl\tcmd=get_table : db=shop tbl=orders"
        else:
            text = (f"{stamp} INFO HiveMetaStore: Not adding partition Partition(values:[1], dbName:shop, "
                    f"tableName:orders, createTime:0)")
        out.append(("hive_metastore_audit", 0, i, None, text.encode(), t))
    return spark.createDataFrame(out, "topic string, kafka_partition int, kafka_offset long, msg_key binary, "
                                      "value binary, produced_ts timestamp")


@pytest.mark.parametrize("lines,emitted", [
    ([(0, "read"), (600, "read"), (1200, "read")], [0, 1200]),
    ([(0, "read"), (1000, "read")], [0]),
    ([(0, "read"), (1001, "read")], [0, 1001]),
    ([(0, "read"), (300, "part")], []),
    ([(0, "read"), (1500, "part")], [0]),
    ([(0, "read"), (300, "part"), (500, "read")], [500]),
    ([(0, "part")], []),
])
def test_access_transitions(spark, lines, emitted):
    from kiln.operators.audit import metastore_access_audit
    recs = _audit_events(spark, lines)
    got = metastore_access_audit(bus.metastore_events(recs)).collect()
    base = dt.datetime(2024, 1, 5, 10, 0, 0)
    assert sorted(round((r.load_time - base).total_seconds() * 1000) for r in got) == emitted


def test_catalog_transitions(spark):
    from kiln.operators.audit import catalog_load_audit
    lines = [
        "I0105 10:00:00.000000  4711 a.java] Loading metadata for: shop.orders",
        "I0105 10:00:00.100000  4711 a.java] Fetching partition metadata from the Metastore: shop.orders",
        "I0105 10:00:00.350000  4711 a.java] Fetched partition metadata from the Metastore: shop.orders",
        "I0105 10:00:00.900000  4711 a.java] Loaded metadata for: shop.orders",
        "I0105 11:00:00.000000 99 a.java] Loading metadata for: shop.a",
        "I0105 11:00:01.000000 99 a.java] Loading metadata for: shop.b",
        "I0105 11:00:02.000000 99 a.java] Loaded metadata for: shop.b",
        "I0105 12:00:00.000000 5 a.java] Loaded metadata for: shop.c",
        "I0105 12:30:00.000000 7 a.java] Loading metadata for: shop.d",
        "I1231 09:00:00.000000 8 a.java] Loading metadata for: shop.e",
    ]
    recs = spark.createDataFrame(
        [("impala_catalogd", 0, i, None, s.encode(), dt.datetime(2024, 1, 5)) for i, s in enumerate(lines)],
        "topic string, kafka_partition int, kafka_offset long, msg_key binary, value binary, produced_ts timestamp")
    got = {r.tbl_name: r for r in catalog_load_audit(bus.catalog_events(recs, dt.date(2024, 1, 5))).collect()}
    assert got["orders"].load_dura == 900 and got["orders"].fetch_dura == 250
    assert got["a"].end_load is None and got["a"].load_dura == 0
    assert got["b"].load_dura == 1000
    assert "c" not in got
    assert got["d"].end_load is None
    assert got["e"].day == dt.date(2023, 12, 31)


def test_normalize_log_times(spark, sf):
    exp = []
    for r in M.records(sf, topic="hive_metastore_audit"):
        raw = r["text"][:23]
        stamp = None
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}", raw):
            try:
                stamp = dt.datetime.strptime(raw[:19], "%Y-%m-%d %H:%M:%S").strftime("%Y%m%d%H%M%S")
            except ValueError:
                stamp = None
        exp.append((r["kafka_partition"], r["kafka_offset"], raw, stamp))
    assert rows(bus.normalize_log_times(spark, sf)) == want(exp)


def _clicks(d):
    out = []
    for r in M.records(d, topic="app_click"):
        obj = M.click_json(r["text"]) or {}
        def s(k):
            v = obj.get(k)
            return v if isinstance(v, str) else None
        cc = obj.get("click_count")
        cc = float(cc) if isinstance(cc, (int, float)) and not isinstance(cc, bool) else None
        et = s("event_time")
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(et)) if et and et.isdigit() else None
        out.append((r["kafka_partition"], r["kafka_offset"], s("uid"), ts, s("os_type"), cc, r["produced_ts"]))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_click_jobs(spark, request, which):
    d = request.getfixturevalue(which)
    clicks = _clicks(d)
    assert rows(bus.click_json_columns(spark, d)) == want(c[:6] for c in clicks)
    conv = []
    lag = []
    for p, o, uid, ts, os_, cc, prod in clicks:
        if ts is None:
            conv.append((p, o, None, None, None))
            lag.append((p, o, 0, 0, 0))
            continue
        day = ts.strftime("%Y%m%d")
        epoch = int((dt.datetime.strptime(day, "%Y%m%d") - dt.datetime(1970, 1, 1)).total_seconds())
        conv.append((p, o, ts.strftime("%Y-%m-%d %H:%M:%S.") + f"{ts.microsecond // 1000:03d}", day, epoch))
        dms = M._ms(prod) - M._ms(ts)
        lag.append((p, o, dms, int(dms / 1000), int(dms / 60000)))
    assert rows(bus.click_epoch_conversions(spark, d)) == want(conv)
    assert rows(bus.click_delivery_lag(spark, d)) == want(lag)
    totals = {}
    for p, o, uid, ts, os_, cc, prod in clicks:
        if uid and cc is not None:
            t = totals.setdefault(uid, [0, 0])
            t[0] += int(cc)
            t[1] += 1
    assert rows(bus.click_running_totals(spark, d)) == want((k, a, b) for k, (a, b) in totals.items())


def java_split(text, sep):
    if text == "":
        return [""]
    parts = re.split(sep, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_chat_text_jobs(spark, request, which):
    d = request.getfixturevalue(which)
    msgs = M.records(d, topic="chat_msgs")
    wc = Counter(w for r in msgs for w in re.findall(r"[^ \t\n\r\f]+", r["text"]))
    assert rows(bus.chat_word_count(spark, d)) == want(wc.items())
    e = s = lng = 0
    for r in msgs:
        t = r["text"]
        pieces = t.split("\n")
        if len(pieces) > 1 and pieces[-1] == "":
            pieces.pop()
        for line in pieces:
            n = len(re.findall(r"[^ \t\n\r\f]+", line))
            e += n == 0
            s += 1 <= n <= 5
            lng += n > 5
    assert rows(bus.line_length_counters(spark, d)) == want([(e, s, lng)])
    assert rows(bus.term_occurrences(spark, d)) == want(
        (r["kafka_partition"], r["kafka_offset"], r["text"].count("data")) for r in msgs)
    clean = re.compile(r"[一-龥\x20-\x5b\x5d-\x7e]*")
    assert rows(bus.flag_garbled_text(spark, d)) == want(
        (r["kafka_partition"], r["kafka_offset"], clean.fullmatch(r["text"]) is not None) for r in msgs)
    toks = [(r["kafka_partition"], r["kafka_offset"], i, t) for r in msgs
            for i, t in enumerate(java_split(r["text"], " "))]
    assert rows(bus.split_chat_tokens(spark, d)) == want(toks)


def java_hash(s):
    h = 0
    for unit in s.encode("utf-16-be").hex().__iter__.__self__ and [
            int(s.encode("utf-16-be")[i:i + 2].hex(), 16) for i in range(0, len(s.encode("utf-16-be")), 2)]:
        h = (h * 31 + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_topic_partition_assignment(spark, sf):
    exp = []
    for r in M.records(sf, topic="chat_msgs"):
        k = r["msg_key"]
        part = 0 if k is None else abs(java_hash(bytes(k).decode("utf-8", errors="replace"))) % 8
        exp.append((r["kafka_partition"], r["kafka_offset"], part))
    assert rows(bus.topic_partition_assignment(spark, sf)) == want(exp)


def test_java_hash_edge_cases(spark):
    from pyspark.sql import functions as F
    from kiln.functions.hashing import java_string_hash
    samples = ["", "room-1", "polygenelubricants", "\U0001F600x", "é中"]
    df = spark.createDataFrame([(s,) for s in samples], "k string")
    got = [r.h for r in df.select(java_string_hash(F.col("k")).alias("h")).collect()]
    assert got == [java_hash(s) for s in samples]
    assert java_hash("polygenelubricants") == -2147483648


def test_runs_cross_chunk_borders_and_null_keys(spark):
    from pyspark.sql import functions as F
    from kiln.operators.audit import with_runs
    # Made-up event times (seconds) for two keys, one of them null, spread over chunk borders of 10 s.
    rows = [("a", 1), ("a", 9), ("a", 10.5), ("a", 30), ("a", 31), (None, 5), (None, 20), (None, 20.5), ("a", 59.9),
            ("a", 60.1)]
    df = spark.createDataFrame([(k, int(t * 1e6), i) for i, (k, t) in enumerate(rows)], "k string, t_in long, i long")
    got = with_runs(df, ["k"], [F.col("t_in"), F.col("i")], F.col("t_in"), 1_500_000, chunk_us=10_000_000)
    runs = {(r.k, r.t_in / 1e6): r.run_start / 1e6 for r in got.collect()}
    assert runs[("a", 10.5)] == 9 and runs[("a", 9)] == 9 and runs[("a", 1)] == 1
    assert runs[("a", 31)] == 30 and runs[("a", 60.1)] == 59.9
    assert runs[(None, 20.5)] == 20 and runs[(None, 5)] == 5


def test_audit_rollups_match_models(spark, sf):
    evs, cat = [], []
    for r in M.records(sf, prefix="hive"):
        p = M.parse_metastore(r["text"])
        if p:
            evs.append(p + (r["kafka_partition"], r["kafka_offset"]))
    users = {}
    for cmd, ugi, db, tbl, ts, day in M.metastore_audit(evs):
        if cmd == 1:
            u = users.setdefault((ugi, day), [0, set()])
            u[0] += 1
            u[1].add((db, tbl))
    want = [(k[0], k[1], v[0], len(v[1])) for k, v in users.items()]
    assert rows(bus.audit_user_activity(spark, sf)) == Counter(tuple(norm(x) for x in w) for w in want)
    for r in M.records(sf, prefix="impala"):
        p = M.parse_catalog(r["text"])
        if p:
            cat.append(p + (r["kafka_partition"], r["kafka_offset"]))
    stats = {}
    for th, cmd, db, tb, sl, el, ld, sfe, efe, fd, day in M.catalog_audit(cat):
        if cmd != 1:
            continue
        s = stats.setdefault((db, tb), [0, 0, None, None, 0])
        s[0] += 1
        s[4] += fd
        if el is not None:
            s[1] += 1
            s[2] = ld if s[2] is None else max(s[2], ld)
            s[3] = ld if s[3] is None else s[3] + ld
    want = [(k[0], k[1], *v) for k, v in stats.items()]
    assert rows(bus.table_load_stats(spark, sf)) == Counter(tuple(norm(x) for x in w) for w in want)


def test_audits_and_word_counts_are_stored(spark, small, tmp_path):
    for name in ("metastore_access_audit", "catalog_load_audit"):
        found = rows(getattr(bus, name)(spark, small, str(tmp_path / name)))
        assert found and found == rows(getattr(bus, name)(spark, small, str(tmp_path / name)))
        stored = spark.read.parquet(str(tmp_path / name))
        assert stored.count() == sum(found.values())
    bus.chat_word_count(spark, small, str(tmp_path / "chat"))
    columns = ["empty_lines", "short_lines", "long_lines"]
    counters = spark.read.json(str(tmp_path / "chat" / "line_counters")).select(columns)
    assert rows(counters) == rows(bus.line_length_counters(spark, small).select(columns))


def test_nested_folders_keep_their_tag(spark, tmp_path):
    from kiln.sources.files import read_tagged
    for folder, line in (("homes/2024/03", "a"), ("lines", "b"), ("other/03", "c")):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "homes.txt").write_text(line + "\n\n")
    paths = [str(tmp_path / p) for p in ("homes/2024/03", "lines", "other/03")]
    found = read_tagged(spark, paths, {"/homes": "H", "/lines": "L"})
    assert sorted(map(tuple, found.collect())) == [("H", "a"), ("L", "b")]
