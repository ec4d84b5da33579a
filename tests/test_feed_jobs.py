"""Feed jobs over whole tables against brute-force Python versions of their definitions."""

import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tradewind.plans import feed

HOUR_US = 3_600_000_000


def micros(table, col):
    return pc.cast(pc.cast(table.column(col), pa.timestamp("us", tz="UTC")), pa.int64()).to_pylist()


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def frames(base):
    """One entry per distinct recv_id: conn_id, recv_at in epoch microseconds, raw and its classification."""
    t = pq.read_table(f"{base}/feed_frames.parquet")
    out = {}
    for rid, conn, at, raw in zip(
        t.column("recv_id").to_pylist(), t.column("conn_id").to_pylist(), micros(t, "recv_at"), t.column("raw").to_pylist()
    ):
        out[rid] = (conn, at, raw, brute.classify(raw))
    return out


@pytest.fixture(scope="module")
def sessions(base):
    t = pq.read_table(f"{base}/feed_sessions.parquet")
    return list(zip(t.column("conn_id").to_pylist(), micros(t, "opened_at"), micros(t, "closed_at"), t.column("symbols").to_pylist()))


def admitted(frames):
    return {rid: f for rid, f in frames.items() if f[3][0] == "admitted"}


def test_frame_outcome_counts(spark, base, frames):
    want = defaultdict(int)
    for _conn, at, _raw, (outcome, _k, _d) in frames.values():
        want[(at - at % HOUR_US, outcome)] += 1
    df = feed.frame_outcome_counts(spark, base).select(F.unix_micros("hour").alias("h"), "outcome", "frames")
    assert {(r.h, r.outcome): r.frames for r in df.collect()} == dict(want)


def test_session_activity(spark, base, frames, sessions):
    df = feed.session_activity(spark, base).select(
        "conn_id", "frames", "trade_frames",
        F.unix_micros("first_recv_at").alias("first"), F.unix_micros("last_recv_at").alias("last"), "outside",
    )
    got = {r.conn_id: (r.frames, r.trade_frames, r.first, r.last, r.outside) for r in df.collect()}
    want = {}
    for conn, opened, closed, _syms in sessions:
        mine = [f for f in frames.values() if f[0] == conn]
        times = [f[1] for f in mine]
        outside = sum(1 for f in mine if f[1] < opened or (closed is not None and f[1] >= closed))
        ok = sum(1 for f in mine if f[3][0] == "admitted")
        want[conn] = (len(mine), ok, min(times, default=None), max(times, default=None), outside)
    assert got == want


def test_duplicate_frames(spark, base, frames):
    by_raw = defaultdict(list)
    for rid, (_conn, at, raw, _c) in admitted(frames).items():
        by_raw[raw].append((rid, at))
    want = {
        min(r for r, _ in v): (len(v), min(a for _, a in v), max(a for _, a in v)) for v in by_raw.values() if len(v) > 1
    }
    df = feed.duplicate_frames(spark, base).select(
        "first_recv_id", "copies", F.unix_micros("first_recv_at").alias("f"), F.unix_micros("last_recv_at").alias("l")
    )
    assert {r.first_recv_id: (r.copies, r.f, r.l) for r in df.collect()} == want


def test_routing_key_load(spark, base, frames):
    acc = defaultdict(lambda: [0, 0, 0])
    adm = admitted(frames)
    for _conn, _at, raw, (_o, key, data) in adm.values():
        a = acc[key]
        a[0] += 1
        a[1] += len(data or [])
        a[2] += len(raw.encode("utf-8"))
    got = {r.routing_key: (r.frames, r.trades, r.bytes, r.share) for r in feed.routing_key_load(spark, base).collect()}
    assert set(got) == set(acc)
    for k, (n, trades, size) in acc.items():
        assert got[k][:3] == (n, trades, size)
        assert abs(got[k][3] - n / len(adm)) < 1e-12


def test_mixed_symbol_frames(spark, base, frames):
    want = {}
    for rid, (_conn, _at, _raw, (_o, key, data)) in admitted(frames).items():
        symbols = {brute.trade(e)[0] for e in data or []}
        if len(symbols) >= 2:
            want[rid] = (key, len(symbols), len(data))
    got = {r.recv_id: (r.routing_key, r.symbols, r.trades) for r in feed.mixed_symbol_frames(spark, base).collect()}
    assert got == want


def test_watchlist_coverage(spark, base, frames):
    t = pq.read_table(f"{base}/watchlist.parquet").to_pylist()
    per_symbol = defaultdict(list)
    for _conn, _at, _raw, (_o, _k, data) in admitted(frames).values():
        for e in data or []:
            s, _p, _v, ms = brute.trade(e)
            if s is not None:
                per_symbol[s].append(ms)
    want = {}
    for w in t:
        if w["removed_at"] is not None:
            continue
        times = [ms for ms in per_symbol.get(w["symbol"], []) if ms is not None] if w["symbol"] is not None else []
        n = len(per_symbol.get(w["symbol"], [])) if w["symbol"] is not None else 0
        want[w["watch_id"]] = (n, min(times, default=None), max(times, default=None))
    df = feed.watchlist_coverage(spark, base).select(
        "watch_id", "trades", F.unix_millis("first_trade").alias("f"), F.unix_millis("last_trade").alias("l")
    )
    assert {r.watch_id: (r.trades, r.f, r.l) for r in df.collect()} == want


def test_unsubscribed_trades(spark, base, frames, sessions):
    subscribed = {conn: set(syms or []) for conn, _o, _c, syms in sessions}
    want = defaultdict(int)
    for conn, _at, _raw, (_o, _k, data) in admitted(frames).values():
        if conn not in subscribed:
            continue
        for e in data or []:
            s = brute.trade(e)[0]
            if s is not None and s not in subscribed[conn]:
                want[(conn, s)] += 1
    got = {(r.conn_id, r.symbol): r.trades for r in feed.unsubscribed_trades(spark, base).collect()}
    assert got == dict(want)


def test_ingest_frames_publishes_admitted_and_logs_rejected(spark, base, frames, scratch):
    landed = f"{scratch}/landed"
    published = feed.ingest_frames(spark, base, landed_path=landed).collect()
    stamp = "2025-03-06T00:00:00.000000"
    want = {}
    for rid, (_conn, _at, raw, (outcome, key, _data)) in frames.items():
        if outcome == "admitted":
            doc = brute.strict_object(raw)
            doc["timestamp"] = stamp
            want[rid] = (key.encode("utf-8") if key is not None else None, doc)
    got = {r.recv_id: (r.key, json.loads(bytes(r.value).decode("utf-8"))) for r in published}
    assert len(published) == len(got)
    assert got == want
    log = {r.recv_id for r in feed.rejected_log(spark, landed).collect()}
    assert log == {rid for rid, f in frames.items() if f[3][0] == "rejected"}


def rejection_reason(raw):
    """The quarantine reason of a rejected frame, by the admission rules in order."""
    doc = brute.strict_object(raw)
    if doc is None:
        return "not_json"
    data = doc.get("data")
    if not isinstance(data, list) or not data or not isinstance(data[0], dict):
        return "bad_data"
    return "bad_symbol"


def test_rejected_frames_carry_their_reason(spark, base, frames):
    want = {
        rid: (conn, at, raw, rejection_reason(raw))
        for rid, (conn, at, raw, (outcome, _k, _d)) in frames.items()
        if outcome == "rejected"
    }
    df = feed.rejected_frames(spark, base).select(
        "recv_id", "conn_id", F.unix_micros("recv_at").alias("at"), "raw", "reason"
    )
    rows = df.collect()
    assert len(rows) == len(want)
    assert {r.recv_id: (r.conn_id, r.at, r.raw, r.reason) for r in rows} == want


def test_frames_to_metrics(spark, base, frames):
    trades = [brute.trade(e) for _c, _a, _r, (_o, _k, data) in admitted(frames).values() for e in data or []]
    want = brute.window_metrics(trades)
    df = feed.frames_to_metrics(spark, base).select(
        F.unix_millis("window_start").alias("ws"), F.unix_millis("window_end").alias("we"), "symbol", "avg_price", "total_volume"
    )
    got = {(r.ws, r.symbol): (r.we, r.avg_price, r.total_volume) for r in df.collect()}
    assert set(got) == set(want)
    for k, (p, v) in want.items():
        we, gp, gv = got[k]
        assert we == k[0] + 60_000
        assert (gp is None and p is None) or abs(gp - p) <= 1e-9 * max(1.0, abs(p))
        assert (gv is None and v is None) or abs(gv - v) <= 1e-9 * max(1.0, abs(v))
