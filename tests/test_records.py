"""Topic-record jobs against brute-force computations over the whole table."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tradewind.plans import records as RJ

US = 1_000_000


@pytest.fixture(scope="module")
def topic(sf):
    rows = pq.read_table(f"{sf}/topic_records.parquet").to_pylist()
    for r in rows:
        r["ts_us"] = int(r["timestamp"].timestamp() * US) if r["timestamp"] is not None else None
    return rows


@pytest.fixture(scope="module")
def trades(topic):
    out = []
    for r in topic:
        data = brute.record_data(r["value"])
        for pos, e in enumerate(data or []):
            out.append((r["partition"], r["offset"], pos, *brute.trade(e), r["ts_us"]))
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def metrics_equal(got, want):
    assert set(got) == set(want)
    for k, (p, v) in want.items():
        assert close(got[k][0], p) and close(got[k][1], v), k


def collect_metrics(df):
    df = df.select(F.unix_millis("window_start").alias("ws"), "symbol", "avg_price", "total_volume")
    return {(r.ws, r.symbol): (r.avg_price, r.total_volume) for r in df.collect()}


def test_decode_trades(spark, sf, trades):
    df = RJ.decode_trades(spark, sf).select(
        "partition", "offset", "pos", "symbol", "price", "volume", F.unix_millis("timestamp").alias("t")
    )
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(t[:7] for t in trades)


def test_trade_metrics(spark, sf, trades):
    want = brute.window_metrics([t[3:7] for t in trades])
    metrics_equal(collect_metrics(RJ.trade_metrics(spark, sf)), want)


def test_sliding_and_multi_windows(spark, sf, trades):
    timed = [t[3:7] for t in trades]
    multi = RJ.window_metrics_multi(spark, sf)
    for seconds in (60, 300, 3600):
        got = collect_metrics(multi.where(F.col("window_seconds") == seconds))
        metrics_equal(got, brute.window_metrics(timed, seconds * 1000))
    got = collect_metrics(RJ.sliding_window_metrics(spark, sf))
    starts = defaultdict(list)
    for s, p, v, t in timed:
        if t is None:
            continue
        first = t - t % 60_000
        for k in range(5):
            starts[(first - k * 60_000, s)].append((p, v))
    want = {}
    for key, pv in starts.items():
        ps = [p for p, _ in pv if p is not None]
        vs = [v for _, v in pv if v is not None]
        want[key] = (sum(ps) / len(ps) if ps else None, sum(vs) if vs else None)
    metrics_equal(got, want)


def test_decode_failures(spark, sf, topic):
    got = {(r.partition, r.offset): r.reason for r in RJ.decode_failures(spark, sf).collect()}
    want = {}
    for r in topic:
        key = (r["partition"], r["offset"])
        v = r["value"]
        if v is None:
            want[key] = "null_value"
            continue
        try:
            doc = brute.strict_object(bytes(v).decode("utf-8"))
        except UnicodeDecodeError:
            doc = None
        if doc is None:
            want[key] = "not_json"
        elif not isinstance(doc.get("data"), list):
            want[key] = "no_data"
        elif not doc["data"]:
            want[key] = "empty_data"
    assert got == want


def test_dedup_records_and_deduplicated_metrics(spark, sf, topic):
    groups = defaultdict(list)
    for r in topic:
        groups[(r["topic"], r["partition"], r["key"], r["value"])].append(r["offset"])
    got = {(r.topic, r.partition, r.offset): r.copies for r in RJ.dedup_records(spark, sf).collect()}
    assert got == {(k[0], k[1], min(v)): len(v) for k, v in groups.items()}
    kept = {(k[1], min(v)) for k, v in groups.items()}
    tr = []
    for r in topic:
        if (r["partition"], r["offset"]) in kept:
            tr += [brute.trade(e) for e in brute.record_data(r["value"]) or []]
    metrics_equal(collect_metrics(RJ.metrics_deduplicated(spark, sf)), brute.window_metrics(tr))


def test_record_key_mismatch(spark, sf, topic):
    got = {(r.partition, r.offset): (r.key_text, r.trades, r.other) for r in RJ.record_key_mismatch(spark, sf).collect()}
    want = {}
    for r in topic:
        data = brute.record_data(r["value"]) or []
        key = bytes(r["key"]).decode("utf-8", "replace") if r["key"] is not None else None
        other = sum(1 for e in data if brute.trade(e)[0] != key)
        if data and other:
            want[(r["partition"], r["offset"])] = (key, len(data), other)
    assert got == want


def test_partition_load(spark, sf, topic):
    per = defaultdict(list)
    for r in topic:
        per[r["partition"]].append(r)
    want = {}
    for p, rows in per.items():
        keys = Counter(bytes(r["key"]) for r in rows if r["key"] is not None)
        top = min(keys.items(), key=lambda kv: (-kv[1], kv[0]))
        want[p] = (
            len(rows),
            sum(len(r["value"]) for r in rows if r["value"] is not None),
            len(keys),
            top[0].decode(),
            top[1] / len(rows),
        )
    got = {r.partition: (r.records, r.bytes, r.keys, r.top_key, r.top_share) for r in RJ.partition_load(spark, sf).collect()}
    assert got == want


def test_symbol_activity(spark, sf, trades):
    acc = defaultdict(lambda: [0, set(), None, None])
    for part, off, _pos, s, _p, _v, t, _rts in trades:
        a = acc[s]
        a[0] += 1
        a[1].add((part, off))
        if t is not None:
            a[2] = t if a[2] is None else min(a[2], t)
            a[3] = t if a[3] is None else max(a[3], t)
    df = RJ.symbol_activity(spark, sf).select(
        "symbol", "trades", "records", F.unix_millis("first_trade").alias("lo"), F.unix_millis("last_trade").alias("hi")
    )
    got = {r.symbol: (r.trades, r.records, r.lo, r.hi) for r in df.collect()}
    assert got == {s: (a[0], len(a[1]), a[2], a[3]) for s, a in acc.items()}


def test_field_quality_and_lateness(spark, sf, trades):
    hours = defaultdict(Counter)
    buckets = Counter()
    for _part, _off, _pos, s, p, v, t, rts in trades:
        h = rts - rts % (3600 * US)
        c = hours[h]
        c["trades"] += 1
        c["null_symbol"] += s is None
        c["empty_symbol"] += s == ""
        c["null_price"] += p is None
        c["null_volume"] += v is None
        c["null_time"] += t is None
        c["bad_price"] += p is not None and p <= 0
        c["bad_volume"] += v is not None and v <= 0
        if t is not None:
            lag = rts - t * 1000
            for name, bound in (("le_1s", 1), ("le_1m", 60), ("le_10m", 600), ("le_1h", 3600), ("le_1d", 86400)):
                if lag < 0:
                    name = "negative"
                    break
                if lag <= bound * US:
                    break
            else:
                name = "over_1d"
            buckets[(h, name)] += 1
    cols = ["trades", "null_symbol", "empty_symbol", "null_price", "null_volume", "null_time", "bad_price", "bad_volume"]
    q = RJ.field_quality_report(spark, sf).select(F.unix_micros("hour").alias("h"), *cols)
    got = {r.h: tuple(r[c] for c in cols) for r in q.collect()}
    assert got == {h: tuple(c[k] for k in cols) for h, c in hours.items()}
    lh = RJ.lateness_histogram(spark, sf).select(F.unix_micros("hour").alias("h"), "bucket", "trades")
    assert {(r.h, r.bucket): r.trades for r in lh.collect()} == dict(buckets)


def test_wild_trade_times(spark, sf, trades):
    want = {}
    for part, off, pos, s, _p, _v, t, rts in trades:
        if t is None:
            want[(part, off, pos)] = "no_time"
        elif t * 1000 - rts > 3600 * US:
            want[(part, off, pos)] = "ahead"
        elif rts - t * 1000 > 86400 * US:
            want[(part, off, pos)] = "behind"
    got = {(r.partition, r.offset, r.pos): r.problem for r in RJ.wild_trade_times(spark, sf).collect()}
    assert got == want


def test_approximate_aggregates_within_bounds(spark, sf, trades):
    per_hour = defaultdict(lambda: [0, set()])
    delays = defaultdict(list)
    for _part, _off, _pos, s, _p, _v, t, rts in trades:
        if t is None:
            continue
        h = t * 1000 - (t * 1000) % (3600 * US)
        delays[(s, h)].append((rts - t * 1000) / 1000.0)
        if s is not None:
            per_hour[h][0] += 1
            per_hour[h][1].add(s)
    for r in RJ.approx_symbols_per_hour(spark, sf).select(F.unix_micros("hour").alias("h"), "trades", "symbols").collect():
        n, syms = per_hour[r.h]
        assert r.trades == n and abs(r.symbols - len(syms)) <= 0.05 * len(syms)
    assert RJ.approx_symbols_per_hour(spark, sf).count() == len(per_hour)
    q = RJ.ingest_delay_quantiles(spark, sf).select("symbol", F.unix_micros("hour").alias("h"), "trades", "p50", "p95", "p99")
    rows = q.collect()
    assert len(rows) == len(delays)
    for r in rows:
        d = sorted(delays[(r.symbol, r.h)])
        assert r.trades == len(d)
        for frac, val in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(1 for x in d if x < val)
            hi = sum(1 for x in d if x <= val)
            target = frac * len(d)
            assert lo - 0.01 * len(d) - 1 <= target <= hi + 0.01 * len(d) + 1


def test_preview_batch_is_the_first_five(spark, sf, trades):
    want = brute.window_metrics([t[3:7] for t in trades])
    order = sorted(want, key=lambda k: (k[0], k[1] is not None, (k[1] or "").encode()))[:5]
    got = [(r.ws, r.symbol) for r in RJ.preview_batch(spark, sf).select(F.unix_millis("window_start").alias("ws"), "symbol").collect()]
    assert got == order


def test_pending_windows_complete_the_final_stream_output(spark, sf, trades):
    latest = max(t[6] for t in trades if t[6] is not None)
    mark = latest - 600_000
    want = brute.window_metrics([t[3:7] for t in trades])
    pending = collect_metrics(RJ.pending_windows(spark, sf))
    assert set(pending) == {k for k in want if k[0] + 60_000 > mark}
