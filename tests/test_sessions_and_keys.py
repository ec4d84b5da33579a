"""Session-cut window metrics and the split of records by symbol, against plain Python."""

import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tradewind.plans import feed, records


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def micros(table, col):
    return table[col].cast(pa.timestamp("us", "UTC")).cast(pa.int64()).to_pylist()


def test_session_window_metrics(spark, base):
    frames, sessions = (pq.read_table(f"{base}/{n}.parquet") for n in ("feed_frames", "feed_sessions"))
    bounds = dict(zip(sessions["conn_id"].to_pylist(), zip(micros(sessions, "opened_at"), micros(sessions, "closed_at"))))
    minute, want, seen = 60_000_000, defaultdict(list), set()
    for recv_id, conn, raw in zip(*(frames[c].to_pylist() for c in ("recv_id", "conn_id", "raw"))):
        if recv_id in seen or conn not in bounds:
            continue
        seen.add(recv_id)
        opened, closed = bounds[conn]
        for symbol, price, volume, ms in map(brute.trade, brute.classify(raw)[2] or []):
            if ms is None:
                continue
            at = ms * 1000
            start = at - at % minute
            edges = sorted({start, start + minute, *(c for c in (opened, closed) if c is not None and start < c < start + minute)})
            lo, hi = max(e for e in edges if e <= at), min(e for e in edges if e > at)
            want[conn, lo, hi, symbol, lo >= opened and (closed is None or hi <= closed)].append((price, volume))
    got = feed.session_window_metrics(spark, base).withColumns(
        {c: F.unix_micros(c) for c in ("window_start", "window_end")}
    ).collect()
    assert len(got) == len(want) > 0
    for r in got:
        prices, volumes = ([x for x in col if x is not None] for col in zip(*want[tuple(r)[:5]]))
        assert r.avg_price == (pytest.approx(sum(prices) / len(prices)) if prices else None)
        assert r.total_volume == (pytest.approx(sum(volumes)) if volumes else None)


def test_rekeyed_records_hold_every_trade_under_its_symbol(spark, base):
    topic = pq.read_table(f"{base}/topic_records.parquet", columns=["topic", "partition", "offset", "value"]).to_pylist()
    want = {}
    for r in topic:
        groups = defaultdict(list)
        for elem in brute.record_data(r["value"]) or []:
            groups[(brute.trade(elem)[0] or None)].append(elem)
        for symbol, elems in groups.items():
            key = symbol.encode() if symbol else None
            want[r["topic"], r["partition"], r["offset"], key] = json.loads(r["value"]) | {"data": elems}
    rows = records.rekey_topic(spark, base).collect()
    got = {(r.topic, r.partition, r.offset, r.key and bytes(r.key)): json.loads(r.value) for r in rows}
    assert len(rows) == len(got) and got == want
    assert all(r.trades == len(json.loads(r.value)["data"]) for r in rows)
