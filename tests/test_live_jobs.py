"""Price alerts and the producer-to-store job: whole results, restarts and replayed batches."""

import datetime as dt
import threading
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_streams import AFTER, BEFORE, land, record_frame, record_rows
from tradewind.plans import streams


def jumps_of(metrics, limit):
    series, want = defaultdict(list), {}
    for r in metrics:
        if r.symbol is not None and r.avg_price is not None:
            series[r.symbol].append((r.window_start, r.avg_price))
    for symbol, rows in series.items():
        rows.sort()
        for (t0, p0), (t1, p1) in zip(rows, rows[1:]):
            if abs(p1 - p0) > limit * abs(p0):
                want[symbol, t1] = (p1, t0, p0)
    return want


def found(df):
    rows = df.collect()
    got = {(r.symbol, r.window_start): (r.avg_price, r.previous_start, r.previous_avg_price) for r in rows}
    assert len(got) == len(rows)
    return got


def test_price_jumps_of_the_finalized_series(spark, sf):
    want = jumps_of(streams.trade_metrics_stream(spark, sf).collect(), 0.01)
    got = found(streams.price_jump_alerts(spark, sf))
    assert got.keys() == want.keys() and want
    assert all(got[k] == (pytest.approx(want[k][0]), want[k][1], pytest.approx(want[k][2])) for k in want)


def test_price_jumps_across_restarts(spark, scratch):
    folder = f"{scratch}/topic_records.parquet"
    run = lambda: streams.price_jump_alerts(spark, scratch, 0.05, f"{scratch}/checkpoint", f"{scratch}/alerts")
    later = [("QUELL:ORBUSDT", 90.0, 1.0, 60, 1), ("QUELL:ORBUSDT", 10.0, 1.0, 90, 1), ("QUELL:ORBUSDT", 9.0, 1.0, 120, 1)]
    for part, trades in enumerate((BEFORE, AFTER, later)):
        land(spark, record_frame(spark, record_rows(trades, 100 * part)), folder, f"part-{part}.parquet")
        got = run()
        rows = found(got)
    metrics = streams.trade_metrics_stream(spark, scratch).collect()
    assert rows == jumps_of(metrics, 0.05) and len(rows) > 5
    assert found(run()) == rows
