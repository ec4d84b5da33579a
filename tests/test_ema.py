"""Moving average of window prices against the full recurrence, row by row in Python."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import brute
from tradewind.operators.metrics import price_ema
from tradewind.plans import records as RJ


def full_recurrence(series, alpha=0.2):
    out, ema = [], None
    for x in series:
        ema = x if ema is None else alpha * x + (1 - alpha) * ema
        out.append(ema)
    return out


def test_price_ema_equals_the_full_recurrence(spark, sf):
    trades = []
    for value in pq.read_table(f"{sf}/topic_records.parquet", columns=["value"]).column("value").to_pylist():
        trades += [brute.trade(e) for e in brute.record_data(value) or []]
    per_symbol = defaultdict(list)
    for (start, symbol), (avg, _vol) in brute.window_metrics(trades).items():
        if avg is not None:
            per_symbol[symbol].append((start, avg))
    want = {}
    for symbol, rows in per_symbol.items():
        rows.sort()
        for (start, _), ema in zip(rows, full_recurrence([a for _, a in rows])):
            want[(symbol, start)] = ema
    df = RJ.price_ema_job(spark, sf).select("symbol", F.unix_millis("window_start").alias("ws"), "ema")
    got = {(r.symbol, r.ws): r.ema for r in df.collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in want)


def test_long_series_over_several_chunks(spark):
    # Made-up series of 1,000 windows swinging over twelve orders of magnitude.
    rows = [("X:AAA", i * 60, 1e6 if i % 7 == 0 else 1e-6 * (i % 13 + 1)) for i in range(1000)]
    df = spark.createDataFrame(rows, "symbol STRING, s BIGINT, avg_price DOUBLE").select(
        "symbol", F.timestamp_seconds("s").alias("window_start"), "avg_price"
    )
    for alpha in (0.2, 0.01, 0.9, 1.0):
        got = [r.ema for r in price_ema(df, alpha).orderBy("window_start").collect()]
        want = full_recurrence([p for _, _, p in rows], alpha)
        assert len(got) == len(want)
        assert all(math.isclose(g, w, rel_tol=1e-9) for g, w in zip(got, want))
