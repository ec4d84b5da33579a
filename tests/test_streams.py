"""Streams: resuming after a stop, replay safety and agreement with the batch jobs."""

import datetime
import json
import math
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from tradewind.plans import feed as FJ
from tradewind.plans import records as RJ
from tradewind.plans import streams as ST


def land(spark, df, folder, name):
    """Write ``df`` as one Parquet file ``folder/name`` (a landed file of a stream)."""
    tmp = os.path.join(os.path.dirname(folder), "tmp-" + uuid.uuid4().hex)
    df.coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, name))


def metric_rows(df):
    cols = df.select(F.unix_millis("window_start").alias("ws"), "symbol", "avg_price", "total_volume")
    rows = [(r.ws, r.symbol, r.avg_price, r.total_volume) for r in cols.collect()]
    return sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))


MINUTE_MS = 60_000
BASE_MS = 1_741_000_000_000 - 1_741_000_000_000 % MINUTE_MS


def record_rows(trades, first_offset):
    """Topic records, one trade each, for ``(symbol, price, volume, minute, second)``; made up for the test."""
    rows = []
    for i, (sym, price, vol, minute, sec) in enumerate(trades):
        t = BASE_MS + minute * MINUTE_MS + sec * 1000
        value = json.dumps({"type": "trade", "data": [{"s": sym, "p": price, "v": vol, "t": t}]})
        rows.append((sym.encode(), value.encode(), "market-trades", 0, first_offset + i))
    return rows


def record_frame(spark, rows):
    return spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT")


def expected_closed(trades, delay_minutes=10):
    """Brute-force metrics of the windows an append stream emits: those ending by the final watermark."""
    latest = max(BASE_MS + m * MINUTE_MS + s * 1000 for _, _, _, m, s in trades)
    mark = latest - delay_minutes * MINUTE_MS
    groups = {}
    for sym, price, vol, minute, _ in trades:
        start = BASE_MS + minute * MINUTE_MS
        if start + MINUTE_MS <= mark:
            groups.setdefault((start, sym), []).append((price, vol))
    return sorted((k[0], k[1], sum(p for p, _ in g) / len(g), sum(v for _, v in g)) for k, g in groups.items())


# Minutes 0-5 before the stop, minutes 3-30 after it: windows 3, 4 and 5 hold trades of both runs.
BEFORE = [("QUELL:ORBUSDT", 10.0 + m, 1.0, m, 5) for m in range(6)] + [("TARVO:KALUSDT", 2.0, 3.0, 4, 40)]
AFTER = [("QUELL:ORBUSDT", 20.0 + m, 2.0, m, 30) for m in range(3, 31)] + [("TARVO:KALUSDT", 4.0, 1.0, 4, 50)]


def approx_rows(rows):
    return [(ws, sym, None if p is None else round(p, 9), None if v is None else round(v, 9)) for ws, sym, p, v in rows]


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def assert_same_metrics(got, want):
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert all(close(g[2], w[2]) and close(g[3], w[3]) for g, w in zip(got, want))


def test_stream_and_pending_windows_make_up_the_batch_metrics(spark, sf):
    stream = metric_rows(ST.trade_metrics_stream(spark, sf))
    pending = metric_rows(RJ.pending_windows(spark, sf))
    batch = metric_rows(RJ.trade_metrics(spark, sf))
    # The whole table arrives in one micro-batch, so no trade is behind the watermark when it is read.
    assert_same_metrics(sorted(stream + pending, key=lambda r: (r[0], r[1] is not None, r[1] or "")), batch)
    assert not {(r[0], r[1]) for r in stream} & {(r[0], r[1]) for r in pending}


def test_metrics_to_store_holds_the_conformed_stream_rows(spark, sf):
    stream = {(r[0], r[1]) for r in metric_rows(ST.trade_metrics_stream(spark, sf))}
    stored = ST.metrics_to_store(spark, sf)
    # Stored bounds are zone-less UTC wall times; the test session runs in UTC.
    ws = F.unix_millis(F.col("window_start").cast("timestamp")).alias("ws")
    keys = [(r.ws, r.symbol) for r in stored.select(ws, "symbol").collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) <= stream
    assert stored.where(F.length("symbol") > 50).count() == 0
    assert stored.where(F.col("created_at") != F.lit("2025-03-06 00:00:00").cast("timestamp_ntz")).count() == 0


def test_ingest_stream_publishes_what_the_batch_producer_publishes(spark, sf):
    def rows(df):
        return sorted((r.recv_id, r.key, r.value) for r in df.select("recv_id", "key", "value").collect())

    assert rows(ST.ingest_frames_stream(spark, sf)) == rows(FJ.ingest_frames(spark, sf))


def test_stream_frame_outcomes_are_the_closed_hours_of_the_batch_report(spark, sf):
    batch = {(r.hour, r.outcome): r.frames for r in FJ.frame_outcome_counts(spark, sf).collect()}
    stream = {(r.hour, r.outcome): r.frames for r in ST.stream_frame_outcomes(spark, sf).collect()}
    latest = spark.read.parquet(f"{sf}/feed_frames.parquet").agg(F.max("recv_at")).first()[0]
    mark = latest - datetime.timedelta(minutes=5)
    assert stream == {k: n for k, n in batch.items() if k[0] + datetime.timedelta(hours=1) <= mark}


def test_frames_stream_and_batch_agree_on_closed_windows(spark, sf):
    stream = metric_rows(ST.frames_to_metrics_stream(spark, sf))
    batch = metric_rows(FJ.frames_to_metrics(spark, sf))
    latest = FJ.admitted_trades(spark, sf).agg(F.max(F.unix_millis("timestamp"))).first()[0]
    mark = latest - 600_000
    assert_same_metrics(stream, [r for r in batch if r[0] + 60_000 <= mark])
