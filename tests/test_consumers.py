"""Consumers for late trades, quiet feeds, progress and open windows, against batch results in several landing orders."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from brute import record_data, same, trade
from pyspark.sql import functions as F

from tradewind.plans import consumers, records
from tradewind.plans.sessions import session_match_stream
from tradewind.plans.streams import trade_metrics_stream

MINUTE = 60_000


def rows_of(metrics):
    """Metrics keyed by window start and symbol, which are unique."""
    rows = metrics.select(F.unix_millis("window_start"), "symbol", "avg_price", "total_volume").collect()
    found = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert len(found) == len(rows)
    return found


def land(table, path, order, parts=3):
    """``table`` written to ``path`` as files that land one after the other: by time, against it, or mixed."""
    key = {"forward": F.col("order"), "backward": -F.col("order"), "mixed": F.hash("order")}[order]
    rows = table.withColumn("part", F.ntile(parts).over(records.Window.orderBy(key))).persist()
    for part in range(1, parts + 1):
        rows.where(F.col("part") == part).drop("part", "order").coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("order", ["forward", "backward", "mixed"])
def test_corrections_end_where_the_batch_does(spark, data_root, scratch, order):
    source = spark.read.parquet(f"{data_root}/sf0.001/topic_records.parquet")
    land(source.withColumn("order", F.unix_micros("timestamp")), f"{scratch}/topic_records.parquet", order)
    got = consumers.late_trade_corrections(spark, scratch, output=f"{scratch}/out", max_files_per_trigger=1)
    assert same(rows_of(got), rows_of(records.finalized_batch_metrics(spark, scratch)))


def record(offset, *trades):
    """A made-up record; trades are (symbol, price, minutes after the start)."""
    data = [{"s": s, "p": p, "v": 1, "t": 1_740_960_000_000 + int(m * MINUTE)} for s, p, m in trades]
    value = json.dumps({"type": "trade", "data": data}).encode()
    return (None, bytearray(value), "t", 0, offset, dt.datetime(2025, 3, 3) + dt.timedelta(seconds=offset), 0)


def add(spark, base, *rows):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
    spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(f"{base}/topic_records.parquet")


def minutes(metrics):
    return {(k[0] - 1_740_960_000_000) // MINUTE: v[0] for k, v in rows_of(metrics).items()}


def test_a_quiet_feed_delivers_every_window_once(spark, scratch):
    run = lambda: consumers.quiet_feed_flush(spark, scratch, quiet=1.0, checkpoint=f"{scratch}/c", output=f"{scratch}/out")
    add(spark, scratch, record(1, ("A", 1, 0), ("A", 5, 11), ("A", 6, 12)))
    assert minutes(run()) == {0: 1.0, 11: 5.0, 12: 6.0}
    # The feed resumes: a trade for a written window is dropped, one for a new window is not.
    add(spark, scratch, record(2, ("A", 100, 12), ("A", 8, 13)))
    assert minutes(run()) == {0: 1.0, 11: 5.0, 12: 6.0, 13: 8.0}


def test_a_quiet_feed_equals_the_batch(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert same(rows_of(consumers.quiet_feed_flush(spark, base, quiet=0.5)), rows_of(records.trade_metrics(spark, base)))


def test_the_progress_log_equals_a_count_by_hand(spark, sf, scratch):
    run = lambda: consumers.stream_progress_log(spark, sf, checkpoint=f"{scratch}/c", output=f"{scratch}/out")
    days = defaultdict(list)
    for r in spark.read.parquet(f"{sf}/topic_records.parquet").select("timestamp", "value").collect():
        days[r.timestamp.date()].append([trade(e)[0::3] for e in record_data(r.value) or []])
    latest, seen, written, want = None, set(), set(), []
    for day in sorted(days):
        mark = None if latest is None else latest - 10 * MINUTE
        timed = [(s, t) for found in days[day] for s, t in found if t is not None]
        taken = [(s, t - t % MINUTE + MINUTE) for s, t in timed if mark is None or t - t % MINUTE + MINUTE > mark]
        latest = max([t for _, t in timed] + ([] if latest is None else [latest]))
        seen |= set(taken)
        closed = {pair for pair in seen if pair[1] <= latest - 10 * MINUTE}
        want.append((day, len(days[day]), len(timed), len(timed) - len(taken), latest - 10 * MINUTE, len(closed - written), len(seen - closed)))
        written |= closed
    shown = lambda log: [(*r[:4], r[4], *r[5:]) for r in log.withColumn("watermark", F.unix_millis("watermark")).orderBy("day").collect()]
    assert shown(run()) == want
    assert shown(run()) == want  # neither gaps nor repeats
    assert want[-1][-1] == records.pending_windows(spark, sf).count()


def test_open_windows_are_read_from_a_checkpoint_that_stays_usable(spark, scratch):
    add(spark, scratch, record(1, ("A", 1, 0), ("A", None, 11), ("A", 4, 12), ("A", 6, 12.5)))
    paths = f"{scratch}/c", f"{scratch}/out"
    got = {((r.window_start.minute), r.priced, r.price_sum, r.total_volume) for r in consumers.open_window_state(spark, scratch, *paths).collect()}
    assert {g[1:] for g in got} == {(0, None, 1.0), (2, 10.0, 2.0)}
    add(spark, scratch, record(2, ("A", 2, 12.1), ("A", 1, 40)))
    assert minutes(trade_metrics_stream(spark, scratch, *paths)) == {0: 1.0, 11: None, 12: 4.0}


@pytest.fixture
def few_partitions(spark):
    """Each partition of a stream join has four state stores, and each batch commits them all."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("order", ["forward", "backward", "mixed"])
def test_sessions_match_in_any_order(spark, data_root, scratch, few_partitions, order):
    frames = spark.read.parquet(f"{data_root}/sf0.001/feed_frames.parquet").select("recv_id", "conn_id", "recv_at")
    sessions = spark.read.parquet(f"{data_root}/sf0.001/feed_sessions.parquet")
    sessions = sessions.where(F.col("conn_id") != sessions.agg(F.min("conn_id")).first()[0])
    land(frames.withColumn("order", F.unix_micros("recv_at")), f"{scratch}/feed_frames.parquet", order)
    land(sessions.withColumn("order", F.unix_micros("opened_at")), f"{scratch}/feed_sessions.parquet", order, 2)
    run = lambda **more: session_match_stream(
        spark, scratch, checkpoint=f"{scratch}/c", output=f"{scratch}/out", max_files_per_trigger=1, **more
    )
    assert run(finish=False).where("NOT matched").count() == 0
    got = [tuple(r) for r in run().collect()]
    held = {r.conn_id: (r.opened_at, r.closed_at) for r in sessions.collect()}
    want = set()
    for r in frames.distinct().collect():
        opened, closed = held.get(r.conn_id, (None, None))
        matched = opened is not None and opened <= r.recv_at and (closed is None or r.recv_at < closed)
        want.add((*r, matched, *((opened, closed) if matched else (None, None))))
    assert len(got) == len(want) and set(got) == want
    assert {w[3] for w in want} == {True, False}
