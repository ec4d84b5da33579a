"""Late-drop report against a row-by-row replay of the micro-batch watermark."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import brute
from tradewind.operators.lateness import late_drops
from tradewind.plans import records as RJ

SECOND_US = 1_000_000
DELAY_US = 600 * SECOND_US
WINDOW_US = 60 * SECOND_US


def replay(trades):
    """Trades (key, event_us, arrival_us) dropped by one-second micro-batches of arrival time, with their watermark."""
    batch_max = {}
    for _key, event, arrival in trades:
        b = arrival // SECOND_US
        batch_max[b] = max(batch_max.get(b, event), event)
    # A batch filters by the watermark that the one before it ran with.
    mark, seen, order = {}, None, sorted(batch_max)
    at = 0
    for b in order:
        while order[at] <= b - 2:
            seen = batch_max[order[at]] if seen is None else max(seen, batch_max[order[at]])
            at += 1
        mark[b] = None if seen is None else seen - DELAY_US
    dropped = {}
    for key, event, arrival in trades:
        wm = mark[arrival // SECOND_US]
        end = event - event % WINDOW_US + WINDOW_US
        if wm is not None and end <= wm:
            dropped[key] = wm
    return dropped


def test_late_trade_drops_match_a_replay(spark, sf):
    t = pq.read_table(f"{sf}/topic_records.parquet")
    arrivals = pc.cast(pc.cast(t.column("timestamp"), pa.timestamp("us", tz="UTC")), pa.int64()).to_pylist()
    trades = []
    for part, off, value, arrival in zip(
        t.column("partition").to_pylist(), t.column("offset").to_pylist(), t.column("value").to_pylist(), arrivals
    ):
        for pos, e in enumerate(brute.record_data(value) or []):
            ms = brute.trade(e)[3]
            if ms is not None and arrival is not None:
                trades.append(((part, off, pos), ms * 1000, arrival))
    want = replay(trades)
    df = RJ.late_trade_drops(spark, sf).select("partition", "offset", "pos", F.unix_micros("watermark").alias("wm"))
    got = {(r.partition, r.offset, r.pos): r.wm for r in df.collect()}
    assert want and got == want


def test_a_far_future_trade_makes_later_trades_late(spark):
    # Made-up trades: the second batch carries a trade a year ahead.
    rows = [
        (1, "2025-03-03 00:00:10", "2025-03-03 00:00:00.5"),
        (2, "2026-03-03 00:00:00", "2025-03-03 00:00:01.5"),
        (3, "2025-03-03 00:00:20", "2025-03-03 00:00:03.5"),
        (5, "2025-03-03 00:00:40", "2025-03-03 00:00:02.5"),
        (4, "2025-03-03 00:00:30", "2025-03-03 00:00:01.7"),
    ]
    df = spark.createDataFrame(rows, "id INT, t STRING, a STRING").select(
        "id", F.col("t").cast("timestamp").alias("timestamp"), F.col("a").cast("timestamp").alias("arrival")
    )
    assert sorted(r.id for r in late_drops(df, "arrival").collect()) == [3]


def test_watermarks_of_a_long_topic_are_not_broadcast(spark, capsys):
    # Made-up trades, one a second: the planner takes so small a table for one to broadcast.
    rows = spark.range(3000).select("id", F.timestamp_seconds("id").alias("timestamp"), F.timestamp_seconds("id").alias("arrival"))
    late = F.when(F.col("id") == 2900, F.timestamp_seconds(F.lit(0))).otherwise(F.col("timestamp"))
    drops = late_drops(rows.withColumn("timestamp", late), "arrival")
    assert [r.id for r in drops.collect()] == [2900]
    drops.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [_batch" in plan and "BroadcastHashJoin [_batch" not in plan
