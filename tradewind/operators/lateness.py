"""How late trades reach the topic, and which of them an append-mode stream drops.

An append-mode windowed aggregation keeps a watermark: the latest trade time
seen minus the delay. A micro-batch filters its input by the watermark that the
batch before it ran with, so a trade in the very batch that closes its
window still counts. A trade whose window has ended at that watermark is
dropped without a trace. Here arrival is the record's create time, grouped into
time slots of ``trigger_seconds``, one per trigger. A slot without records lets the
watermark catch up. So a trade meets the latest trade time up to two slots
before its own, a running maximum over per-slot summaries
(see ``sequence.running_max_before``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.operators.sequence import running_max_before

MICROS = 1_000_000

# Lag buckets, in order: a trade falls in the first whose upper bound (seconds) it does not exceed.
LAG_BUCKETS = (("le_1s", 1), ("le_1m", 60), ("le_10m", 600), ("le_1h", 3600), ("le_1d", 86400))
NEGATIVE = "negative"
OVER_1D = "over_1d"


def lag_bucket(lag_us: Column) -> Column:
    """Bucket of a lag in microseconds: ``negative``, ``le_1s`` .. ``le_1d``, ``over_1d``."""
    out = F.when(lag_us < 0, F.lit(NEGATIVE))
    for name, seconds in LAG_BUCKETS:
        out = out.when(lag_us <= F.lit(seconds * MICROS), F.lit(name))
    return out.otherwise(F.lit(OVER_1D))


def late_drops(
    trades: DataFrame,
    arrival_col: str,
    length_seconds: int = 60,
    delay_seconds: int = 600,
    trigger_seconds: int = 1,
) -> DataFrame:
    """Trades a stream with these settings drops as late, with the watermark they met.

    ``trades`` carries ``timestamp`` (event time) and ``arrival_col`` (when
    the stream reads it). A trade is dropped when the end of its tumbling
    window is at or before the watermark of its micro-batch. Trades without a
    time are not counted here; they belong to no window.
    """
    timed = trades.where(F.col("timestamp").isNotNull() & F.col(arrival_col).isNotNull())
    batch = F.floor(F.unix_micros(F.col(arrival_col)) / F.lit(trigger_seconds * MICROS)).cast("long")
    timed = timed.withColumn("_batch", batch).withColumn("_event_us", F.unix_micros("timestamp"))
    per_batch = timed.groupBy("_batch").agg(F.max("_event_us").alias("_max_us"))
    # What a slot has seen counts from the second slot after it on.
    asked = F.struct("_batch", F.lit(None).cast("long").alias("_max_us"))
    shifted = F.struct((F.col("_batch") + 1).alias("_batch"), "_max_us")
    visible = per_batch.select(F.inline(F.array(asked, shifted))).groupBy("_batch").agg(F.max("_max_us").alias("_max_us"))
    marks = running_max_before(visible, "_batch", "_max_us", "_seen_us").select(
        "_batch", (F.col("_seen_us") - F.lit(delay_seconds * MICROS)).alias("_wm_us")
    )
    span = F.lit(length_seconds * MICROS)
    end_us = F.col("_event_us") - F.pmod(F.col("_event_us"), span) + span
    # A slot has one mark, and a long topic has millions of slots: too many to broadcast, whatever size the planner expects.
    joined = timed.join(marks.hint("merge"), "_batch")
    return (
        joined.where(F.col("_wm_us").isNotNull() & (end_us <= F.col("_wm_us")))
        .withColumn("window_end", F.timestamp_micros(end_us))
        .withColumn("watermark", F.timestamp_micros("_wm_us"))
        .drop("_batch", "_event_us", "_wm_us")
    )
