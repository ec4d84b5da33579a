"""Windowed trade metrics: unweighted average price and total volume per symbol.

The same transforms serve batch tables and streams. Windows are epoch-aligned
``[start, end)`` buckets from ``pyspark.sql.functions.window``; trades without
a timestamp belong to no window, and a null symbol is a group of its own.
The aggregate is partial before its one shuffle, so a hot symbol collapses
map-side to one row per window and partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ("window_start", "window_end", "symbol", "avg_price", "total_volume")


def tumbling_window(time_col: str, length: str, slide: str | None = None):
    """Epoch-aligned window struct; sliding when ``slide`` is shorter than ``length``."""
    return F.window(time_col, length, slide) if slide else F.window(time_col, length)


def aggregate_windows(trades: DataFrame, length: str, slide: str | None = None, time_col: str = "timestamp") -> DataFrame:
    """``window`` struct, ``symbol`` and the two measures, one row per window and symbol."""
    return measure_windows(trades.withColumn("window", tumbling_window(time_col, length, slide)))


def measure_windows(windowed: DataFrame) -> DataFrame:
    """The two measures per ``window`` and symbol of trades that carry their window already."""
    return windowed.groupBy("window", "symbol").agg(
        F.avg("price").alias("avg_price"),
        F.sum("volume").alias("total_volume"),
    )


def flatten_windows(aggregated: DataFrame) -> DataFrame:
    """Split the window struct into ``window_start`` and ``window_end``."""
    return aggregated.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "symbol",
        "avg_price",
        "total_volume",
    )


def window_metrics(trades: DataFrame, length: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Metrics rows for ``trades`` (symbol, price, volume, timestamp)."""
    return flatten_windows(aggregate_windows(trades, length, slide))


def multi_window_metrics(trades: DataFrame, lengths_seconds: tuple[int, ...] = (60, 300, 3600)) -> DataFrame:
    """Metrics at several tumbling window lengths in one job, tagged with ``window_seconds``.

    The trades are read once and fanned out by ``explode`` over the lengths,
    so one partial aggregate and one shuffle serve every length.
    """
    lengths = F.array(*[F.lit(n) for n in lengths_seconds])
    micros = F.unix_micros("timestamp")
    fanned = trades.where(F.col("timestamp").isNotNull()).select(
        "symbol", "price", "volume", micros.alias("us"), F.explode(lengths).alias("window_seconds")
    )
    span = F.col("window_seconds").cast("long") * F.lit(1_000_000)
    start = F.col("us") - F.pmod(F.col("us"), span)
    keyed = fanned.select("window_seconds", start.alias("start_us"), "symbol", "price", "volume")
    agg = keyed.groupBy("window_seconds", "start_us", "symbol").agg(
        F.avg("price").alias("avg_price"), F.sum("volume").alias("total_volume")
    )
    return agg.select(
        F.col("window_seconds").cast("int").alias("window_seconds"),
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.col("window_seconds").cast("long") * F.lit(1_000_000)).alias(
            "window_end"
        ),
        "symbol",
        "avg_price",
        "total_volume",
    )


# Weights within one chunk of a moving average span at most this power of e, far inside a double's range.
EMA_SPAN = 230.0


def price_ema(metrics: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponential moving average of each symbol's window ``avg_price`` series.

    ``ema[0] = x[0]`` and ``ema[n] = alpha * x[n] + (1 - alpha) * ema[n-1]`` over
    the rows with a price, in ``window_start`` order; missing windows are
    skipped. The series is cut into chunks. Within a chunk the recurrence is a
    running sum of ``x[i] * (1 - alpha) ** -i``; a chunk is so long that only the
    average at the end of the one before it still shows, and that is carried over.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be over 0 and at most 1")
    series = metrics.where(F.col("avg_price").isNotNull()).select("symbol", "window_start", "avg_price")
    if alpha == 1:
        return series.withColumn("ema", F.col("avg_price"))
    keep = 1.0 - alpha
    size = max(1, int(EMA_SPAN / -math.log(keep)))
    ordered = Window.partitionBy("symbol").orderBy("window_start")
    row = F.row_number().over(ordered) - 1
    placed = series.withColumn("_row", row).select(
        "*", F.floor(F.col("_row") / size).alias("_chunk"), (F.col("_row") % size).alias("_at")
    )
    weight = F.when(F.col("_row") == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    so_far = Window.partitionBy("symbol", "_chunk").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    summed = F.sum(weight * F.col("avg_price") * F.pow(F.lit(keep), -F.col("_at"))).over(so_far)
    local = placed.withColumn("_local", summed * F.pow(F.lit(keep), F.col("_at")))
    ends = local.where(F.col("_at") == size - 1).select(
        F.col("symbol").alias("_symbol"), (F.col("_chunk") + 1).alias("_next"), F.col("_local").alias("_carried")
    )
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("_chunk") == F.col("_next"))
    carried = F.coalesce("_carried", F.lit(0.0)) * F.pow(F.lit(keep), F.col("_at") + 1)
    return local.join(ends, same, "left").select("symbol", "window_start", "avg_price", (F.col("_local") + carried).alias("ema"))
