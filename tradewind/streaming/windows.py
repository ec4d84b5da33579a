"""Event-time watermarks and finalized window metrics for append-mode streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradewind.operators.metrics import aggregate_windows, flatten_windows


def watermark_trades(trades: DataFrame, delay: str, time_col: str = "timestamp") -> DataFrame:
    """Watermark at the latest event time seen minus ``delay``, shared by all symbols; no effect on a batch."""
    return trades.withWatermark(time_col, delay)


def finalized_windows(trades: DataFrame, length: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Window metrics held as running state and emitted once, when the watermark passes the window end.

    In append mode a trade counts while its window is open; once the
    watermark has passed the window end, later trades for it are dropped
    (reported as ``numRowsDroppedByWatermark``). State holds one row per
    symbol and open window, about ``symbols * (delay / length + 1)`` rows.
    """
    return flatten_windows(aggregate_windows(watermark_trades(trades, delay), length))
