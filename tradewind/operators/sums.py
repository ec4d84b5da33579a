"""Mergeable sums of trades: what windows, hours and days are built from without the trades themselves.

The sums of two disjoint sets of trades add up to those of both, in any order, so they can be
stored, carried from batch to batch and rolled up. An average is only taken at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMS = ("trades", "priced", "price_sum", "total_volume", "latest")


def sum_trades(trades: DataFrame, *keys: str | Column) -> DataFrame:
    """Per ``keys``: trades, those with a price, the sums of prices and volumes (null without any), and the latest trade time."""
    return trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_sum"),
        F.sum("volume").alias("total_volume"),
        F.max("timestamp").alias("latest"),
    )


def merge_sums(sums: DataFrame, *keys: str | Column, **more: Column) -> DataFrame:
    """The sums of several sets of trades as one per ``keys``, with ``more`` aggregates."""
    merged = [F.max(c).alias(c) if c == "latest" else F.sum(c).alias(c) for c in SUMS]
    return sums.groupBy(*keys).agg(*merged, *[column.alias(name) for name, column in more.items()])


def average_price() -> Column:
    """Unweighted mean of all prices behind the sums; null without any."""
    return F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced"))
