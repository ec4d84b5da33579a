"""Typed trades from the elements of a feed message's ``data`` array.

A trade element is ``{"c": [..], "p": price, "s": symbol, "t": epoch_ms, "v": volume}``.
Each field is read strictly: a field of the wrong JSON type is NULL rather
than coerced, and a null or non-object element gives an all-null trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions import json as J
from tradewind.functions.time import epoch_millis_to_timestamp

TRADE_COLUMNS = ("symbol", "price", "volume", "timestamp")


def trade_symbol(elem: Column) -> Column:
    return J.as_string(J.field(elem, "$.s"))


def trade_price(elem: Column) -> Column:
    return J.as_double(J.field(elem, "$.p"))


def trade_volume(elem: Column) -> Column:
    return J.as_double(J.field(elem, "$.v"))


def trade_time(elem: Column) -> Column:
    """Event time from ``t`` in epoch milliseconds, exactly; NULL unless a JSON integer within years 1-9999."""
    return epoch_millis_to_timestamp(J.as_long(J.field(elem, "$.t")))


def explode_trades(df: DataFrame, array_col: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``array_col`` (an ``ARRAY<VARIANT>``), with its 0-based ``pos``.

    A NULL or empty array gives no rows. ``keep`` names the columns carried
    along from the input row.
    """
    exploded = df.select(*keep, F.posexplode(array_col).alias("pos", "elem"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        trade_symbol(F.col("elem")).alias("symbol"),
        trade_price(F.col("elem")).alias("price"),
        trade_volume(F.col("elem")).alias("volume"),
        trade_time(F.col("elem")).alias("timestamp"),
    )
