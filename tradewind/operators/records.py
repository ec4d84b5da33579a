"""Decoding of topic records into trades, and producer-retry handling.

A record has the topic layout ``key, value, topic, partition, offset,
timestamp, timestampType``; ``value`` is UTF-8 JSON ``{"type", "data", "timestamp"}``
written by the producer. Only ``data`` is read: one trade per element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import json as J
from tradewind.operators.trades import explode_trades, trade_symbol

RECORD_ID = ("partition", "offset")

NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NO_DATA = "no_data"
EMPTY_DATA = "empty_data"


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``doc`` (the value as a variant, NULL unless a UTF-8 JSON object) and ``data`` (``ARRAY<VARIANT>``).

    A null value, invalid UTF-8, text that is not a JSON object, or a ``data``
    that is absent or not an array leaves ``data`` NULL.
    """
    parsed = J.parse_object(records, J.utf8_text(F.col("value")), "doc")
    return J.materialize(parsed, data=J.as_variant_array(J.field(F.col("doc"), "$.data")))


def record_trades(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Typed trades of every record: ``keep`` columns, ``pos``, ``symbol``, ``price``, ``volume``, ``timestamp``."""
    return explode_trades(decode_records(records), "data", keep)


def decode_failures(records: DataFrame) -> DataFrame:
    """Records that yield no trade, with the first reason that applies.

    ``null_value``, ``not_json`` (invalid UTF-8 or not a JSON object),
    ``no_data`` (absent, null or not an array) and ``empty_data``.
    """
    decoded = decode_records(records)
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(F.col("doc").isNull(), F.lit(NOT_JSON))
        .when(F.col("data").isNull(), F.lit(NO_DATA))
        .when(F.size("data") == 0, F.lit(EMPTY_DATA))
    )
    return decoded.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def dedup_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, key, value) group: the one with the least offset, plus ``copies``.

    Bytes are compared exactly and nulls are equal, as grouping does. The
    aggregate is partial before the shuffle, so retries that sit close together
    collapse map-side.
    """
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    grouped = records.groupBy("topic", "partition", "key", "value").agg(
        F.min(F.struct("offset", "timestamp", "timestampType")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(
        "key",
        "value",
        "topic",
        "partition",
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"),
        F.col("first.timestampType").alias("timestampType"),
        "copies",
    ).select(*cols, "copies")


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop producer retries, keeping one record per (topic, partition, key, value); which one is irrelevant."""
    return records.dropDuplicates(["topic", "partition", "key", "value"])


def split_by_symbol(records: DataFrame) -> DataFrame:
    """One record per source record and symbol among its trades, keyed by that symbol.

    ``key`` is the symbol's UTF-8 bytes, null for trades without a usable one. ``value``
    is the source's JSON object with ``data`` reduced to the ``trades`` elements of that key;
    its other fields stay. Records that hold no trade give no row. Map-only.
    """
    symbol_of = lambda elem: F.nullif(trade_symbol(elem), F.lit(""))
    held = decode_records(records).where(F.size("data") > 0)
    held = J.materialize(held, _symbols=F.transform("data", symbol_of), _fields=F.variant_get("doc", "$", "map<string,variant>"))
    split = held.select("*", F.explode(F.array_distinct("_symbols")).alias("_symbol"))
    mine = F.filter("data", lambda elem, i: F.get("_symbols", i).eqNullSafe(F.col("_symbol")))
    split = J.materialize(split, _mine=mine)
    others = F.map_filter("_fields", lambda name, _: name != F.lit("data"))
    value = F.to_json(F.map_concat(others, F.create_map(F.lit("data"), F.to_variant_object("_mine"))))
    return split.select(
        "topic",
        "partition",
        "offset",
        F.col("_symbol").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.size("_mine").alias("trades"),
    )
