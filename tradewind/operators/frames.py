"""Admission of raw socket frames: parse, classify, key and unpack.

A frame is one message as it arrived from the market feed, in a ``raw``
text column. The producer forwards trade frames to the topic keyed by the
symbol of their first trade, skips heartbeats and other message types, and
rejects frames it cannot read. Here that decision is a column, ``outcome``,
so rejected frames can be counted and quarantined instead of only logged.

Rules, first match wins:

1. ``raw`` is not exactly one JSON object: ``rejected`` (``not_json``).
2. ``type`` is the string ``ping``: ``heartbeat``.
3. ``type`` is missing or not exactly ``trade``: ``ignored``.
4. ``data`` is present but null, empty, not an array, or its first element
   is not an object: ``rejected`` (``bad_data``).
5. The first element's ``s`` is present and neither a string nor null:
   ``rejected`` (``bad_symbol``).
6. Otherwise ``admitted``; a frame without ``data`` is admitted too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions import json as J
from tradewind.operators.trades import explode_trades

ADMITTED = "admitted"
HEARTBEAT = "heartbeat"
IGNORED = "ignored"
REJECTED = "rejected"
OUTCOMES = (ADMITTED, HEARTBEAT, IGNORED, REJECTED)

NOT_JSON = "not_json"
BAD_DATA = "bad_data"
BAD_SYMBOL = "bad_symbol"


def parse_frames(frames: DataFrame, text_col: str = "raw") -> DataFrame:
    """Add ``doc`` (the frame as a variant, NULL when not a strict JSON object) and ``frame_type``."""
    parsed = J.parse_object(frames, F.col(text_col), "doc")
    return parsed.withColumn("frame_type", F.try_variant_get("doc", "$.type", "string"))


def classify_frames(frames: DataFrame, text_col: str = "raw") -> DataFrame:
    """Add ``doc``, ``frame_type``, ``outcome``, ``reason`` (for rejected frames), ``routing_key`` and ``data``.

    ``data`` is the frame's trade list as ``ARRAY<VARIANT>`` for admitted
    frames and NULL otherwise; ``routing_key`` is the first trade's symbol
    when it is a non-empty string, the key the producer publishes under.
    Each frame is parsed once and its fields read once, so filters on the
    outcome never repeat the parse.
    """
    parsed = J.parse_object(frames, F.col(text_col), "doc")
    data_field = J.field(F.col("doc"), "$.data")
    parsed = J.materialize(
        parsed,
        frame_type=F.try_variant_get("doc", "$.type", "string"),
        _has_data=data_field.isNotNull(),
        _data=J.as_variant_array(data_field),
    )
    first = F.get(F.col("_data"), 0)
    parsed = J.materialize(parsed, _first_is_object=J.is_object(first), _first_s=J.field(first, "$.s"))
    parsed = J.materialize(parsed, _s_kind=J.kind(F.col("_first_s")))
    bad_data = F.col("_has_data") & (
        F.col("_data").isNull() | (F.size("_data") == 0) | ~F.coalesce(F.col("_first_is_object"), F.lit(False))
    )
    bad_symbol = F.col("_first_s").isNotNull() & ~F.col("_s_kind").isin("STRING", "VOID")
    ftype = F.col("frame_type")
    reason = (
        F.when(F.col("doc").isNull(), F.lit(NOT_JSON))
        .when((ftype == "ping") | ftype.isNull() | (ftype != "trade"), F.lit(None).cast("string"))
        .when(bad_data, F.lit(BAD_DATA))
        .when(bad_symbol, F.lit(BAD_SYMBOL))
    )
    outcome = (
        F.when(F.col("doc").isNull(), F.lit(REJECTED))
        .when(ftype == "ping", F.lit(HEARTBEAT))
        .when(ftype.isNull() | (ftype != "trade"), F.lit(IGNORED))
        .when(bad_data | bad_symbol, F.lit(REJECTED))
        .otherwise(F.lit(ADMITTED))
    )
    first_symbol = F.when(F.col("_s_kind") == "STRING", F.variant_get(F.col("_first_s"), "$", "string"))
    routing_key = F.when((F.col("outcome") == ADMITTED) & (first_symbol != ""), first_symbol)
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("reason", reason)
        .withColumn("routing_key", routing_key)
        .withColumn("data", F.when(F.col("outcome") == ADMITTED, F.col("_data")))
        .drop("_has_data", "_data", "_first_is_object", "_first_s", "_s_kind")
    )


def drop_heartbeats(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("outcome").eqNullSafe(HEARTBEAT))


def keep_trade_frames(classified: DataFrame) -> DataFrame:
    """Frames whose type is exactly ``trade`` (admitted or rejected for their content)."""
    return classified.where(F.col("frame_type") == "trade")


def admitted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == ADMITTED)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == REJECTED)


def once_per_landing(df: DataFrame) -> DataFrame:
    """Drop landing copies: they are identical, so whole rows are compared, which hashes them instead of sorting."""
    return df.distinct()


def frame_trades(classified: DataFrame, keep: tuple[str, ...] = ("recv_id",)) -> DataFrame:
    """One typed trade row per element of each admitted frame's ``data``, with its ``pos``."""
    return explode_trades(admitted(classified), "data", keep)


def trade_count(classified: DataFrame) -> Column:
    """Number of elements in an admitted frame's ``data`` (0 when absent)."""
    return F.when(F.col("data").isNotNull(), F.size("data")).otherwise(F.lit(0))


def utf8_length(text: Column) -> Column:
    return F.octet_length(text)
