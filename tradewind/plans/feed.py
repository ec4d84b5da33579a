"""Jobs over landed socket frames (``feed_frames``), the producer side of the feed.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Frames are parsed once, right after the scan, and reduced to narrow
columns before any shuffle; landing copies (rows with equal ``recv_id``) are
dropped on those narrow columns, never on the raw text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import session as S
from tradewind.functions import json as J
from tradewind.functions.time import utc_date, utc_hour
from tradewind.operators import frames as FR
from tradewind.operators.drift import message_fields, schema_changes
from tradewind.operators.ingest import publish_or_log
from tradewind.operators.metrics import tumbling_window, window_metrics
from tradewind.operators.sequence import gaps
from tradewind.operators.trades import trade_symbol
from tradewind.sources import sinks
from tradewind.sources.tables import FRAMES, SESSIONS, WATCHLIST, read_frames, read_table, spread

# Fixed ingest stamp for reproducible reruns of the producer job.
RUN_AT = dt.datetime(2025, 3, 6, 0, 0, 0)
FEED_GAP_SECONDS = 60
# The watchlist is a hand-kept list of a few dozen entries.
WATCHLIST_MAX_ROWS = 10_000


# Gaps in the feed stated in SQL over a ``feed_frames`` view (DuckDB dialect),
# used by the tests as an independent check of ``feed_gaps``.
FEED_GAPS_SQL = """
SELECT prev_at AS gap_start, recv_at AS gap_end,
       (epoch_us(recv_at) - epoch_us(prev_at)) / 1000000.0 AS seconds
FROM (
    SELECT recv_at, lag(recv_at) OVER (ORDER BY recv_at) AS prev_at
    FROM (SELECT DISTINCT recv_at FROM feed_frames WHERE recv_at IS NOT NULL)
)
WHERE epoch_us(recv_at) - epoch_us(prev_at) > 60000000
"""


def classified_frames(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """Frames with ``outcome``, ``reason``, ``routing_key`` and ``data``; the scan reads ``raw`` and ``cols`` only."""
    frames = spread(read_table(spark, base, FRAMES).select("recv_id", "raw", *cols), "recv_id")
    return FR.classify_frames(frames)


def classify_frames(spark: SparkSession, base: str) -> DataFrame:
    """Every landed frame, once, with its admission outcome and routing key."""
    c = classified_frames(spark, base).select("recv_id", "outcome", "routing_key")
    return FR.once_per_landing(c)


def frame_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly data-quality report: frames per UTC receipt hour and outcome."""
    c = classified_frames(spark, base, "recv_at").select("recv_id", utc_hour(F.col("recv_at")).alias("hour"), "outcome")
    return FR.once_per_landing(c).groupBy("hour", "outcome").agg(F.count(F.lit(1)).alias("frames"))


def rejected_frames(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Frames the producer would reject, with the reason, written to a quarantine table and read back."""
    c = classified_frames(spark, base, "recv_at", "conn_id")
    rej = FR.rejected(c).select("recv_id", "recv_at", "conn_id", "raw", "reason")
    path = quarantine or S.run_folder(spark, "quarantine") + "/rejected_frames"
    sinks.write_table(FR.once_per_landing(rej), path)
    return spark.read.parquet(path)


def routing_key_load(spark: SparkSession, base: str) -> DataFrame:
    """How admitted frames, trades and bytes spread over routing keys, and each key's share of frames.

    The per-key table (one row per symbol) is materialized once, so the
    frames are parsed once for both the total and the shares.
    """
    c = FR.admitted(classified_frames(spark, base))
    narrow = c.select(
        "recv_id", "routing_key", FR.trade_count(c).alias("n"), F.octet_length("raw").alias("b")
    )
    per_key = S.materialize(
        FR.once_per_landing(narrow)
        .groupBy("routing_key")
        .agg(F.count(F.lit(1)).alias("frames"), F.sum("n").alias("trades"), F.sum("b").alias("bytes"))
    )
    total = per_key.agg(F.sum("frames")).scalar()
    return per_key.select(
        "routing_key",
        "frames",
        F.col("trades").cast("long").alias("trades"),
        F.col("bytes").cast("long").alias("bytes"),
        (F.col("frames") / total).alias("share"),
    )


def admitted_trades(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """Trades of admitted frames, each landed frame once: ``recv_id``, ``pos``, ``cols``, trade columns."""
    c = classified_frames(spark, base, *cols)
    return FR.once_per_landing(FR.frame_trades(c, ("recv_id", *cols)))


def frame_trades(spark: SparkSession, base: str) -> DataFrame:
    """Typed trade rows of admitted frames: ``recv_id``, ``pos``, ``symbol``, ``price``, ``volume``, ``timestamp``."""
    return admitted_trades(spark, base)


def mixed_symbol_frames(spark: SparkSession, base: str) -> DataFrame:
    """Admitted frames whose trades carry two or more distinct symbols (null counts as one value).

    Computed per frame from its own trade list, so only the narrow result is
    shuffled to drop landing copies.
    """
    c = FR.admitted(classified_frames(spark, base))
    symbols = F.transform(F.col("data"), trade_symbol)
    per_frame = c.select(
        "recv_id",
        "routing_key",
        F.size(F.array_distinct(symbols)).alias("symbols"),
        F.size("data").alias("trades"),
    ).where(F.col("symbols") >= 2)
    return FR.once_per_landing(per_frame)


def session_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per socket connection: frames, admitted frames, first and last receipt, frames outside the session."""
    c = classified_frames(spark, base, "conn_id", "recv_at")
    narrow = FR.once_per_landing(
        c.select("recv_id", "conn_id", "recv_at", (F.col("outcome") == FR.ADMITTED).cast("int").alias("ok"))
    )
    sessions = read_table(spark, base, SESSIONS).select("conn_id", "opened_at", "closed_at")
    outside = (F.col("recv_at") < F.col("opened_at")) | (
        F.col("closed_at").isNotNull() & (F.col("recv_at") >= F.col("closed_at"))
    )
    per_conn = (
        narrow.join(sessions, "conn_id")
        .groupBy("conn_id")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.sum("ok").cast("long").alias("trade_frames"),
            F.min("recv_at").alias("first_recv_at"),
            F.max("recv_at").alias("last_recv_at"),
            F.sum(outside.cast("int")).cast("long").alias("outside"),
        )
    )
    return sessions.join(per_conn, "conn_id", "left").select(
        "conn_id",
        "opened_at",
        "closed_at",
        F.coalesce("frames", F.lit(0)).alias("frames"),
        F.coalesce("trade_frames", F.lit(0)).cast("long").alias("trade_frames"),
        "first_recv_at",
        "last_recv_at",
        F.coalesce("outside", F.lit(0)).cast("long").alias("outside"),
    )


def feed_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of more than a minute when no message at all arrived, whatever the connection."""
    return gaps(read_table(spark, base, FRAMES).select("recv_at"), "recv_at", FEED_GAP_SECONDS)


def duplicate_frames(spark: SparkSession, base: str) -> DataFrame:
    """Admitted frames sent more than once with the same text, whose trades the metrics count again.

    Texts are compared by their SHA-256 digest and length, so that only these are shuffled.
    """
    c = FR.admitted(classified_frames(spark, base, "recv_at"))
    grouped = c.groupBy(F.unhex(F.sha2("raw", 256)).alias("digest"), F.octet_length("raw").alias("bytes")).agg(
        F.min("recv_id").alias("first_recv_id"),
        F.count_distinct("recv_id").alias("copies"),
        F.min("recv_at").alias("first_recv_at"),
        F.max("recv_at").alias("last_recv_at"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "first_recv_id", F.col("copies").cast("long").alias("copies"), "first_recv_at", "last_recv_at"
    )


def frames_to_metrics(spark: SparkSession, base: str, length: str = "1 minute") -> DataFrame:
    """Whole feed path in batch: admitted frames' trades to per-symbol window metrics."""
    return window_metrics(admitted_trades(spark, base), length)


def ingest_frames(
    spark: SparkSession,
    base: str,
    now: dt.datetime = RUN_AT,
    topic_path: str | None = None,
    landed_path: str | None = None,
) -> DataFrame:
    """Producer job: admitted frames keyed by first symbol, stamped and encoded, published to a topic.

    Every frame is parsed once. Published records and the log of rejected
    frames (``recv_id``, ``reason``) are written in one pass, partitioned by
    ``outcome`` under ``landed_path``: the ``outcome=admitted`` part is the
    topic and the ``outcome=rejected`` part the log (``rejected_log``). With ``topic_path``, the records are
    also published there through ``write_records``. Without a broker, the
    topic holds the record's ``key``/``value`` plus ``recv_id``; the published
    rows are returned.
    """
    landed = landed_path or S.run_folder(spark, "ingest_frames") + "/landed"
    rows = FR.once_per_landing(publish_or_log(classified_frames(spark, base), now))
    rows.write.partitionBy("outcome").parquet(landed)
    published = (
        spark.read.schema(rows.schema).parquet(landed).where(F.col("outcome") == FR.ADMITTED).select("recv_id", "key", "value")
    )
    if topic_path is None:
        return published
    sinks.write_records(published, servers="", topic="market-trades", fmt="parquet", path=topic_path)
    return spark.read.parquet(topic_path).select("recv_id", "key", "value")


def rejected_log(spark: SparkSession, landed: str) -> DataFrame:
    """The rejected frames (``recv_id``, ``reason``) logged by a run of ``ingest_frames`` in ``landed``."""
    return spark.read.parquet(landed).where(F.col("outcome") == FR.REJECTED).select("recv_id", "reason")


def active_watchlist(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WATCHLIST).where(F.col("removed_at").isNull())


def watchlist_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null symbols of active watchlist entries, broadcast when the list is as small as expected."""
    syms = active_watchlist(spark, base).where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return F.broadcast(syms) if S.small_enough_to_broadcast(syms, WATCHLIST_MAX_ROWS) else syms


def watchlist_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per active watchlist entry: trades the feed delivered for its exact symbol, first and last trade time.

    Trades are cut to watchlist symbols by a semi-join before copies are
    dropped, so only matching trades are shuffled.
    """
    trades = classified_frames(spark, base)
    trades = FR.frame_trades(trades, ("recv_id",)).select("recv_id", "pos", "symbol", "timestamp")
    matching = trades.join(watchlist_symbols(spark, base), "symbol", "left_semi")
    per_symbol = (
        FR.once_per_landing(matching)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), F.min("timestamp").alias("first_trade"), F.max("timestamp").alias("last_trade"))
    )
    entries = active_watchlist(spark, base).select("watch_id", "list_name", "symbol")
    return entries.join(per_symbol, "symbol", "left").select(
        "watch_id",
        "list_name",
        "symbol",
        F.coalesce("trades", F.lit(0)).alias("trades"),
        "first_trade",
        "last_trade",
    )


def unsubscribed_trades(spark: SparkSession, base: str) -> DataFrame:
    """Trades a connection delivered for symbols it never subscribed to, per connection and symbol.

    Trades are counted per (connection, symbol) before they meet the
    sessions, so the join sees one row per pair, not per trade.
    """
    trades = admitted_trades(spark, base, "conn_id").where(F.col("symbol").isNotNull())
    per_pair = trades.groupBy("conn_id", "symbol").agg(F.count(F.lit(1)).alias("trades"))
    sessions = read_table(spark, base, SESSIONS).select("conn_id", F.array_compact("symbols").alias("subscribed"))
    joined = per_pair.join(sessions, "conn_id")
    subscribed = F.coalesce(F.array_contains("subscribed", F.col("symbol")), F.lit(False))
    return joined.where(~subscribed).select("conn_id", "symbol", "trades")


def session_window_metrics(spark: SparkSession, base: str, length: str = "1 minute") -> DataFrame:
    """Window metrics per connection, with windows cut where its session opened and closed.

    A reconnect and a quiet market both thin out a window. Cut at the session's
    bounds, the pieces show which it was: ``connected`` tells whether the piece lies within
    the session. Late trades can fall outside it. Frames of unlogged connections are left out.
    """
    trades = admitted_trades(spark, base, "conn_id").where(F.col("timestamp").isNotNull())
    sessions = read_table(spark, base, SESSIONS).select("conn_id", "opened_at", "closed_at")
    at = F.col("timestamp")
    cuts = [F.col("opened_at"), F.col("closed_at")]
    placed = trades.withColumn("w", tumbling_window("timestamp", length)).join(sessions, "conn_id")
    pieces = placed.select(
        "conn_id", "symbol", "price", "volume", "opened_at", "closed_at",
        F.greatest("w.start", *[F.when(cut <= at, cut) for cut in cuts]).alias("window_start"),
        F.least("w.end", *[F.when(cut > at, cut) for cut in cuts]).alias("window_end"),
    )
    within = (F.col("window_start") >= F.col("opened_at")) & (
        F.col("closed_at").isNull() | (F.col("window_end") <= F.col("closed_at"))
    )
    keyed = pieces.withColumn("connected", within)
    return keyed.groupBy("conn_id", "window_start", "window_end", "symbol", "connected").agg(
        F.avg("price").alias("avg_price"), F.sum("volume").alias("total_volume")
    )


def payload_schema_drift(spark: SparkSession, base: str, lines: str | None = None) -> DataFrame:
    """JSON fields and types in the feed's messages per UTC day, and which of them are new.

    With ``lines``, a folder of landed text files with one message per line is read instead; their
    messages count for the day on which their file was written. Messages that are not a JSON object are left out.
    """
    if lines:
        frames = read_frames(spark, lines, modified="recv_at")
    else:
        frames = spread(read_table(spark, base, FRAMES).select("recv_id", "recv_at", "raw"), "recv_id")
    parsed = J.parse_object(frames, F.col("raw"), "doc").where("doc IS NOT NULL")
    fields = J.materialize(parsed, fields=message_fields(F.col("doc"), F.col("raw")))
    held = fields.select(*[c for c in ("recv_id",) if not lines], utc_date(F.col("recv_at")).alias("day"), "fields")
    held = held if lines else FR.once_per_landing(held)
    return schema_changes(held.select("day", F.explode("fields").alias("found")))
