"""Jobs over the topic's records (``topic_records``), the consumer side of the feed.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Record values are parsed once, right after the scan, and only the
columns a job needs are read. Every aggregate is partial before its shuffle,
so the hot symbol collapses map-side to one row per group and task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind import session as S
from tradewind.functions.time import millis_between, ntz_literal, to_utc_wall_time, utc_date, utc_hour
from tradewind.operators import conform as C
from tradewind.operators import records as R
from tradewind.operators import stored as ST
from tradewind.operators.lateness import lag_bucket, late_drops
from tradewind.operators.metrics import flatten_windows, multi_window_metrics, price_ema, window_metrics
from tradewind.operators.trades import trade_symbol
from tradewind.plans.feed import watchlist_symbols
from tradewind.plans.store import COMPACT_STORED_METRICS_SQL
from tradewind.sources import sinks
from tradewind.sources.tables import ARCHIVED, RECORDS, STORED, read_table, spread

WINDOW = "1 minute"
WATERMARK_DELAY_SECONDS = 600
PREVIEW_ROWS = 5
# A trade time more than this far after its record's time is implausible.
AHEAD_LIMIT_SECONDS = 3600
# A trade time more than this far before its record's time is implausible.
BEHIND_LIMIT_SECONDS = 86400
# Rank error of the delay quantiles: 1 / accuracy of the group's trades.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-symbol estimate.
DISTINCT_RSD = 0.01
# The period the stored table and the topic both cover.
RECONCILE_FROM = dt.datetime(2025, 3, 3, 0, 0)
RECONCILE_TO = dt.datetime(2025, 3, 3, 6, 0)
RUN_AT = dt.datetime(2025, 3, 6, 0, 0, 0)
# Order within a day of the store: lookups by symbol read little, and a heavy day is split over several tasks.
STORE_ORDER = ("symbol", "window_start")


# The jobs below stated in SQL over a ``topic_records`` view (DuckDB dialect),
# used by the tests as an independent check. Trade decoding: values that are
# not UTF-8 JSON objects and ``data`` that is not an array give no trades;
# fields of another JSON type are NULL; ``t`` must be an integer within years
# 1-9999. ``source`` is the relation of records to decode.


def _decoded_trades_sql(source: str, extra: str = "") -> str:
    return f"""
WITH docs AS (
    SELECT partition, "offset", {extra} try(decode(value)) AS txt FROM {source}
), arrays AS (
    SELECT partition, "offset", {extra} CAST(txt AS JSON) -> '$.data' AS data
    FROM docs
    WHERE json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.data') = 'ARRAY'
), elements AS (
    SELECT partition, "offset", {extra} unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos, data
    FROM arrays
), fields AS (
    SELECT partition, "offset", {extra} pos, json_extract(data, '$[' || pos || ']') AS e FROM elements
)
SELECT partition, "offset", {extra} CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(e, '$.s') = 'VARCHAR' THEN json_extract_string(e, '$.s') END AS symbol,
       CASE WHEN json_type(e, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(e, '$.p') AS DOUBLE) END AS price,
       CASE WHEN json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(e, '$.v') AS DOUBLE) END AS volume,
       CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract(e, '$.t') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(CAST(json_extract(e, '$.t') AS BIGINT)) END AS timestamp
FROM fields
"""


def _window_metrics_sql(trades: str, length_ms: int, extra: str = "") -> str:
    return f"""
SELECT {extra} epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + {length_ms}) AS window_end, symbol,
       avg(price) AS avg_price, sum(volume) AS total_volume
FROM (
    SELECT CAST(floor(epoch_ms(timestamp) / {length_ms}.0) AS BIGINT) * {length_ms} AS start_ms,
           symbol, price, volume
    FROM ({trades}) WHERE timestamp IS NOT NULL
)
GROUP BY start_ms, symbol
"""


TOPIC_TRADES_SQL = _decoded_trades_sql("topic_records")

TRADE_METRICS_SQL = _window_metrics_sql(TOPIC_TRADES_SQL, 60_000)

WINDOW_METRICS_MULTI_SQL = " UNION ALL ".join(
    _window_metrics_sql(TOPIC_TRADES_SQL, seconds * 1000, f"{seconds} AS window_seconds,")
    for seconds in (60, 300, 3600)
)

SLIDING_WINDOW_METRICS_SQL = f"""
SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 300000) AS window_end, symbol,
       avg(price) AS avg_price, sum(volume) AS total_volume
FROM (
    SELECT (CAST(floor(epoch_ms(timestamp) / 60000.0) AS BIGINT) - back) * 60000 AS start_ms,
           symbol, price, volume
    FROM ({TOPIC_TRADES_SQL}), range(5) AS steps(back)
    WHERE timestamp IS NOT NULL
)
GROUP BY start_ms, symbol
"""

DEDUP_RECORDS_SQL = """
SELECT key, value, topic, partition, min("offset") AS "offset",
       arg_min(timestamp, "offset") AS timestamp, arg_min(timestampType, "offset") AS timestampType,
       CAST(count(*) AS BIGINT) AS copies
FROM topic_records
GROUP BY topic, partition, key, value
"""

METRICS_DEDUPLICATED_SQL = _window_metrics_sql(_decoded_trades_sql(f"({DEDUP_RECORDS_SQL})"), 60_000)

DECODE_FAILURES_SQL = """
SELECT partition, "offset", reason FROM (
    SELECT partition, "offset",
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN txt IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT' THEN 'not_json'
                WHEN json_type(txt, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
                WHEN json_array_length(txt, '$.data') = 0 THEN 'empty_data'
           END AS reason
    FROM (SELECT partition, "offset", value, try(decode(value)) AS txt FROM topic_records)
)
WHERE reason IS NOT NULL
"""

SYMBOL_ACTIVITY_SQL = f"""
SELECT symbol, CAST(count(*) AS BIGINT) AS trades,
       CAST(count(DISTINCT (partition, "offset")) AS BIGINT) AS records,
       min(timestamp) AS first_trade, max(timestamp) AS last_trade
FROM ({TOPIC_TRADES_SQL})
GROUP BY symbol
"""

FIELD_QUALITY_REPORT_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', record_ts)) AS hour,
       CAST(count(*) AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS null_symbol,
       CAST(count(*) FILTER (WHERE symbol = '') AS BIGINT) AS empty_symbol,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_price,
       CAST(count(*) FILTER (WHERE volume IS NULL) AS BIGINT) AS null_volume,
       CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) AS null_time,
       CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS bad_price,
       CAST(count(*) FILTER (WHERE volume <= 0) AS BIGINT) AS bad_volume
FROM ({_decoded_trades_sql("(SELECT *, timestamp AS record_ts FROM topic_records)", "record_ts,")})
GROUP BY 1
"""

PARTITION_LOAD_SQL = """
WITH per_key AS (
    SELECT partition, key, count(*) AS n, sum(coalesce(octet_length(value), 0)) AS b
    FROM topic_records GROUP BY partition, key
), ranked AS (
    SELECT partition, key, n,
           row_number() OVER (PARTITION BY partition ORDER BY n DESC, key ASC) AS place
    FROM per_key WHERE key IS NOT NULL
), totals AS (
    SELECT partition, CAST(sum(n) AS BIGINT) AS records, CAST(sum(b) AS BIGINT) AS bytes,
           CAST(count(key) AS BIGINT) AS keys
    FROM per_key GROUP BY partition
)
SELECT t.partition, t.records, t.bytes, t.keys, decode(r.key) AS top_key,
       CAST(r.n AS DOUBLE) / t.records AS top_share
FROM totals t LEFT JOIN ranked r ON r.partition = t.partition AND r.place = 1
"""


RECORD_KEY_MISMATCH_SQL = f"""
SELECT t.partition, t."offset", any_value(try(decode(r.key))) AS key_text,
       CAST(count(*) AS INTEGER) AS trades,
       CAST(count(*) FILTER (WHERE t.symbol IS DISTINCT FROM try(decode(r.key))) AS INTEGER) AS other
FROM ({TOPIC_TRADES_SQL}) t
JOIN topic_records r ON r.partition = t.partition AND r."offset" = t."offset"
GROUP BY t.partition, t."offset"
HAVING count(*) FILTER (WHERE t.symbol IS DISTINCT FROM try(decode(r.key))) > 0
"""

WILD_TRADE_TIMES_SQL = f"""
SELECT partition, "offset", pos, symbol, timestamp,
       CASE WHEN timestamp IS NULL THEN 'no_time'
            WHEN epoch_us(timestamp) > epoch_us(record_ts) + 3600000000 THEN 'ahead'
            ELSE 'behind' END AS problem
FROM ({_decoded_trades_sql("(SELECT *, timestamp AS record_ts FROM topic_records)", "record_ts,")})
WHERE timestamp IS NULL
   OR epoch_us(timestamp) > epoch_us(record_ts) + 3600000000
   OR epoch_us(timestamp) < epoch_us(record_ts) - 86400000000
"""

PREVIEW_BATCH_SQL = f"""
SELECT * FROM ({TRADE_METRICS_SQL})
ORDER BY window_start, symbol NULLS FIRST
LIMIT 5
"""

PENDING_WINDOWS_SQL = f"""
SELECT * FROM ({TRADE_METRICS_SQL})
WHERE epoch_us(window_end) > (SELECT max(epoch_us(timestamp)) FROM ({TOPIC_TRADES_SQL})) - 600000000
"""

LAND_TRADES_BY_DAY_SQL = f"""
SELECT *, CAST(timestamp AS DATE) AS day FROM ({TOPIC_TRADES_SQL})
"""

LATENESS_HISTOGRAM_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', record_ts)) AS hour,
       CASE WHEN lag_us < 0 THEN 'negative'
            WHEN lag_us <= 1000000 THEN 'le_1s'
            WHEN lag_us <= 60000000 THEN 'le_1m'
            WHEN lag_us <= 600000000 THEN 'le_10m'
            WHEN lag_us <= 3600000000 THEN 'le_1h'
            WHEN lag_us <= 86400000000 THEN 'le_1d'
            ELSE 'over_1d' END AS bucket,
       CAST(count(*) AS BIGINT) AS trades
FROM (
    SELECT record_ts, epoch_us(record_ts) - epoch_us(timestamp) AS lag_us
    FROM ({_decoded_trades_sql("(SELECT *, timestamp AS record_ts FROM topic_records)", "record_ts,")})
    WHERE timestamp IS NOT NULL
)
GROUP BY 1, 2
"""

WATCHLIST_METRICS_SQL = _window_metrics_sql(
    f"""SELECT * FROM ({TOPIC_TRADES_SQL})
    WHERE symbol IN (SELECT symbol FROM watchlist WHERE removed_at IS NULL AND symbol IS NOT NULL)""",
    60_000,
)

# Measures are rounded half away from zero from the double's shortest decimal
# text, as Spark's cast does; a direct cast in DuckDB can round a value just
# below a tie upwards.
RECONCILE_STORE_SQL = f"""
WITH stored AS (
    SELECT window_start, symbol, avg_price AS stored_avg_price, total_volume AS stored_total_volume
    FROM ({COMPACT_STORED_METRICS_SQL})
    WHERE window_start >= TIMESTAMP '2025-03-03 00:00:00' AND window_start < TIMESTAMP '2025-03-03 06:00:00'
      AND epoch_us(window_end) - epoch_us(window_start) = 60000000
), computed AS (
    SELECT window_start, symbol,
           CAST(CAST(CAST(avg_price AS VARCHAR) AS DECIMAL(38, 28)) AS DECIMAL(18, 8)) AS computed_avg_price,
           CAST(CAST(CAST(total_volume AS VARCHAR) AS DECIMAL(38, 28)) AS DECIMAL(18, 8)) AS computed_total_volume
    FROM ({TRADE_METRICS_SQL})
    WHERE window_start >= TIMESTAMP '2025-03-03 00:00:00' AND window_start < TIMESTAMP '2025-03-03 06:00:00'
      AND (avg_price IS NULL OR (isfinite(avg_price) AND abs(avg_price) < 1e10))
      AND (total_volume IS NULL OR (isfinite(total_volume) AND abs(total_volume) < 1e10))
      AND (symbol IS NULL OR length(symbol) <= 50)
)
SELECT coalesce(s.window_start, c.window_start) AS window_start,
       CASE WHEN s.window_start IS NOT NULL THEN s.symbol ELSE c.symbol END AS symbol,
       stored_avg_price, stored_total_volume, computed_avg_price, computed_total_volume,
       CASE WHEN c.window_start IS NULL THEN 'only_stored'
            WHEN s.window_start IS NULL THEN 'only_computed'
            WHEN stored_avg_price IS DISTINCT FROM computed_avg_price
              OR stored_total_volume IS DISTINCT FROM computed_total_volume THEN 'differs'
            ELSE 'same' END AS status
FROM stored s FULL OUTER JOIN computed c
  ON s.window_start = c.window_start AND s.symbol IS NOT DISTINCT FROM c.symbol
"""


def window_day():
    """Calendar day of a stored row's zone-less UTC ``window_start``."""
    return F.col("window_start").cast("date")


def records(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, RECORDS), "partition", "offset")


def topic_trades(spark: SparkSession, base: str, *keep: str) -> DataFrame:
    """Trades of every record, producer retries included: ``keep`` columns, ``pos`` and the trade columns.

    The record's own ``timestamp`` can be kept as ``record_ts``.
    """
    recs = records(spark, base).withColumnRenamed("timestamp", "record_ts")
    return R.record_trades(recs, keep)


def trade_metrics(spark: SparkSession, base: str, length: str = WINDOW) -> DataFrame:
    """Flagship: unweighted average price and total volume per symbol and tumbling event-time window."""
    return window_metrics(topic_trades(spark, base), length)


def decode_trades(spark: SparkSession, base: str) -> DataFrame:
    """One typed trade row per element of each record's ``data`` array, keyed by (partition, offset, pos)."""
    return topic_trades(spark, base, "partition", "offset")


def decode_failures(spark: SparkSession, base: str) -> DataFrame:
    """Records that yield no trade, with the reason."""
    return R.decode_failures(records(spark, base).select("partition", "offset", "value"))


def dedup_records(spark: SparkSession, base: str) -> DataFrame:
    """One record per (topic, partition, key, value): the earliest offset, with the group's ``copies``."""
    return R.dedup_records(records(spark, base))


def metrics_deduplicated(spark: SparkSession, base: str, length: str = WINDOW) -> DataFrame:
    """Flagship metrics after dropping producer retries, so a retried send counts once."""
    distinct = R.distinct_records(records(spark, base).select("topic", "partition", "key", "value"))
    return window_metrics(R.record_trades(distinct, ()), length)


def record_key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Records carrying trades whose symbol differs from the routing key (null-safe), with counts.

    Decided per record from its own trade list: no explode, no shuffle.
    """
    decoded = R.decode_records(records(spark, base).select("partition", "offset", "key", "value"))
    key_text = F.col("key").cast("string")
    other = F.size(F.filter(F.col("data"), lambda e: ~trade_symbol(e).eqNullSafe(key_text)))
    per_record = decoded.where(F.size("data") > 0).select(
        "partition",
        "offset",
        key_text.alias("key_text"),
        F.size("data").alias("trades"),
        other.alias("other"),
    )
    return per_record.where(F.col("other") > 0)


def partition_load(spark: SparkSession, base: str) -> DataFrame:
    """Records, value bytes and distinct keys per topic partition, with the heaviest key and its share.

    A pre-aggregate per (partition, key) carries every measure, so the
    partition totals and the top key come from it in a second, tiny
    aggregate; ties go to the smallest key in byte order.
    """
    per_key = (
        records(spark, base)
        .select("partition", "key", F.coalesce(F.octet_length("value"), F.lit(0)).alias("b"))
        .groupBy("partition", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("b"))
    )
    ranked = F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("key").alias("k")))
    per_part = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.sum("b").alias("bytes"),
        F.count("key").alias("keys"),
        F.min(ranked).alias("top"),
    )
    return per_part.select(
        "partition",
        F.col("records").cast("long").alias("records"),
        F.col("bytes").cast("long").alias("bytes"),
        F.col("keys").cast("long").alias("keys"),
        F.col("top.k").cast("string").alias("top_key"),
        (-F.col("top.neg_n") / F.col("records")).alias("top_share"),
    )


def ingest_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and UTC hour of the trade: trade count and approximate p50/p95/p99 of record time minus trade time (ms).

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot
    symbol is summarized map-side and never gathered in one task.
    """
    t = topic_trades(spark, base, "record_ts").where(F.col("timestamp").isNotNull())
    delays = t.select(
        "symbol",
        utc_hour(F.col("timestamp")).alias("hour"),
        millis_between(F.col("timestamp"), F.col("record_ts")).alias("delay_ms"),
    )
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = delays.groupBy("symbol", "hour").agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
    return agg.select(
        "symbol",
        "hour",
        "trades",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


NO_TIME = "no_time"
AHEAD = "ahead"
BEHIND = "behind"


def wild_trade_times(spark: SparkSession, base: str) -> DataFrame:
    """Trades with no usable time, or a time over an hour after or a day before their record's time."""
    t = topic_trades(spark, base, "partition", "offset", "record_ts")
    lag_us = F.unix_micros("record_ts") - F.unix_micros("timestamp")
    problem = (
        F.when(F.col("timestamp").isNull(), F.lit(NO_TIME))
        .when(-lag_us > F.lit(AHEAD_LIMIT_SECONDS * 1_000_000), F.lit(AHEAD))
        .when(lag_us > F.lit(BEHIND_LIMIT_SECONDS * 1_000_000), F.lit(BEHIND))
    )
    return t.select("partition", "offset", "pos", "symbol", "timestamp", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def field_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour of the record time: trades, and trades with each kind of defective field."""
    t = topic_trades(spark, base, "record_ts")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (
        t.withColumn("hour", utc_hour(F.col("record_ts")))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            n(F.col("symbol").isNull()).alias("null_symbol"),
            n(F.col("symbol") == "").alias("empty_symbol"),
            n(F.col("price").isNull()).alias("null_price"),
            n(F.col("volume").isNull()).alias("null_volume"),
            n(F.col("timestamp").isNull()).alias("null_time"),
            n(F.col("price") <= 0).alias("bad_price"),
            n(F.col("volume") <= 0).alias("bad_volume"),
        )
    )


def land_trades_by_day(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Decoded trades written as a table partitioned by UTC day of the trade time, read back.

    A rerun into the same ``path`` replaces only the days it writes.
    """
    out = path or S.run_folder(spark, "land_trades_by_day") + "/trades"
    trades = decode_trades(spark, base).withColumn("day", utc_date(F.col("timestamp")))
    sinks.write_by_day(trades, out, "day", ("symbol", "timestamp"))
    return sinks.read_by_day(spark, out, schema=trades.schema).select(
        "partition", "offset", "pos", "symbol", "price", "volume", "timestamp", "day"
    )


def symbol_activity(spark: SparkSession, base: str) -> DataFrame:
    """Every symbol seen on the topic: trades, records carrying it, first and last trade time.

    Trades are first reduced per (symbol, record), which the scan order makes
    map-side; the per-symbol aggregate then merges partial rows.
    """
    t = topic_trades(spark, base, "partition", "offset")
    per_record = t.groupBy("symbol", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return per_record.groupBy("symbol").agg(
        F.sum("n").cast("long").alias("trades"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("lo").alias("first_trade"),
        F.max("hi").alias("last_trade"),
    )


def window_metrics_multi(spark: SparkSession, base: str) -> DataFrame:
    """Flagship metrics at 1 minute, 5 minutes and 1 hour from one scan and one shuffle."""
    return multi_window_metrics(topic_trades(spark, base), (60, 300, 3600))


def sliding_window_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Moving averages: the flagship measures over 5-minute windows advancing every minute."""
    return window_metrics(topic_trades(spark, base), "5 minutes", "1 minute")


def price_ema_job(spark: SparkSession, base: str, alpha: float = 0.2) -> DataFrame:
    """Exponential moving average of each symbol's one-minute average price series."""
    return price_ema(trade_metrics(spark, base), alpha)


def final_watermark_micros(trades: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> int | None:
    """The final event-time watermark of a stream over ``trades``, in epoch microseconds.

    The latest trade time minus the delay: one scalar from a partial ``max``
    and a single-row final step.
    """
    latest = trades.agg(F.max(F.unix_micros("timestamp"))).scalar()
    return None if latest is None else latest - delay_seconds * 1_000_000


def pending_windows(spark: SparkSession, base: str, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Flagship rows an append-mode stream still holds at the end of the input: window end after the final watermark.

    The window aggregate also keeps each window's latest trade time and is
    materialized once; the final watermark (latest trade time minus the
    delay) and the filter both read that table, so trades are decoded once.
    """
    trades = topic_trades(spark, base)
    per_window = trades.groupBy(F.window("timestamp", WINDOW).alias("window"), "symbol").agg(
        F.avg("price").alias("avg_price"),
        F.sum("volume").alias("total_volume"),
        F.max(F.unix_micros("timestamp")).alias("latest_us"),
    )
    per_window = S.materialize(per_window)
    latest = per_window.agg(F.max("latest_us")).scalar()
    metrics = flatten_windows(per_window)
    if latest is None:
        return metrics
    mark = latest - delay_seconds * 1_000_000
    return metrics.where(F.unix_micros("window_end") > F.lit(mark))


def finalized_batch_metrics(spark: SparkSession, base: str, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Flagship rows an append-mode stream has emitted by the end of the input: window end at or before the final watermark."""
    trades = topic_trades(spark, base)
    mark = final_watermark_micros(trades, delay_seconds)
    metrics = window_metrics(trades, WINDOW)
    if mark is None:
        return metrics.limit(0)
    return metrics.where(F.unix_micros("window_end") <= F.lit(mark))


def late_trade_drops(
    spark: SparkSession, base: str, delay_seconds: int = WATERMARK_DELAY_SECONDS, trigger_seconds: int = 1
) -> DataFrame:
    """Trades an append-mode stream over the topic drops as late, with the window end and watermark they met.

    Records are read in micro-batches of ``trigger_seconds`` of record time;
    each batch's watermark is the latest trade time of all earlier batches
    minus the delay, as Structured Streaming applies it.
    """
    t = topic_trades(spark, base, "partition", "offset", "record_ts")
    drops = late_drops(t, "record_ts", 60, delay_seconds, trigger_seconds)
    return drops.select("partition", "offset", "pos", "symbol", "timestamp", "record_ts", "window_end", "watermark")


def lateness_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Trades per UTC hour of the record time and lag bucket (record time minus trade time)."""
    t = topic_trades(spark, base, "record_ts").where(F.col("timestamp").isNotNull())
    lag_us = F.unix_micros("record_ts") - F.unix_micros("timestamp")
    return (
        t.select(utc_hour(F.col("record_ts")).alias("hour"), lag_bucket(lag_us).alias("bucket"))
        .groupBy("hour", "bucket")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def preview_batch(spark: SparkSession, base: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` flagship rows by window start, then symbol (null first, then byte order)."""
    m = trade_metrics(spark, base)
    return m.orderBy(F.col("window_start").asc(), F.col("symbol").asc_nulls_first()).limit(n)


def approx_symbols_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour of the trade: exact count of trades with a symbol, approximate distinct symbols (HyperLogLog++)."""
    t = topic_trades(spark, base).where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    return (
        t.withColumn("hour", utc_hour(F.col("timestamp")))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.approx_count_distinct("symbol", DISTINCT_RSD).cast("long").alias("symbols"),
        )
    )


def conform_metrics(spark: SparkSession, base: str, rejects_path: str | None = None) -> DataFrame:
    """Flagship rows converted to the stored types, with a ``reason`` for rows the store cannot hold.

    The metrics are computed once and written; rows with a reason are then
    copied from that table to a rejects table.
    """
    run = S.run_folder(spark, "conform_metrics")
    sinks.write_table(C.conform_metrics(trade_metrics(spark, base)), run + "/conformed")
    conformed = spark.read.parquet(run + "/conformed")
    sinks.write_table(conformed.where(F.col("reason").isNotNull()), rejects_path or run + "/rejects")
    return conformed


def watchlist_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Flagship metrics of the trades whose symbol is exactly an active watchlist symbol.

    The watchlist is cut to its distinct symbols and broadcast when its size
    is checked to be small, so the trades are filtered map-side before the
    aggregate's shuffle.
    """
    trades = topic_trades(spark, base).join(watchlist_symbols(spark, base), "symbol", "left_semi")
    return window_metrics(trades, WINDOW)


def stored_metrics(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STORED)


def upsert_metrics_store(
    spark: SparkSession, base: str, now: dt.datetime = RUN_AT, store_path: str | None = None
) -> DataFrame:
    """Merge conformed flagship metrics into the stored table, replacing rows of the same window key.

    The store is kept by day of ``window_start`` under ``store_path``; a first
    run merges the new rows into ``stock_metrics``. Later runs read and write only the
    days that the new rows touch. Each merge takes effect at once or not at
    all. Rows that do not fit the store are left out. Returns the whole store after the merge.
    """
    run = S.run_folder(spark, "upsert_metrics_store")
    new_rows, _ = C.to_stored(trade_metrics(spark, base), now)
    sinks.write_table(new_rows, run + "/staged")
    staged = spark.read.schema(new_rows.schema).parquet(run + "/staged")
    dated = staged.withColumn("day", window_day())
    store = sinks.DayStore(spark, store_path or run + "/store", dated.schema, STORE_ORDER)
    current = store.read(sinks.days_of(dated)).drop("day") if store.exists() else stored_metrics(spark, base)
    store.replace(ST.upsert(current, staged).withColumn("day", window_day()))
    return store.read().select(*C.STORED_COLUMNS)


def reconcile_store(
    spark: SparkSession, base: str, start: dt.datetime = RECONCILE_FROM, end: dt.datetime = RECONCILE_TO
) -> DataFrame:
    """Stored one-minute metrics against metrics recomputed from the topic over ``[start, end)``.

    Stored replays are compacted first. Both sides are cut to the period
    before they meet, and the full outer join matches (symbol, window_start)
    null-safely. ``status``: only_stored, only_computed, differs or same.
    """
    lo = ntz_literal(start)
    hi = ntz_literal(end)
    stored = stored_metrics(spark, base).where(
        (F.col("window_start") >= lo)
        & (F.col("window_start") < hi)
        & (ST.window_seconds(F.col("window_start"), F.col("window_end")) == 60)
    )
    stored = ST.compact(stored).select(
        "window_start",
        "symbol",
        F.col("avg_price").alias("stored_avg_price"),
        F.col("total_volume").alias("stored_total_volume"),
    )
    trades = topic_trades(spark, base).where(
        (to_utc_wall_time(F.col("timestamp")) >= lo) & (to_utc_wall_time(F.col("timestamp")) < hi)
    )
    computed, _ = C.to_stored(window_metrics(trades, WINDOW))
    computed = computed.select(
        "window_start",
        "symbol",
        F.col("avg_price").alias("computed_avg_price"),
        F.col("total_volume").alias("computed_total_volume"),
    )
    stored = stored.withColumn("_s", F.lit(True))
    computed = computed.withColumn("_c", F.lit(True))
    s, c = stored.alias("s"), computed.alias("c")
    cond = F.col("s.window_start").eqNullSafe(F.col("c.window_start")) & F.col("s.symbol").eqNullSafe(
        F.col("c.symbol")
    )
    joined = s.join(c, cond, "full_outer")
    same = F.col("stored_avg_price").eqNullSafe(F.col("computed_avg_price")) & F.col(
        "stored_total_volume"
    ).eqNullSafe(F.col("computed_total_volume"))
    status = (
        F.when(F.col("_c").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_computed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        F.coalesce(F.col("s.window_start"), F.col("c.window_start")).alias("window_start"),
        F.when(F.col("_s").isNotNull(), F.col("s.symbol")).otherwise(F.col("c.symbol")).alias("symbol"),
        "stored_avg_price",
        "stored_total_volume",
        "computed_avg_price",
        "computed_total_volume",
        status.alias("status"),
    )


LEADERS = 10

SYMBOL_VOLUME_LEADERS_SQL = f"""
WITH trades AS ({TOPIC_TRADES_SQL}), totals AS (
    SELECT date_trunc('hour', timestamp) AS hour, symbol, sum(volume) AS total_volume
    FROM trades WHERE timestamp IS NOT NULL AND symbol IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY total_volume DESC, encode(symbol)) AS INTEGER) AS rank,
       symbol, total_volume
FROM totals QUALIFY rank <= {LEADERS}
"""


def symbol_volume_leaders(spark: SparkSession, base: str, leaders: int = LEADERS) -> DataFrame:
    """The symbols with the greatest traded volume in each UTC hour, ranked.

    Trades are summed per hour and symbol first, so the ranking orders one row per symbol.
    """
    trades = topic_trades(spark, base).where("timestamp IS NOT NULL AND symbol IS NOT NULL AND volume IS NOT NULL")
    totals = trades.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "symbol").agg(F.sum("volume").alias("total_volume"))
    order = Window.partitionBy("hour").orderBy(F.desc("total_volume"), F.col("symbol").cast("binary"))
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= leaders)
    return ranked.select("hour", "rank", "symbol", "total_volume")


TRADE_CANDLES_SQL = f"""
WITH trades AS ({TOPIC_TRADES_SQL})
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_end, symbol,
       first(price ORDER BY timestamp, partition, "offset", pos) FILTER (price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, partition, "offset", pos) FILTER (price IS NOT NULL) AS close,
       sum(volume) AS total_volume
FROM trades WHERE timestamp IS NOT NULL GROUP BY ALL HAVING count(price) > 0
"""


def trade_candles(spark: SparkSession, base: str, length: str = WINDOW) -> DataFrame:
    """Open, high, low and close price with the volume of every symbol and window that has a priced trade.

    Trades at the same instant are ordered by topic, partition, offset and position. All measures are
    partial aggregates, so no window's trades are sorted or gathered.
    """
    trades = topic_trades(spark, base, "topic", "partition", "offset").where("timestamp IS NOT NULL")
    order = F.when(F.col("price").isNotNull(), F.struct("timestamp", "topic", "partition", "offset", "pos"))
    candles = trades.groupBy(F.window("timestamp", length).alias("window"), "symbol").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("total_volume"),
    )
    return candles.where("open IS NOT NULL").select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "symbol", "open", "high", "low", "close", "total_volume",
    )


LOST_RECORDS_SQL = """
WITH kept AS (
    SELECT topic, partition, "offset", min(timestamp) AS seen FROM archived_records GROUP BY ALL
), paired AS (
    SELECT topic, partition, "offset" AS here, seen,
           lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS there,
           lead(seen) OVER (PARTITION BY topic, partition ORDER BY "offset") AS next_seen
    FROM kept
)
SELECT topic, partition, here + 1 AS first_offset, there - 1 AS last_offset, there - here - 1 AS records,
       seen AS before_at, next_seen AS after_at
FROM paired WHERE there > here + 1
"""

# Offsets that one task orders at a time.
OFFSETS_PER_RANGE = 1_000_000


def lost_records(spark: SparkSession, base: str) -> DataFrame:
    """Runs of offsets missing between the archived records of each topic partition.

    Offsets are ordered within ranges of a million, so a heavy partition is spread over tasks.
    The first and last record of each range then close the gaps between ranges.
    """
    archived = read_table(spark, base, ARCHIVED).groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("at"))
    ranged = archived.withColumn("range", F.floor(F.col("offset") / OFFSETS_PER_RANGE))
    here = F.struct("offset", "at")
    within = Window.partitionBy("topic", "partition", "range").orderBy("offset")
    inner = ranged.select("topic", "partition", here.alias("a"), F.lead(here).over(within).alias("b"))
    ends = ranged.groupBy("topic", "partition", "range").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    across = Window.partitionBy("topic", "partition").orderBy("range")
    outer = ends.select("topic", "partition", F.col("last").alias("a"), F.lead("first").over(across).alias("b"))
    gaps = inner.unionByName(outer).where(F.col("b.offset") > F.col("a.offset") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("a.offset") + 1).alias("first_offset"),
        (F.col("b.offset") - 1).alias("last_offset"),
        (F.col("b.offset") - F.col("a.offset") - 1).alias("records"),
        F.col("a.at").alias("before_at"),
        F.col("b.at").alias("after_at"),
    )


def rekey_topic(
    spark: SparkSession,
    base: str,
    servers: str | None = None,
    new_topic: str = "market-trades-by-symbol",
    path: str | None = None,
) -> DataFrame:
    """Publish the topic's records again, split so that each holds the trades of one symbol and is keyed by it.

    The producer keys a record by its first trade, so records that mix symbols
    sit in the wrong partition for all others. The split records are written to
    ``path`` and, with ``servers``, sent from there to ``new_topic``. Returns them.
    """
    path = path or S.run_folder(spark, "rekey_topic") + "/records"
    split = R.split_by_symbol(spread(records(spark, base).select("topic", *R.RECORD_ID, "value"), *R.RECORD_ID))
    sinks.write_table(split, path)
    published = spark.read.schema(split.schema).parquet(path)
    if servers:
        sinks.write_records(published, servers, new_topic)
    return published
