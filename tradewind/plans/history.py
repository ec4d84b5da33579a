"""Jobs over the topic's whole history: roll-ups from stored sums, a backfill with a receipt, and the trades of one symbol.

Archived records and those still on the topic are read together. The archiver writes some records
twice; such copies count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewind import session as S
from tradewind.functions.time import instant_literal, utc_date, utc_hour
from tradewind.operators import conform as C
from tradewind.operators import stored as ST
from tradewind.operators.frames import once_per_landing
from tradewind.operators.metrics import window_metrics
from tradewind.operators.records import record_trades
from tradewind.operators.sums import average_price, merge_sums, sum_trades
from tradewind.plans.records import RUN_AT, STORE_ORDER, WINDOW, window_day
from tradewind.plans.store import LOOKUP_SYMBOL
from tradewind.sources import sinks
from tradewind.sources.tables import ARCHIVED, RECORDS, read_table, spread

RECORD_PLACE = ("topic", "partition", "offset")


def all_records(spark: SparkSession, base: str, days: set[dt.date] | None = None) -> DataFrame:
    """Archived and current records (``archived``, place, ``value``, ``timestamp``), each once; only those of ``days`` if given.

    The bounds of the days reach the scan, so other days are not read.
    """

    def part(name: str) -> DataFrame:
        rows = read_table(spark, base, name).select(*RECORD_PLACE, "value", "timestamp")
        if days is not None:
            wanted = F.lit(False)
            for day in sorted(days):
                start = dt.datetime.combine(day, dt.time())
                wanted |= (F.col("timestamp") >= instant_literal(start)) & (F.col("timestamp") < instant_literal(start + dt.timedelta(days=1)))
            rows = rows.where(wanted)
        return spread(rows, *RECORD_PLACE).withColumn("archived", F.lit(name == ARCHIVED))

    return once_per_landing(part(ARCHIVED)).unionByName(part(RECORDS))


def load_sums(spark: SparkSession, base: str, store: str, days: set[dt.date] | None = None) -> None:
    """Store the trades of each UTC day of records as sums per minute and symbol, in place of that day's earlier share.

    Without ``days``, all days are loaded. A late trade belongs to the day of its record, so
    loading one day never touches what another has brought.
    """
    records = all_records(spark, base, days).withColumn("day", utc_date(F.col("timestamp")))
    trades = record_trades(records, ("day",)).where("timestamp IS NOT NULL")
    minute = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / 60_000_000) * 60).alias("minute")
    sums = sum_trades(trades, "day", minute, "symbol")
    sinks.DayStore(spark, store, sums.schema, ("minute", "symbol")).replace(sums, days)


def rolled_up(spark: SparkSession, store: str) -> DataFrame:
    """Hours and days built from the stored sums: trades, average price and volume per symbol."""
    schema = "day DATE, minute TIMESTAMP, symbol STRING, trades BIGINT, priced BIGINT, price_sum DOUBLE, total_volume DOUBLE, latest TIMESTAMP"
    sums = sinks.DayStore(spark, store, spark.createDataFrame([], schema).schema).read()
    start_of_day = F.timestamp_seconds(F.floor(F.unix_micros("window_start") / 86_400_000_000) * 86_400).alias("window_start")
    hours = merge_sums(sums, utc_hour(F.col("minute")).alias("window_start"), "symbol")
    days = merge_sums(hours, start_of_day, "symbol")
    levels = hours.withColumn("level", F.lit("hour")).unionByName(days.withColumn("level", F.lit("day")))
    return levels.select("level", "window_start", "symbol", "trades", average_price().alias("avg_price"), "total_volume")


def metrics_rollup_store(
    spark: SparkSession, base: str, store: str | None = None, days: set[dt.date] | None = None
) -> DataFrame:
    """Hourly and daily metrics over all records, from sums that are stored by the day of the records.

    With ``days``, only the records of those UTC days are read, and their share in ``store`` is replaced. An average is that of
    all prices, not of averages.
    """
    store = store or S.run_folder(spark, "metrics_rollup_store") + "/sums"
    load_sums(spark, base, store, days)
    return rolled_up(spark, store)


STORED = "stored"
OUTCOMES = (STORED, C.SYMBOL_TOO_LONG, C.NOT_FINITE, C.TOO_LARGE)


def _receipt() -> dict[str, Column]:
    """Counts for each outcome, to be taken while the rows pass by: all rows, and those with a null in each column."""
    counts = {}
    for outcome in OUTCOMES:
        here = F.coalesce(F.col("reason"), F.lit(STORED)) == outcome
        counts[f"{outcome}/rows"] = F.count_if(here)
        for column in ("symbol", "avg_price", "total_volume"):
            counts[f"{outcome}/null_{column}"] = F.count_if(here & F.col(column).isNull())
    return counts


def write_with_counts(
    spark: SparkSession, base: str, now: dt.datetime = RUN_AT, store: str | None = None, rejects: str | None = None
) -> DataFrame:
    """Backfill the metrics table in ``store`` from the archived records; returns a receipt of what the write did.

    One row per outcome: the rows stored, or rejected for a reason, and how many had a null in each column. The counts
    are taken as the rows are written, not by reading them again. The rows replace those of the same symbol and
    window, so a second run adds none. ``rejects`` holds the rejected rows of the last run.
    """
    run = S.run_folder(spark, "write_with_counts")
    archived = once_per_landing(read_table(spark, base, ARCHIVED).select(*RECORD_PLACE, "value"))
    conformed = C.conform_metrics(window_metrics(record_trades(archived, ()), WINDOW))
    receipt = Observation("receipt")
    counted = conformed.observe(receipt, *[count.alias(name) for name, count in _receipt().items()])
    sinks.write_table(counted, f"{run}/conformed")
    written = spark.read.schema(conformed.schema).parquet(f"{run}/conformed")
    rows, rejected = C.split_conformed(written, now)
    sinks.write_table(rejected, rejects or f"{run}/rejects")
    dated = rows.withColumn("day", window_day())
    table = sinks.DayStore(spark, store or f"{run}/metrics", dated.schema, STORE_ORDER)
    held = table.read(sinks.days_of(dated)).drop("day")
    table.replace(ST.upsert(held, rows).withColumn("day", window_day()))
    counts = receipt.get
    columns = ("rows", "null_symbol", "null_avg_price", "null_total_volume")
    return spark.createDataFrame(
        [(outcome, *[counts[f"{outcome}/{column}"] for column in columns]) for outcome in OUTCOMES],
        "outcome STRING, " + ", ".join(f"{column} BIGINT" for column in columns),
    )


# Symbols that a file of landed trades is expected to hold; sizes its Bloom filter.
SYMBOLS_PER_FILE = 100_000


def land_all_trades(spark: SparkSession, base: str, path: str) -> None:
    """All trades of the history by UTC day of their time, each file with a Bloom filter of its symbols."""
    records = all_records(spark, base)
    trades = record_trades(records, ("archived", *RECORD_PLACE)).withColumn("day", utc_date(F.col("timestamp")))
    options = {"parquet.bloom.filter.enabled#symbol": "true", "parquet.bloom.filter.expected.ndv#symbol": str(SYMBOLS_PER_FILE)}
    sinks.write_by_day(trades, path, "day", ("symbol", "timestamp"), options)


LANDED = (
    "archived BOOLEAN, topic STRING, partition INT, offset BIGINT, pos INT, symbol STRING, price DOUBLE, volume DOUBLE, "
    "timestamp TIMESTAMP, day DATE"
)


def trades_of_symbol(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """The trades of exactly ``symbol`` among those landed in ``path``.

    A file whose filter or range of symbols rules it out is skipped, and so are days that lack the symbol.
    """
    return spark.read.schema(LANDED).parquet(path).where(F.col("symbol") == symbol)


def symbol_point_lookup(
    spark: SparkSession, base: str, symbol: str = LOOKUP_SYMBOL, path: str | None = None
) -> DataFrame:
    """One symbol's complete trade history, archived or not, looked up in the trades landed by day."""
    path = path or S.run_folder(spark, "symbol_point_lookup") + "/trades"
    land_all_trades(spark, base, path)
    return trades_of_symbol(spark, path, symbol).select("archived", *RECORD_PLACE, "pos", "price", "volume", "timestamp")
