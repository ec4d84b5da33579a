"""Consumers that keep their windows themselves, for what an append-mode aggregate cannot do.

An append-mode stream writes each window once, holds back the last ones until further trades
arrive, and drops late trades unseen. The writers here are called with every micro-batch. They keep their
state in two tables that take turns: a batch reads the one of its predecessor and replaces the
other, so a batch that runs again after a failure finds what it found before.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.operators.metrics import METRIC_COLUMNS, tumbling_window
from tradewind.operators.records import record_trades
from tradewind.operators.stored import WINDOW_KEY, key_match
from tradewind.operators.sums import average_price, merge_sums, sum_trades
from tradewind.streaming.batches import batch_folder

WINDOWS = (
    "window_start TIMESTAMP, window_end TIMESTAMP, symbol STRING, trades BIGINT, priced BIGINT, price_sum DOUBLE, "
    "total_volume DOUBLE, latest TIMESTAMP, written BOOLEAN"
)
CORRECTED = "window_start TIMESTAMP, window_end TIMESTAMP, symbol STRING, avg_price DOUBLE, total_volume DOUBLE, latest TIMESTAMP"


def _before(batch: DataFrame, table: str, batch_id: int, schema: str) -> DataFrame:
    """What the previous batch kept in ``table``."""
    spark = batch.sparkSession
    return spark.read.schema(schema).parquet(f"{table}/{(batch_id - 1) % 2}") if batch_id else spark.createDataFrame([], schema)


def _keep(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/{batch_id % 2}")


def _watermark(windows: DataFrame, delay: str) -> Column:
    """The latest trade time in ``windows`` minus ``delay``; null without any. The window of that trade is always kept."""
    latest = windows.agg(F.max(F.unix_micros("latest"))).first()[0]
    return F.timestamp_micros(F.lit(latest).cast("long")) - F.expr(f"INTERVAL {delay}")


def _ended(mark: Column) -> Column:
    return F.coalesce(F.col("window_end") <= mark, F.lit(False))


class CorrectionWriter:
    """Writes a window when the watermark reaches its end, and again whenever a trade has changed it since.

    Called with the windows that a batch changed, each with the measures of all its trades. The rows
    in a later batch's folder replace those of earlier ones.
    """

    def __init__(self, table: str, open_windows: str, delay: str) -> None:
        self.table = table
        self.open_windows = open_windows
        self.delay = delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            held = _before(batch, self.open_windows, batch_id, CORRECTED)
            rows = changed.unionByName(held.join(changed, key_match(held, changed), "left_anti"))
            ended = _ended(_watermark(rows, self.delay))
            rows.where(ended).drop("latest").write.mode("overwrite").parquet(batch_folder(self.table, batch_id))
            _keep(rows.where(~ended), self.open_windows, batch_id)
        finally:
            changed.unpersist()


class WindowConsumer:
    """Turns batches of topic records into window metrics, each window and symbol written once.

    Called with records (``value``, ``timestamp``) and, if the open windows of a quiet feed are to be written, with
    ticks of a clock (``tick`` is true), which keep the batches coming. Once ``quiet`` seconds have passed without
    a record, all open windows are written. They are remembered until the watermark has passed them, so that
    trades that come for them later are dropped like other late ones.

    With ``log``, each batch that has records also leaves a row there: its records and trades, the trades dropped as late,
    the watermark after it, and the windows written and still open.
    """

    def __init__(
        self, table: str, state: str, length: str, delay: str, quiet: float | None = None, log: str | None = None
    ) -> None:
        self.table = table
        self.state = state
        self.length = length
        self.delay = delay
        self.quiet = quiet
        self.log = log
        # A restart begins to wait anew.
        self.last_record = time.monotonic()
        self.flushed = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.where("NOT tick") if "tick" in batch.columns else batch
        arrived = records.agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
        if arrived["records"]:
            self.last_record = time.monotonic()
        flush = self.quiet is not None and not arrived["records"] and time.monotonic() - self.last_record >= self.quiet
        held = _before(batch, self.state, batch_id, WINDOWS)
        if not arrived["records"] and not flush:
            _keep(held, self.state, batch_id)
            return
        closed = _ended(_watermark(held, self.delay))
        timed = record_trades(records.select("value"), ()).where("timestamp IS NOT NULL")
        fresh = sum_trades(timed.withColumn("window", tumbling_window("timestamp", self.length)), "window", "symbol")
        fresh = fresh.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "*").drop("window")
        fresh = fresh.withColumns({"written": F.lit(False), "new": F.lit(True), "late": closed})
        rows = fresh.unionByName(held.withColumns({"new": F.lit(False), "late": F.lit(False)})).persist()
        try:
            mark = _watermark(rows, self.delay)
            counts = F.sum(F.when(F.col("new"), F.col("trades")).otherwise(0)), F.sum(F.when(F.col("late"), F.col("trades")).otherwise(0))
            trades, dropped = rows.agg(*counts).first()
            windows = merge_sums(rows.where("NOT late"), *WINDOW_KEY, was_written=F.max("written"))
            due = ~F.col("was_written") & (_ended(mark) | F.lit(flush))
            windows = windows.withColumn("due", due).persist()
            try:
                metrics = windows.where("due").withColumn("avg_price", average_price()).select(*METRIC_COLUMNS)
                metrics.write.mode("overwrite").parquet(batch_folder(self.table, batch_id))
                still = windows.where(~_ended(mark)).withColumn("written", F.col("was_written") | F.col("due"))
                _keep(still.drop("was_written", "due"), self.state, batch_id)
                if self.log and arrived["records"]:
                    figures = windows.agg(
                        F.lit(arrived["records"]).alias("records"), F.lit(trades or 0).cast("long").alias("trades"),
                        F.lit(dropped or 0).cast("long").alias("dropped"), mark.alias("watermark"),
                        F.count_if("due").alias("written"), F.count_if(~_ended(mark)).alias("open"),
                        F.lit(arrived["first"]).alias("first_record"), F.lit(arrived["last"]).alias("last_record"),
                    )
                    figures.write.mode("overwrite").parquet(batch_folder(self.log, batch_id))
            finally:
                windows.unpersist()
        finally:
            rows.unpersist()
        self.flushed |= flush
