"""Consumers for what the plain metrics stream leaves out: late trades, quiet feeds, a log of its progress, and its open windows.

Like the other stream jobs, each reads the table's files as a stream, keeps its checkpoint and output in folders
of its own, and resumes where it stopped when it is called again with the same ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import session as S
from tradewind.functions.time import utc_date
from tradewind.operators.metrics import METRIC_COLUMNS, tumbling_window
from tradewind.operators.records import record_trades
from tradewind.operators.stored import WINDOW_KEY
from tradewind.plans.streams import METRICS_SCHEMA, RECORD_KEYS, TRADE_DELAY, WINDOW, trade_metrics_stream
from tradewind.sources.tables import RECORDS, read_table, stream_table
from tradewind.streaming.batches import read_batches, run_together, run_until_caught_up, start_stream
from tradewind.streaming.consumer import CorrectionWriter, WindowConsumer

QUIET_SECONDS = 5.0
PROGRESS = (
    "records BIGINT, trades BIGINT, dropped BIGINT, watermark TIMESTAMP, written BIGINT, open BIGINT, "
    "first_record TIMESTAMP, last_record TIMESTAMP"
)


def changed_windows_stream_df(records: DataFrame, length: str = WINDOW) -> DataFrame:
    """Windows of a record stream that a batch changed, with the measures of all their trades so far.

    No watermark ends a window, so the state holds a row for each window and symbol that ever traded. On a
    cluster, ``spark.sql.streaming.stateStore.providerClass`` should name the RocksDB provider, which keeps it on disk.
    """
    trades = record_trades(records.select("value"), ()).where("timestamp IS NOT NULL")
    measured = trades.groupBy(tumbling_window("timestamp", length).alias("window"), "symbol").agg(
        F.avg("price").alias("avg_price"), F.sum("volume").alias("total_volume"), F.max("timestamp").alias("latest")
    )
    return measured.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "*").drop("window")


def latest_corrections(spark: SparkSession, output: str) -> DataFrame:
    """The current row of every window and symbol in ``output``: that of the greatest ``batch_id``."""
    rows = read_batches(spark, output, METRICS_SCHEMA, keep_id=True)
    latest = rows.groupBy(*WINDOW_KEY).agg(F.max_by(F.struct("avg_price", "total_volume"), "batch_id").alias("m"))
    return latest.select("*", "m.*").select(*METRIC_COLUMNS)


def late_trade_corrections(
    spark: SparkSession,
    base: str,
    length: str = WINDOW,
    delay: str = TRADE_DELAY,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consumer that loses no late trade: each window is written when it closes, and again when a trade comes for it afterwards.

    ``output`` keeps every version under its ``batch_id``; returns the latest of each window and symbol.
    """
    run = S.run_folder(spark, "late_trade_corrections")
    checkpoint, output = checkpoint or f"{run}/checkpoint", (output or f"{run}/output").rstrip("/")
    records = stream_table(spark, base, RECORDS, max_files_per_trigger, RECORD_KEYS)
    writer = CorrectionWriter(output, f"{output}_open", delay)
    run_until_caught_up(changed_windows_stream_df(records, length), writer, checkpoint, "late_trade_corrections", "update")
    return latest_corrections(spark, output)


def quiet_feed_flush(
    spark: SparkSession,
    base: str,
    quiet: float = QUIET_SECONDS,
    length: str = WINDOW,
    delay: str = TRADE_DELAY,
    checkpoint: str | None = None,
    output: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Consumer that also writes the last open windows, once no record has arrived for ``quiet`` seconds.

    A clock source ticks every second, so batches go on while the feed is silent. Without
    ``keep_running`` the stream takes what there is, again and again, until the first such flush. Returns what it has written.
    """
    run = S.run_folder(spark, "quiet_feed_flush")
    checkpoint, output = checkpoint or f"{run}/checkpoint", (output or f"{run}/output").rstrip("/")
    records = stream_table(spark, base, RECORDS, spread_keys=RECORD_KEYS).select("value", "timestamp", F.lit(False).alias("tick"))
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    ticks = clock.select(F.lit(None).cast("binary").alias("value"), "timestamp", F.lit(True).alias("tick"))
    consumer = WindowConsumer(output, f"{output}_open", length, delay, quiet)
    stream = records.unionByName(ticks)
    if keep_running:
        run_together([start_stream(stream, consumer, checkpoint, "quiet_feed_flush", processing_time="1 second")])
    while not keep_running and not consumer.flushed:
        run_until_caught_up(stream, consumer, checkpoint, "quiet_feed_flush")
    return read_batches(spark, output, METRICS_SCHEMA)


def stream_progress_log(
    spark: SparkSession,
    base: str,
    length: str = WINDOW,
    delay: str = TRADE_DELAY,
    checkpoint: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """The consumer's progress, a row for each UTC day of records: what came in, was dropped as late, was written and is still open.

    The days' records are landed one after the other, earliest first, and the stream takes each as one batch. A batch
    writes its row with its metrics. Called again, the job goes on with the first day that has no row yet.
    """
    run = S.run_folder(spark, "stream_progress_log")
    checkpoint, output = checkpoint or f"{run}/checkpoint", (output or f"{run}/output").rstrip("/")
    records = read_table(spark, base, RECORDS).select(*RECORD_KEYS, "value", "timestamp")
    day = utc_date(F.col("timestamp"))
    log = lambda: read_batches(spark, f"{output}_log", PROGRESS)
    done = {row["day"] for row in log().select(utc_date(F.col("first_record")).alias("day")).collect()}
    consumer = WindowConsumer(output, f"{output}_open", length, delay, log=f"{output}_log")
    for row in sorted(records.select(day.alias("day")).distinct().collect()):
        if row["day"] in done:
            continue
        landed = f"{output}_landed/day={row['day']}"
        try:
            spark.read.parquet(landed)  # landed by a run that stopped before the stream had read it
        except AnalysisException:
            records.where(day == F.lit(row["day"])).write.mode("overwrite").parquet(landed)
        stream = spark.readStream.schema(records.schema).parquet(f"{output}_landed/day=*")
        run_until_caught_up(stream, consumer, checkpoint, "stream_progress_log")
    return log().select(
        utc_date(F.col("first_record")).alias("day"), "records", "trades", "dropped", "watermark", "written", "open"
    )


def open_window_state(
    spark: SparkSession, base: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """The windows that a stopped metrics stream still holds, as sums that another consumer can continue.

    Runs ``trade_metrics_stream`` until it has caught up, then reads the state in its checkpoint. Reading
    changes nothing there, so the stream can still be resumed.
    """
    checkpoint = checkpoint or S.run_folder(spark, "open_window_state") + "/checkpoint"
    trade_metrics_stream(spark, base, checkpoint, output)
    return read_window_state(spark, checkpoint)


def read_window_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Open windows in the ``checkpoint`` of a stopped metrics stream: priced trades, the sum of their prices, and the volume."""
    state = spark.read.format("statestore").load(checkpoint)
    # The values stand in the order of the aggregates: sum and count behind the average price, then the volume.
    value = F.col("value").cast("struct<price_sum: double, priced: bigint, total_volume: double>")
    rows = state.select(F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"), "key.symbol", value.alias("v"))
    some = F.when(F.col("v.priced") > 0, F.col("v.price_sum"))
    return rows.select("window_start", "window_end", "symbol", "v.priced", some.alias("price_sum"), "v.total_volume")
