"""Structured Streaming jobs: the consumer, the whole feed path and the producer as streams.

Each job reads its table's files as a stream (a Kafka topic or a landing
folder in production: pass the stream DataFrame to the ``*_stream`` builders),
runs with its own checkpoint and writes every micro-batch replay-safely to a
``batch_id=<n>`` folder. The ``(spark, base)`` entry points process
everything available, stop, and return what the sink holds; called again
with the same checkpoint and output they resume where they stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind import session as S
from tradewind.operators import conform as C
from tradewind.operators import frames as FR
from tradewind.operators import records as R
from tradewind.operators.ingest import publish_or_log
from tradewind.operators.metrics import flatten_windows, measure_windows, tumbling_window
from tradewind.operators.stored import key_match
from tradewind.plans.store import local_database, relational_metrics
from tradewind.sources.sinks import append_jdbc, write_records
from tradewind.sources.tables import FRAME_HEADER, FRAMES, RECORDS, read_records, stream_table
from tradewind.streaming.batches import BatchTableWriter, batch_folder, read_batches, run_together, run_until_caught_up, start_stream
from tradewind.streaming.windows import finalized_windows

WINDOW = "1 minute"
TRADE_DELAY = "10 minutes"
RECEIPT_DELAY = "5 minutes"
RUN_AT = dt.datetime(2025, 3, 6, 0, 0, 0)
METRICS_ORDER = ("window_start", "symbol")
# Row identities that spread a narrow file stream over all cores.
RECORD_KEYS = ("partition", "offset")
FRAME_KEYS = ("recv_id",)
# Frame ids that a day of the published frames' index holds in one file.
IDS_PER_FILE = 20_000_000


def _folders(spark: SparkSession, job: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    run = S.run_folder(spark, job)
    return checkpoint or run + "/checkpoint", output or run + "/output"


# Builders: streaming DataFrame in, streaming DataFrame out.


def trade_metrics_stream_df(records: DataFrame, length: str = WINDOW, delay: str = TRADE_DELAY) -> DataFrame:
    """Finalized window metrics of a record stream (``value`` column), append mode."""
    return finalized_windows(R.record_trades(records.select("value"), ()), length, delay)


def published_metrics_stream_df(records: DataFrame, length: str = WINDOW, delay: str = TRADE_DELAY) -> DataFrame:
    """Finalized window metrics of published frames (``recv_id``, ``value``); a frame that was sent twice counts once."""
    return _unique_windows(R.record_trades(records.select("recv_id", "value"), ("recv_id",)), length, delay)


def _unique_windows(trades: DataFrame, length: str, delay: str) -> DataFrame:
    timed = trades.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    windowed = timed.withColumn("window", tumbling_window("timestamp", length))
    return flatten_windows(measure_windows(windowed.dropDuplicates(["recv_id", "pos", "window"])))


def frames_to_metrics_stream_df(frames: DataFrame, length: str = WINDOW, delay: str = TRADE_DELAY) -> DataFrame:
    """Finalized window metrics of a landed-frame stream, landing copies counted once.

    Copies are dropped per trade on (recv_id, pos, window) under the same
    event-time watermark as the aggregate. A late trade thus counts as long as
    its window is open, and the dedup state is evicted as windows close.
    """
    classified = FR.classify_frames(frames.select("recv_id", "raw"))
    return _unique_windows(FR.frame_trades(classified, ("recv_id",)), length, delay)


def frame_outcomes_stream_df(frames: DataFrame, delay: str = RECEIPT_DELAY) -> DataFrame:
    """Hourly frame outcome counts of a frame stream, each hour emitted once the receipt-time watermark closes it.

    Frames are classified map-side and only (recv_id, recv_at, outcome) is
    shuffled; copies are recognised by (recv_id, hour), so a late frame counts
    as long as its hour is open.
    """
    classified = FR.classify_frames(frames.select("recv_id", "recv_at", "raw"))
    narrow = classified.select("recv_id", "recv_at", "outcome").withWatermark("recv_at", delay)
    unique = narrow.withColumn("w", F.window("recv_at", "1 hour")).dropDuplicates(["recv_id", "w"])
    counts = unique.groupBy("w", "outcome").agg(F.count(F.lit(1)).alias("frames"))
    return counts.select(F.col("w.start").alias("hour"), "outcome", "frames")


def ingest_stream_df(frames: DataFrame, now: dt.datetime = RUN_AT) -> DataFrame:
    """Admitted frames as encoded records and rejected frames with their reason, landing copies included.

    No frame is too late: ``IngestWriter`` drops the copies when it publishes.
    """
    classified = FR.classify_frames(frames.select("recv_id", "recv_at", "raw"))
    return publish_or_log(classified, now, ("recv_id", "recv_at"))


class IngestWriter:
    """Publishes each frame once, however late it or a copy of it lands.

    Copies share their receipt time. So every batch also adds the ids that it
    handled to an index by receipt day, and looks up only the days that its own
    frames fall on.

    The index is a few tables that double in size, like the digits of a binary counter: after n
    batches, table k is in use if bit k of n is set. A batch merges the tables in use below
    the first free one into it. So the index has few files however long the stream runs, and no
    batch changes a table that it reads, which lets it run again after a failure.
    """

    def __init__(self, writer: BatchTableWriter, index: str) -> None:
        self.writer = writer
        self.index = index.rstrip("/")

    def _entries(self, spark: SparkSession, tables: list[int]) -> DataFrame:
        schema = "recv_id BIGINT, day DATE"
        if not tables:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(f"{schema}, size INT").option("basePath", self.index)
        return rows.parquet(*[f"{self.index}/size={k}" for k in tables]).drop("size")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        in_use = [k for k in range(batch_id.bit_length()) if batch_id >> k & 1]
        free = next(k for k in range(batch_id.bit_length() + 1) if k not in in_use)
        frames = batch.withColumn("day", F.coalesce(F.to_date("recv_at"), F.lit(dt.date(1970, 1, 1))))
        frames = frames.dropDuplicates(["recv_id"]).persist()
        try:
            days = [row["day"] for row in frames.select("day").distinct().collect()]
            handled = self._entries(spark, in_use).where(F.col("day").isin(days))
            fresh = frames.join(handled, ["day", "recv_id"], "left_anti")
            merged = fresh.select("recv_id", "day").unionByName(self._entries(spark, [k for k in in_use if k < free]))
            files = 1 + merged.count() // IDS_PER_FILE
            dealt = merged.repartition("day", F.pmod("recv_id", F.lit(files)))
            dealt.write.mode("overwrite").partitionBy("day").parquet(f"{self.index}/size={free}")
            self.writer(fresh.drop("day"), batch_id)
        finally:
            frames.unpersist()


class JumpWriter:
    """Writes each symbol's price jumps from one finalized window to its next, across batches and restarts.

    Windows become final in the order of their end, so a symbol's last price is all that a
    batch needs from earlier ones. Two tables of last prices take turns: a batch reads
    the one of its predecessor and replaces the older, so a replay finds what it found before.
    """

    def __init__(self, writer: BatchTableWriter, last_prices: str, limit: float) -> None:
        self.writer = writer
        self.last_prices = last_prices
        self.limit = limit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        series = batch.where("symbol IS NOT NULL AND avg_price IS NOT NULL").select("symbol", "window_start", "avg_price")
        rows = series.withColumn("fresh", F.lit(True))
        if batch_id:
            earlier = batch.sparkSession.read.schema(series.schema).parquet(f"{self.last_prices}/{(batch_id - 1) % 2}")
            rows = rows.unionByName(earlier.withColumn("fresh", F.lit(False)))
        rows = rows.persist()
        try:
            order = Window.partitionBy("symbol").orderBy("window_start")
            pairs = rows.withColumns(
                {"previous_start": F.lag("window_start").over(order), "previous_avg_price": F.lag("avg_price").over(order)}
            )
            change = F.abs(F.col("avg_price") - F.col("previous_avg_price"))
            jumps = pairs.where(F.col("fresh") & (change > self.limit * F.abs("previous_avg_price"))).drop("fresh")
            self.writer(jumps, batch_id)
            latest = rows.groupBy("symbol").agg(F.max(F.struct("window_start", "avg_price")).alias("last"))
            latest.select("symbol", "last.*").write.mode("overwrite").parquet(f"{self.last_prices}/{batch_id % 2}")
        finally:
            rows.unpersist()


class TopicWriter:
    """Sends a batch's admitted frames to a Kafka topic and logs its rejected ones."""

    def __init__(self, servers: str, topic: str, rejected_log: str) -> None:
        self.servers = servers
        self.topic = topic
        self.rejected_log = rejected_log

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        published, rejected = _split_ingest(batch)
        write_records(published, self.servers, self.topic)
        rejected.write.mode("overwrite").parquet(batch_folder(self.rejected_log, batch_id))


class RelationalWriter:
    """Appends finalized metrics to a relational table, and those that do not fit to a rejects table.

    A failed batch may have written some of its rows before it runs again. A
    window is final once, so rows whose window and symbol the table holds already are left out.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str], rejects: str, now: dt.datetime) -> None:
        self.url = url
        self.table = table
        self.properties = properties
        self.rejects = rejects
        self.now = now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            rows, rejects = C.to_stored(batch, self.now)
            append_jdbc(rows.limit(0), self.url, self.table, self.properties)
            first, last = rows.agg(F.min("window_start"), F.max("window_start")).first()
            if first is not None:
                held = relational_metrics(spark, self.url, self.table, self.properties, (first, last))
                fresh = rows.join(held, key_match(rows, held), "left_anti")
                append_jdbc(fresh, self.url, self.table, self.properties)
            rejects.write.mode("overwrite").parquet(batch_folder(self.rejects, batch_id))
        finally:
            batch.unpersist()


# Jobs over the tables in ``base``.

METRICS_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, symbol STRING, avg_price DOUBLE, total_volume DOUBLE"
)
STORED_SCHEMA = ("window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, symbol STRING, "
    "avg_price DECIMAL(18,8), total_volume DECIMAL(18,8), created_at TIMESTAMP_NTZ"
)
REJECTS_SCHEMA = ("window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, symbol STRING, "
    "avg_price DOUBLE, total_volume DOUBLE, reason STRING"
)
OUTCOMES_SCHEMA = ("hour TIMESTAMP, outcome STRING, frames BIGINT")
PUBLISHED_SCHEMA = ("recv_id BIGINT, key BINARY, value BINARY")
JUMPS_SCHEMA = (
    "symbol STRING, window_start TIMESTAMP, avg_price DOUBLE, previous_start TIMESTAMP, previous_avg_price DOUBLE"
)
FAILURES_SCHEMA = "partition INT, offset BIGINT, reason STRING"
REJECTED_LOG_SCHEMA = ("recv_id BIGINT, reason STRING")


def trade_metrics_stream(
    spark: SparkSession,
    base: str,
    checkpoint: str | None = None,
    output: str | None = None,
    length: str = WINDOW,
    delay: str = TRADE_DELAY,
) -> DataFrame:
    """The flagship as an append-mode stream over the topic's records; returns what the sink holds."""
    checkpoint, output = _folders(spark, "trade_metrics_stream", checkpoint, output)
    df = trade_metrics_stream_df(stream_table(spark, base, RECORDS, spread_keys=RECORD_KEYS), length, delay)
    run_until_caught_up(df, BatchTableWriter(output, order=METRICS_ORDER), checkpoint, "trade_metrics_stream")
    return read_batches(spark, output, METRICS_SCHEMA)


def metrics_to_store(
    spark: SparkSession,
    base: str,
    now: dt.datetime = RUN_AT,
    checkpoint: str | None = None,
    output: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Consumer job: finalized window metrics, conformed, stamped with ``now`` and written to the metrics table.

    Each micro-batch is previewed (five rows), then written: rows that fit to
    the metrics table, the others to the rejects table. Returns the metrics table.
    """
    checkpoint, output = _folders(spark, "metrics_to_store", checkpoint, output)
    rejects = rejects or output.rstrip("/") + "_rejects"
    writer = BatchTableWriter(output, rejects, split=lambda b: C.to_stored(b, now), order=METRICS_ORDER)
    df = trade_metrics_stream_df(stream_table(spark, base, RECORDS, spread_keys=RECORD_KEYS))
    run_until_caught_up(df, writer, checkpoint, "metrics_to_store")
    return read_batches(spark, output, STORED_SCHEMA)


def frames_to_metrics_stream(
    spark: SparkSession, base: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Whole feed path as one stream: landed frames to finalized one-minute window metrics."""
    checkpoint, output = _folders(spark, "frames_to_metrics_stream", checkpoint, output)
    df = frames_to_metrics_stream_df(stream_table(spark, base, FRAMES, spread_keys=FRAME_KEYS))
    run_until_caught_up(df, BatchTableWriter(output, order=METRICS_ORDER), checkpoint, "frames_to_metrics_stream")
    return read_batches(spark, output, METRICS_SCHEMA)


def stream_frame_outcomes(
    spark: SparkSession, base: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Hourly frame outcome report as a stream, each hour emitted once it is closed."""
    checkpoint, output = _folders(spark, "stream_frame_outcomes", checkpoint, output)
    df = frame_outcomes_stream_df(stream_table(spark, base, FRAMES, spread_keys=FRAME_KEYS))
    run_until_caught_up(df, BatchTableWriter(output, preview=False), checkpoint, "stream_frame_outcomes")
    return read_batches(spark, output, OUTCOMES_SCHEMA)


def _split_ingest(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    published = batch.where(F.col("outcome") == FR.ADMITTED).select("recv_id", "key", "value")
    rejected = batch.where(F.col("outcome") == FR.REJECTED).select("recv_id", "reason")
    return published, rejected


def ingest_frames_stream(
    spark: SparkSession,
    base: str,
    now: dt.datetime = RUN_AT,
    checkpoint: str | None = None,
    output: str | None = None,
    rejected_log: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Producer job as a stream over landed frame files; returns the published records.

    Without a broker the topic is a folder of per-batch Parquet files with
    ``recv_id``, ``key`` and ``value``; rejected frames go to a log table.
    """
    checkpoint, output = _folders(spark, "ingest_frames_stream", checkpoint, output)
    rejected_log = rejected_log or output.rstrip("/") + "_rejected"
    tables = BatchTableWriter(output, rejected_log, split=_split_ingest, preview=False)
    writer = IngestWriter(tables, output.rstrip("/") + "_index")
    df = ingest_stream_df(stream_table(spark, base, FRAMES, max_files_per_trigger, FRAME_KEYS), now)
    run_until_caught_up(df, writer, checkpoint, "ingest_frames_stream")
    return read_batches(spark, output, PUBLISHED_SCHEMA)


def stream_decode_failures(
    spark: SparkSession, base: str, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Records that yield no trade, with the reason, written out while the consumer runs.

    Every record is judged by itself, so the stream keeps no state and none comes too late.
    """
    checkpoint, output = _folders(spark, "stream_decode_failures", checkpoint, output)
    stream = stream_table(spark, base, RECORDS, spread_keys=RECORD_KEYS).select("partition", "offset", "value")
    writer = BatchTableWriter(output, preview=False)
    run_until_caught_up(R.decode_failures(stream), writer, checkpoint, "stream_decode_failures")
    return read_batches(spark, output, FAILURES_SCHEMA)


def price_jump_alerts(
    spark: SparkSession, base: str, limit: float = 0.01, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Symbols whose average price moves by more than ``limit`` of itself from one finalized minute to the next they trade in.

    A jump is written as soon as its window is final. Every change from a price of zero is a jump.
    """
    checkpoint, output = _folders(spark, "price_jump_alerts", checkpoint, output)
    df = trade_metrics_stream_df(stream_table(spark, base, RECORDS, spread_keys=RECORD_KEYS))
    writer = JumpWriter(BatchTableWriter(output), output.rstrip("/") + "_last_prices", limit)
    run_until_caught_up(df, writer, checkpoint, "price_jump_alerts")
    return read_batches(spark, output, JUMPS_SCHEMA)


def published_frames(spark: SparkSession, servers: str | None, topic: str, folder: str) -> DataFrame:
    """The records of the topic as a stream, from its earliest: ``recv_id`` and ``value``.

    Without ``servers`` the topic is a ``folder`` of batches. In Kafka, records of other producers
    name no frame and are told apart by their place in the topic.
    """
    if not servers:
        return spark.readStream.schema(PUBLISHED_SCHEMA).parquet(f"{folder}/batch_id=*").select("recv_id", "value")
    named = F.get(F.filter("headers", lambda header: header["key"] == FRAME_HEADER), 0)["value"].cast("string")
    place = F.concat_ws(":", "partition", "offset")
    return read_records(spark, servers, topic, headers=True).select(F.coalesce(named, place).alias("recv_id"), "value")


def feed_to_store(
    spark: SparkSession,
    base: str,
    now: dt.datetime = RUN_AT,
    length: str = WINDOW,
    delay: str = TRADE_DELAY,
    servers: str | None = None,
    topic: str = "market-trades",
    url: str | None = None,
    table: str = "stock_metrics",
    properties: dict[str, str] | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Producer and consumer together: landed frames to the topic, and from there to a relational metrics table.

    Two streams, each with its own folder under ``checkpoint``. ``output`` holds the topic where there are no
    ``servers``, the log of rejected frames and the metrics that do not fit the table. With
    ``keep_running`` both run until one is stopped or fails; otherwise they stop once caught up. Returns the
    metrics table. Without a ``url`` that is a database which only this process sees.
    """
    checkpoint, output = _folders(spark, "feed_to_store", checkpoint, output)
    props = dict(properties or {})
    if url is None:
        url, driver = local_database(spark)
        props = driver | props
    topic_folder, log = f"{output}/{topic}", f"{output}/rejected_frames"
    publish = TopicWriter(servers, topic, log) if servers else BatchTableWriter(topic_folder, log, _split_ingest, preview=False)
    producer = (
        ingest_stream_df(stream_table(spark, base, FRAMES, spread_keys=FRAME_KEYS), now),
        IngestWriter(publish, f"{output}/published_index"),
        f"{checkpoint}/producer",
        "feed_to_topic",
    )
    store = RelationalWriter(url, table, props, f"{output}/rejected_metrics", now)
    if keep_running:
        running = [start_stream(*producer)]
        metrics = published_metrics_stream_df(published_frames(spark, servers, topic, topic_folder), length, delay)
        running.append(start_stream(metrics, store, f"{checkpoint}/consumer", "topic_to_store"))
        run_together(running)
    else:
        run_until_caught_up(*producer)
        metrics = published_metrics_stream_df(published_frames(spark, servers, topic, topic_folder), length, delay)
        run_until_caught_up(metrics, store, f"{checkpoint}/consumer", "topic_to_store")
    return relational_metrics(spark, url, table, props)
