"""Readers for the feed's tables, topics and landed files.

Batch and streaming reads return the same columns, so every transform works
on both. Filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAMES = "feed_frames"
RECORDS = "topic_records"
ARCHIVED = "archived_records"
SESSIONS = "feed_sessions"
STORED = "stock_metrics"
WATCHLIST = "watchlist"

# Up to so many partitions, a scan is spread over more cores; a larger one isn't worth a shuffle of its payload.
NARROW_PARTITIONS = 8

# Record header that names the landed frame a record was made from.
FRAME_HEADER = "recv_id"

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` over every core when its scan yields only a few partitions.

    A feed table landed as one large file reads as a handful of tasks, and the
    per-row JSON work after the scan would run on those few cores. A scan of
    many files already has enough partitions and is returned as it is, so
    this adds a shuffle only where the parallelism it buys outweighs it.
    Hashing on the row's identity keeps copies of a row together and needs
    no sort, unlike a round-robin split.
    """
    narrow = narrow_scan(df)
    return df.repartition(narrow, *keys) if narrow else df


def narrow_scan(df: DataFrame) -> int | None:
    """The core count when ``df`` reads as at most ``NARROW_PARTITIONS`` partitions and fewer than cores, else None.

    None also when the count cannot be known here, as under Spark Connect,
    which has no RDD view; the scan is then left as it is.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):  # no RDD view of the plan in this session
        return None
    return cores if partitions < cores and partitions <= NARROW_PARTITIONS else None


def stream_table(
    spark: SparkSession,
    base: str,
    name: str,
    max_files_per_trigger: int | None = None,
    spread_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Files of table ``name`` under ``base`` as a stream; new files of a folder table are picked up as they land.

    A file stream needs a folder. A table of several files is one; a
    table that is a single file is selected from ``base`` by its name. The schema comes from the Parquet footers. With
    ``spread_keys``, a stream whose landed files read as fewer partitions
    than cores is hash-partitioned on those keys, as ``spread`` does for a
    batch scan; a stream over many files is left as it is.
    """
    landed = read_table(spark, base, name)
    file_name = f"{name}.parquet"
    single = [f.rsplit("/", 1)[-1] for f in landed.inputFiles()] == [file_name]
    reader = spark.readStream.schema(landed.schema)
    if single:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(base if single else table_path(base, name))
    narrow = narrow_scan(landed) if spread_keys else None
    return stream.repartition(narrow, *spread_keys) if narrow else stream


def read_frames(spark: SparkSession, path: str, streaming: bool = False, modified: str | None = None) -> DataFrame:
    """Messages landed as text files, one JSON object per line, in a ``raw`` column.

    ``modified`` names a further column for the time at which the message's file was written.
    """
    lines = (spark.readStream if streaming else spark.read).text(path)
    if modified is None:
        return lines.withColumnRenamed("value", "raw")
    return lines.select(F.col("value").alias("raw"), F.col("_metadata.file_modification_time").alias(modified))


def read_records(
    spark: SparkSession,
    servers: list[str] | str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    headers: bool = False,
) -> DataFrame:
    """Records of a Kafka topic, from the earliest offset unless a checkpoint says otherwise.

    ``minPartitions`` spreads a heavy topic partition over several tasks, and
    ``maxOffsetsPerTrigger`` bounds a micro-batch. Needs the
    ``spark-sql-kafka-0-10`` connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers if isinstance(servers, str) else ",".join(servers))
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if headers:
        reader = reader.option("includeHeaders", "true")
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_jdbc_by_time(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    properties: dict[str, str],
    span: tuple[dt.datetime, dt.datetime] | None = None,
    tasks: int = 8,
) -> DataFrame:
    """A relational table read by ``tasks`` tasks, each for a range of the zone-less time ``column``.

    ``span`` only places the cuts and is asked of the database by default. The outer ranges are open
    and the first takes the nulls, so every row is read.
    """
    reader, name = spark.read.option("preferTimestampNTZ", "true"), f'"{column}"'
    if span is None:
        ends = f'(SELECT min({name}) AS "low", max({name}) AS "high" FROM {table}) ends'
        span = reader.jdbc(url, ends, properties=properties).first()
    first, last = span
    step = (last - first) / tasks if first else dt.timedelta(0)
    cuts = [f"{{ts '{first + step * i:%Y-%m-%d %H:%M:%S}'}}" for i in range(1, tasks)] if step >= dt.timedelta(seconds=1) else []
    ranges = [f"{name} >= {a} AND {name} < {b}" for a, b in zip(cuts, cuts[1:])]
    outer = [f"{name} < {cuts[0]} OR {name} IS NULL", f"{name} >= {cuts[-1]}"] if cuts else ["1 = 1"]
    return reader.jdbc(url, table, predicates=outer + ranges, properties=properties)
