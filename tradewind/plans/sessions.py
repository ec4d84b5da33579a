"""Frames matched with socket sessions while both arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import session as S
from tradewind.functions.time import instant_literal
from tradewind.plans.streams import FRAME_KEYS
from tradewind.sources.tables import FRAMES, SESSIONS, read_table, stream_table
from tradewind.streaming.batches import BatchTableWriter, read_batches, run_until_caught_up

# How far rows may arrive out of order, and how long a connection can last.
WAIT = "3 days"
LONGEST_SESSION = "30 days"
MATCHED = "recv_id BIGINT, conn_id BIGINT, recv_at TIMESTAMP, matched BOOLEAN, opened_at TIMESTAMP, closed_at TIMESTAMP"


def session_match_stream_df(
    frames: DataFrame, sessions: DataFrame, wait: str = WAIT, longest: str = LONGEST_SESSION
) -> DataFrame:
    """Each frame (recv_id, conn_id, recv_at) with the session (conn_id, opened_at, closed_at) it fell in, landing copies once.

    A match is written at once. A frame without one is written when both streams have moved on by ``wait``. A frame is
    forgotten after ``wait`` and a session after ``longest``, so neither state grows with the time that the stream runs.
    """
    landed = frames.select("recv_id", "conn_id", "recv_at").withWatermark("recv_at", wait).dropDuplicates(["recv_id", "recv_at"])
    opened = sessions.select(F.col("conn_id").alias("connection"), "opened_at", "closed_at").withWatermark("opened_at", wait)
    inside = (
        (F.col("conn_id") == F.col("connection"))
        & (F.col("recv_at") >= F.col("opened_at"))
        & (F.col("recv_at") <= F.col("opened_at") + F.expr(f"INTERVAL {longest}"))
        & (F.col("closed_at").isNull() | (F.col("recv_at") < F.col("closed_at")))
    )
    joined = landed.join(opened, inside, "left_outer")
    return joined.select(
        "recv_id", "conn_id", "recv_at", F.col("connection").isNotNull().alias("matched"), "opened_at", "closed_at"
    )


def session_match_stream(
    spark: SparkSession,
    base: str,
    wait: str = WAIT,
    longest: str = LONGEST_SESSION,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    finish: bool = True,
) -> DataFrame:
    """Every landed frame with the socket session it fell in, or as unmatched, as a stream over both tables.

    With ``finish``, all waits end once both tables have been read: a closing mark moves both streams on to just after
    their last row, so later runs with the same folders can only add later frames. Without it, frames
    that have no session yet go on waiting. Returns what has been written.
    """
    run = S.run_folder(spark, "session_match_stream")
    checkpoint, output = checkpoint or f"{run}/checkpoint", (output or f"{run}/output").rstrip("/")
    marks = f"{output}_marks"
    spark.createDataFrame([], "at TIMESTAMP").write.mode("append").parquet(marks)
    # A mark only carries a time: as a frame without id, and as a session that ends when it begins. With a null
    # connection on either side, the optimizer would drop the other's mark before its watermark.
    mark = spark.readStream.schema("at TIMESTAMP").parquet(marks)
    nobody = F.lit(0).cast("bigint").alias("conn_id")
    frames = stream_table(spark, base, FRAMES, max_files_per_trigger, FRAME_KEYS).select("recv_id", "conn_id", "recv_at")
    frames = frames.unionByName(mark.select(F.lit(None).cast("bigint").alias("recv_id"), nobody, F.col("at").alias("recv_at")))
    sessions = stream_table(spark, base, SESSIONS, max_files_per_trigger).select("conn_id", "opened_at", "closed_at")
    sessions = sessions.unionByName(mark.select(nobody, F.col("at").alias("opened_at"), F.col("at").alias("closed_at")))
    matches = session_match_stream_df(frames, sessions, wait, longest)
    writer = BatchTableWriter(output, split=lambda rows: (rows.where("recv_id IS NOT NULL"), None), preview=False)
    run_until_caught_up(matches, writer, checkpoint, "session_match_stream")
    last = max(filter(None, [
        read_table(spark, base, FRAMES).agg(F.max(F.unix_micros("recv_at"))).first()[0],
        read_table(spark, base, SESSIONS).agg(F.max(F.unix_micros("opened_at"))).first()[0],
    ]), default=None)
    if finish and last is not None:
        # Watermarks count whole milliseconds.
        end = instant_literal(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=last, milliseconds=2))
        spark.range(1).select((end + F.expr(f"INTERVAL {wait}")).alias("at")).write.mode("append").parquet(marks)
        run_until_caught_up(matches, writer, checkpoint, "session_match_stream")
    return read_batches(spark, output, MATCHED)
