"""Order-dependent operators computed without a global sort in one task.

Questions like "how long since the previous message" or "what was the
watermark when this trade arrived" need the running maximum of everything
before a point in time. Both are answered from per-slot summaries: the data
is first reduced, in parallel, to one row per time slot; a running maximum
over slots is then taken in two levels (slots within a day, then days), so no
task ever holds more than one day of slot rows or the list of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS_PER_CHUNK = 1440


def running_max_before(slots: DataFrame, slot_col: str, value_col: str, out_col: str = "prev_max") -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over rows with a smaller ``slot_col`` (NULL for the first).

    ``slots`` holds one row per slot (a BIGINT ordinal).
    """
    chunk = F.floor(F.col(slot_col) / F.lit(SLOTS_PER_CHUNK)).cast("long")
    with_chunk = slots.withColumn("_chunk", chunk)
    within = Window.partitionBy("_chunk").orderBy(slot_col).rowsBetween(Window.unboundedPreceding, -1)
    with_chunk = with_chunk.withColumn("_within", F.max(value_col).over(within))
    chunk_max = with_chunk.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    # One row per chunk: the list of chunks is small enough for one ordered pass.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("_chunk", F.max("_chunk_max").over(earlier).alias("_carried"))
    joined = with_chunk.join(carried, "_chunk", "left")
    prev = F.greatest(F.col("_within"), F.col("_carried"))
    return joined.withColumn(out_col, prev).drop("_chunk", "_within", "_carried")


def gaps(df: DataFrame, time_col: str, min_gap_seconds: float) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` between consecutive distinct values of ``time_col``.

    Values are grouped into slots as wide as the threshold: two consecutive
    values inside one slot are never far enough apart, so a gap always runs
    from the last value of one non-empty slot to the first value of the next.
    One row per gap: ``gap_start``, ``gap_end``, ``seconds``.
    """
    width = int(min_gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(time_col))
    per_slot = (
        df.where(F.col(time_col).isNotNull())
        .select(F.floor(micros / F.lit(width)).cast("long").alias("slot"), micros.alias("us"))
        .groupBy("slot")
        .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))
    )
    with_prev = running_max_before(per_slot, "slot", "last_us", "prev_us")
    gap_us = F.col("first_us") - F.col("prev_us")
    return with_prev.where(gap_us > F.lit(width)).select(
        F.timestamp_micros("prev_us").alias("gap_start"),
        F.timestamp_micros("first_us").alias("gap_end"),
        (gap_us / F.lit(1_000_000.0)).alias("seconds"),
    )
