"""Best-fit packing of documents into training sequences.

Every task tokenizes its documents and packs them best-fit, largest first.
Sequences that are nearly full are finished. The others become items of the
next round, where fewer tasks pack the leftovers of many, until one task sees
all that is left or nothing merges any more. A sequence holds at most as many
pieces as tokens, so it travels with its list of pieces and no join is needed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.corpus import documents, written
from tradewind.llm.tokens import encoder

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# A sequence with at most this share left free is finished.
NEARLY_FULL = 0.01
# Items that one task packs at a time.
ITEMS_PER_TASK = 100_000
PIECE = pa.struct(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)
SEQUENCES = "used int, parts array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long>>"


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` in bins of ``capacity``: largest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has exactly r tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(i)
        by_room[room - need].append(at)
        rooms |= 1 << (room - need)
    return bins


def _packed(used: np.ndarray, parts: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Items (sequences with their lists of pieces) merged into as few sequences as best-fit finds."""
    bins = best_fit(used, capacity)
    order = np.array([i for b in bins for i in b], np.int64)
    items = np.cumsum([0, *map(len, bins)])
    parts = parts.take(pa.array(order))
    ends = parts.offsets.to_numpy()
    totals = np.add.reduceat(used[order], items[:-1]) if len(bins) else np.empty(0)
    merged = pa.ListArray.from_arrays(pa.array(ends[items], pa.int32()), parts.values)
    return pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), merged], names=["used", "parts"])


def _document_pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Packs the pieces of a task's documents, a block at a time."""
    encode = encoder(vocabulary)
    end = np.array([END_OF_DOCUMENT], "<u4")
    rows: list[tuple] = []

    def block() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECE, strict=True)]
        parts = pa.StructArray.from_arrays(columns, fields=list(PIECE))
        alone = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1), pa.int32()), parts)
        return _packed(columns[3].to_numpy(), alone, capacity)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids = np.concatenate([encode(text.as_py() or "").astype("<u4"), end])
            # Only the first piece may be short, so that all later ones fill a sequence.
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
        if len(rows) >= ITEMS_PER_TASK:
            yield block()
            rows.clear()
    if rows:
        yield block()


def _merge_round(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Packs a task's unfinished sequences as items."""
    if held := [b for b in batches if b.num_rows]:
        table = pa.Table.from_batches(held).combine_chunks()
        parts = table["parts"].chunk(0)
        parts = pa.ListArray.from_arrays(parts.offsets.cast(pa.int32()), parts.values.cast(PIECE))
        yield _packed(table["used"].to_numpy(), parts, capacity)


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) placed in sequences of at most ``capacity`` tokens.

    A document is its ids and a closing 0; only longer ones than a sequence
    are cut. Returns doc_id, piece, start (ids of the document before it),
    length, ids_crc32, sequence_id and offset. A null text is empty and takes
    one token. Repeated rows are packed as often as they come, rows without
    doc_id too, and an empty table gives no rows.
    """
    full = capacity - int(capacity * NEARLY_FULL)
    now = written(
        docs.select("doc_id", "text").mapInArrow(lambda b: _document_pieces(b, vocabulary, capacity), SEQUENCES),
        "packing",
    )
    finished = []
    items = now.where(F.col("used") < full).count()
    while items > 1:
        finished.append(now.where(F.col("used") >= full))
        tasks = -(-items // ITEMS_PER_TASK)
        rest = now.where(F.col("used") < full).repartition(tasks)
        now = written(rest.mapInArrow(lambda b: _merge_round(b, capacity), SEQUENCES), "packing")
        before, items = items, now.where(F.col("used") < full).count()
        if tasks == 1 or items > 0.95 * before:
            break
    sequences = reduce(DataFrame.unionByName, finished, now).withColumn("sequence_id", F.monotonically_increasing_id())
    return _placed(sequences)


def _placed(sequences: DataFrame) -> DataFrame:
    """One row per piece, with the tokens that lie before it in its sequence."""
    before = F.aggregate(
        F.slice("parts", 1, F.col("place")), F.lit(0).cast("long"), lambda total, part: total + part["length"]
    )
    pieces = sequences.select("sequence_id", "parts", F.posexplode("parts").alias("place", "p"))
    return pieces.select("p.*", "sequence_id", before.alias("offset"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
