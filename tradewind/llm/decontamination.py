"""Benchmark passages in documents, found by SimHash windows and confirmed exactly.

Document and benchmark texts are compared as words. A window of a document, as
long as the item it is compared with, counts as a leak when their bags of
five-word shingles have a weighted similarity of at least 0.8.

- Two texts that similar share most of their shingles. Wherever in a document enough
  shingles of an item stand within its length, in any order, each window that holds
  that many is taken. All others are below the threshold and get no fingerprint.
- The windows' SimHash fingerprints are compared with those of the items of the same size
  by multi-index hashing: cut into one more block than bits may differ,
  two fingerprints within the radius agree on some block.
- The weighted shingle similarity of these pairs decides.

Equal windows are compared once, however many documents hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.corpus import documents, written
from tradewind.session import small_enough_to_broadcast
from tradewind.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bits that the fingerprints of a window and its item may differ in, and the blocks that guarantee to find them.
RADIUS = 15
BLOCKS = 16
BLOCK_BITS = 64 // BLOCKS
# Rows up to which the benchmark's shingles are sent to every task; more are joined by a shuffle.
BROADCAST_SHINGLES = 500_000
WINDOWS_PER_TASK = 5_000


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters and digits. Null has none."""
    split = F.split(F.coalesce(F.lower(text), F.lit("")), r"[^\p{L}\p{N}]+")
    return F.filter(split, lambda w: w != "")


def _shingles(column: str) -> Column:
    """Hash of every five successive words, in order."""
    return F.expr(
        f"CASE WHEN size({column}) >= {SHINGLE_WORDS} THEN transform(sequence(1, size({column}) - {SHINGLE_WORDS - 1}),"
        f" i -> xxhash64(slice({column}, i, {SHINGLE_WORDS}))) ELSE array() END"
    )


def _fingerprint(column: str) -> Column:
    """SimHash of a list of words: a bit is set if more than half of the words' hashes have it."""
    return F.expr(
        f"""aggregate(
            sequence(0, 63),
            named_struct('hashes', transform({column}, w -> xxhash64(w)), 'bits', 0L),
            (s, b) -> named_struct('hashes', s.hashes, 'bits', s.bits | shiftleft(
                CAST(2 * aggregate(s.hashes, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size(s.hashes) AS BIGINT), b)),
            s -> s.bits)"""
    )


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two bags of shingles; a shingle weighs as much as it occurs."""
    common = (
        f"aggregate(array_distinct({a}), 0, (n, x) -> n + least("
        f"size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))"
    )
    return F.expr(f"{common} / (size({a}) + size({b}) - {common})")


def _blocks(frame: DataFrame) -> DataFrame:
    """One row per block of ``fingerprint``."""
    value = f"transform(sequence(0, {BLOCKS - 1}), b -> shiftright(fingerprint, {BLOCK_BITS} * b) & {(1 << BLOCK_BITS) - 1}L)"
    return frame.select("*", F.posexplode(F.expr(value)).alias("block", "value"))


def _starts() -> Column:
    """Every start of a window that has at least ``need`` of the places ``hits``, each once.

    A window is named after its first hit. It starts behind the hit before, and late enough to reach the last one it needs.
    """
    return F.expr(
        """flatten(transform(sequence(0, size(hits) - need), i -> CASE
            WHEN greatest(IF(i = 0, 0, hits[i - 1] + 1), hits[i + need - 1] - reach + 1) <= least(hits[i], latest)
            THEN sequence(greatest(IF(i = 0, 0, hits[i - 1] + 1), hits[i + need - 1] - reach + 1), least(hits[i], latest))
            ELSE CAST(array() AS array<int>) END))"""
    )


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, start, window) where an item of that size can be similar enough; ``window`` is the list of words."""
    wanted = items.select(F.xxhash64("words").alias("item"), "size", F.explode(F.array_distinct("shingles")).alias("shingle"))
    if small_enough_to_broadcast(wanted, BROADCAST_SHINGLES):
        wanted = F.broadcast(wanted)
    split = docs.select("doc_id", words(F.col("text")).alias("words"))
    seen = split.select("doc_id", F.size("words").alias("length"), F.posexplode(_shingles("words")).alias("at", "shingle"))
    hits = seen.join(wanted, "shingle").groupBy("doc_id", "length", "item", "size").agg(F.array_sort(F.collect_set("at")).alias("hits"))
    # A document shorter than the item is one window. ``reach`` counts the shingles of a window, ``need`` those it must share.
    reach = F.least("size", "length") - (SHINGLE_WORDS - 1)
    both = F.col("size") - (SHINGLE_WORDS - 1) + F.col("reach")
    found = (
        hits.withColumn("reach", reach)
        .withColumn("need", F.ceil(both * (SIMILARITY / (1 + SIMILARITY)) - 1e-6).cast("int"))
        .withColumn("latest", F.greatest(F.lit(0), F.col("length") - F.col("size")))
        .where("size(hits) >= need")
    )
    places = found.select("doc_id", "length", "size", F.explode(_starts()).alias("start")).distinct()
    places = places.groupBy("doc_id", "length").agg(F.collect_list(F.struct("start", "size")).alias("places"))
    cut = split.join(places, "doc_id").where("size(words) = length").select("doc_id", "words", F.explode("places").alias("p"))
    return cut.select("doc_id", "p.start", "p.size", F.expr("slice(words, p.start + 1, p.size)").alias("window"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text): one row per document and item found in it.

    Returns doc_id, item_id, ``start`` (words before the most similar window),
    ``size`` (its words) and ``similarity``. Null and empty texts, items of
    fewer than five words and rows without doc_id match nothing. Repeated items with the same
    text are all reported.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).select(
        "item_id", "words", F.size("words").alias("size"), _shingles("words").alias("shingles")
    )
    items = written(
        items.where(F.size("shingles") > 0).groupBy("words", "size", "shingles").agg(F.collect_set("item_id").alias("items"))
        .withColumn("fingerprint", _fingerprint("words")),
        "benchmark",
    )
    windows = written(_windows(docs.where("doc_id is not null"), items), "windows")
    # Windows are few bytes but much work, so their number decides how many tasks share them. What is written is not computed again.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-windows.count() // WINDOWS_PER_TASK))
    texts = windows.select("size", "window").repartition(tasks, "size", "window").distinct()
    texts = written(texts.withColumns({"fingerprint": _fingerprint("window"), "found": _shingles("window")}), "windows")
    item_blocks = _blocks(items).select(
        "size", "block", "value", F.col("fingerprint").alias("other"), "items", F.col("shingles").alias("wanted")
    )
    # A pair that agrees on several blocks counts at the first one.
    differ = F.col("fingerprint").bitwiseXOR(F.col("other"))
    earlier = differ.bitwiseAND(F.expr(f"shiftleft(1L, {BLOCK_BITS} * block) - 1L"))
    first = F.expr(f"forall(sequence(0, block), b -> b = block OR (shiftright(earlier, {BLOCK_BITS} * b) & {(1 << BLOCK_BITS) - 1}L) <> 0)")
    pairs = _blocks(texts).join(item_blocks, ["size", "block", "value"]).where(F.bit_count(differ) <= RADIUS)
    pairs = pairs.withColumn("earlier", earlier).where(first).select("size", "window", "found", "items", "wanted")
    similar = written(pairs, "windows").select("size", "window", "items", _similarity("found", "wanted").alias("similarity")).where(
        F.col("similarity") >= SIMILARITY
    )
    leaks = windows.join(similar, ["size", "window"]).select(
        "doc_id", F.explode("items").alias("item_id"), F.struct("similarity", (-F.col("start")).alias("back"), "size").alias("best")
    )
    best = leaks.groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return best.select(
        "doc_id", "item_id", (-F.col("best.back")).alias("start"), F.col("best.size").alias("size"), F.col("best.similarity").alias("similarity")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(documents(spark, base), read_table(spark, base, "benchmark"))
