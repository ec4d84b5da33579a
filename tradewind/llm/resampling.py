"""Documents drawn so that their words are distributed like those of a target corpus.

Features are single words and pairs of neighbouring words, hashed to buckets. A bucket gains
weight by how much more often the target has it. Each document's weight, with random noise added
on its logarithmic scale, ranks it: the first ones are a weighted sample without replacement.

The distinct words of a block of texts become an Aho-Corasick automaton. Each word stands there
between two delimiters, which neighbours share, and carries its CRC and its length. One scan then gives
the payloads of all words in order. Those of two neighbours make up the CRC of the pair,
so no pair is ever built as a string. The buckets are written down once, for counting and for scoring.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.blocks import in_blocks
from tradewind.llm.corpus import documents, written
from tradewind.sources.tables import read_table

BUCKETS = 10_000  # at most 32,768, as they are written in two bytes
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# Longer words stay out of the automaton, whose size grows with the letters of its words.
LONGEST_WORD = 200
# Characters that share an automaton. More of them repeat more words.
SCANNED_CHARS = 4_000_000

DELIMITER = 32
# Bytes as words are read: A-Z in lower case, all ASCII but letters and digits as a delimiter.
READ_AS = bytes(b if b > 127 or chr(b).isalnum() else DELIMITER for b in bytes(range(256)).lower())


@cache
def _shift(power: int) -> np.ndarray:
    """Change of a CRC by 2 ** ``power`` more zero bytes: for each of its four bytes, 256 values to combine by XOR."""
    if power == 0:
        one = np.array([zlib.crc32(b"\0", b) ^ zlib.crc32(b"\0") for b in (1 << bit for bit in range(32))], np.uint32)
        images = one
    else:
        images = _moved(_moved(np.uint32(1) << np.arange(32, dtype=np.uint32), power - 1), power - 1)
    table = np.zeros((4, 256), np.uint32)
    for place in range(4):
        for bit in range(8):
            table[place, np.arange(256) >> bit & 1 == 1] ^= images[8 * place + bit]
    return table


def _moved(crcs: np.ndarray, power: int) -> np.ndarray:
    a, b, c, d = _shift(power)
    return a[crcs & 255] ^ b[crcs >> 8 & 255] ^ c[crcs >> 16 & 255] ^ d[crcs >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings in a row, from that of each and the ``length`` of the second."""
    first = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        more = np.flatnonzero(length >> power & 1)
        first[more] = _moved(first[more], power)
    return first ^ second


def _scan(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(end, CRC, CRC with a space behind, length) of every word of ``text``, which starts and ends with a delimiter."""
    words = list(set(text.split()))
    crcs = np.array([(crc := zlib.crc32(w), zlib.crc32(b" ", crc)) for w in words], np.uint32).reshape(-1, 2)
    lengths = np.array([len(w) for w in words], np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        if len(word) <= LONGEST_WORD:
            automaton.add_word(f" {word.decode('latin-1')} ", i)
    ends = at = np.empty(0, np.int64)
    if len(automaton):
        automaton.make_automaton()
        found = np.fromiter(chain.from_iterable(automaton.iter(text.decode("latin-1"))), np.int64)
        ends, at = found[::2], found[1::2]
    if lengths.max(initial=0) > LONGEST_WORD:
        number = {word: i for i, word in enumerate(words) if len(word) > LONGEST_WORD}
        gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == DELIMITER)
        long = np.flatnonzero(np.diff(gaps) > LONGEST_WORD + 1)
        ends = np.r_[ends, gaps[long + 1]]
        at = np.r_[at, [number[text[gaps[i] + 1 : gaps[i + 1]]] for i in long.tolist()]].astype(np.int64)
        order = np.argsort(ends)
        ends, at = ends[order], at[order]
    return ends, crcs[at, 0], crcs[at, 1], lengths[at]


def features(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, features per text, and the bucket of every feature, text by text."""
    parts = [b" " + (text or "").encode("utf-8", "replace").translate(READ_AS) + b" " for text in texts]
    ends, crcs, spaced, lengths = _scan(b"".join(parts))
    owner = np.searchsorted(np.cumsum([len(p) for p in parts]), ends, side="right")
    # A word and its follower in the same text.
    first = np.flatnonzero(owner[:-1] == owner[1:])
    pairs = joined_crc(spaced[first], crcs[first + 1], lengths[first + 1])
    owners = np.r_[owner, owner[first]]
    order = np.argsort(owners, kind="stable")
    return (
        np.bincount(owner, minlength=len(texts)),
        np.bincount(owners, minlength=len(texts)),
        (np.r_[crcs, pairs] % np.uint32(buckets)).astype(np.int16)[order],
    )


def _extract(texts: pd.Series, buckets: int) -> pd.DataFrame:
    rows: list[tuple] = []
    for block in in_blocks(texts, SCANNED_CHARS, len(texts)):
        words, sizes, found = features(block, buckets)
        parts = np.split(found, np.cumsum(sizes)[:-1])
        rows.extend(zip(words.tolist(), (part.tobytes() for part in parts), strict=True))
    return pd.DataFrame(rows, columns=["n_words", "buckets"])


def with_buckets(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``texts`` with n_words and the ``buckets`` of all features (two bytes each) in place of ``text``, written down."""
    extract = F.pandas_udf(lambda t: _extract(t, buckets), "n_words long, buckets binary")
    others = [c for c in texts.columns if c != "text"]
    return written(texts.select(*others, extract("text").alias("found")).select(*others, "found.*"), "resampling")


def _count(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for found in batch["buckets"]:
            counts += np.bincount(np.frombuffer(found, np.int16), minlength=buckets)
    held = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": held, "n": counts[held]})


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``found`` (buckets) fall into each bucket."""
    partial = found.select("buckets").mapInPandas(lambda b: _count(b, buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more often the target has each bucket, rounded down; one is added to each count."""
    totals = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * totals[0] / ((s + 1) * totals[1]))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def _weight(found: pd.Series, gains: np.ndarray) -> pd.Series:
    totals = [(int(gains[at].sum()), len(at)) for at in (np.frombuffer(b, np.int16) for b in found)]
    return pd.Series([total // n if n else 0 for total, n in totals], dtype="int64")


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, text) weighed by their likeness to ``target`` (text), and the ``rank`` of those drawn.

    Returns doc_id, n_words, n_features, weight, score and rank for every row. ``percent`` of the documents with at least
    ``LEAST_WORDS`` words are drawn, by score and then doc_id; the others have no rank. The noise in a
    score depends on ``seed`` and doc_id alone, so a draw can be repeated. Null and empty texts
    have no feature and weight 0. Repeated rows are ranked one after the other; an empty table gives no rows.
    """
    found = with_buckets(docs.select("doc_id", "text"))
    gains = bucket_gains(bucket_counts(found), bucket_counts(with_buckets(target.select("text"))))
    weight = F.pandas_udf(lambda b: _weight(b, gains), "long")
    n_features = (F.octet_length("buckets") / 2).cast("long")
    weighed = found.select("doc_id", "n_words", n_features.alias("n_features"), weight("buckets").alias("weight"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    # Sorted in ranges, the rows of a file keep their order, and its number of rows tells where the next begins.
    order = [F.col("n_words") < LEAST_WORDS, F.desc("score"), F.col("doc_id")]
    ranges = written(scored, "resampling").repartitionByRange(*order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    placed = written(
        ranges.withColumns({"part": F.shiftright(row, 33), "place": row.bitwiseAND(F.lit((1 << 33) - 1))}), "resampling"
    )
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("n_words") >= LEAST_WORDS).alias("long"))
    before, drawn, starts = 0, 0, []
    for part in sorted(sizes.collect()):  # a row for each partition of a shuffle
        starts.append((part["part"], before))
        before, drawn = before + part["rows"], drawn + part["long"]
    starts = docs.sparkSession.createDataFrame(starts, "part long, before long")
    rank = F.col("before") + F.col("place") + 1
    return placed.join(F.broadcast(starts), "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= percent * drawn // 100, rank).alias("rank")
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that ``rank_documents`` draws, with all their columns. Repeated doc_ids are drawn together."""
    drawn = rank_documents(docs, target, percent, seed).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Weight, score and rank of every document in a draw whose words are distributed like those of ``benchmark``."""
    ranked = rank_documents(documents(spark, base), read_table(spark, base, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
