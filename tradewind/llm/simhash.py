"""SimHash near-duplicates by anchor-point covering.

Every text gets a 64-bit fingerprint, and fingerprints link when at most three
bits differ. To find the links without comparing all pairs, each fingerprint is
cut into two halves: of three differing bits, at most one falls in one of the
halves. The codewords of the [31, 26] Hamming code are the anchors of a half.
They cover the space with radius 1, so each half has exactly one home anchor
within one bit. A half one bit away from it lies within two bits of the same
anchor. Each fingerprint is therefore sent to all (at most 16) anchors within
covering radius plus threshold, and compared per anchor with those at home there.

An anchor can be crowded: texts from one template may agree in one half and differ in the
other. Within three bits, the other halves agree on at least one of their four bytes. So a crowded
anchor's fingerprints are dealt out by those bytes, and no task compares all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components, star_forest
from tradewind.llm.corpus import documents, written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 31
# Rows compared at a time in a task, and the group size from which a group is divided again.
BLOCK_ROWS = 200_000
LARGE_GROUP = 2_000
# Rows of an anchor from which they are dealt out to several tasks.
CROWDED_CELL = 20_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text``: bit b is set if it is set in over half the shingle hashes.

    Words are separated by ASCII white space and only A-Z are lower-cased. A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        rows = hashes[part : part + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) of every row of ``docs`` (doc_id, text)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


def _flips() -> list[list[int]]:
    """For each syndrome of the code, the bit flips that lead to every anchor within two bits, nearest first.

    Bit i of a half has parity column i + 1, so flipping bits i and j changes the syndrome by (i + 1) ^ (j + 1).
    """
    flips: list[list[int]] = [[0]]
    for s in range(1, BITS + 1):
        pairs = [(i, i ^ s) for i in range(1, BITS + 1) if i < i ^ s]
        flips.append([1 << (s - 1)] + [1 << (i - 1) | 1 << (j - 1) for i, j in pairs])
    return flips


def _anchor_rows(half: Column, part: int) -> Column:
    """Array of (cell, home): the anchors within two bits of a 31-bit ``half``, the home anchor marked."""
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << i for i in range(BITS) if (i + 1) >> k & 1)
        syndrome = syndrome + F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
    flips = F.expr("array(" + ", ".join(f"array({', '.join(f'{m}L' for m in row)})" for row in _flips()) + ")")
    return F.transform(
        F.element_at(flips, syndrome.cast("int") + 1),
        lambda m, i: F.struct((half.bitwiseXOR(m) + F.lit(part << BITS)).alias("cell"), (i == 0).alias("home")),
    )


def _close(cell: np.ndarray, bits: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (i, j) of rows in the same cell (sorted), one of them at home, at most ``max_bits`` apart."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    ends = np.repeat(np.r_[starts[1:], len(cell)], np.diff(np.r_[starts, len(cell)]))
    found, at, lag = [], np.arange(len(cell)), 1
    while len(at := at[at + lag < ends[at]]):
        near = np.bitwise_count(bits[at] ^ bits[at + lag]) <= max_bits
        near &= home[at] | home[at + lag]
        found.append((at[near], at[near] + lag))
        lag += 1
    return tuple(np.concatenate([f[k] for f in found] or [np.empty(0, int)]) for k in (0, 1))


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links within the cells of ``rows`` (sorted by cell), reduced to a star forest."""
    node, home = rows["node"].to_numpy(), rows["home"].to_numpy(bool)
    cell, bits = rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    size = rows.groupby("cell")["node"].transform("size").to_numpy()
    small, large = np.flatnonzero((size > 1) & (size <= LARGE_GROUP)), np.flatnonzero(size > LARGE_GROUP)
    i, j = _close(cell[small], bits[small], home[small], max_bits)
    pairs = [(node[small[i]], node[small[j]])]
    if len(large):
        # Fingerprints within max_bits agree on one of max_bits + 1 blocks: compare only those that share a block.
        width = -(-64 // (max_bits + 1))
        for k in range(max_bits + 1):
            block = bits[large] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
            order = large[np.lexsort((block, cell[large]))]
            key = bits[order] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
            change = (cell[order][1:] != cell[order][:-1]) | (key[1:] != key[:-1])
            i, j = _close(np.cumsum(np.r_[0, change]), bits[order], home[order], max_bits)
            pairs.append(star_forest(node[order[i]], node[order[j]]))
    src, dst = star_forest(*(np.concatenate([p[k] for p in pairs]) for k in (0, 1)))
    return pd.DataFrame({"src": src, "dst": dst})


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` with those of crowded cells once for each byte of their other half, in a cell for its value."""
    sizes = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("size"))
    crowded = written(sizes.where(F.col("size") > CROWDED_CELL).select("cell", F.lit(True).alias("crowded")), "crowded")
    other = F.when(F.col("cell") < 1 << BITS, F.shiftrightunsigned("fingerprint", 32)).otherwise(F.col("fingerprint"))
    value = [F.shiftright(other, 8 * k).bitwiseAND(F.lit(255)) + 256 * k + 1 for k in range(4)]
    cells = F.when(F.col("crowded"), F.array(*[F.col("cell") + F.shiftleft(v, 32) for v in value])).otherwise(F.array("cell"))
    return rows.join(crowded, "cell", "left").select("node", "fingerprint", "home", F.explode(cells).alias("cell"))


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect the fingerprints at most ``max_bits`` (up to 3) bits apart.

    ``classes`` has one row per distinct ``fingerprint`` with its ``node`` id.
    Each task returns a star forest of the links that it found: fewer rows
    than nodes, and the same components as with all links.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with threshold 1 cover at most 3 differing bits")
    halves = [F.shiftrightunsigned("fingerprint", 32 * p).bitwiseAND(F.lit((1 << BITS) - 1)) for p in (0, 1)]
    rows = classes.select(
        "node", "fingerprint", F.inline(F.concat(*(_anchor_rows(half, p) for p, half in enumerate(halves))))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_ROWS:
                rows = pd.concat(held, ignore_index=True)
                whole = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1]))
                if whole:
                    yield _links(rows[:whole], max_bits)
                held = [rows[whole:]]
        if held:
            yield _links(pd.concat(held, ignore_index=True), max_bits)

    return _dealt(rows).repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, itself
    included. Equal fingerprints are one node, however many documents share
    it. A null or empty text has fingerprint 0 and is linked like any other;
    repeated rows come out as often as they came in. A row without doc_id
    belongs to its fingerprint's component, or to none (null) if no row there has an id.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = connected_components(fingerprint_links(classes.where("node is not null"), max_bits))
    members = classes.join(links, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller doc_id in the same component."""
    copies = near_duplicates(docs.select("doc_id", "text")).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.distinct(), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    found = near_duplicates(documents(spark, base))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
