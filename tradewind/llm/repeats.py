"""Removal of passages that repeat across documents, byte-exact, by sorting suffixes.

A passage is a string of ``length`` bytes. Every byte of it goes where it starts
in a document although it also starts in one with a smaller id. A shuffle of
every suffix of a corpus would be many times its size, so only suffixes in places
where two documents can agree are sorted:

1. Of the 16-byte strings in a passage, the one with the lowest hash is its
   anchor. Equal passages have equal anchors, and few positions are anchors.
   Anchors seen in only one document drop out.
2. Around each remaining anchor, the text of the passages that it anchors is cut
   out as one segment. Splitters sampled from the corpus range-partition the
   segments by the leading bytes of their anchors. Each bucket sorts its
   suffixes by multikey quicksort and compares neighbours: in a run of equal
   passages, those of all but the smallest document go.

Equal anchors lie on the same side of every splitter, so no run of equal passages
crosses a boundary. Where a task finds one segment in several documents, it settles
all but the first itself and sends one, so copies don't pile up in a bucket. An anchor that
would overfill its bucket, such as a template phrase with other text around it in each document, is
spread: its passages go out one by one, to buckets chosen by a hash of the whole passage.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.corpus import documents

PASSAGE_BYTES = 50
ANCHOR_BYTES = 16
# Text that a task looks at together; anchors, and bytes of segments, that it gathers before it sends them.
BLOCK_BYTES = 256_000
SENT_ANCHORS = 1_000_000
SENT_BYTES = 32_000_000
# Corpus text per bucket, and the expected size of the document sample that gives the splitters.
BUCKET_BYTES = 12_000_000
SPLITTER_DOCUMENTS = 1_000
# Times that leading bytes must be in the sample before they can count as overfilling a bucket.
COMMON_LEADS = 8
NO_ID = -(2**63)


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved ``by`` places to the front; the last one fills the end."""
    by = min(by, len(values))
    return np.concatenate([values[by:], np.full(by, values[-1], values.dtype)])


def _hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each position on."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8):
        hashes = (hashes * np.uint64(0x9E3779B97F4A7C15)) ^ (_shifted(hashes, step) + (hashes >> np.uint64(29)))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 8 bytes from each of the positions ``at`` on, as one number that sorts as they do."""
    words = np.zeros(len(at), np.uint64)
    for step in range(8):
        words = words << np.uint64(8) | data[np.minimum(at + step, len(data) - 1)]
    return words


class Block:
    """Documents laid end to end, with one entry for each run of passages that share an anchor."""

    def __init__(self, ids: list[int], texts: list[bytes], length: int) -> None:
        self.ids = np.array(ids, np.int64)
        self.text = b"".join(texts)
        data = np.frombuffer(self.text, np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        self.starts = np.r_[0, ends[:-1]]
        doc = np.repeat(np.arange(len(texts)), ends - self.starts)
        at = np.flatnonzero(np.arange(len(data)) + length <= ends[doc])
        if not len(at):
            self.first = self.last = self.doc = self.anchor = at
            self.hash = self.lead = at.astype(np.uint64)
            return
        hashes = _hashes(data)
        lowest = hashes << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
        window, width = length - ANCHOR_BYTES + 1, 1
        while width < window:
            step = min(width, window - width)
            lowest = np.minimum(lowest, _shifted(lowest, step))
            width += step
        anchor = (lowest[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[at[1:]] != doc[at[:-1]])])
        self.first, self.last = at[new], at[np.r_[new[1:], len(at)] - 1]
        self.anchor, self.doc = anchor[new], doc[self.first]
        self.hash = hashes[self.anchor]
        self.lead = _words(data, self.anchor)


def _blocks(batches: Iterator[pd.DataFrame], length: int) -> Iterator[Block]:
    """Blocks of a task's documents (id, data)."""
    ids: list[int] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for doc_id, data in zip(batch["id"].tolist(), batch["data"], strict=True):
            ids.append(doc_id)
            texts.append(data)
            size += len(data)
            if size >= BLOCK_BYTES:
                yield Block(ids, texts, length)
                ids, texts, size = [], [], 0
    if ids:
        yield Block(ids, texts, length)


def _by_part(ids: np.ndarray, values: np.ndarray, parts: int) -> pd.DataFrame:
    """Ids with their ``values`` as bytes, one row for each part of the documents."""
    part = ids % parts
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
    ids, values = ids[order], values[order]
    rows = [(n, ids[a:b].tobytes(), values[a:b].tobytes()) for n, a, b in zip(range(parts), cuts, cuts[1:]) if a < b]
    return pd.DataFrame(rows, columns=["part", "ids", "found"])


def _joined(rows: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The ids and values of rows made by ``_by_part``."""
    return np.frombuffer(b"".join(rows["ids"]), np.int64), np.frombuffer(b"".join(rows["found"]), kind)


def _in_several(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash starts in sorted ``hashes``, and for every entry whether several ids have its hash."""
    if not len(ids):
        return np.empty(0, np.int64), np.empty(0, bool)
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    return first, np.repeat(several, np.diff(np.r_[first, len(ids)]))


def _shared_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """(part, ids, found): 32-bit hashes of anchors that several documents have, each with the id of a document.

    Where a task finds an anchor in several documents, it settles them itself and sends one of them on.
    So an anchor that a large part of the corpus has comes once per task, not once per document.
    """

    def sent(held: list[Block]) -> pd.DataFrame:
        hashes = np.concatenate([b.hash for b in held])
        ids = np.concatenate([b.ids[b.doc] for b in held])
        order = np.argsort(hashes)
        ids, hashes = ids[order], hashes[order]
        first, several = _in_several(ids, hashes)
        settled = _by_part(ids[several], hashes[several].astype(np.uint32), buckets)
        going = ~several
        going[first] = True
        ids, hashes = ids[going], hashes[going]
        bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ids, hashes = ids[order], hashes[order].astype(np.uint32)
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
        rows = [(n, ids[a:b].tobytes(), hashes[a:b].tobytes()) for n, a, b in zip(range(buckets), cuts, cuts[1:]) if a < b]
        rows = pd.DataFrame(rows, columns=["bucket", "ids", "found"])
        return pd.concat([rows.assign(part=-1), settled.assign(bucket=-1 - settled["part"])])[["bucket", "part", "ids", "found"]]

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[Block] = []
        for block in _blocks(batches, length):
            block.text = b""
            held.append(block)
            if sum(len(b.hash) for b in held) >= SENT_ANCHORS:
                yield sent(held)
                held = []
        if held:
            yield sent(held)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:
            return rows[["part", "ids", "found"]]
        ids, hashes = _joined(rows, np.uint32)
        order = np.argsort(hashes, kind="stable")
        ids, hashes = ids[order], hashes[order]
        _, several = _in_several(ids, hashes)
        return _by_part(ids[several], hashes[several], buckets)

    found = texts.mapInPandas(anchors, "bucket long, part long, ids binary, found binary")
    return found.groupBy("bucket").applyInPandas(shared, "part long, ids binary, found binary")


def _key(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """An anchor of a document as one number."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes * np.uint64(0xD6E8FEB86659FD93))


def _removals(
    texts: DataFrame, shared: DataFrame, length: int, buckets: int, splitters: np.ndarray, common: np.ndarray
) -> DataFrame:
    """(part, ids, found): pairs (start, end) of bytes to remove, unordered and overlapping, with their documents.

    The passages of anchors that start with ``common`` bytes are spread over as many buckets again.
    """

    def segments(docs: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        pack = zstandard.ZstdCompressor(level=3).compress
        ids, hashes = _joined(marks, np.uint32)
        wanted = np.sort(_key(ids, hashes.astype(np.uint64)))
        sent: dict[int, list[tuple]] = {}
        seen: dict[bytes, int] = {}
        seen_passages: dict[bytes, int] = {}
        gone_ids, gone = [], []
        for block in _blocks(iter([docs.sort_values("id", kind="stable")]), length) if len(wanted) else ():
            mine = _key(block.ids[block.doc], block.hash & np.uint64(0xFFFFFFFF))
            run = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, mine), len(wanted) - 1)] == mine)
            text, doc, first = block.text, block.doc[run], block.first[run]
            for i, s, o, b, spread, x, y in zip(
                block.ids[doc].tolist(),
                (first - block.starts[doc]).tolist(),
                (block.anchor[run] - first).tolist(),
                np.searchsorted(splitters, block.lead[run], side="right").tolist(),
                np.isin(block.lead[run], common).tolist(),
                first.tolist(),
                (block.last[run] + length).tolist(),
                strict=True,
            ):
                segment = text[x:y]
                if seen.setdefault(segment, i) < i:
                    gone_ids.append(i)
                    gone.append((s, s + y - x))
                elif spread:
                    for j in range(y - x - length + 1):
                        passage = segment[j : j + length]
                        if seen_passages.setdefault(passage, i) < i:
                            gone_ids.append(i)
                            gone.append((s + j, s + j + length))
                        else:
                            b = buckets + zlib.crc32(passage) % buckets
                            sent.setdefault(b, []).append((i, s + j, o - j, length, passage))
                else:
                    sent.setdefault(b, []).append((i, s, o, y - x, segment))
        rows = [
            (b, np.array([f[:4] for f in found], np.int64).tobytes(), pack(b"".join(f[4] for f in found)))
            for b, found in sent.items()
        ]
        settled = _by_part(np.array(gone_ids, np.int64), np.array(gone, np.int64).reshape(-1, 2), buckets)
        return pd.concat(
            [pd.DataFrame(rows, columns=["bucket", "numbers", "text"]), settled.assign(bucket=-1 - settled["part"])]
        ).reindex(columns=["bucket", "numbers", "text", "part", "ids", "found"])

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:
            return rows[["part", "ids", "found"]]
        unpack = zstandard.ZstdDecompressor().decompress
        numbers = np.concatenate([np.frombuffer(n, np.int64).reshape(-1, 4) for n in rows["numbers"]])
        return _by_part(*_repeated(numbers, b"".join(map(unpack, rows["text"])), length), buckets)

    sent = texts.groupBy("part").cogroup(shared.groupBy("part")).applyInPandas(
        segments, "bucket long, numbers binary, text binary, part long, ids binary, found binary"
    )
    return sent.groupBy("bucket").applyInPandas(compared, "part long, ids binary, found binary")


def _equal_runs(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix start, the same for those with the same first ``length`` bytes.

    Multikey quicksort with eight bytes as one character: suffixes are sorted by one
    character, and only those still equal are sorted by the next.
    """
    group = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for depth in range(0, length, 8):
        key = _words(data, starts[tied] + depth)
        if length - depth < 8:
            key = key >> np.uint64(8 * (8 - length + depth))
        order = np.lexsort((key, group[tied]))
        tied, key = tied[order], key[order]
        old = group[tied]
        new = np.r_[True, (old[1:] != old[:-1]) | (key[1:] != key[:-1])]
        cuts = np.flatnonzero(new)
        size = np.diff(np.r_[cuts, len(tied)])
        # A group is named after the place of its first member, so names of finished groups stay unique.
        group[tied] = np.repeat(tied[cuts], size)
        tied = tied[np.repeat(size > 1, size)]
        if not len(tied):
            break
    return group


def _repeated(numbers: np.ndarray, text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and the (start, end) to remove, among segments; ``numbers`` has id, start, anchor offset and size of each."""
    ids, starts, offsets, sizes = numbers.T
    ends = np.cumsum(sizes)
    first: dict[bytes, int] = {}
    cuts = zip((ends - sizes).tolist(), ends.tolist(), strict=True)
    kind = np.array([first.setdefault(text[a:b], k) for k, (a, b) in enumerate(cuts)])
    least = np.full(len(kind), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, ids)
    # Where an anchor has the same surroundings everywhere, its passages all belong to the smallest document.
    data, kinds = np.frombuffer(text, np.uint8), np.flatnonzero(kind == np.arange(len(kind)))
    anchor = (ends - sizes + offsets)[kinds]
    key = _words(data, anchor) * np.uint64(0x9E3779B97F4A7C15) ^ _words(data, anchor + 8)
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    varied = np.zeros(len(kind), bool)
    varied[kinds] = count[group] > 1
    whole = np.flatnonzero(~varied[kind] & (least[kind] < ids))
    removed, spans = [ids[whole]], [np.stack([starts[whole], starts[whole] + sizes[whole]], axis=1)]

    # The others are sorted passage by passage, each distinct segment once.
    kinds = kinds[varied[kinds]]
    size = sizes[kinds] - length + 1
    at = np.cumsum(size) - size
    suffix = np.repeat((ends - sizes)[kinds] - at, size) + np.arange(size.sum())
    run = _equal_runs(data, suffix, length)
    smallest = np.full(len(suffix), np.iinfo(np.int64).max)
    np.minimum.at(smallest, run, np.repeat(least[kinds], size))
    smallest = smallest[run]
    place = np.zeros(len(kind), np.int64)
    place[kinds] = at
    mine = np.flatnonzero(varied[kind])
    size = sizes[mine] - length + 1
    at = np.cumsum(size) - size
    inner = np.arange(size.sum()) - np.repeat(at, size)
    owner = np.repeat(mine, size)
    gone = np.flatnonzero(smallest[place[kind[owner]] + inner] < ids[owner])
    if len(gone):
        new = np.r_[True, (gone[1:] != gone[:-1] + 1) | (owner[gone[1:]] != owner[gone[:-1]])]
        a, b = gone[new], gone[np.r_[np.flatnonzero(new)[1:], len(gone)] - 1]
        removed.append(ids[owner[a]])
        spans.append(np.stack([starts[owner[a]] + inner[a], starts[owner[a]] + inner[b] + length], axis=1))
    return np.concatenate(removed), np.concatenate(spans)


def _sampled_splitters(texts: DataFrame, rows: int, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading anchor bytes that cut the corpus into about equal buckets, and those that alone overfill one.

    Both come from a bounded sample of documents. They decide where passages meet, never which ones go.
    """

    def leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches, length):
            yield pd.DataFrame({"lead": [block.lead[::4].tobytes()]})

    sample = texts.sample(min(1.0, SPLITTER_DOCUMENTS / max(rows, 1)), seed=7)
    found = np.sort(np.frombuffer(b"".join(r[0] for r in sample.mapInPandas(leads, "lead binary").collect()), np.uint64))
    leads, times = np.unique(found, return_counts=True)
    common = leads[(times >= COMMON_LEADS) & (times * buckets > len(found))]
    return found[np.arange(1, buckets) * len(found) // buckets] if len(found) else found, common


def _cut(data: bytes, spans: np.ndarray) -> tuple[int, int, int, str, bytes]:
    """(bytes, removed bytes, maximal removed runs, digest of the rest, the rest); ``spans`` are sorted by start."""
    kept, at, removed, runs = [], 0, 0, 0
    for a, b in spans.tolist():
        if a > at or not runs:
            kept.append(data[at:a])
            runs += 1
            removed += b - a
            at = b
        elif b > at:
            removed += b - at
            at = b
    rest = b"".join([*kept, data[at:]])
    return len(data), removed, runs, hashlib.sha256(rest).hexdigest(), rest


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) without the passages that a smaller doc_id has as well.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and ``kept``, the remaining UTF-8 bytes. All passages are
    judged on the input. A null text is empty, and texts shorter than a
    passage stay as they are. Rows with the same doc_id must hold the same text: they
    are one document and keep what they have. Rows without doc_id count as one document before all others.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"a passage has at least {ANCHOR_BYTES} bytes")
    texts = docs.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data")
    )
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()
    buckets = 1 + size // BUCKET_BYTES
    splitters, common = _sampled_splitters(texts, rows, length, buckets)
    parted = texts.withColumn("part", F.pmod("id", F.lit(buckets)))
    removals = _removals(parted, _shared_anchors(texts, length, buckets), length, buckets, splitters, common)

    def cut(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, spans = _joined(found, np.int64)
        spans = spans.reshape(-1, 2)
        order = np.lexsort((spans[:, 0], ids))
        ids, spans, mine = ids[order], spans[order], docs["id"].to_numpy()
        first, last = np.searchsorted(ids, mine), np.searchsorted(ids, mine, side="right")
        rows = [(i, *_cut(data, spans[a:b])) for i, data, a, b in zip(mine, docs["data"], first, last, strict=True)]
        return pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    done = parted.groupBy("part").cogroup(removals.groupBy("part")).applyInPandas(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    doc_id = F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")
    return done.select(doc_id, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What repeats of 50-byte passages take from each document, and a digest of what is left."""
    return remove_repeats(documents(spark, base)).drop("kept")
