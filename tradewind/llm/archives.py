"""Web pages in WARC files that can be read from any place.

An archive is a row of independent Zstandard frames, each with whole records of about a megabyte. A table
at its end lists the sizes of all frames, in the seekable format of Zstandard, so common tools decompress
it like any other file. The index names for every record its archive, its frame and its place within the frame's content,
so that one record costs one frame to read.

A payload that several pages share is stored once. The other pages become ``revisit`` records, which refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import session as S
from tradewind.llm.corpus import written
from tradewind.session import small_enough_to_broadcast
from tradewind.sources.tables import read_table

# Payloads below this size are stored again each time, as referring to them would hardly save space.
SHARED_BYTES = 1000
FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
# Up to so many shared payloads are sent to every task; more are joined by a shuffle.
BROADCAST_PAYLOADS = 200_000

# Numbers of the seekable format: of a frame that decoders skip, and of the table inside it.
SKIPPED_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")

INDEX = "record_id string, archive string, frame_start long, frame_bytes long, place long, length long"
RECORDS = "record_id string, record_type string, refers_to string, target string, payload_bytes long, payload_digest string, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(record_id: str, target: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        # Blanks and control characters would end the line.
        "WARC-Target-URI": quote(target or record_id, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Archive:
    """Writes one archive and keeps the index rows of its records."""

    def __init__(self, folder: str, frame_bytes: int) -> None:
        self.frame_bytes = frame_bytes
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, name = fs.FileSystem.from_uri(self.path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.out = system.open_output_stream(name, compression=None)
        self.packer = zstandard.ZstdCompressor()
        self.frames: list[tuple[int, int]] = []
        self.size = self.held_bytes = 0
        self.held: list[tuple[str, bytes]] = []

    def add(self, record_id: str, record: bytes) -> Iterator[tuple]:
        self.held.append((record_id, record))
        self.held_bytes += len(record)
        if self.held_bytes >= self.frame_bytes:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        if self.held:
            frame = self.packer.compress(b"".join(record for _, record in self.held))
            self.out.write(frame)
            place = 0
            for record_id, record in self.held:
                yield record_id, self.path, self.size, len(frame), place, len(record)
                place += len(record)
            self.frames.append((len(frame), place))
            self.size += len(frame)
            self.held, self.held_bytes = [], 0

    def close(self) -> Iterator[tuple]:
        yield from self.end_frame()
        table = b"".join(ENTRY.pack(*sizes) for sizes in self.frames) + FOOTER.pack(len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPED_FRAME, len(table)) + table)
        self.out.close()


def _write(batches: Iterator[pd.DataFrame], folder: str, frame_bytes: int, date: str) -> Iterator[pd.DataFrame]:
    archive, names = None, [field.split()[0] for field in INDEX.split(", ")]
    for batch in batches:
        rows: list[tuple] = []
        for row in batch.itertuples(index=False):
            archive = archive or _Archive(folder, frame_bytes)
            rows += archive.add(row.record_id, _record(row.record_id, row.url, row.payload, row.digest, row.refers_to, date))
            if archive.size >= ARCHIVE_BYTES:
                rows += archive.close()
                archive = None
        yield pd.DataFrame(rows, columns=names)
    if archive:
        yield pd.DataFrame(archive.close(), columns=names)


def write_archives(
    pages: DataFrame, folder: str, date: dt.datetime | None = None, frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as WARC records to archives in ``folder`` and returns their index.

    Of pages with the same payload of at least ``SHARED_BYTES``, the one with the largest page_id is stored and the others refer
    to it. A null html is an empty payload. Repeated rows of a page are all written, as is a row without page_id, which is never
    referred to. An empty table gives no archive and an empty index. ``folder`` has to be one that all executors reach.

    A task that runs twice leaves a second archive; the index only names those of tasks that counted.
    """
    text = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", text.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= SHARED_BYTES)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
    shared = written(shared.where("pages > 1 AND original IS NOT NULL").select("digest", "original"), "archives")
    if small_enough_to_broadcast(shared, BROADCAST_PAYLOADS):
        shared = F.broadcast(shared)
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    refers = F.when(F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id")), name(F.col("original")))
    records = rows.join(shared, "digest", "left").select(
        name(F.col("page_id")).alias("record_id"), "url", "payload", "digest", refers.alias("refers_to")
    )
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(records.mapInPandas(lambda b: _write(b, folder, frame_bytes, stamp), INDEX), "archives")


def _frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(archive, frame_start, frame_bytes) of every frame, from the tables at the archives' ends."""
    for batch in batches:
        for path in batch["archive"]:
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as source:
                size = source.size()
                count, _, magic = FOOTER.unpack(source.read_at(FOOTER.size, size - FOOTER.size))
                if magic != SEEK_TABLE:
                    raise ValueError(f"{path} has no seek table")
                table = source.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
            start, rows = 0, []
            for packed, _ in ENTRY.iter_unpack(table):
                rows.append((path, start, packed))
                start += packed
            yield pd.DataFrame(rows, columns=["archive", "frame_start", "frame_bytes"])


def _parse(data: bytes, start: int) -> tuple[tuple, int]:
    """The record at ``start``, as in ``RECORDS``, and the start of the next."""
    head = data.index(b"\r\n\r\n", start)
    fields = dict(line.split(": ", 1) for line in data[start:head].decode().split("\r\n")[1:])
    block, end = head + 4, head + 4 + int(fields["Content-Length"])
    body = data.index(b"\r\n\r\n", block) + 4
    http = dict(line.split(": ", 1) for line in data[block : body - 4].decode().split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload, refers_to = None, fields.get("WARC-Refers-To")
    if refers_to is None:
        payload = data[body:end]
        if hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    record = (
        fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], refers_to and refers_to[1:-1], fields["WARC-Target-URI"],
        int(http["Content-Length"]), digest, payload,
    )
    return record, end + 4


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each frame; only those at ``places`` if the frame comes with some."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    for batch in batches:
        for row in batch.itertuples(index=False):
            system, name = fs.FileSystem.from_uri(row.archive)
            with system.open_input_file(name) as source:
                data = zstandard.ZstdDecompressor().decompress(source.read_at(row.frame_bytes, row.frame_start))
            if row.places is not None:
                records = [_parse(data, place)[0] for place in row.places]
            else:
                records, start = [], 0
                while start < len(data):
                    record, start = _parse(data, start)
                    records.append(record)
            yield pd.DataFrame(records, columns=names)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of ``archives`` (archive: path), a frame at a time.

    Returns record_id, record_type, refers_to, target, payload_bytes, payload_digest (SHA-1 in hexadecimal) and payload, which is null
    for a revisit. Size and digest are those of the full payload. A damaged payload stops the read.
    """
    paths = archives.select("archive").where("archive IS NOT NULL").distinct()
    frames = paths.mapInPandas(_frames, "archive string, frame_start long, frame_bytes long")
    # A frame is a row of few bytes here, so the number of tasks is set rather than left to their size.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = frames.repartition(tasks, "archive", "frame_start").withColumn("places", F.lit(None).cast("array<long>"))
    return frames.mapInPandas(_read, RECORDS)


def find_records(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The records of ``wanted`` (record_id) as in ``read_archives``. Only frames that hold one of them are read."""
    found = index.join(wanted.select("record_id").distinct(), "record_id", "left_semi")
    frames = found.groupBy("archive", "frame_start", "frame_bytes").agg(F.collect_list("place").alias("places"))
    return frames.mapInPandas(_read, RECORDS)


def archived_pages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """All pages written to archives in ``folder`` and read back: size, digest and kind of each page's record."""
    index = write_archives(read_table(spark, base, "pages"), folder or S.run_folder(spark, "warc"))
    page = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return read_archives(index).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
