"""Web archives: exact round trips, and records that are found without reading the rest."""

import glob
import hashlib

import pytest
import zstandard

from tradewind.llm import archives
from tradewind.llm.archives import find_records, read_archives, write_archives

SCHEMA = "page_id LONG, url STRING, html STRING, digest STRING, original LONG"
LONG = "<p>Same text</p>" * 100


def pages(spark):
    """Made-up pages: shared payloads, nulls, a repeated row, an address with a line break and a payload of megabytes."""
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: none", LONG), (2, None, LONG), (3, "http://b.example", LONG), (4, "", None),
        (5, "u", "short"), (6, "u", "short"), (6, "u", "short"), (None, "u", LONG), (7, "é", "é\r\n\r\nWARC/1.1" * 400_000), (8, "u", ""),
    ]
    return spark.createDataFrame([(*r, "d", 1) for r in rows], SCHEMA)


@pytest.mark.parametrize("frame", [archives.FRAME_BYTES, 1], ids=["large frames", "a frame each"])
def test_archives_give_back_what_was_written(spark, scratch, frame):
    table = pages(spark).coalesce(1)
    index = write_archives(table, scratch + "/warc", frame_bytes=frame)
    records = read_archives(index).collect()
    payload = {r.record_id: r.payload for r in records if r.record_type == "response"}
    got = sorted(
        (r.record_id, r.payload_bytes, r.payload_digest, bytes(payload[r.refers_to or r.record_id]).decode(), r.refers_to or "") for r in records
    )
    want = []
    for row in table.collect():
        text = row.html or ""
        refers = "urn:page:3" if text == LONG and row.page_id != 3 else ""
        data = text.encode()
        want.append((f"urn:page:{'' if row.page_id is None else row.page_id}", len(data), hashlib.sha1(data).hexdigest(), text, refers))
    assert got == sorted(want)

    # Any decoder of the format reads an archive from its beginning.
    (path,) = glob.glob(scratch + "/warc/*.zst")
    with open(path, "rb") as source:
        whole = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\nWARC-Type: re") == len(want)
    assert (index.select("frame_start").distinct().count() == len(want)) == (frame == 1)


def test_single_records_are_found_in_their_frames(spark, scratch):
    index = write_archives(pages(spark), scratch + "/warc")
    wanted = spark.createDataFrame([("urn:page:3",), ("urn:page:5",), ("urn:page:5",), ("urn:page:99",)], "record_id STRING")
    found = {r.record_id: bytes(r.payload).decode() for r in find_records(index, wanted).collect()}
    assert found == {"urn:page:3": LONG, "urn:page:5": "short"}


def test_damage_and_empty_tables(spark, scratch):
    empty = write_archives(pages(spark).limit(0), scratch + "/none")
    assert empty.count() == 0 and read_archives(empty).count() == 0
    with pytest.raises(ValueError, match="damaged"):
        record = archives._record("urn:page:1", "u", b"abc", hashlib.sha1(b"abc").hexdigest(), None, "2025-03-03T00:00:00Z")
        archives._parse(record.replace(b"abc", b"abd"), 0)
