"""Resampling towards a target corpus against a plain version, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pandas as pd

from tradewind.llm import resampling
from tradewind.llm.resampling import rank_documents, resample

SCHEMA = "doc_id LONG, text STRING, part STRING, rank INT, buckets STRING"


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


PARTS = ["The ", "cat ", "é", "漢 ", "İ", "A-b", "x" * 300, "9 ", "\x00", "\n", "one two "]


def test_features_do_not_depend_on_the_blocks(monkeypatch):
    monkeypatch.setattr(resampling, "SCANNED_CHARS", 60)
    rng = random.Random(6)
    texts = pd.Series(["".join(rng.choices(PARTS, k=rng.randrange(20))) for _ in range(300)] + [None])
    for text, row in zip(texts, resampling._extract(texts, 10_000).itertuples(), strict=True):
        words, buckets = plain_features(text)
        assert row.n_words == words and sorted(np.frombuffer(row.buckets, np.int16)) == sorted(buckets)


def test_draw_equals_a_plain_version(spark):
    rng = random.Random(5)
    docs = [(i, "".join(rng.choices(PARTS, k=rng.randrange(60)))) for i in range(150)] + [(500, None), (501, ""), (502, "word")]
    target = ["The cat, the cat 9 9", None, "one two one"]
    found = {i: plain_features(t) for i, t in docs}
    s, t = [0] * 10_000, [0] * 10_000
    for _, buckets in found.values():
        for b in buckets:
            s[b] += 1
    for b in [b for text in target for b in plain_features(text)[1]]:
        t[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000)))) for b in range(10_000)]
    want = {}
    for i, (_, buckets) in found.items():
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i in want if found[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(long[: 25 * len(long) // 100]):
        want[i][3] = place + 1
    table = spark.createDataFrame([(*d, "p", 1, "b") for d in docs], SCHEMA)
    texts = spark.createDataFrame([(text,) for text in target], "text STRING")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rank_documents(table, texts).collect()}
    assert got == want and any(r for *_, r in want.values())
    drawn = resample(table, texts)
    assert drawn.columns == table.columns and {r.doc_id for r in drawn.collect()} == {i for i in want if want[i][3]}


def test_odd_rows_and_empty_tables(odd_docs, no_docs, spark):
    texts = spark.createDataFrame([("the old house",)], "text STRING")
    rows = rank_documents(odd_docs.withColumn("doc_id", odd_docs.doc_id.cast("long")), texts).collect()
    assert len(rows) == 16
    ranks = sorted(r.rank for r in rows if r.rank)
    assert ranks == list(range(1, len(ranks) + 1))
    assert rank_documents(no_docs, texts).count() == 0
    assert rank_documents(odd_docs, texts.limit(0)).count() == 16
    unnamed = spark.createDataFrame([(None, "a b " * 30, "p", 1, "b"), (2**60 + 1, "a b " * 30, "p", 1, "b")], SCHEMA)
    assert {r.doc_id for r in rank_documents(unnamed, texts).collect()} == {None, 2**60 + 1}
