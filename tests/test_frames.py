"""Frame admission, keying and unpacking: hand-checked frames, then whole tables against the brute-force rules."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tradewind.operators import frames as FR
from tradewind.plans import feed

# Made-up feed messages covering each admission rule; 1704067200000 ms is 2024-01-01 00:00 UTC.
FRAMES = [
    ('{"type":"trade","data":[{"c":null,"p":100.0,"s":"X:AAA","t":1704067201000,"v":1.0},'
     '{"c":null,"p":110.0,"s":"X:AAA","t":1704067259999,"v":3.0}]}', "admitted", "X:AAA", 2),
    ('{"type":"trade","data":[{"c":["1","12"],"p":20,"s":"X:BBB","t":1704067230000,"v":0.5},'
     '{"p":120.0,"s":"X:AAA","t":1704067260000,"v":2.0}]}', "admitted", "X:BBB", 2),
    ('{"type":"ping"}', "heartbeat", None, 0),
    ('{"type":"error","msg":"denied"}', "ignored", None, 0),
    ('{"type":"trade","data":[{"p":1', "rejected", None, 0),
    ("[1,2]", "rejected", None, 0),
    ('{"type":"trade","data":[]}', "rejected", None, 0),
    ('{"type":"trade","data":null}', "rejected", None, 0),
    ('{"type":"trade"}', "admitted", None, 0),
    ('{"type":"trade","data":[{"p":5.0,"t":1704067210000,"v":1.0}]}', "admitted", None, 1),
    ('{"type":"trade","data":[{"p":null,"s":"X:BBB","t":1704067240000,"v":0.25},{"p":9.0,"s":"X:BBB","v":9.0},null]}',
     "admitted", "X:BBB", 3),
    ('{"type":"trade","data":[null,{"p":1.0,"s":"X:AAA","t":1704067202000,"v":1.0}]}', "rejected", None, 0),
    ('{"type":"trade","data":[{"p":1.0,"s":7,"t":1704067202000,"v":1.0}]}', "rejected", None, 0),
    ('{"type":"trade","timestamp":"old","venue":{"id":3},"data":[{"p":7.0,"s":"","t":1704067205000,"v":null}]}',
     "admitted", None, 1),
    ('{"type":"trade","data":[{"p":120.0,"s":"X:AAA","t":1704067260000,"v":2.0}]}', "admitted", "X:AAA", 1),
    ('{"type":"TRADE","data":[{"p":1.0,"s":"X:AAA","t":1704067203000,"v":1.0}]}', "ignored", None, 0),
    # Strictness: bare NaN, duplicate keys, trailing text, white space around the object.
    ('{"type":"trade","data":[{"p":NaN,"s":"X:AAA","t":1704067203000,"v":1.0}]}', "rejected", None, 0),
    ('{"type":"trade","type":"trade","data":[{"p":1.0,"s":"X:AAA"}]}', "rejected", None, 0),
    ('{"type":"trade","data":[{"p":1.0,"s":"X:AAA","s":"X:BBB"}]}', "rejected", None, 0),
    ('{"type":"trade","data":[{"p":1.0,"s":"X:AAA"}]} trailing', "rejected", None, 0),
    (' \t{"type":"trade","data":[{"p":1.0,"s":"X:AAA "}]}\r\n', "admitted", "X:AAA ", 1),
    ('{"type":"trade","data":{"p":1.0,"s":"X:AAA"}}', "rejected", None, 0),
    ('{"type":"trade","data":["X:AAA"]}', "rejected", None, 0),
    ('{"type":"trade","data":[{"p":"1.5","s":null,"t":"1704067203000","v":true}]}', "admitted", None, 1),
    ("", "rejected", None, 0),
    ('{"data":[{"p":1.0,"s":"X:AAA"}]}', "ignored", None, 0),
]


@pytest.fixture(scope="module")
def fixture_frames(spark):
    rows = [(i, raw) for i, (raw, *_rest) in enumerate(FRAMES)]
    return spark.createDataFrame(rows, "recv_id BIGINT, raw STRING")


def test_outcomes_keys_and_trade_counts(fixture_frames):
    c = FR.classify_frames(fixture_frames)
    got = {
        r.recv_id: (r.outcome, r.routing_key, r.n)
        for r in c.select("recv_id", "outcome", "routing_key", F.coalesce(F.size("data"), F.lit(0)).alias("n")).collect()
    }
    want = {i: (o, k, n) for i, (_raw, o, k, n) in enumerate(FRAMES)}
    assert got == want


def test_brute_force_rules_agree_with_the_fixture():
    for raw, outcome, key, n in FRAMES:
        o, k, data = brute.classify(raw)
        assert (o, k, len(data or [])) == (outcome, key, n), raw


def test_fields_of_another_json_type_are_null(fixture_frames):
    trades = FR.frame_trades(FR.classify_frames(fixture_frames)).where(F.col("recv_id") == 23).collect()
    assert [(t.symbol, t.price, t.volume, t.timestamp) for t in trades] == [(None, None, None, None)]


def test_rejected_frames_carry_a_reason(fixture_frames):
    c = FR.classify_frames(fixture_frames)
    reasons = {r.recv_id: r.reason for r in FR.rejected(c).collect()}
    assert reasons[4] == "not_json" and reasons[5] == "not_json"
    assert reasons[6] == "bad_data" and reasons[11] == "bad_data" and reasons[22] == "bad_data"
    assert reasons[12] == "bad_symbol"
    assert FR.admitted(c).where(F.col("reason").isNotNull()).count() == 0


def _landed(path):
    t = pq.read_table(path, columns=["recv_id", "raw"]).to_pylist()
    return {r["recv_id"]: r["raw"] for r in t}


def test_classify_frames_matches_brute_force_on_whole_table(spark, sf):
    got = {r.recv_id: (r.outcome, r.routing_key) for r in feed.classify_frames(spark, sf).collect()}
    want = {i: brute.classify(raw)[:2] for i, raw in _landed(f"{sf}/feed_frames.parquet").items()}
    assert got == want


def test_frame_trades_match_brute_force_on_whole_table(spark, sf):
    df = feed.frame_trades(spark, sf).select(
        "recv_id", "pos", "symbol", "price", "volume", F.unix_millis("timestamp").alias("t")
    )
    got = sorted((r.recv_id, r.pos, r.symbol, r.price, r.volume, r.t) for r in df.collect())
    want = []
    for i, raw in _landed(f"{sf}/feed_frames.parquet").items():
        outcome, _key, data = brute.classify(raw)
        if outcome == "admitted":
            want += [(i, pos, *brute.trade(e)) for pos, e in enumerate(data or [])]
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


def test_odd_tables_with_repeated_landings(spark, odd):
    c = feed.classify_frames(spark, odd)
    assert c.count() == c.select("recv_id").distinct().count()
    counts = feed.frame_outcome_counts(spark, odd).agg(F.sum("frames")).first()[0]
    assert counts == c.count()
