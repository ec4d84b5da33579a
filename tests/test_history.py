"""Roll-ups, the backfill's receipt, the lookup of one symbol, and changes of the message format, against plain versions."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from brute import record_data, same, strict_object, trade
from pyspark.sql import functions as F

from tradewind.plans import history
from tradewind.plans.feed import payload_schema_drift


@pytest.fixture(scope="module")
def trades(spark, odd):
    """(archived, place, pos, symbol, price, volume, epoch_ms) of every trade of the history."""
    found = []
    for name in ("archived_records", "topic_records"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet").select("topic", "partition", "offset", "value").collect()
        rows = {tuple(r[:3]): r for r in rows}.values() if name == "archived_records" else rows
        found += [(name == "archived_records", tuple(r[:3]), i, *trade(e)) for r in rows for i, e in enumerate(record_data(r.value) or [])]
    return found


def test_rollups_equal_sums_over_all_trades(spark, odd, scratch, trades):
    want = defaultdict(lambda: [0, [], []])
    for *_, symbol, price, volume, at in trades:
        for level, length in (("hour", 3_600_000), ("day", 86_400_000)):
            if at is not None:
                group = want[level, at - at % length, symbol]
                group[0] += 1
                group[1] += [price] * (price is not None)
                group[2] += [volume] * (volume is not None)
    want = {k: (n, sum(p) / len(p) if p else None, sum(v) if v else None) for k, (n, p, v) in want.items()}

    def shown(rolled):
        return {(r[0], r[1], r[2]): tuple(r[3:]) for r in rolled.withColumn("window_start", F.unix_millis("window_start")).collect()}

    days = [dt.date(2025, 3, d) for d in (5, 3, 1, 4, 2)]
    for day in days:  # in any order
        rolled = history.metrics_rollup_store(spark, odd, f"{scratch}/sums", {day})
    assert same(shown(rolled), want)
    assert same(shown(history.metrics_rollup_store(spark, odd, f"{scratch}/sums", {days[1]})), want)
    assert same(shown(history.metrics_rollup_store(spark, odd)), want)


def test_loading_a_day_reads_only_its_records(spark, odd):
    day = dt.date(2025, 3, 4)
    records = history.all_records(spark, odd, {day})
    assert {r[0] for r in records.select(F.to_date("timestamp")).distinct().collect()} == {day}
    assert "PushedFilters: [" in (plan := records._jdf.queryExecution().toString()) and "GreaterThanOrEqual(timestamp" in plan


def test_the_receipt_equals_what_was_written(spark, odd, scratch):
    run = lambda: history.write_with_counts(spark, odd, store=f"{scratch}/metrics", rejects=f"{scratch}/rejects").collect()
    first = run()
    assert run() == first and [r.outcome for r in first] == list(history.OUTCOMES)
    schema = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, symbol STRING, avg_price DECIMAL(18,8), total_volume DECIMAL(18,8), created_at TIMESTAMP_NTZ, day DATE"
    stored = history.sinks.DayStore(spark, f"{scratch}/metrics", spark.createDataFrame([], schema).schema).read()
    rows = stored.withColumn("outcome", F.lit("stored")).select("outcome", "symbol", "avg_price", "total_volume").collect()
    rows += spark.read.parquet(f"{scratch}/rejects").select("reason", "symbol", "avg_price", "total_volume").collect()
    for outcome, *counts in first:
        mine = [r for r in rows if r[0] == outcome]
        assert counts == [len(mine), *(sum(r[i] is None for r in mine) for i in (1, 2, 3))]
    assert first[0]["rows"] > 0


def scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_one_symbol_is_found_without_reading_days_that_lack_it(spark, odd, scratch, trades):
    path = f"{scratch}/trades"
    for symbol in (history.LOOKUP_SYMBOL, "quell:orbusdt", "none"):
        rows = history.symbol_point_lookup(spark, odd, symbol, path).withColumn("timestamp", F.unix_millis("timestamp")).collect()
        want = [(archived, *place, pos, price, volume, at) for archived, place, pos, s, price, volume, at in trades if s == symbol]
        assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)
    assert scanned_rows(history.trades_of_symbol(spark, path, history.LOOKUP_SYMBOL)) > 0
    # Between the symbols of every day, so that only the Bloom filters can rule it out.
    assert scanned_rows(history.trades_of_symbol(spark, path, "QUELL:NEVERTRADED")) == 0


def fields_of(value, path=""):
    inside = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for name, v in inside:
        here = path + name if name == "[]" and isinstance(value, list) else f"{path}.{name}" if path else name
        kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
        yield here, kinds.get(type(v), "number")
        yield from fields_of(v, here)


def drift_by_hand(messages):
    counts = Counter((day, *f) for day, raw in messages if (doc := strict_object(raw)) is not None for f in set(fields_of(doc)))
    want = {}
    for (day, field, kind), n in counts.items():
        new_field = day == min(d for d, f, _ in counts if f == field)
        new_type = day == min(d for d, f, k in counts if (f, k) == (field, kind))
        want[day, field, kind] = (n, "new_field" if new_field else "new_type" if new_type else None)
    return want


def shown_drift(rows):
    return {(r.day, r.field, r.json_type): (r.frames, r.change) for r in rows.collect()}


def test_format_changes_equal_a_plain_version(spark, odd, scratch):
    frames = spark.read.parquet(f"{odd}/feed_frames.parquet").dropDuplicates(["recv_id"]).collect()
    assert shown_drift(payload_schema_drift(spark, odd)) == drift_by_hand([(r.recv_at.date(), r.raw) for r in frames])

    # Made-up messages: a field that appears, one that changes its type, names with dots, and deep nesting.
    first, second = dt.datetime(2025, 3, 3, 23), dt.datetime(2025, 3, 4)
    deep = json.dumps({"a": [[[[{"b": {"c": [1, "x", None, {}]}}]]]]})
    made = [(1, first, '{"a": 1, "b.c": 2, "b": {"c": "x"}, "": []}'), (2, second, '{"a": "1", "new": true, "b.c": 1.5}'), (3, second, deep),
            (3, second, deep), (4, second, "[1]"), (5, second, '{"a": NaN}'), (6, first, " {} ")]
    spark.createDataFrame(made, "recv_id LONG, recv_at TIMESTAMP, raw STRING").write.parquet(f"{scratch}/feed_frames.parquet")
    got = shown_drift(payload_schema_drift(spark, scratch))
    assert got == drift_by_hand([(at.date(), raw) for _, at, raw in dict.fromkeys(made)])
    assert got[second.date(), "a", "string"] == (1, "new_type") and got[second.date(), "new", "boolean"] == (1, "new_field")

    spark.createDataFrame([(raw,) for *_, raw in made], "raw STRING").write.text(f"{scratch}/lines")
    lines = shown_drift(payload_schema_drift(spark, scratch, f"{scratch}/lines"))
    today = next(iter(lines))[0]
    assert lines == drift_by_hand([(today, raw) for *_, raw in made])
