"""Slow, obviously-correct Python versions of the decoding and aggregation rules.

The Spark jobs are checked against these on whole tables: a frame or record
is decoded here with the standard library's JSON parser, one row at a time.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class _Invalid(ValueError):
    pass


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise _Invalid(name)


def strict_object(text):
    """The parsed object when ``text`` is exactly one strict JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text, object_pairs_hook=_no_duplicate_keys, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value if isinstance(value, dict) else None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def as_double(v):
    return float(v) if is_number(v) else None


def as_millis(v):
    if isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX:
        if MIN_EPOCH_MS <= v <= MAX_EPOCH_MS:
            return v
    return None


def trade(elem):
    """(symbol, price, volume, epoch_ms) of one ``data`` element; all None for a non-object."""
    if not isinstance(elem, dict):
        return (None, None, None, None)
    s = elem.get("s")
    return (
        s if isinstance(s, str) else None,
        as_double(elem.get("p")),
        as_double(elem.get("v")),
        as_millis(elem.get("t")),
    )


def classify(raw):
    """(outcome, routing_key, data list or None) of one landed frame."""
    doc = strict_object(raw)
    if doc is None:
        return ("rejected", None, None)
    kind = doc.get("type")
    if kind == "ping":
        return ("heartbeat", None, None)
    if kind != "trade":
        return ("ignored", None, None)
    if "data" in doc:
        data = doc["data"]
        if not isinstance(data, list) or not data or not isinstance(data[0], dict):
            return ("rejected", None, None)
        if "s" in data[0] and data[0]["s"] is not None and not isinstance(data[0]["s"], str):
            return ("rejected", None, None)
        s = data[0].get("s")
        return ("admitted", s if isinstance(s, str) and s != "" else None, data)
    return ("admitted", None, None)


def record_data(value: bytes | None):
    """The ``data`` list of a topic record's value, or None when the record yields no trades."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    doc = strict_object(text)
    if doc is None:
        return None
    data = doc.get("data")
    return data if isinstance(data, list) else None


def window_metrics(trades, length_ms=60_000):
    """{(window_start_ms, symbol): (avg_price, total_volume)} of (symbol, price, volume, epoch_ms) trades."""
    acc = defaultdict(lambda: [0.0, 0, 0.0, 0])
    for s, p, v, t in trades:
        if t is None:
            continue
        a = acc[(t - t % length_ms, s)]
        if p is not None:
            a[0] += p
            a[1] += 1
        if v is not None:
            a[2] += v
            a[3] += 1
    return {k: (a[0] / a[1] if a[1] else None, a[2] if a[3] else None) for k, a in acc.items()}


def same(got, want):
    """True if two dicts of tuples are equal, doubles up to the order in which they were summed."""
    near = lambda a, b: math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
    return got.keys() == want.keys() and all(all(near(a, b) for a, b in zip(got[k], want[k], strict=True)) for k in want)
