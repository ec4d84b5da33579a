"""Stored-table jobs, conformance and layouts, checked against plain Python over the same rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tradewind.plans import records as RJ

COLS = ["window_start", "window_end", "symbol", "avg_price", "total_volume", "created_at"]


def rows_of(df):
    return [tuple(r[c] for c in COLS) for r in df.collect()]


def low(x):
    """Sort key with None lowest."""
    return (x is not None, x)


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored(base):
    return [tuple(r[c] for c in COLS) for r in pq.read_table(f"{base}/stock_metrics.parquet").to_pylist()]


def test_conform_metrics_job_covers_every_flagship_row(spark, sf):
    conformed = RJ.conform_metrics(spark, sf)
    flagship = RJ.trade_metrics(spark, sf)
    assert conformed.count() == flagship.count()
    fits = conformed.where(F.col("reason").isNull() & F.col("avg_price").isNotNull())
    for r in fits.collect():
        shortest = Decimal(repr(r.avg_price))
        assert r.stored_avg_price == shortest.quantize(Decimal("1E-8"), rounding=ROUND_HALF_UP)
