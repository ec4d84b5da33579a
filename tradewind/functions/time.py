"""Time conversions that do not depend on the session time zone.

All arithmetic runs on microseconds since the Unix epoch, so hour and day
buckets and zone-less wall times are UTC whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range of timestamps that years 1 to 9999 allow.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

MICROS_PER_SECOND = 1_000_000
_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_millis_to_timestamp(millis: Column, lo: int = MIN_EPOCH_MS, hi: int = MAX_EPOCH_MS) -> Column:
    """Exact conversion of epoch milliseconds to TIMESTAMP; NULL outside ``[lo, hi]``.

    Callers can narrow the range to refuse implausible trade times.
    """
    return F.when(millis.between(F.lit(lo), F.lit(hi)), F.timestamp_millis(millis))


def floor_timestamp(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND)))


def utc_hour(ts: Column) -> Column:
    return floor_timestamp(ts, 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(ts) / F.lit(86400 * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def to_utc_wall_time(ts: Column) -> Column:
    """Instant as TIMESTAMP_NTZ holding its UTC wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_NTZ_EPOCH))


def from_utc_wall_time(ntz: Column) -> Column:
    """TIMESTAMP_NTZ read as UTC wall time, back to an instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), ntz))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in (fractional) seconds, for instants."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def millis_between(start: Column, end: Column) -> Column:
    """``end - start`` in (fractional) milliseconds, for instants."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000.0)



def ntz_literal(wall_time) -> Column:
    """A TIMESTAMP_NTZ literal holding ``wall_time`` (a naive datetime, read as wall time) exactly."""
    return F.expr(f"TIMESTAMP_NTZ'{wall_time.replace(tzinfo=None).isoformat(sep=' ')}'")


def instant_literal(utc_wall_time) -> Column:
    """A TIMESTAMP literal for the instant whose UTC wall time is ``utc_wall_time``."""
    return from_utc_wall_time(ntz_literal(utc_wall_time))
