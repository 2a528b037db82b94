"""Timestamp arithmetic on epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned window of length ``seconds`` that contains ``timestamp``."""
    return F.call_function(
        "div",
        F.unix_micros(floor_time(timestamp, seconds)),
        F.lit(seconds * MICROS_PER_SECOND),
    )


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned tumbling window."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def shift_time(timestamp: Column | str, micros: int) -> Column:
    """Shift ``timestamp`` by the given number of microseconds."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))
