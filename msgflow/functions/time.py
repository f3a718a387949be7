"""Time arithmetic on timestamp columns (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``: fractions are dropped
    from each epoch value first, so 00.9 -> 01.1 gives 1."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` (microsecond precision) as a double."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_SECOND))


def seconds_text(micros: Column) -> Column:
    """A microsecond count printed as seconds with exactly six decimals ('4.000000')."""
    return (micros.cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(20,6)").cast("string")


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday (as a date) that starts the Monday-to-Sunday week of ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
