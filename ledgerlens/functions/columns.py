"""Scalar Column expressions. All run inside the JVM and whole-stage codegen."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block time as exported: zone-less UTC text such as "2022/01/04, 03:15:36".
BLOCK_TIME_FORMAT = "yyyy/MM/dd, HH:mm:ss"


def parse_block_time(col: Column | str) -> Column:
    """Block time text to a UTC timestamp, or NULL unless it is exactly the export format.

    Spark's parser is strict: padding, ISO text, bare epoch digits and impossible dates such
    as February 31 give NULL instead of failing the job. A fixed "+0000" suffix makes the
    result independent of the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(
        F.concat(c, F.lit(" +0000")), F.lit(BLOCK_TIME_FORMAT + " Z")
    )


def fold_case(col: Column | str) -> Column:
    """Lower-case an address, coin or hash; addresses arrive in either case. No trimming."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since the epoch of a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c)


def mean_gap_seconds(t: Column) -> Column:
    """Mean whole seconds between consecutive values of ``t`` (epoch seconds) in a group.

    Sorted consecutive differences telescope, so their mean is (max - min) / (n - 1); it is
    rounded down, and a group of fewer than two times gives 0. This is an algebraic aggregate:
    it needs no sort, window or per-group buffer, and partial aggregation absorbs hot keys.
    """
    n = F.count(t)
    return (
        F.when(n >= 2, F.floor((F.max(t) - F.min(t)) / (n - 1)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def zero_if_null(c: Column) -> Column:
    """0 where an aggregate found nothing to aggregate."""
    return F.coalesce(c, F.lit(0))


def seeded_hash(seed: str, col: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed`` followed by the value: a reproducible sampling order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(F.concat(F.lit(seed), c))


def utc_datetime(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """An instant read as UTC: 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM[:SS]' or a datetime (a naive one
    is taken as UTC)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def utc_instant(value: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp literal of ``utc_datetime``, independent of the session time zone."""
    return F.lit(utc_datetime(value))


def block_time_text(value: str | _dt.datetime | _dt.date) -> str:
    """``utc_datetime`` written as block times are, in whole seconds."""
    t = utc_datetime(value)
    return f"{t.year:04d}/{t:%m/%d, %H:%M:%S}"
