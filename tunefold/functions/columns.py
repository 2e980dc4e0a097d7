"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation.  Dates and clock times are derived from the absolute instant, never from the
session time zone, so a job gives the same UTC days on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hhmm(ts: Column | str) -> Column:
    """UTC clock time of a timestamp as ``HHmm`` text, e.g. ``'0500'``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    second_of_day = F.pmod(F.unix_seconds(ts), F.lit(86_400))
    return F.format_string("%02d%02d", (second_of_day / 3600).cast("int"),
                           ((second_of_day % 3600) / 60).cast("int"))


def utc_stamp(ts: Column | str) -> Column:
    """UTC ``yyyyMMddHHmm`` text of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), utc_hhmm(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.unix_seconds(ts) - F.pmod(F.unix_seconds(ts), F.lit(3600)))


def non_empty(c: Column | str) -> Column:
    """True when a string is neither null nor empty."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.length(c) > 0)


def split_bucket(key: Column | str, seed: int = 123, buckets: int = 10_000) -> Column:
    """Repeatable hash bucket of a key: the first 8 hex digits of ``md5('<seed>:<key>')``
    read as an unsigned integer, modulo ``buckets``.

    It depends only on the key, so a split built on it does not change with the
    partitioning or the row order, unlike ``randomSplit``.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def newest(order: Sequence[str]) -> Column:
    """The greatest row of a group by the columns in ``order``, as a struct.

    Struct comparison is lexicographic with nulls lowest, which is exactly "largest run
    first, then the larger value of each further column".  It is an ordinary aggregate,
    so Spark combines it map-side and a hot key never gathers in one task.
    """
    return F.max(F.struct(*[F.col(c) for c in order]))
