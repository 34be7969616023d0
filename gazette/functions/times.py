"""Arithmetic on zone-free times (``TIMESTAMP_NTZ``) that never passes through the session's time zone.

Functions that take a ``TIMESTAMP`` convert a zone-free time first, which moves hours
that a daylight-saving change skips. Intervals between zone-free times do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_second(ts: Column) -> Column:
    """The time cut down to the second."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), ts) % 1)


def whole_hour(ts: Column) -> Column:
    """The time cut down to the hour."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.extract(F.lit("MINUTE"), ts), F.extract(F.lit("SECOND"), ts))


def epoch_second(ts: Column) -> Column:
    """Whole seconds from 1970 to a time in UTC."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (whole_second(ts) - start).cast("interval second").cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a time in UTC."""
    return epoch_second(ts) * 1_000_000 + (F.extract(F.lit("SECOND"), ts) % 1 * 1_000_000).cast("bigint")


def second_text(ts: Column) -> Column:
    """The time as 'YYYY-MM-DD HH:MM:SS'."""
    return whole_second(ts).cast("string")
