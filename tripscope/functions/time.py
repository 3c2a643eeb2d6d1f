"""Wall-clock date arithmetic that never consults the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def calendar_parts(ts: Column) -> dict[str, Column]:
    """Month (1-12), day of month (1-31) and hour (0-23) of a wall-clock time."""
    return {
        "month": F.month(ts).cast("long"),
        "day": F.dayofmonth(ts).cast("long"),
        "hour": F.hour(ts).cast("long"),
    }


def duration_seconds(start: Column, end: Column) -> Column:
    """Signed seconds from ``start`` to ``end``, microseconds kept.

    Both are ``timestamp_ntz`` values, so the difference is pure wall-clock
    arithmetic: a daylight-saving change does not alter it.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``.

    Counting microseconds from the epoch is independent of the session time
    zone, unlike a plain cast.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
