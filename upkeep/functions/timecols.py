"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

All grid work runs on whole seconds counted from the zone-less epoch, so no
result depends on the session time zone (``timestampdiff`` and ``date_trunc``
go through it and shift by an hour around daylight-saving changes).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

HOUR = 3600
DAY = 86400



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())

_SECONDS = T.DayTimeIntervalType(T.DayTimeIntervalType.SECOND, T.DayTimeIntervalType.SECOND)


def epoch_seconds_exact(ts: Column) -> Column:
    """Seconds since the epoch as ``decimal(18,6)``, exact to the microsecond.

    Up to 18 digits Spark computes with plain long values, which is much faster.
    """
    return (ts - _epoch()).cast(_SECONDS).cast(T.DecimalType(18, 6))


def floor_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.floor(epoch_seconds_exact(ts)).cast("long")


def ceil_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded up: the first whole second at or after ``ts``."""
    return F.ceil(epoch_seconds_exact(ts)).cast("long")


def micros(ts: Column) -> Column:
    """Microseconds since the epoch."""
    return (epoch_seconds_exact(ts) * F.lit(1000000)).cast("long")


def from_seconds(sec: Column) -> Column:
    """The ``timestamp_ntz`` of whole seconds since the epoch."""
    return F.timestamp_add("SECOND", sec, _epoch())


def hour_floor(sec: Column) -> Column:
    """Start of the clock hour holding a whole-second count."""
    return sec - F.pmod(sec, F.lit(HOUR))


def add_hours(ts: Column, hours) -> Column:
    """``ts`` plus a number of hours, on the zone-less axis."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", n, ts)


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact hours from ``earlier`` to ``later`` as a double."""
    return ((epoch_seconds_exact(later) - epoch_seconds_exact(earlier)) / F.lit(HOUR)).cast("double")


def is_midnight(ts: Column) -> Column:
    """True when the time of day is exactly 00:00:00."""
    return F.pmod(epoch_seconds_exact(ts), F.lit(DAY)) == 0
