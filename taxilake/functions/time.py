"""Time arithmetic on wall-clock (``timestamp_ntz``) columns.

All helpers work on the wall-clock value itself, so results do not depend on the
session time zone or on daylight-saving shifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time."""
    return F.expr(f"timestampdiff(SECOND, {EPOCH_NTZ}, {_sql(ts)})")


def epoch_millis(ts) -> Column:
    """Milliseconds of a wall-clock time read as UTC (what a producer sends)."""
    return F.expr(f"timestampdiff(MILLISECOND, {EPOCH_NTZ}, {_sql(ts)})")


def wall_clock_from_millis(ms) -> Column:
    """Epoch milliseconds to the UTC wall-clock time, as ``timestamp_ntz``."""
    return F.expr(f"timestampadd(MILLISECOND, {_sql(ms)}, {EPOCH_NTZ})")


def instant_from_millis(ms) -> Column:
    """Epoch milliseconds to an instant (``timestamp``), the stream event time."""
    return F.timestamp_millis(_col(ms))


def duration_minutes(pickup, dropoff) -> Column:
    """Minute boundaries crossed between two times (00:00:59 -> 00:01:00 is 1).

    Both ends are cut down to the minute first; a dropoff before the pickup
    gives a negative count and a null end gives null.
    """
    p, d = epoch_seconds(pickup), epoch_seconds(dropoff)
    return (F.floor(d / 60) - F.floor(p / 60)).cast("bigint")


def duration_hours(pickup, dropoff) -> Column:
    """Fractional hours between two times, from whole seconds."""
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)) / F.lit(3600.0)


def month_start(ts) -> Column:
    """First day of the month of a time, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (wall-clock, microsecond exact)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {_sql(earlier)}, {_sql(later)})")
    return micros / F.lit(3_600_000_000.0)


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def hours_since(later: Column, earlier: str) -> Column:
    """Fractional hours from the ``earlier`` column to a ``later`` wall-clock value."""
    micros = F.timestamp_diff("MICROSECOND", F.col(earlier), later)
    return micros / F.lit(3_600_000_000.0)
