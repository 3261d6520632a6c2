"""Time helpers for TIMESTAMP_NTZ columns.

They use only calendar fields (day number, hour, minute, second), so results
never depend on the session time zone or on daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, dropping the fraction."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))
    )


def seconds_crossed(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (10:00:00.9 -> 10:00:01.1 is 1)."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("long")


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def hour_of(ts: Column) -> Column:
    """The NTZ timestamp truncated to its hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
