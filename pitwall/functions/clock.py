"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert through the session time zone,
which shifts values that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(timestamp_col).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18, 6)")


def floor_to_minutes(timestamp_col: str, minutes: int) -> Column:
    """Round a timestamp down to the start of its hour-aligned tumbling window of ``minutes``."""
    window_index = F.floor(
        seconds_between(F.expr(_EPOCH), F.col(timestamp_col)) / (60 * minutes)
    ).cast("bigint")
    return F.expr(_EPOCH) + F.expr(f"INTERVAL {minutes} MINUTES") * window_index
