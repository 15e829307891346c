"""Column expressions for classifying laps in timing data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``trackstatus`` holds one digit for each state that the track was in during the lap.
TRACK_CLEAR = "1"
SAFETY_CAR = "4"
RED_FLAG = "5"
VIRTUAL_SAFETY_CAR = "67"

SECTORS = ["sector1_ms", "sector2_ms", "sector3_ms"]


def is_valid() -> Column:
    """Check whether the lap has a positive time that the stewards did not delete."""
    return (F.col("lap_time_ms") > 0) & ~F.col("deleted").eqNullSafe(True)


def is_racing() -> Column:
    """Check whether the track was clear for the whole lap and the car stayed out of the pit lane. Never null."""
    on_track = F.col("pit_in_ms").isNull() & F.col("pit_out_ms").isNull()
    return on_track & F.col("trackstatus").eqNullSafe(TRACK_CLEAR)


def is_clean() -> Column:
    """Check whether the lap reflects true pace: a valid racing lap other than lap 1 (the standing start)."""
    return is_valid() & is_racing() & (F.col("lapnumber") > 1)


def valid_time() -> Column:
    """Return ``valid_ms``: the lap time for valid laps, otherwise null."""
    return F.when(is_valid(), F.col("lap_time_ms")).alias("valid_ms")


def clean_time() -> Column:
    """Return ``clean_ms``: the lap time for clean laps, otherwise null."""
    return F.when(is_clean(), F.col("lap_time_ms")).alias("clean_ms")


def pitted() -> Column:
    """Return ``pitted``: whether the car entered the pit lane at the end of the lap."""
    return F.col("pit_in_ms").isNotNull().alias("pitted")


def sectors_disagree() -> Column:
    """Flag timed laps whose three sector times are all present but do not sum to the lap time. Never null."""
    sector_sum = F.expr(
        " + ".join(f"CAST({sector} AS DECIMAL(20, 0))" for sector in SECTORS)
    )
    return (
        (F.col("lap_time_ms") > 0) & (sector_sum != F.col("lap_time_ms"))
    ).eqNullSafe(True)
