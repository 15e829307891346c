"""Map schedule columns to their bronze names, with one row per session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.cleaning import venue
from pitwall.functions.clock import day_of
from pitwall.schemas import SESSION


def result_details(schedule: DataFrame) -> DataFrame:
    """Select the event columns used to enrich results.

    ``year`` comes from the session date, so it differs from the season for a finale postponed to January.
    """
    return schedule.select(
        *SESSION,
        F.col("session_name").alias("mode"),
        F.year(day_of("session_date")).alias("year"),
        F.col("session_date").alias("date"),
        F.col("official_event_name").alias("officialeventname"),
        F.col("event_name").alias("eventname"),
        "country",
        "location",
    )


def lap_details(schedule: DataFrame) -> DataFrame:
    """Select the event columns used to enrich laps, which use the event date instead of the session date."""
    return schedule.select(
        *SESSION,
        "event_date",
        "event_name",
        F.col("location").alias("event_location"),
        F.col("country").alias("event_country"),
    )


def venues(schedule: DataFrame) -> DataFrame:
    """Return each session's ``venue`` (null if unknown), for comparing sessions held at the same location."""
    return schedule.select(*SESSION, venue().alias("venue"))
