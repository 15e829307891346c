"""The feature snapshot calendar: every day with a session in any series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import day_of
from pitwall.schemas import SESSION
from pitwall.sources.scratch import pinned

# Snapshots start in this year. Earlier results still count towards the features.
FIRST_SNAPSHOT_YEAR = 2001


@dataclass(frozen=True)
class SnapshotCalendar:
    """Materialized snapshot ``days`` and sorted summaries of their ``years`` (number, days, first, last)."""

    days: DataFrame
    years: list[Row]

    @classmethod
    def of(cls, days: DataFrame | SnapshotCalendar) -> SnapshotCalendar:
        """Build a calendar from ``date_ref`` and ``year_ref`` columns, or return an existing calendar as is."""
        if isinstance(days, SnapshotCalendar):
            return days
        days = pinned(days, "calendar")
        agg_exprs = [
            F.count("*").alias("days"),
            F.min("date_ref").alias("first"),
            F.max("date_ref").alias("last"),
        ]
        return cls(
            days,
            sorted(
                days.groupBy(F.col("year_ref").alias("number"))
                .agg(*agg_exprs)
                .collect()
            ),
        )


def in_snapshot_years(
    first_year: int = FIRST_SNAPSHOT_YEAR, last_year: int | None = None
) -> Column:
    """Return a predicate for dated results in the year range. ``last_year`` defaults to the current year."""
    end_year = F.year(F.current_date()) if last_year is None else last_year
    return F.col("year").between(first_year, end_year) & F.col("date").isNotNull()


def days_by_year(
    results: DataFrame,
    first_year: int = FIRST_SNAPSHOT_YEAR,
    last_year: int | None = None,
) -> DataFrame:
    """Return the distinct pairs of year (``year_ref``) and session day (``date_ref``)."""
    filtered = results.filter(in_snapshot_years(first_year, last_year))
    return filtered.select(
        F.col("year").cast("int").alias("year_ref"), day_of("date").alias("date_ref")
    ).distinct()


def snapshot_days(
    results: DataFrame,
    first_year: int = FIRST_SNAPSHOT_YEAR,
    last_year: int | None = None,
) -> DataFrame:
    """Return one row per session day. A day that appears under several years is assigned to the earliest."""
    filtered = results.filter(in_snapshot_years(first_year, last_year))
    return filtered.groupBy(day_of("date").alias("date_ref")).agg(
        F.min("year").cast("int").alias("year_ref")
    )


def latest_snapshot_date(results: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery, which is null if there is none."""
    return results.filter(in_snapshot_years()).agg(F.max(day_of("date"))).scalar()


def describe_calendar(
    results: DataFrame,
    first_year: int = FIRST_SNAPSHOT_YEAR,
    last_year: int | None = None,
) -> DataFrame:
    """Return the sorted snapshot days, each with its session count and sequence number within the year."""
    daily_counts = (
        results.filter(in_snapshot_years(first_year, last_year))
        .groupBy("year", day_of("date").alias("dt_ref"))
        .agg(F.count_distinct(*SESSION).alias("sessions"))
    )
    return daily_counts.select(
        "year",
        "dt_ref",
        F.col("dt_ref").cast("string").alias("dt_text"),
        "sessions",
        F.row_number()
        .over(Window.partitionBy("year").orderBy("dt_ref"))
        .alias("day_number"),
    ).orderBy("year", "dt_ref")
