"""Build the silver layer's feature snapshot tables from bronze.

Each table is partitioned by snapshot year. A run overwrites the requested years, clears any of them that no
longer have dates, and leaves other partitions untouched, so the requested years always match a full rebuild.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.calendar import (
    FIRST_SNAPSHOT_YEAR,
    SnapshotCalendar,
    days_by_year,
    snapshot_days,
)
from pitwall.features.snapshots import (
    lifetime_snapshots,
    point_in_time_snapshots,
    build_team_snapshots,
)
from pitwall.functions.clock import day_of
from pitwall.functions.statistics import RESULT_INPUT_COLUMNS
from pitwall.operators.event_details import result_details
from pitwall.operators.joins import without_keys
from pitwall.plans.merge import merging
from pitwall.sources.lake import (
    BRONZE,
    LIFETIME_FEATURES,
    POINT_IN_TIME_FEATURES,
    RESULTS,
    SILVER,
    TEAM_FEATURES,
    Lake,
)
from pitwall.sources.scratch import Scratch

log = logging.getLogger(__name__)


def build_lifetime_table(
    lake: Lake, first_year: int = FIRST_SNAPSHOT_YEAR, last_year: int | None = None
) -> DataFrame:
    """Write every driver's lifetime statistics for every session date and return the table."""
    return _build_snapshot_table(
        lake,
        LIFETIME_FEATURES,
        lifetime_snapshots,
        snapshot_days,
        _year_range(lake, first_year, last_year),
    )


def rebuild_lifetime_years(
    lake: Lake, first_year: int, last_year: int | None = None
) -> DataFrame:
    """Rebuild one year or a range of years of the lifetime table and return the table.

    Each year includes all the dates that bronze assigns to it, so rebuilding a range produces the same
    rows as rebuilding its years individually.
    """
    years = _year_range(
        lake, first_year, first_year if last_year is None else last_year
    )
    return _build_snapshot_table(
        lake, LIFETIME_FEATURES, lifetime_snapshots, days_by_year, years
    )


def build_point_in_time_table(
    lake: Lake, first_year: int = FIRST_SNAPSHOT_YEAR, last_year: int | None = None
) -> DataFrame:
    """Write every driver's statistics as of each session date and return the table."""
    years = _year_range(lake, first_year, last_year)
    return _build_snapshot_table(
        lake, POINT_IN_TIME_FEATURES, point_in_time_snapshots, snapshot_days, years
    )


def refresh_point_in_time(
    lake: Lake, landed: DataFrame, schedule: DataFrame
) -> date | None:
    """Merge landed results into bronze and recompute the point-in-time table from the earliest changed date.

    Returns that date, or None if no dated rows were added or removed. Bronze is updated last, so a retry
    after a failure at any point detects the same changes.
    """
    bronze = lake.table(BRONZE, RESULTS)
    if not lake.table(SILVER, POINT_IN_TIME_FEATURES).exists():
        build_point_in_time_table(lake)
    with merging(bronze, landed, result_details(schedule)) as merge:
        changed_dates = merge.removed().select("date").union(merge.added.select("date"))
        start_date = changed_dates.agg(F.min(day_of("date"))).first()[0]
        if start_date is not None:
            old_results = _read_results(lake, "driverid")
            merged_results = without_keys(old_results, merge.sessions).unionByName(
                merge.added, allowMissingColumns=True
            )
            with Scratch(lake.spark, "catch-up") as scratch:
                _rewrite_since(
                    lake,
                    start_date,
                    old_results,
                    scratch.pin(
                        merged_results.select("driverid", "date", *RESULT_INPUT_COLUMNS)
                    ),
                )
    return start_date


def build_team_table(lake: Lake) -> DataFrame:
    """Write every team's statistics as of each of its session dates and return the table."""
    results = _read_results(lake, "teamid")
    table = lake.table(SILVER, TEAM_FEATURES)
    existing_years = table.partition_values()
    table.write(build_team_snapshots(results))
    if existing_years:
        years = (
            results.filter("teamid IS NOT NULL")
            .select(F.year(day_of("date")))
            .distinct()
            .collect()
        )
        table.clear(existing_years - {year for (year,) in years})
    return table.read()


def read_latest_snapshot(lake: Lake, table_name: str = LIFETIME_FEATURES) -> DataFrame:
    """Return a table's rows for the latest snapshot date in bronze, scanning only that year's partition."""
    days = snapshot_days(_read_results(lake, "driverid"))
    latest_date, year = days.agg(
        F.max("date_ref"), F.max_by("year_ref", "date_ref")
    ).first()
    return lake.read(SILVER, table_name).filter(
        (F.col("date_ref") == F.lit(latest_date)) & (F.col("year_ref") == F.lit(year))
    )


def summarise_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compute control totals per snapshot date, to show which years a rebuild changed."""
    return snapshots.groupBy("year_ref", "date_ref").agg(
        F.count("*").alias("drivers"),
        F.sum("total_sessions").alias("sessions_sum"),
        F.sum("total_points").alias("points_sum"),
    )


def _read_results(lake: Lake, entity_column: str) -> DataFrame:
    return lake.table(BRONZE, RESULTS).require(
        entity_column, "date", *RESULT_INPUT_COLUMNS
    )


def _year_range(lake: Lake, first_year: int, last_year: int | None) -> range:
    return range(
        first_year,
        (last_year or lake.spark.sql("VALUES year(current_date())").first()[0]) + 1,
    )


def _build_snapshot_table(
    lake: Lake,
    table_name: str,
    build_snapshots: Callable,
    get_days: Callable,
    years: range,
) -> DataFrame:
    results = _read_results(lake, "driverid")
    table = lake.table(SILVER, table_name)
    calendar = SnapshotCalendar.of(get_days(results, years.start, years.stop - 1))
    table.write(build_snapshots(results, calendar), arranged=True)
    table.clear(_find_empty_years(years, calendar))
    return table.read()


def _find_empty_years(years: range, calendar: SnapshotCalendar) -> list[int]:
    empty_years = sorted(set(years) - {year.number for year in calendar.years})
    for year in empty_years:
        log.warning(
            "Bronze has no session days in %d, so that year has no snapshots", year
        )
    return empty_years


def _rewrite_since(
    lake: Lake, start_date: date, old_results: DataFrame, merged_results: DataFrame
) -> None:
    """Rewrite snapshots from ``start_date`` onwards.

    A year that starts before that date keeps its earlier rows. Later years are overwritten without being read.
    """
    table = lake.table(SILVER, POINT_IN_TIME_FEATURES)
    calendar = SnapshotCalendar.of(snapshot_days(merged_results))
    needs_rewrite = F.col("date_ref") >= start_date
    year_starts_earlier = F.col("year_ref").isin(
        [year.number for year in calendar.years if year.first < start_date]
    )

    stale_calendar = SnapshotCalendar.of(
        snapshot_days(old_results)
        .unionByName(calendar.days)
        .filter(needs_rewrite & year_starts_earlier)
    )
    if stale_calendar.years:
        table.replace(
            stale_calendar.days,
            point_in_time_snapshots(
                merged_results,
                calendar.days.filter(needs_rewrite & year_starts_earlier),
            ),
        )
    table.write(
        point_in_time_snapshots(
            merged_results, calendar.days.filter(~year_starts_earlier)
        ),
        arranged=True,
    )
    table.clear(
        _find_empty_years(_year_range(lake, FIRST_SNAPSHOT_YEAR, None), calendar)
    )
