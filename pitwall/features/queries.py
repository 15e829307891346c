"""Queries that compute feature tables from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.features import calendar, careers, form, snapshots
from pitwall.schemas import SEASON_KEY
from pitwall.sources.inputs import Inputs


def career_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 42 statistics for each driver's whole career, sorted by driver id with nulls first.

    Covers starts, finishes, wins, points, podiums, grid positions and positions gained, both overall and for
    races and sprints separately. Rows are not deduplicated. See ``pitwall.functions.statistics`` for definitions.
    """
    return careers.compute_statistics(
        Inputs(spark, data_dir).results(), "driverid"
    ).orderBy("driverid")


def latest_career_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the lifetime table, computed directly from bronze and sorted by driver.

    This avoids building the full table when a model only needs current features.
    """
    results = Inputs(spark, data_dir).results()
    return snapshots.build_career_snapshot(
        results, calendar.latest_snapshot_date(results)
    )


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 42 statistics per series, season and driver.

    A driver's season counts sum to their career counts, except for ``seasons_count``: it counts calendar
    years, so it is 2 for a season whose finale was postponed to January.
    """
    return careers.compute_statistics(
        Inputs(spark, data_dir).results(), *SEASON_KEY, "driverid"
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot days by year.

    Includes every day since 2001 on which any series held a session, with its session count and
    sequence number within the year.
    """
    return calendar.describe_calendar(Inputs(spark, data_dir).results())


def trailing_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 42 statistics per active driver over a rolling 365-day window ending on each session day.

    Unlike career totals, these exclude older results and so measure current form. A driver with no
    results in the window has no row for that day.
    """
    results = Inputs(spark, data_dir).results()
    return snapshots.trailing_snapshots(results, calendar.snapshot_days(results)).drop(
        "year_ref"
    )


def recent_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race entry with its driver's form over their previous five races.

    Covers points, mean finish, mean positions gained, finishes and days since the last race. Races in any
    series are included, but only if they started strictly earlier.
    """
    return form.compute_recent_form(Inputs(spark, data_dir).results())


def circuit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race entry with its driver's and team's prior record at that circuit.

    Covers starts, wins and mean finish at the same location in any series, on strictly earlier days.
    """
    return form.compute_circuit_history(Inputs(spark, data_dir).results())


def pre_race_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed race entry with its driver's career statistics as of the day before the race.

    This is the serving-time lookup: the features available to a model for each entry in a new race.
    Entries with no history get zero counts.
    """
    inputs = Inputs(spark, data_dir)
    return form.get_pre_race_statistics(
        inputs.landed_results(), inputs.schedule(), inputs.results()
    )
