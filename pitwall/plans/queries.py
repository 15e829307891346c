"""The lake's batch jobs, exposed as queries over a folder of input tables.

Queries that write data create a fresh lake under the shared checkpoint folder and read their output
back from it. To run against a persistent lake, call the underlying job directly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features.calendar import FIRST_SNAPSHOT_YEAR
from pitwall.functions.cleaning import nan_to_null
from pitwall.operators import requests, staged_files
from pitwall.operators.season_walk import DEFAULT_SEASONS, SessionSelection
from pitwall.plans import (
    archive,
    careers,
    collect,
    export,
    maintenance,
    merge,
    publish,
    refresh,
    repair,
    session_files,
    silver,
    validate,
)
from pitwall.quality.laps import laps_manifest
from pitwall.schemas import LAP_DETAILS, RESULT_DETAILS, SESSION
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import (
    BRONZE,
    LANDED_LAPS,
    LANDED_RESULTS,
    POINT_IN_TIME_FEATURES,
    SILVER,
    Lake,
)

DEFAULT_INSTANT = datetime(2024, 7, 1)


def _lake_with_results(inputs: Inputs) -> Lake:
    """Create a fresh lake whose bronze table is seeded with a copy of the stored results."""
    return merge.import_results(Lake.fresh(inputs), inputs.results())


def _lake_with_input_as_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a fresh lake that uses the input folder as its bronze layer, for jobs that only read bronze."""
    return Lake.fresh(Inputs(spark, data_dir), layers={BRONZE: data_dir})


def collect_results(
    spark: SparkSession, data_dir: str, selection: SessionSelection = SessionSelection()
) -> DataFrame:
    """Stage the latest race and sprint results of each season, enriched with event details.

    Each season is scanned from round 1, race before sprint, stopping at the first race that is
    unscheduled or has no rows. Returns the staging table: every row of each collected session's
    highest-numbered delivery, including duplicates.
    """
    inputs = Inputs(spark, data_dir)
    return collect.stage_results(
        Lake.fresh(inputs), inputs.landed_results(), inputs.schedule(), selection
    )


def collect_laps(
    spark: SparkSession, data_dir: str, selection: SessionSelection = SessionSelection()
) -> DataFrame:
    """Stage the latest lap timing of each season, enriched with event details, skipping unreadable files.

    Seasons are scanned as for results, and sessions that could not be collected are reported. Returns the
    laps staging table, where ``event_date`` is the date of the race weekend rather than the session.
    """
    inputs = Inputs(spark, data_dir)
    return collect.stage_laps(
        Lake.fresh(inputs),
        inputs.landed_laps(tolerant=True),
        inputs.schedule(),
        selection,
    )


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued collector requests and list the staged sessions with their request counts.

    Each request has its own series, seasons and mode order. They are processed as one batch, so a session
    is staged once however many requests include it. Requests that specify no season are reported.
    """
    inputs = Inputs(spark, data_dir)
    return collect.process_requests(
        Lake.fresh(inputs),
        inputs.requests(),
        inputs.landed_results(),
        inputs.schedule(),
    )


def requested_session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every candidate session and file name for each collector request, in scan order.

    This is the backfill work list before any session data is read: rounds 1 to 29 of each season, in
    each mode, whether or not the session exists.
    """
    return requests.build_session_grid(Inputs(spark, data_dir).requests())


def season_cutoff_by_mode_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff for each collector request and season, and what is collected before it.

    Only a missing race ends a season. A request that scans sprints first therefore collects the sprint
    of the cutoff round, and a request that excludes races has no cutoff.
    """
    inputs = Inputs(spark, data_dir)
    return requests.season_cutoffs(
        inputs.requests(), inputs.landed_results(), inputs.schedule()
    )


def staging_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the staging folders, with their sizes and sessions.

    Returns one row per file, describing its latest write. Hidden, empty and unrecognised files are
    included, and file content is not opened.
    """
    return staged_files.build_file_inventory(Inputs(spark, data_dir).file_writes())


def publish_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results folder of every series and return each staged file's final location.

    Files are copied unchanged under the same name, regardless of content, and subfolders are skipped.
    Sizes and hashes are computed at the final location, so they verify the copy.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(inputs)
    publish.publish_files(lake, inputs.file_writes(), destination=lake.root)
    return publish.locate_files(lake, inputs.file_writes(), destination=lake.root)


def quarantine_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each results and laps file as a whole, and return the status of every write.

    The status is misnamed, unreadable, empty, loaded or superseded. A rejected write goes to a quarantine
    table and never replaces an older valid write of the same file.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(inputs)
    session_files.admit_files(lake, inputs.file_writes())
    return session_files.admission_outcomes(lake)


def bronze_from_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-session results files into one bronze table, handling schema drift.

    The files differ in column case, numeric types and timestamp units, and some have missing or extra
    columns. The session is parsed from the file name. Unreadable and misnamed files are reported.
    """
    inputs = Inputs(spark, data_dir)
    bronze = session_files.load_result_files(Lake.fresh(inputs), inputs.file_writes())
    car_columns = [
        "drivernumber",
        "driverid",
        "teamid",
        "teamcolor",
        "position",
        "gridposition",
        "points",
        "status",
        "laps",
    ]
    return bronze.select(*SESSION, *car_columns, *RESULT_DETAILS.names)


def laps_from_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-session laps files into one bronze table, skipping corrupt files.

    The rows have no session key, so it is parsed from the file name. Lap times are converted from
    nanoseconds to whole milliseconds.
    """
    inputs = Inputs(spark, data_dir)
    bronze = session_files.load_lap_files(Lake.fresh(inputs), inputs.file_writes())
    return bronze.select(
        *SESSION, "driverid", "lapnumber", "lap_time_ms", "compound", *LAP_DETAILS.names
    )


def export_result_files(
    spark: SparkSession, data_dir: str, selection: SessionSelection = SessionSelection()
) -> DataFrame:
    """Collect results and export one Parquet file per session, for tools that expect that layout.

    Returns one row per file, with the delivery and row count read back from it, or its error.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(inputs)
    staged = collect.stage_results(
        lake, inputs.landed_results(), inputs.schedule(), selection
    )
    return export.export_manifest(
        export.export_files(lake, export.as_result_files(staged), lake.root), lake.root
    )


def export_lap_files(
    spark: SparkSession, data_dir: str, selection: SessionSelection = SessionSelection()
) -> DataFrame:
    """Collect lap timing and export one Parquet file per session to its series' ``laps`` folder.

    Returns one row per file, with the delivery and row count read back from it, or its error.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(inputs)
    staged = collect.stage_laps(
        lake, inputs.landed_laps(tolerant=True), inputs.schedule(), selection
    )
    return export.export_manifest(
        export.export_files(lake, export.as_lap_files(staged), lake.root), lake.root
    )


def validate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed results and list them with their rejection reasons.

    A row is invalid if its session is unscheduled, its driver is missing or assigned to two cars, a value
    is NaN, a position is out of range, or its points are negative. Duplicate rows are allowed.
    """
    inputs = Inputs(spark, data_dir)
    return validate.quarantine_results(
        Lake.fresh(inputs), inputs.unchecked_results(), inputs.schedule()
    )


def refresh_current_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refresh cycle over the stored results and return the full updated bronze table.

    The current season is the year of the feed's latest arrival. Its sessions are collected into
    staging, then upserted into bronze, replacing a stored session only with a strictly newer delivery.
    """
    inputs = Inputs(spark, data_dir)
    lake = _lake_with_results(inputs)
    return nan_to_null(
        refresh.refresh_results(lake, inputs.landed_results(), inputs.schedule())
    )


def refresh_current_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refresh cycle for lap timing, loading bronze through the same pipeline as results.

    Returns one row per session of the updated bronze laps table, with its size and event.
    """
    inputs = Inputs(spark, data_dir)
    return laps_manifest(
        refresh.refresh_laps(
            Lake.fresh(inputs), inputs.landed_laps(tolerant=True), inputs.schedule()
        )
    )


def merge_corrected_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed session into the stored results and return each session's merge outcome.

    A newer delivery replaces the entire session, so a car omitted from a correction is deleted. The
    outcome is inserted, replaced, stale, unscheduled or untouched.
    """
    inputs = Inputs(spark, data_dir)
    return merge.merge_landed_results(
        _lake_with_results(inputs), inputs.landed_results(), inputs.schedule()
    )


def restamp_event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the event details of the stored results with the schedule and count the changes.

    Bronze holds a denormalised copy of each session's name, date and venue, which goes stale when the
    schedule is edited. Returns one row per session and changed field.
    """
    inputs = Inputs(spark, data_dir)
    return maintenance.sync_event_details(_lake_with_results(inputs), inputs.schedule())


def lifetime_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of every driver's lifetime statistics for every session date.

    The date is only a label: a driver has the same values on every date from 2001 onwards, even before
    their debut. The table therefore leaks future data and is unsuitable for model training.
    """
    return silver.build_lifetime_table(
        _lake_with_input_as_bronze(spark, data_dir)
    ).drop("year_ref")


def point_in_time_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of every driver's statistics as of each session date, without data leakage.

    Each row covers results up to and including its date. Drivers appear from their debut onwards, and
    their last values are forward-filled after they retire.
    """
    return silver.build_point_in_time_table(
        _lake_with_input_as_bronze(spark, data_dir)
    ).drop("year_ref")


def team_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of cumulative team statistics.

    Returns one row per team and date on which it had a car in a session, covering all its cars up to and
    including that date.
    """
    return silver.build_team_table(_lake_with_input_as_bronze(spark, data_dir)).drop(
        "year_ref"
    )


def feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from landed results to the lifetime table and return its latest snapshot.

    The default seasons are collected into staging and merged into the stored results, and silver is
    rebuilt from the updated bronze table.
    """
    inputs = Inputs(spark, data_dir)
    lake = _lake_with_results(inputs)
    refresh.run_all_layers(lake, inputs.landed_results(), inputs.schedule())
    return silver.read_latest_snapshot(lake).drop("year_ref")


def point_in_time_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time table, merge the landed results, and recompute from the earliest changed date.

    Returns the whole table, which matches a full rebuild. ``rewritten`` flags the recomputed dates.
    """
    inputs = Inputs(spark, data_dir)
    lake = _lake_with_results(inputs)
    silver.build_point_in_time_table(lake)
    start_date = silver.refresh_point_in_time(
        lake, inputs.landed_results(), inputs.schedule()
    )
    is_rewritten = (
        F.lit(False) if start_date is None else F.col("date_ref") >= start_date
    )
    return (
        lake.read(SILVER, POINT_IN_TIME_FEATURES)
        .drop("year_ref")
        .withColumn("rewritten", is_rewritten)
    )


def results_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = DEFAULT_INSTANT
) -> DataFrame:
    """Reconstruct the bronze results as of ``instant`` from the deliveries that had landed by then.

    Later deliveries never change the result, so a model's training data can be reproduced exactly.
    """
    inputs = Inputs(spark, data_dir)
    return archive.results_at(inputs.landed_results(), inputs.schedule(), instant)


def archive_superseded_deliveries(
    spark: SparkSession, data_dir: str, horizon: datetime = DEFAULT_INSTANT
) -> DataFrame:
    """Archive the results and laps superseded as of ``horizon`` and return each delivery's location.

    Runs on copies of the landed tables. The retained rows can reproduce any point in time from ``horizon`` onwards.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(inputs)

    def archive_dataset(dataset: str, table_name: str, landed: DataFrame) -> DataFrame:
        archive.append_new_deliveries(lake, table_name, landed)
        archive.archive_superseded(lake, table_name, horizon)
        return archive.locate_deliveries(lake, table_name).select(
            F.lit(dataset).alias("dataset"), "*"
        )

    results = archive_dataset("results", LANDED_RESULTS, inputs.landed_results())
    return results.union(archive_dataset("laps", LANDED_LAPS, inputs.landed_laps()))


def repair_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing driver ids in the stored results and list every car that was missing one.

    A car is repaired if exactly one driver from the same series and season, not already in the session,
    matches by name or, if the name is missing, by car number.
    """
    return repair.repair_driver_ids(_lake_with_results(Inputs(spark, data_dir)))


def rebuild_one_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_SEASONS[-1]
) -> DataFrame:
    """Build the lifetime table, merge one season's new results, rebuild only that year and summarise.

    Returns control totals per snapshot date. Earlier years still show the old totals, which confirms
    that they were not rewritten.
    """
    inputs = Inputs(spark, data_dir)
    lake = _lake_with_results(inputs)
    silver.rebuild_lifetime_years(lake, FIRST_SNAPSHOT_YEAR, year)
    snapshots = refresh.refresh_year(
        lake, inputs.landed_results(), inputs.schedule(), year
    )
    return silver.summarise_snapshots(snapshots)


def incremental_career_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the careers table, update it incrementally from landed results, and return the affected careers.

    A driver is affected if a new or corrected session adds or removes one of their rows. The updated
    table matches a full rebuild.
    """
    inputs = Inputs(spark, data_dir)
    lake = _lake_with_results(inputs)
    careers.build_careers(lake)
    return careers.update_careers(lake, inputs.landed_results(), inputs.schedule())
