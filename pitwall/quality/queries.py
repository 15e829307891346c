"""Data quality audit queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.quality import (
    corrections,
    coverage,
    drift,
    feed,
    laps,
    leakage,
    results,
    schema_drift,
)
from pitwall.sources.damage import filter_readable_laps
from pitwall.sources.inputs import Inputs


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sessions missing during results ingestion and how many each early stop skips.

    Returns one row per attempted slot that is unscheduled or has no rows. A missing race stops ingestion
    for its season, so gaps with a high ``sessions_hidden`` are the ones worth investigating.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.find_missing_sessions(inputs.landed_results(), inputs.schedule())


def lap_ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lap ingestion status of each session slot: loaded, missing, failed or not attempted.

    Covers rounds 1 to 29, race and sprint, of each season for which laps were fetched. A slot is failed if
    it is scheduled, has no laps, and has at least one fetch error. As during ingestion, a file that cannot
    be fully read is treated as missing.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.lap_fetch_outcomes(
        inputs.fetch_log(),
        filter_readable_laps(inputs.landed_laps(tolerant=True)),
        inputs.schedule(),
    )


def staged_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name casing, type and presence of each column across the staged session files.

    Run this before loading the files as one table to find type conflicts and columns that are missing
    from some files.
    """
    return schema_drift.column_drift(Inputs(spark, data_dir).file_writes())


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result rows inserted, deleted or updated by each new delivery of a session.

    The change feed has the old and new driver, position, grid position, points and status of each car that
    differs from the previous delivery. Identical redeliveries produce no rows.
    """
    return corrections.change_feed(Inputs(spark, data_dir).landed_results())


def session_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each session's deliveries.

    A session's intervals are contiguous, which allows point-in-time reconstruction of the lake.
    A delivery that landed after a higher-numbered one never becomes current.
    """
    return corrections.version_history(Inputs(spark, data_dir).landed_results())


def session_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored session has a complete classification with exactly one winner.

    Counts duplicate rows, duplicate and missing positions, and null and duplicate driver IDs. ``sound``
    is the overall pass/fail flag.
    """
    return results.check_session_integrity(Inputs(spark, data_dir).results())


def lap_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each driver's laps for gaps, duplicates and timing errors.

    Returns one row per session and driver in the latest delivery, including those without errors. Counts
    missing and untimed laps, sector time mismatches, and non-increasing elapsed times.
    """
    return laps.find_sequence_errors(Inputs(spark, data_dir).landed_laps())


def laps_results_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each driver's lap count in the results against the lap timing data.

    The two feeds are fetched separately and can disagree. Covers sessions present in both, using the
    latest delivery from each, and returns a match status per driver.
    """
    inputs = Inputs(spark, data_dir)
    return laps.reconcile_lap_counts(inputs.landed_results(), inputs.landed_laps())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's monthly delivery delays, fetch failures and out-of-order deliveries.

    Returns one row per dataset and session month. A session's delay is the time from its start to its
    first successful fetch.
    """
    inputs = Inputs(spark, data_dir)
    return feed.monthly_freshness(inputs.fetch_log(), inputs.schedule())


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much future data leaks into each date's lifetime snapshot.

    Counts the driver debuts, sessions, wins and points that a snapshot includes even though they
    occur after the snapshot date.
    """
    return leakage.measure_snapshot_leakage(Inputs(spark, data_dir).results())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-season distribution and season-over-season drift of each of the 42 statistics.

    This reveals changes such as a new points system or the introduction of sprints before model errors do.
    """
    return drift.seasonal_drift(Inputs(spark, data_dir).results())
