"""Streaming query entry points. Each processes a directory of input tables into a new lake and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.season_walk import SessionSelection
from pitwall.operators.staged_files import fingerprint_columns
from pitwall.quality.laps import laps_manifest
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import Lake
from pitwall.sources.objects import get_objects
from pitwall.streaming import feed_health, ingest, lap_windows, publish


def stream_results_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream in the races and sprints of the default seasons, and return the bronze results.

    Each scheduled session ends up with exactly the rows of its highest delivery, regardless of arrival
    order or batch boundaries.
    """
    inputs = Inputs(spark, data_dir)
    landed_df = inputs.as_streams().landed_results()
    return ingest.ingest_results(
        Lake.fresh(inputs), landed_df, inputs.schedule(), SessionSelection()
    )


def stream_laps_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream in all lap timing, and return the manifest of bronze laps.

    The manifest has one row per scheduled session, with its event and the size of its latest delivery.
    Files that cannot be fully read are skipped entirely.
    """
    inputs = Inputs(spark, data_dir)
    landed_df = inputs.as_streams().landed_laps(tolerant=True)
    return laps_manifest(
        ingest.ingest_laps(Lake.fresh(inputs), landed_df, inputs.schedule())
    )


def stream_career_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream in all results, and return the 42 career statistics for each driver.

    The stored careers are updated after each batch. Rows superseded by a correction are retracted, and
    drivers with no remaining rows are deleted.
    """
    inputs = Inputs(spark, data_dir)
    return ingest.ingest_careers(
        Lake.fresh(inputs), inputs.as_streams().landed_results(), inputs.schedule()
    )


def stream_publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream in all file writes, and return the published files with their size and content hash.

    Only files named after a session are published. Each ends up with its latest write, even if
    writes arrive out of order.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(inputs)
    published_df = publish.publish_writes(
        lake, inputs.as_streams().file_writes(), lake.root
    )
    return get_objects(published_df, lake.root).select(
        "object_key", "series_id", "file_id", *fingerprint_columns()
    )


def stream_lap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's pace in five-minute windows, deduplicating redelivered laps.

    Late-arriving laps are never dropped: the stored windows of their session are recomputed instead.
    """
    inputs = Inputs(spark, data_dir)
    return lap_windows.update_pace_windows(
        Lake.fresh(inputs), inputs.as_streams().landed_laps(tolerant=True)
    )


def stream_session_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each session has both results and laps, and when it became ready.

    Jobs that need both can wait for the ``ready`` state. The two datasets can arrive arbitrarily far apart.
    """
    inputs = Inputs(spark, data_dir)
    return feed_health.track_readiness(
        Lake.fresh(inputs), inputs.as_streams().fetch_log()
    )


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages of each series' results and laps feeds.

    Failed fetches at most 30 minutes apart form one outage. A late-arriving failure can
    extend an outage or merge two.
    """
    inputs = Inputs(spark, data_dir)
    return feed_health.track_outages(
        Lake.fresh(inputs), inputs.as_streams().fetch_log()
    )
