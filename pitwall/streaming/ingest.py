"""Stream landed results and laps into bronze.

Unlike batch collection, a stream does not stop at a missing race: it sees only new files, and cannot
distinguish a missing race from a late one.

It also reads each file only once. Rows whose session is not yet in the schedule are therefore
parked in a staging table, and every run starts by reprocessing those that have since been scheduled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.event_details import lap_details, result_details
from pitwall.operators.season_walk import SessionSelection
from pitwall.plans.careers import read_careers, update_careers
from pitwall.plans.merge import merge_sessions
from pitwall.schemas import DELIVERY_KEY, SESSION, SOURCE_ID
from pitwall.sources.lake import (
    BRONZE,
    CAREERS,
    LAPS,
    PARKED_LAPS,
    PARKED_RESULTS,
    RESULTS,
    STAGING,
    Lake,
)
from pitwall.sources.scratch import Scratch
from pitwall.streaming.batches import process_available_batches

log = logging.getLogger(__name__)


def ingest_results(
    lake: Lake,
    landed: DataFrame,
    schedule: DataFrame,
    selection: SessionSelection | None = None,
) -> DataFrame:
    """Merge newly landed results of scheduled sessions, optionally filtered by ``selection``, and return the bronze table.

    The ``parked_results`` report lists the sessions that are not yet scheduled. To backfill rows that an
    earlier, narrower selection skipped, run the batch merge.
    """

    def merge_results(batch_lake: Lake, df: DataFrame, appending: bool = False) -> None:
        merge_sessions(
            batch_lake.table(BRONZE, RESULTS), df, result_details(schedule), appending
        )

    selected_df = selection.narrow(landed) if selection else landed
    _ingest(
        lake,
        RESULTS,
        PARKED_RESULTS,
        selected_df,
        schedule,
        merge_results,
        release=partial(merge_results, appending=True),
    )
    return lake.read(BRONZE, RESULTS).drop(SOURCE_ID)


def ingest_laps(
    lake: Lake,
    landed: DataFrame,
    schedule: DataFrame,
    selection: SessionSelection | None = None,
) -> DataFrame:
    """Like ``ingest_results``, but for lap timing. Unscheduled sessions are reported in ``parked_laps``."""

    def merge_laps(batch_lake: Lake, df: DataFrame, appending: bool = False) -> None:
        merge_sessions(
            batch_lake.table(BRONZE, LAPS), df, lap_details(schedule), appending
        )

    selected_df = selection.narrow(landed) if selection else landed
    _ingest(
        lake,
        LAPS,
        PARKED_LAPS,
        selected_df,
        schedule,
        merge_laps,
        release=partial(merge_laps, appending=True),
    )
    return lake.read(BRONZE, LAPS).drop(SOURCE_ID)


def ingest_careers(lake: Lake, landed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Update both bronze results and the career statistics, and return the careers.

    Run this instead of ``ingest_results``, not alongside it: it detects changes during the bronze merge.
    """
    merge_fn = partial(update_careers, schedule=schedule)
    _ingest(lake, CAREERS, PARKED_RESULTS, landed, schedule, merge_fn, release=merge_fn)
    return read_careers(lake)


def _ingest(
    lake: Lake,
    checkpoint_name: str,
    staging_name: str,
    landed: DataFrame,
    schedule: DataFrame,
    merge_fn: Callable,
    release: Callable,
) -> None:
    """Reprocess parked rows that are now scheduled, then ingest new batches and park their unscheduled rows.

    ``merge_fn`` takes a lake and new rows, and merges those of scheduled sessions; ``release`` does so for parked rows.
    Routing uses only the session keys, so full rows are shuffled only for the merge.
    """
    scheduled_keys_df = schedule.select(*SESSION)

    def merge_or_stage(batch_lake: Lake, batch_df: DataFrame) -> None:
        with Scratch(batch_lake.spark, "batch") as scratch:
            # Materialize the micro-batch: it decodes all columns on every use, and a merge mostly needs just the keys.
            df = scratch.pin(batch_df)
            unscheduled_keys_df = scratch.pin(
                df.select(*SESSION)
                .distinct()
                .join(scheduled_keys_df, SESSION, "left_anti")
            )
            if not unscheduled_keys_df.isEmpty():
                merge_sessions(
                    batch_lake.table(STAGING, staging_name), df, unscheduled_keys_df
                )
            merge_fn(batch_lake, df)
        _report_parked(batch_lake, staging_name)

    staging_table = lake.table(STAGING, staging_name)
    if staging_table.exists():
        with Scratch(lake.spark, "release") as scratch:
            parked_df = staging_table.read()
            ready_keys_df = scratch.pin(
                parked_df.select(*SESSION)
                .distinct()
                .join(scheduled_keys_df, SESSION, "left_semi")
            )
            if not ready_keys_df.isEmpty():
                release(lake, parked_df)
                staging_table.delete(ready_keys_df)
                _report_parked(lake, staging_name)

    process_available_batches(lake, checkpoint_name, landed, merge_or_stage)


def _report_parked(lake: Lake, staging_name: str) -> None:
    parked_counts_df = (
        lake.read(STAGING, staging_name)
        .groupBy(*DELIVERY_KEY)
        .agg(F.count("*").alias("parked_rows"))
    )
    if not lake.report(staging_name, parked_counts_df).isEmpty():
        log.warning(
            "Some sessions are not scheduled and stay parked; see the report %s",
            staging_name,
        )
