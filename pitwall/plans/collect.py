"""Load landed sessions into staging, enriched with event details."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.deliveries import get_latest_deliveries, rows_of
from pitwall.operators.event_details import lap_details, result_details
from pitwall.operators.requests import wanted_sessions, find_requests_without_seasons
from pitwall.operators.season_walk import SessionSelection, collected_sessions
from pitwall.quality.coverage import find_missing_sessions
from pitwall.schemas import SESSION
from pitwall.sources.damage import filter_readable_laps
from pitwall.sources.lake import LAPS, RESULTS, STAGING, Lake
from pitwall.sources.scratch import Scratch
from pitwall.sources.table import Table

log = logging.getLogger(__name__)

LAPS_WITHOUT_DATA = "laps_without_data"
REJECTED_REQUESTS = "rejected_requests"


def stage_results(
    lake: Lake,
    landed: DataFrame,
    schedule: DataFrame,
    selection: SessionSelection = SessionSelection(),
) -> DataFrame:
    """Stage the latest results for the selected seasons and return the full staging table.

    Only the collected sessions are replaced. A session that is unknown or empty in this run retains
    its previously staged rows.
    """
    return _stage_sessions(
        lake.table(STAGING, RESULTS),
        landed,
        landed,
        result_details(schedule),
        selection,
    )


def stage_laps(
    lake: Lake, landed: DataFrame, schedule: DataFrame, selection: SessionSelection
) -> DataFrame:
    """Stage the latest laps for the selected seasons in a separate table and return that table.

    Files that cannot be fully read are skipped and listed in the ``damaged_lap_files`` report. Attempted
    sessions with no readable data are listed in the ``laps_without_data`` report.
    """
    landed = filter_readable_laps(landed, lake)
    with Scratch(lake.spark, "offers") as scratch:
        latest_deliveries = scratch.pin(get_latest_deliveries(selection.narrow(landed)))
        staged = _stage_sessions(
            lake.table(STAGING, LAPS),
            landed,
            latest_deliveries,
            lap_details(schedule),
            selection,
        )
        missing = lake.report(
            LAPS_WITHOUT_DATA,
            find_missing_sessions(latest_deliveries, schedule, selection),
        )
    log.info(
        "%d sessions were tried and had no laps; see the report %s",
        missing.count(),
        LAPS_WITHOUT_DATA,
    )
    return staged


def process_requests(
    lake: Lake, requests: DataFrame, landed: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Process a batch of collection requests in one pass, staging each requested session once.

    Returns one row per session staged by this run. Requests that specify no season are listed in the
    ``rejected_requests`` report and do not block the others.
    """
    rejected = lake.report(REJECTED_REQUESTS, find_requests_without_seasons(requests))
    log.info(
        "%d requests name no season; see the report %s",
        rejected.count(),
        REJECTED_REQUESTS,
    )

    requested_sessions = lake.report(
        "wanted_sessions", wanted_sessions(requests, landed, result_details(schedule))
    )
    staging = lake.table(STAGING, RESULTS)
    staging.replace(
        requested_sessions.select(*SESSION),
        rows_of(landed, requested_sessions.drop("requests")),
    )

    staged = (
        staging.read()
        .groupBy(*SESSION, "delivery", "eventname")
        .agg(F.count("*").alias("result_rows"))
    )
    return staged.join(requested_sessions.select(*SESSION, "requests"), SESSION).select(
        *SESSION, "requests", "delivery", "result_rows", "eventname"
    )


def _stage_sessions(
    table: Table,
    landed: DataFrame,
    deliveries: DataFrame,
    details: DataFrame,
    selection: SessionSelection,
) -> DataFrame:
    """Stage the selected sessions. ``deliveries`` is any DataFrame containing the delivery keys of ``landed``."""
    with Scratch(table.spark, "collect") as scratch:
        sessions = scratch.pin(collected_sessions(deliveries, details, selection))
        table.replace(
            sessions.select(*SESSION), rows_of(selection.narrow(landed), sessions)
        )
    return table.read()
