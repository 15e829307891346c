"""The refresh cycle: collect into staging, publish to bronze and optionally rebuild silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.deliveries import rows_of
from pitwall.operators.event_details import lap_details, result_details
from pitwall.operators.season_walk import SessionSelection, collected_sessions
from pitwall.plans.merge import merge_sessions
from pitwall.plans.silver import build_lifetime_table, rebuild_lifetime_years
from pitwall.sources.damage import filter_readable_laps
from pitwall.sources.journal import Journal
from pitwall.sources.lake import BRONZE, LAPS, RESULTS, STAGING, Lake

log = logging.getLogger(__name__)


def current_season(landed: DataFrame) -> int | None:
    """Return the year of the latest ``landed_at``, so a long-running deployment rolls over automatically."""
    return landed.agg(F.year(F.max("landed_at").cast("date"))).first()[0]


def refresh_results(
    lake: Lake,
    landed: DataFrame,
    schedule: DataFrame,
    selection: SessionSelection | None = None,
) -> DataFrame:
    """Collect and publish the selected seasons (the current one by default) and return the bronze table."""
    return _refresh(lake, RESULTS, landed, result_details(schedule), selection)


def refresh_laps(
    lake: Lake,
    landed: DataFrame,
    schedule: DataFrame,
    selection: SessionSelection | None = None,
) -> DataFrame:
    """Refresh lap timing in the same way as ``refresh_results``, skipping files that are not fully readable."""
    return _refresh(
        lake, LAPS, filter_readable_laps(landed, lake), lap_details(schedule), selection
    )


def publish_staging(lake: Lake, name: str = RESULTS) -> DataFrame:
    """Merge a staging table populated by collection and backfill jobs into bronze and return the bronze table."""
    bronze = lake.table(BRONZE, name)
    merge_sessions(bronze, lake.read(STAGING, name))
    return bronze.read()


def run_all_layers(
    lake: Lake,
    landed: DataFrame,
    schedule: DataFrame,
    selection: SessionSelection = SessionSelection(),
) -> DataFrame:
    """Load landed results through staging into bronze, then build and return the lifetime feature table."""
    refresh_results(lake, landed, schedule, selection)
    return build_lifetime_table(lake)


def refresh_year(
    lake: Lake, landed: DataFrame, schedule: DataFrame, year: int
) -> DataFrame:
    """Merge all landed sessions of one season, rebuild that year of the lifetime table, and return the table."""
    merge_sessions(
        lake.table(BRONZE, RESULTS),
        landed.filter(F.col("season") == year),
        result_details(schedule),
    )
    return rebuild_lifetime_years(lake, year)


def _refresh(
    lake: Lake,
    name: str,
    landed: DataFrame,
    event_details: DataFrame,
    selection: SessionSelection | None,
) -> DataFrame:
    """Run one refresh cycle, staging into a dedicated folder that is cleared only after it is published.

    Data staged by an interrupted cycle is replayed first, even if it is no longer in the feed.
    """
    spark = lake.spark
    bronze = lake.table(BRONZE, name)
    journal = Journal(
        spark,
        f"{lake.folder(STAGING)}/{name}.cycles",
        deliver=lambda cycle_path: merge_sessions(
            bronze, spark.read.parquet(cycle_path)
        ),
    )
    journal.replay()

    if selection is None:
        season = current_season(landed)
        if season is None:
            log.warning("Nothing has landed, so there is no season to refresh")
            return bronze.read()
        selection = SessionSelection((season,))
    log.info("Refreshing %s for the seasons %s", name, selection.seasons)
    selected = selection.narrow(landed)
    collected = rows_of(
        selected, collected_sessions(selected, event_details, selection)
    )
    journal.submit(collected.write.parquet)
    return bronze.read()
