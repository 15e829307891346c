"""Incrementally maintain the career statistics table.

A companion table stores additive partial aggregates per *driver-season*: one driver's season in one series.
An update recomputes only the affected driver-seasons, then merges the few partial aggregates of each affected
driver. Partial aggregates are partitioned by season and careers by the driver's last season, so a change to
the current season rewrites neither other seasons' aggregates nor retired drivers' careers. Aggregates are
recomputed rather than decremented, so a repeated or interrupted update cannot double-count a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.careers import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from pitwall.operators.event_details import result_details
from pitwall.operators.joins import semi_join
from pitwall.plans.merge import merging
from pitwall.schemas import SEASON_KEY
from pitwall.sources.lake import BRONZE, CAREERS, RESULTS, SEASON_TALLIES, SILVER, Lake
from pitwall.sources.scratch import Scratch

AFFECTED_DRIVER_SEASONS = "touched_campaigns"

_DRIVER_SEASON_KEY = [*SEASON_KEY, "driverid"]


def build_careers(lake: Lake) -> DataFrame:
    """Rebuild the career statistics from all of bronze and return them. Required after other jobs modify bronze."""
    partials = lake.table(SILVER, SEASON_TALLIES)
    careers = lake.table(SILVER, CAREERS)
    partials.write_all(
        compute_partial_aggregates(lake.read(BRONZE, RESULTS), *_DRIVER_SEASON_KEY)
    )
    careers.write_all(_aggregate_careers(partials.read()))
    return read_careers(lake)


def read_careers(lake: Lake) -> DataFrame:
    """Read the stored career statistics for all drivers."""
    return lake.read(SILVER, CAREERS).drop("last_season")


def update_careers(lake: Lake, landed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Merge landed results into both bronze and the careers table, and return the updated careers.

    Drivers with no rows left after a correction are deleted; unaffected drivers are unchanged.
    """
    bronze = lake.table(BRONZE, RESULTS)
    partials = lake.table(SILVER, SEASON_TALLIES)
    careers = lake.table(SILVER, CAREERS)
    if bronze.exists() and not (partials.exists() and careers.exists()):
        build_careers(lake)
    with merging(bronze, landed, result_details(schedule)) as merge, Scratch(
        lake.spark, "careers"
    ) as scratch:
        changed_keys = (
            merge.removed()
            .select(*_DRIVER_SEASON_KEY)
            .union(merge.added.select(*_DRIVER_SEASON_KEY))
        )
        driver_seasons = lake.report(AFFECTED_DRIVER_SEASONS, changed_keys.distinct())
        partials.replace(
            driver_seasons,
            compute_partial_aggregates(
                semi_join(merge.outcome(), driver_seasons), *_DRIVER_SEASON_KEY
            ),
        )
        drivers = driver_seasons.select("driverid").distinct()
        recomputed = scratch.pin(_aggregate_careers(partials.read_keys(drivers)))
        # A driver whose last season changes moves from one partition to another.
        old_keys, new_keys = (
            df.select("driverid", "last_season")
            for df in (careers.read_keys(drivers), recomputed)
        )
        careers.replace(scratch.pin(old_keys.union(new_keys).distinct()), recomputed)
    return careers.read_keys(drivers).drop("last_season")


def _aggregate_careers(partials: DataFrame) -> DataFrame:
    return merge_partial_aggregates(partials, "driverid", last_season=F.max("season"))
