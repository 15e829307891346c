"""Archive superseded deliveries to keep landing tables small, and run point-in-time queries over the history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import quoted
from pitwall.operators.deliveries import rows_of
from pitwall.operators.event_details import result_details
from pitwall.operators.joins import semi_join
from pitwall.schemas import DELIVERY_KEY, SESSION
from pitwall.sources.damage import filter_readable_laps
from pitwall.sources.lake import ARCHIVE, LANDED_LAPS, LANDING, Lake
from pitwall.sources.scratch import Scratch


class ArchiveError(RuntimeError):
    """Raised when archived rows fail checksum verification. The landing rows are not deleted."""


def results_at(landed: DataFrame, schedule: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of each scheduled session's highest delivery that had arrived by ``as_of``, in the bronze schema.

    A delivery counts as fully arrived at its earliest ``landed_at``, which is returned as ``valid_from``.
    ``as_of`` must be a naive datetime on the same clock as ``landed_at``.
    """
    arrivals = _aggregate_arrivals(
        landed.filter(F.col("landed_at") <= _to_timestamp_ntz(as_of))
    )
    latest_deliveries = arrivals.groupBy(*SESSION).agg(
        F.max("delivery").alias("delivery"),
        F.max_by("arrived_at", "delivery").alias("valid_from"),
    )
    return rows_of(landed, result_details(schedule).join(latest_deliveries, SESSION))


def append_new_deliveries(lake: Lake, table_name: str, landed: DataFrame) -> None:
    """Append deliveries to a landing table unchanged, skipping any already in that table or its archive."""
    landed = filter_readable_laps(landed, lake) if table_name == LANDED_LAPS else landed
    existing_keys = (
        lake.read(LANDING, table_name)
        .select(*DELIVERY_KEY)
        .union(lake.read(ARCHIVE, table_name).select(*DELIVERY_KEY))
    )
    with Scratch(lake.spark, "landing") as scratch:
        new_keys = scratch.pin(
            landed.select(*DELIVERY_KEY)
            .distinct()
            .join(existing_keys.distinct(), DELIVERY_KEY, "left_anti")
        )
        lake.table(LANDING, table_name).replace(new_keys, semi_join(landed, new_keys))


def archive_superseded(lake: Lake, table_name: str, cutoff: datetime) -> None:
    """Move deliveries superseded at or before ``cutoff`` from a landing table to the archive.

    The remaining rows still support point-in-time queries from the cutoff onward. Rows are deleted only after
    their archived copies are verified. If a run fails before that, the next run overwrites those copies.
    """
    landing = lake.table(LANDING, table_name)
    archive = lake.table(ARCHIVE, table_name)
    with Scratch(lake.spark, "archive") as scratch:
        history = _aggregate_arrivals(
            landing.require(*DELIVERY_KEY, "landed_at")
        ).withColumn("superseded_at", _superseded_at())
        expired_keys = scratch.pin(
            history.filter(F.col("superseded_at") <= _to_timestamp_ntz(cutoff)).select(
                *DELIVERY_KEY
            )
        )
        expired_rows = landing.read_keys(expired_keys)
        archive.replace(expired_keys, expired_rows)
        if _checksum(expired_rows) != _checksum(
            archive.read_keys(expired_keys).select(*map(quoted, expired_rows.columns))
        ):
            raise ArchiveError(
                f"{archive.path} differs from the rows that were to leave {landing.path}"
            )
        landing.delete(expired_keys)


def locate_deliveries(lake: Lake, table_name: str) -> DataFrame:
    """Return when each delivery arrived and was superseded, with its row counts in the landing and archive tables."""
    retained, archived = (
        lake.read(layer, table_name).select(
            *DELIVERY_KEY, "landed_at", F.lit(layer == LANDING).alias("kept")
        )
        for layer in (LANDING, ARCHIVE)
    )
    counts = [
        F.count_if("kept").alias("kept_rows"),
        F.count_if(~F.col("kept")).alias("archived_rows"),
    ]
    return _aggregate_arrivals(retained.union(archived), *counts).select(
        *DELIVERY_KEY,
        "arrived_at",
        _superseded_at().alias("superseded_at"),
        "kept_rows",
        "archived_rows",
    )


def _aggregate_arrivals(landed: DataFrame, *extra_aggs: Column) -> DataFrame:
    return landed.groupBy(*DELIVERY_KEY).agg(
        F.min("landed_at").alias("arrived_at"), *extra_aggs
    )


def _superseded_at() -> Column:
    higher_deliveries = (
        Window.partitionBy(*SESSION)
        .orderBy(F.desc("delivery"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min("arrived_at").over(higher_deliveries)


def _to_timestamp_ntz(timestamp: datetime) -> Column:
    """Convert a naive datetime to ``timestamp_ntz``, casting from a string to bypass the Spark session time zone."""
    if timestamp.tzinfo:
        raise ValueError(
            "The feed's clock has no time zone, so give the instant without one"
        )
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _checksum(df: DataFrame) -> tuple:
    return tuple(
        df.agg(
            F.count("*"),
            F.sum(F.xxhash64(*map(quoted, df.columns)).cast("decimal(20, 0)")),
        ).first()
    )
