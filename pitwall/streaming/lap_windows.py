"""Aggregate each session's lap pace in tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import floor_to_minutes
from pitwall.functions.laps import pitted, valid_time
from pitwall.schemas import LANDED_FILE, LAP_KEY, SESSION
from pitwall.sources.lake import LAP_WINDOWS, NEWEST_LAPS, SILVER, Lake
from pitwall.sources.scratch import Scratch
from pitwall.streaming.batches import process_available_batches

WINDOW_MINUTES = 5

_MEASURES = ("lap_start", "valid_ms", "pitted")


def update_pace_windows(lake: Lake, landed_laps_df: DataFrame) -> DataFrame:
    """Update the stored five-minute windows with newly landed laps, and return all windows.

    Laps are deduplicated by keeping the highest delivery of each. A correction can move a lap
    to another window, so the laps are also stored and every affected session is reaggregated.
    """
    source_file_columns = {LANDED_FILE} & set(landed_laps_df.columns)
    laps_df = landed_laps_df.select(
        *LAP_KEY, "delivery", "lap_start", valid_time(), pitted(), *source_file_columns
    )
    process_available_batches(lake, LAP_WINDOWS, laps_df, _merge_batch)
    return lake.read(SILVER, LAP_WINDOWS)


def pace_windows(laps_df: DataFrame) -> DataFrame:
    """Return pace metrics for each session and window in which a lap started."""
    return (
        laps_df.filter("lap_start IS NOT NULL")
        .groupBy(
            *SESSION,
            floor_to_minutes("lap_start", WINDOW_MINUTES).alias("window_start"),
        )
        .agg(
            F.count("*").alias("laps"),
            F.count_distinct("driverid").alias("cars"),
            F.count_if("pitted").alias("pit_entries"),
            F.min("valid_ms").alias("best_ms"),
            F.avg("valid_ms").alias("avg_ms"),
        )
    )


def _merge_batch(lake: Lake, batch: DataFrame) -> None:
    laps_table = lake.table(SILVER, NEWEST_LAPS)
    windows_table = lake.table(SILVER, LAP_WINDOWS)
    with Scratch(lake.spark, "lap-windows") as scratch:
        session_keys_df = scratch.pin(batch.select(*SESSION).distinct())
        latest_laps_df = (
            laps_table.read_keys(session_keys_df)
            .unionByName(batch)
            .groupBy(*LAP_KEY)
            .agg(
                F.max("delivery").alias("delivery"),
                *(F.max_by(name, "delivery").alias(name) for name in _MEASURES),
            )
        )
        laps_table.replace(session_keys_df, latest_laps_df)
        windows_table.replace(
            session_keys_df, pace_windows(laps_table.read_keys(session_keys_df))
        )
