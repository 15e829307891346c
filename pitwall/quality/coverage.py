"""Ingestion coverage checks: which sessions were attempted and which are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.deliveries import get_latest_deliveries
from pitwall.operators.season_walk import SessionSelection, build_season_slots
from pitwall.schemas import DELIVERY_KEY, RACE, SEASON_KEY, SESSION


def find_missing_sessions(
    landed_df: DataFrame,
    schedule: DataFrame,
    selection: SessionSelection = SessionSelection(),
) -> DataFrame:
    """Return the session slots of scheduled seasons that were attempted but had no data, with the reason.

    When a missing race stops a season's ingestion, ``sessions_hidden`` counts the available sessions skipped.
    """
    selected_schedule = schedule.filter(F.col("season").isin(*selection.seasons))
    latest_deliveries = get_latest_deliveries(selection.narrow(landed_df))
    slots = build_season_slots(
        selected_schedule,
        selected_schedule,
        latest_deliveries,
        selection.modes,
        selection.stop_at_missing_race,
    )
    skipped_count = F.count_if(F.col("available") & ~F.col("tried")).over(
        Window.partitionBy(*SEASON_KEY)
    )
    ends_season = (F.col("mode_code") == RACE) & F.lit(selection.stop_at_missing_race)
    return (
        slots.withColumn("hidden", skipped_count)
        .filter("tried AND NOT available")
        .select(
            *SESSION,
            F.when(F.col("scheduled"), "no_rows")
            .otherwise("unscheduled")
            .alias("reason"),
            ends_season.alias("ends_season"),
            F.when(ends_season, F.col("hidden")).otherwise(0).alias("sessions_hidden"),
        )
    )


def lap_fetch_outcomes(
    fetch_log: DataFrame, landed_laps: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Classify each session slot of the seasons with lap fetches as loaded, missing, failed or not attempted."""
    lap_fetches = fetch_log.filter(F.col("dataset") == "laps")
    failure_counts = lap_fetches.groupBy(*SESSION).agg(
        F.count("error").alias("failed_fetches")
    )
    latest_deliveries = (
        landed_laps.groupBy(*DELIVERY_KEY)
        .count()
        .groupBy(*SESSION)
        .agg(
            F.max("delivery").alias("delivery"),
            F.max_by("count", "delivery").alias("lap_rows"),
        )
    )
    is_loaded = F.col("tried") & F.col("available")
    outcome = (
        F.when(~F.col("tried"), "not_attempted")
        .when(is_loaded, "loaded")
        .when(F.col("scheduled") & (F.col("failed_fetches") > 0), "failed")
        .otherwise("missing")
    )
    return (
        build_season_slots(lap_fetches, schedule, latest_deliveries)
        .join(failure_counts, SESSION, "left")
        .select(
            *SESSION,
            outcome.alias("outcome"),
            F.when(is_loaded, F.col("delivery")).alias("delivery"),
            F.when(is_loaded, F.col("lap_rows")).otherwise(0).alias("lap_rows"),
            F.coalesce("failed_fetches", F.lit(0)).alias("failed_fetches"),
        )
    )
