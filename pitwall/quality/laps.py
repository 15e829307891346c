"""Lap timing quality checks and reconciliation against results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.laps import sectors_disagree
from pitwall.operators.deliveries import keep_latest_delivery
from pitwall.schemas import (
    DELIVERY_KEY,
    LAP_KEY,
    LAP_DETAILS,
    SESSION,
    SESSION_DRIVER_KEY,
)


def find_sequence_errors(landed_laps: DataFrame) -> DataFrame:
    """Count missing laps, duplicate rows and timing errors per driver in each session's latest delivery."""
    is_untimed = ~(F.col("lap_time_ms") > 0).eqNullSafe(True)
    latest_laps = keep_latest_delivery(
        landed_laps.groupBy(
            *LAP_KEY,
            "delivery",
            "elapsed_ms",
            is_untimed.alias("untimed"),
            sectors_disagree().alias("mismatch"),
        ).count()
    )
    prev_laps_window = (
        Window.partitionBy(*SESSION_DRIVER_KEY)
        .orderBy("lapnumber")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_lap_count = F.count_if(F.col("lapnumber") >= 1)
    return (
        latest_laps.withColumn(
            "clock_before",
            F.last("elapsed_ms", ignorenulls=True).over(prev_laps_window),
        )
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.count("*").alias("laps"),
            F.max("lapnumber").alias("last_lap"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            (F.greatest(F.max("lapnumber"), F.lit(0)) - numbered_lap_count).alias(
                "missing_laps"
            ),
            F.count_if("untimed").alias("untimed_laps"),
            F.count_if("mismatch").alias("sector_mismatches"),
            F.count_if(F.col("elapsed_ms") <= F.col("clock_before")).alias(
                "clock_reversals"
            ),
        )
    )


def reconcile_lap_counts(
    landed_results: DataFrame, landed_laps: DataFrame
) -> DataFrame:
    """Compare each driver's reported and timed lap counts for sessions present in both datasets."""
    reported_counts = keep_latest_delivery(
        landed_results.groupBy(*DELIVERY_KEY, "driverid").agg(
            F.max("laps").alias("laps_reported")
        )
    )
    timed_counts = keep_latest_delivery(
        landed_laps.groupBy(*DELIVERY_KEY, "driverid").agg(
            F.count_distinct("lapnumber").alias("laps_timed"),
            F.max("lapnumber").alias("last_lap"),
        )
    )
    session_window = Window.partitionBy(*SESSION)
    in_both_datasets = F.bool_or("has_result").over(session_window) & ~F.bool_and(
        "has_result"
    ).over(session_window)
    driver_lap_counts = (
        reported_counts.withColumn("has_result", F.lit(True))
        .unionByName(
            timed_counts.withColumn("has_result", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumn("in_both", in_both_datasets)
        .filter("in_both AND driverid IS NOT NULL")
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.max("laps_reported").alias("laps_reported"),
            F.coalesce(F.max("laps_timed"), F.lit(0)).alias("laps_timed"),
            F.max("last_lap").alias("last_lap"),
            F.bool_or("has_result").alias("has_result"),
        )
    )
    match_status = (
        F.when(~F.col("has_result"), "no_result")
        .when(F.col("laps_reported").isNull(), "unreported")
        .when(F.col("laps_reported") == F.col("laps_timed"), "match")
        .when(F.col("laps_timed") == 0, "no_timing")
        .otherwise("mismatch")
    )
    return driver_lap_counts.withColumn("verdict", match_status).drop("has_result")


def laps_manifest(laps: DataFrame) -> DataFrame:
    """Summarise a bronze laps table as one row per session, with totals and event details."""
    totals = laps.groupBy(*DELIVERY_KEY, *LAP_DETAILS.names).agg(
        F.count("*").alias("lap_rows"),
        F.count_distinct("driverid").alias("drivers"),
        F.max("lapnumber").alias("last_lap"),
        F.sum("lap_time_ms").alias("total_lap_ms"),
    )
    return totals.select(
        *DELIVERY_KEY,
        "lap_rows",
        "drivers",
        "last_lap",
        "total_lap_ms",
        *LAP_DETAILS.names,
    )
