"""Measure leakage of future data into the lifetime snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.features.calendar import FIRST_SNAPSHOT_YEAR, in_snapshot_years
from pitwall.functions.cleaning import nan_to_null
from pitwall.functions.clock import day_of

_MEASURES = (
    "drivers_before_debut",
    "drivers_with_future",
    "future_sessions",
    "future_victories",
    "future_points",
)


def measure_snapshot_leakage(
    results: DataFrame,
    first_year: int = FIRST_SNAPSHOT_YEAR,
    last_year: int | None = None,
) -> DataFrame:
    """Count the drivers, sessions, wins and points recorded after each snapshot date.

    Each metric sums daily totals of results, first appearances or last appearances over all later dates.
    The only unpartitioned window runs on these totals, so it sees one row per date regardless of input size.
    """
    dated_results = (
        nan_to_null(results)
        .filter("date IS NOT NULL")
        .withColumn("date_ref", day_of("date"))
    )
    daily_results = dated_results.groupBy("date_ref").agg(
        F.bool_or(in_snapshot_years(first_year, last_year)).alias("is_snapshot"),
        F.count("*").alias("future_sessions"),
        F.count_if(F.col("position") == 1).alias("future_victories"),
        F.sum("points").alias("future_points"),
    )
    career_boundaries = (
        dated_results.groupBy("driverid")
        .agg(F.min("date_ref").alias("debut"), F.max("date_ref").alias("farewell"))
        .selectExpr(
            "stack(2, debut, 1, 0, farewell, 0, 1) AS (date_ref, drivers_before_debut, drivers_with_future)"
        )
    )
    daily_totals = (
        daily_results.unionByName(career_boundaries, allowMissingColumns=True)
        .groupBy("date_ref")
        .agg(
            F.bool_or("is_snapshot").alias("is_snapshot"),
            *(F.sum(name).alias(name) for name in _MEASURES),
        )
    )
    future_window = Window.orderBy(F.desc("date_ref")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    future_totals = [
        F.coalesce(F.sum(name).over(future_window), F.lit(0)).alias(name)
        for name in _MEASURES
    ]
    return (
        daily_totals.select("date_ref", "is_snapshot", *future_totals)
        .filter("is_snapshot")
        .drop("is_snapshot")
    )
