"""Lap-by-lap session reports: gaps, overtakes and neutralisations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.laps import (
    RED_FLAG,
    SAFETY_CAR,
    VIRTUAL_SAFETY_CAR,
    is_racing,
    pitted,
)
from pitwall.operators.deliveries import get_current_laps
from pitwall.schemas import LAP_KEY, SESSION, SESSION_DRIVER_KEY


def compute_gaps(landed_laps: DataFrame) -> DataFrame:
    """Compute each car's elapsed time gap to the leader and to the car ahead at the end of every lap."""
    lap_window = Window.partitionBy(*SESSION, "lapnumber").orderBy(
        "elapsed_ms", "driverid"
    )
    driver_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("lapnumber")
    return (
        get_current_laps(landed_laps, "elapsed_ms")
        .filter("elapsed_ms IS NOT NULL")
        .select(
            *LAP_KEY,
            (F.col("elapsed_ms") - F.first("elapsed_ms").over(lap_window)).alias(
                "gap_to_leader_ms"
            ),
            (F.col("elapsed_ms") - F.lag("elapsed_ms").over(lap_window)).alias(
                "gap_ahead_ms"
            ),
            F.lag("driverid").over(lap_window).alias("driver_ahead"),
        )
        .withColumn(
            "laps_led", F.count_if(F.col("driver_ahead").isNull()).over(driver_window)
        )
    )


def count_overtakes(landed_laps: DataFrame) -> DataFrame:
    """Count each driver's on-track overtakes made and conceded, plus other position gains and losses.

    Two cars swap positions if their order reverses between consecutive laps. The swap is on track if
    both were racing. To avoid generating a row per pair of cars, each row counts swaps within small
    arrays of the cars that started the lap ahead of it and behind it.
    """
    driver_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("lapnumber")
    previous_position = F.when(
        F.lag("lapnumber").over(driver_window) + 1 == F.col("lapnumber"),
        F.lag("position").over(driver_window),
    )
    laps = (
        get_current_laps(landed_laps, "position", is_racing().alias("racing"))
        .withColumn("before", previous_position)
        .withColumn("after", F.when(F.col("before").isNotNull(), F.col("position")))
    )

    def collect_preceding_cars(sort_order: Column) -> Column:
        lap_window = (
            Window.partitionBy(*SESSION, "lapnumber")
            .orderBy(sort_order)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.collect_list(F.struct("after", "racing")).over(lap_window)

    def count_on_track_swaps(cars_col: str) -> Column:
        return F.sum(
            F.when(
                F.col("racing"), F.size(F.array_remove(f"{cars_col}.racing", False))
            ).otherwise(0)
        )

    swaps = laps.withColumns(
        {
            "ahead": collect_preceding_cars(F.asc("before")),
            "behind": collect_preceding_cars(F.desc("before")),
        }
    ).select(
        *SESSION_DRIVER_KEY,
        "racing",
        F.filter("ahead", lambda car: car["after"] > F.col("after")).alias("passed"),
        F.filter("behind", lambda car: car["after"] < F.col("after")).alias(
            "passed_by"
        ),
    )
    return swaps.groupBy(*SESSION_DRIVER_KEY).agg(
        count_on_track_swaps("passed").alias("passes_made"),
        count_on_track_swaps("passed_by").alias("passes_suffered"),
        (F.sum(F.size("passed")) - count_on_track_swaps("passed")).alias("other_gains"),
        (F.sum(F.size("passed_by")) - count_on_track_swaps("passed_by")).alias(
            "other_losses"
        ),
    )


def find_neutralisations(landed_laps: DataFrame) -> DataFrame:
    """Find periods of consecutive laps on which any car reported a safety car, virtual safety car or red flag."""
    status = F.col("trackstatus")
    is_neutralised = F.bool_or(
        status.rlike(f"[{SAFETY_CAR}{RED_FLAG}{VIRTUAL_SAFETY_CAR}]")
    )
    # Gaps and islands: lap number minus dense rank is constant across consecutive laps.
    period_id = F.col("lapnumber").cast("bigint") - F.dense_rank().over(
        Window.partitionBy(*SESSION).orderBy("lapnumber")
    )
    kind = (
        F.when(F.bool_or(status.contains(RED_FLAG)), "red_flag")
        .when(F.bool_or(status.contains(SAFETY_CAR)), "safety_car")
        .otherwise("virtual")
    )
    return (
        get_current_laps(landed_laps, "trackstatus", pitted())
        .withColumn(
            "neutralised",
            is_neutralised.over(Window.partitionBy(*SESSION, "lapnumber")),
        )
        .filter("neutralised")
        .withColumn("period", period_id)
        .groupBy(*SESSION, "period")
        .agg(
            F.min("lapnumber").alias("first_lap"),
            F.max("lapnumber").alias("last_lap"),
            kind.alias("kind"),
            F.count_distinct("driverid").alias("cars"),
            F.count_if("pitted").alias("pit_entries"),
        )
        .drop("period")
    )
