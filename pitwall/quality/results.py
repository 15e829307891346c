"""Data quality checks for landed and stored results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import nan_to_null
from pitwall.schemas import DELIVERY_KEY, SESSION

CAR_KEY = [*DELIVERY_KEY, "drivernumber"]


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition, in reporting order."""
    position, grid_position, points = (
        F.expr(f"nanvl({name}, NULL)")
        for name in ("position", "gridposition", "points")
    )
    is_driver_missing = F.coalesce(F.trim("driverid"), F.lit("")) == ""
    return {
        "unscheduled": F.col("scheduled").isNull(),
        "no_driver": is_driver_missing,
        "driver_twice": ~is_driver_missing & (F.col("cars_of_driver") > 1),
        "nan": F.isnan("position") | F.isnan("gridposition") | F.isnan("points"),
        "bad_position": ~position.between(1, F.col("field_size")),
        "bad_grid": ~grid_position.between(0, F.col("field_size")),
        "negative_points": points < 0,
    }


def find_invalid_cars(landed_df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the cars in each delivery that fail validation, with their ``reasons`` and row count (``copies``)."""
    cars = (
        landed_df.groupBy(*CAR_KEY, "driverid", "position", "gridposition", "points")
        .agg(F.count("*").alias("copies"))
        .join(
            schedule.select(*SESSION, F.lit(True).alias("scheduled")), SESSION, "left"
        )
        .withColumn("field_size", F.count("*").over(Window.partitionBy(*DELIVERY_KEY)))
        .withColumn(
            "cars_of_driver",
            F.count("field_size").over(Window.partitionBy(*DELIVERY_KEY, "driverid")),
        )
    )
    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, rule_name)
            for rule_name, condition in _validation_rules().items()
        ),
    )
    return cars.select(*CAR_KEY, "driverid", reasons.alias("reasons"), "copies").filter(
        "reasons <> ''"
    )


def check_session_integrity(results: DataFrame) -> DataFrame:
    """Check that each stored session has one winner and no position gaps, duplicates or null driver IDs."""
    cars = (
        nan_to_null(results)
        .groupBy(*SESSION, "drivernumber", "driverid", "position")
        .count()
    )
    session_stats = cars.groupBy(*SESSION).agg(
        F.sum("count").alias("result_rows"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.count_if(F.col("position") == 1).alias("winners"),
        F.count_if(F.col("position").isNull()).alias("unclassified"),
        F.count_if(F.col("driverid").isNull()).alias("unknown_drivers"),
        F.sort_array(F.collect_list("position")).alias("positions"),
        F.sort_array(F.collect_list("driverid")).alias("drivers"),
    )
    expected_positions = F.transform(
        "positions", lambda _, index: (index + 1).cast("double")
    )
    integrity_metrics = session_stats.select(
        *SESSION,
        "result_rows",
        "repeated_rows",
        "winners",
        "unclassified",
        _count_duplicated_values("positions").alias("shared_positions"),
        F.size(F.array_except(expected_positions, "positions"))
        .cast("bigint")
        .alias("vacant_positions"),
        "unknown_drivers",
        _count_duplicated_values("drivers").alias("doubled_drivers"),
    )
    max_error_count = F.greatest(
        "repeated_rows",
        "shared_positions",
        "vacant_positions",
        "unknown_drivers",
        "doubled_drivers",
    )
    return integrity_metrics.withColumn(
        "sound", (F.col("winners") == 1) & (max_error_count == 0)
    )


def _count_duplicated_values(sorted_array_col: str) -> Column:
    """Count the distinct values that occur more than once in a sorted array column."""
    duplicates = F.filter(
        sorted_array_col,
        lambda value, index: value == F.get(sorted_array_col, index - 1),
    )
    return F.size(F.array_distinct(duplicates)).cast("bigint")


def season_profile(results: DataFrame) -> DataFrame:
    """Compute per-season control totals, which any rewrite of the table must preserve."""
    return (
        nan_to_null(results)
        .groupBy("season")
        .agg(
            F.count("*").alias("result_rows"),
            F.count_distinct("series_id", "roundnumber", "mode_code").alias("sessions"),
            F.count_distinct("driverid").alias("drivers"),
            F.count_if(F.col("driverid").isNull()).alias("null_driverids"),
            F.count_if(F.col("position").isNull()).alias("missing_positions"),
            F.count_if(F.col("points").isNull()).alias("missing_points"),
            F.sum("points").alias("points"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
