"""Track changes to session results between consecutive deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import nan_to_null
from pitwall.schemas import DELIVERY_KEY, RESULT_COLUMNS, SESSION

TRACKED_COLUMNS = ("driverid", "position", "gridposition", "points", "status")


def change_feed(
    landed: DataFrame, tracked_columns: tuple[str, ...] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per car that a delivery added, removed or changed relative to the previous delivery number."""
    cars = nan_to_null(
        landed.select(*DELIVERY_KEY, "drivernumber", *tracked_columns)
    ).distinct()
    session_window = Window.partitionBy(*SESSION).orderBy("delivery")
    adjacent_deliveries = (
        landed.select(*DELIVERY_KEY)
        .distinct()
        .withColumns(
            {
                "previous": F.lag("delivery").over(session_window),
                "next": F.lead("delivery").over(session_window),
            }
        )
    )
    # The car window covers only deliveries containing that car, while the session window covers all of them.
    # A mismatch between their lag or lead values means the car was added or removed.
    car_window = Window.partitionBy(*SESSION, "drivernumber").orderBy("delivery")
    car_values = F.struct(*tracked_columns)
    compared = cars.join(adjacent_deliveries, DELIVERY_KEY).select(
        *DELIVERY_KEY,
        "drivernumber",
        "previous",
        "next",
        car_values.alias("car"),
        F.when(
            F.lag("delivery").over(car_window) == F.col("previous"),
            F.lag(car_values).over(car_window),
        ).alias("before"),
        F.lead("delivery").over(car_window).eqNullSafe(F.col("next")).alias("stays"),
    )
    changes_expr = """inline(array_compact(array(
        if(previous IS NULL OR car <=> before, NULL,
           named_struct('delivery', delivery, 'previous_delivery', previous, 'old', before, 'new', car)),
        if(stays, NULL,
           named_struct('delivery', next, 'previous_delivery', delivery, 'old', car, 'new', NULL)))))"""
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return compared.selectExpr(*SESSION, "drivernumber", changes_expr).select(
        *DELIVERY_KEY,
        "previous_delivery",
        "drivernumber",
        change_type.alias("change"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in tracked_columns
            for side in ("old", "new")
        ),
    )


def version_history(landed: DataFrame) -> DataFrame:
    """Return each delivery's validity interval (SCD Type 2); a session's current version has a null ``valid_to``.

    A delivery that lands at the same time as or after a higher-numbered one never takes effect and is omitted.
    """
    # Adding zero normalises -0.0 to 0.0; the two compare equal but would serialise differently.
    normalised_columns = [
        (
            F.col(field.name) + 0.0
            if field.dataType.typeName() == "double"
            else F.col(field.name)
        ).alias(field.name)
        for field in RESULT_COLUMNS
    ]
    cars = F.sort_array(F.collect_set(F.struct(*normalised_columns)))
    versions = (
        nan_to_null(landed)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.min("landed_at").alias("valid_from"),
            F.size(cars).cast("bigint").alias("cars"),
            F.sha2(F.to_json(cars), 256).alias("digest"),
        )
    )
    higher_deliveries_window = (
        Window.partitionBy(*SESSION)
        .orderBy(F.desc("delivery"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_versions = versions.withColumn(
        "valid_to", F.min("valid_from").over(higher_deliveries_window)
    ).filter("valid_to IS NULL OR valid_from < valid_to")
    previous_digest = F.lag("digest").over(
        Window.partitionBy(*SESSION).orderBy("delivery")
    )
    return effective_versions.select(
        *DELIVERY_KEY,
        "valid_from",
        "valid_to",
        "cars",
        F.col("digest").eqNullSafe(previous_digest).alias("same_as_previous"),
    )
