"""Detect anomalous laps by comparing them with other laps in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.laps import is_racing, sectors_disagree
from pitwall.operators.deliveries import get_current_laps
from pitwall.schemas import LAP_KEY, SESSION, SESSION_DRIVER_KEY

ANOMALY_TYPES = ("timing_fault", "driving_error", "damage")

# Converts a median absolute deviation to a standard deviation.
_MAD_TO_SIGMA = 1.4826
_MIN_SIGMA = 0.002
_MIN_CARS = 5
# Slow laps this far apart, such as those either side of a pit stop's in-lap and out-lap, can share a cause.
_MAX_LAP_GAP = 3


def find_anomalies(landed_laps: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return one row per anomalous lap, with its likely ``anomaly`` type and the supporting ``evidence``.

    The baseline is estimated per session from medians, which are robust to outliers: the field's pace
    on each lap, each driver's offset from it, and the residual spread. ``score`` is the robust
    z-score of a racing lap's relative deviation from ``expected_ms``. The default
    ``threshold`` balances precision and recall on the labelled races before 2022.

    - ``timing_fault``: the lap time is missing or impossible, or sector or elapsed times are inconsistent.
    - ``damage``: the car was slow on consecutive racing laps, with at most two other laps between.
    - ``driving_error``: one slow lap between normal ones.
    """
    is_racing_lap = (is_racing() & (F.col("lapnumber") > 1)).alias("racing")
    laps = get_current_laps(
        landed_laps,
        "lap_time_ms",
        "elapsed_ms",
        is_racing_lap,
        sectors_disagree().alias("mismatch"),
    )
    scored = _with_scores(laps)

    driver_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("lapnumber")
    previous_elapsed_ms = F.last("elapsed_ms", ignorenulls=True).over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fault_reason = (
        F.when(~(F.col("lap_time_ms") > 0).eqNullSafe(True), "no_time")
        .when(F.col("mismatch"), "sectors_disagree")
        .when(F.col("elapsed_ms") <= previous_elapsed_ms, "clock_ran_backwards")
        .when(F.col("lap_time_ms") > 3 * F.col("expected_ms"), "impossibly_slow")
        .when(F.col("score") < -2 * threshold, "impossibly_fast")
    )
    is_slow = F.when(F.col("fault").isNull(), F.col("score") > threshold)
    previous_is_slow = F.last("slow", ignorenulls=True).over(
        driver_window.rangeBetween(-_MAX_LAP_GAP, -1)
    )
    next_is_slow = F.first("slow", ignorenulls=True).over(
        driver_window.rangeBetween(1, _MAX_LAP_GAP)
    )
    has_slow_neighbour = (previous_is_slow | next_is_slow).eqNullSafe(True)
    anomaly_type = F.when(F.col("fault").isNotNull(), "timing_fault").when(
        F.col("lasting"), "damage"
    )
    return (
        scored.withColumn("fault", fault_reason)
        .withColumn("slow", is_slow)
        .withColumn("lasting", has_slow_neighbour)
        .filter("fault IS NOT NULL OR slow")
        .select(
            *LAP_KEY,
            "lap_time_ms",
            "expected_ms",
            "score",
            anomaly_type.otherwise("driving_error").alias("anomaly"),
            F.coalesce(
                "fault",
                F.when(F.col("lasting"), "stayed_slow").otherwise("one_slow_lap"),
            ).alias("evidence"),
        )
    )


def compare_with_labels(labelled_laps: DataFrame) -> DataFrame:
    """Compute precision and recall against manual labels, per anomaly type and overall (``any``).

    Only reviewed laps are counted, after deduplication.
    """
    anomalies = find_anomalies(labelled_laps.withColumn("delivery", F.lit(0))).select(
        *LAP_KEY, "anomaly"
    )
    reviewed_laps = (
        labelled_laps.filter("incident IS NOT NULL")
        .select(*LAP_KEY, "incident")
        .distinct()
        .join(anomalies, LAP_KEY, "left")
    )
    confusion_counts = (
        reviewed_laps.groupBy("incident", "anomaly")
        .count()
        .withColumn("kind", F.explode(F.lit(["any", *ANOMALY_TYPES])))
    )
    is_labelled, is_flagged = (
        f"({name} = kind OR kind = 'any' AND {name} <> 'none')"
        for name in ("incident", "anomaly")
    )
    conditions = {
        "labelled": is_labelled,
        "flagged": is_flagged,
        "agreed": f"{is_labelled} AND {is_flagged}",
    }
    totals = confusion_counts.groupBy("kind").agg(
        *(
            F.expr(f"sum(if({condition}, count, 0)) {name}")
            for name, condition in conditions.items()
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(agreed, flagged) AS precision",
        "try_divide(agreed, labelled) AS recall",
    )


def _with_scores(laps: DataFrame) -> DataFrame:
    """Add ``expected_ms`` and ``score`` for timed racing laps. Other laps have no baseline and get nulls."""
    session_window = Window.partitionBy(*SESSION)
    lap_window = Window.partitionBy(*SESSION, "lapnumber")
    field_median = F.when(
        F.count("raced_ms").over(lap_window) >= _MIN_CARS,
        F.median("raced_ms").over(lap_window),
    )
    sigma = F.greatest(
        _MAD_TO_SIGMA * F.median(F.abs("deviation")).over(session_window),
        F.lit(_MIN_SIGMA),
    )
    return (
        laps.withColumn(
            "raced_ms",
            F.when(F.col("racing") & (F.col("lap_time_ms") > 0), F.col("lap_time_ms")),
        )
        .withColumn(
            "field_ms",
            F.coalesce(field_median, F.median("raced_ms").over(session_window)),
        )
        .withColumn(
            "offset",
            F.median(F.col("raced_ms") / F.col("field_ms")).over(
                Window.partitionBy(*SESSION_DRIVER_KEY)
            ),
        )
        .withColumn(
            "expected_ms",
            F.when(F.col("raced_ms").isNotNull(), F.col("field_ms") * F.col("offset")),
        )
        .withColumn("deviation", F.col("raced_ms") / F.col("expected_ms") - 1)
        .withColumn("score", F.col("deviation") / sigma)
    )
