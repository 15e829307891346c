"""Freshness and reliability metrics for the source feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import day_of, seconds_between
from pitwall.operators.percentiles import exact_percentiles
from pitwall.schemas import SESSION
from pitwall.sources.scratch import pinned

_FEED_KEY = [*SESSION, "dataset"]
_MONTH_KEY = ["dataset", "month"]


def monthly_freshness(fetch_log: DataFrame, schedule: DataFrame) -> DataFrame:
    """Aggregate fetch failures, out-of-order deliveries and delivery delay by dataset and session month.

    A session's delay is the time from its start to the first successful fetch at or after that start.
    """
    session_starts = schedule.filter("session_date IS NOT NULL").select(
        *SESSION, "session_date"
    )
    success_at = F.when(F.col("error").isNull(), F.col("landed_at"))
    delivered_at = F.min(F.when(success_at >= F.col("session_date"), success_at))
    session_metrics = (
        fetch_log.join(_superseded_at(fetch_log), [*_FEED_KEY, "delivery"], "left")
        .join(session_starts, SESSION)
        .groupBy(*_FEED_KEY, "session_date")
        .agg(
            F.count("*").alias("fetches"),
            F.count("error").alias("failed_fetches"),
            F.count_if(success_at > F.col("overtaken_at")).alias("out_of_order"),
            (
                seconds_between(F.col("session_date"), delivered_at).cast("double")
                / 3600
            ).alias("delay"),
        )
        .withColumn("month", F.trunc(day_of("session_date"), "month"))
    )
    session_metrics = pinned(
        session_metrics.drop(*SESSION, "session_date"), "session-delays"
    )
    count_cols = ["fetches", "failed_fetches", "out_of_order"]
    monthly_metrics = session_metrics.groupBy(*_MONTH_KEY).agg(
        F.count("*").alias("sessions"),
        F.count("delay").alias("delivered_sessions"),
        *(F.sum(name).alias(name) for name in count_cols),
        F.max("delay").alias("max_delay_hours"),
    )
    medians = exact_percentiles(
        session_metrics, _MONTH_KEY, "delay", {"median_delay_hours": 0.5}
    )
    return monthly_metrics.join(medians, _MONTH_KEY, "left").select(
        *_MONTH_KEY,
        "sessions",
        "delivered_sessions",
        *count_cols,
        "median_delay_hours",
        "max_delay_hours",
    )


def _superseded_at(fetch_log: DataFrame) -> DataFrame:
    """For each successful delivery, return when a higher-numbered one of the same session and dataset first landed."""
    first_arrivals = (
        fetch_log.filter("error IS NULL")
        .groupBy(*_FEED_KEY, "delivery")
        .agg(F.min("landed_at").alias("first_at"))
    )
    newer_deliveries_window = (
        Window.partitionBy(*_FEED_KEY)
        .orderBy(F.desc("delivery"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return first_arrivals.select(
        *_FEED_KEY,
        "delivery",
        F.min("first_at").over(newer_deliveries_window).alias("overtaken_at"),
    )
