"""Track session readiness and feed outages from the fetch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import day_of, floor_to_minutes, seconds_between
from pitwall.operators.joins import look_up
from pitwall.schemas import SESSION
from pitwall.sources.lake import (
    FAILED_FETCHES,
    FEED_OUTAGES,
    SESSION_READINESS,
    SILVER,
    Lake,
)
from pitwall.sources.scratch import Scratch
from pitwall.streaming.batches import process_available_batches

# Maximum gap between consecutive failures in the same outage.
OUTAGE_GAP_MINUTES = 30

_DATASETS = ("results", "laps")
_FEED_KEY = ["series_id", "dataset"]


def track_readiness(lake: Lake, fetch_log: DataFrame) -> DataFrame:
    """Record when each session's results and laps first arrived, and return the state of every session."""
    successes_df = fetch_log.filter(
        F.col("error").isNull() & F.col("dataset").isin(*_DATASETS)
    ).select(
        *SESSION,
        *(
            F.when(F.col("dataset") == name, F.col("landed_at")).alias(f"{name}_at")
            for name in _DATASETS
        ),
    )
    process_available_batches(lake, SESSION_READINESS, successes_df, _merge_successes)
    return lake.read(SILVER, SESSION_READINESS)


def readiness(arrivals_df: DataFrame) -> DataFrame:
    """Return one row per session with its earliest ``results_at`` and ``laps_at`` and its readiness state."""
    first_arrivals_df = arrivals_df.groupBy(*SESSION).agg(
        *(F.min(f"{name}_at").alias(f"{name}_at") for name in _DATASETS)
    )
    state = (
        F.when(F.col("laps_at").isNull(), "results_only")
        .when(F.col("results_at").isNull(), "laps_only")
        .otherwise("ready")
    )
    ready_at = F.when(state == "ready", F.greatest("results_at", "laps_at"))
    return first_arrivals_df.withColumns({"state": state, "ready_at": ready_at})


def track_outages(lake: Lake, fetch_log: DataFrame) -> DataFrame:
    """Group failed fetches into outages and return all outages. A late-arriving failure can extend or merge them."""
    failures_df = fetch_log.filter("error IS NOT NULL").select(
        *SESSION, "fetch_id", "dataset", "landed_at"
    )
    process_available_batches(lake, FEED_OUTAGES, failures_df, _merge_failures)
    return lake.read(SILVER, FEED_OUTAGES)


def outages(failures_df: DataFrame, gap_minutes: int = OUTAGE_GAP_MINUTES) -> DataFrame:
    """Return one row per series, dataset and sequence of failures at most ``gap_minutes`` apart.

    Failures in the same time slot of that length always belong to one outage. Only the slots need
    sorting, so a retry storm against one feed never has to be sorted by a single task.
    """
    slot_key = [*_FEED_KEY, "slot"]
    time_range_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    slot_failures_df = failures_df.groupBy(
        *SESSION, "dataset", floor_to_minutes("landed_at", gap_minutes).alias("slot")
    ).agg(
        F.min("landed_at").alias("started_at"),
        F.max("landed_at").alias("ended_at"),
        F.count("*").alias("failures"),
    )
    feed_window = Window.partitionBy(*_FEED_KEY).orderBy("slot")
    seconds_since_previous = seconds_between(
        F.lag("ended_at").over(feed_window), F.col("started_at")
    )
    outage_ids_df = (
        slot_failures_df.groupBy(*slot_key)
        .agg(*time_range_aggs)
        .withColumn("recovered", seconds_since_previous > 60 * gap_minutes)
        .select(*slot_key, F.count_if("recovered").over(feed_window).alias("outage"))
    )
    return (
        look_up(slot_failures_df, outage_ids_df, slot_key)
        .groupBy(*_FEED_KEY, "outage")
        .agg(
            *time_range_aggs,
            F.sum("failures").alias("failures"),
            F.count_distinct(*SESSION).alias("sessions"),
        )
        .drop("outage")
    )


def _merge_successes(lake: Lake, batch: DataFrame) -> None:
    table = lake.table(SILVER, SESSION_READINESS)
    with Scratch(lake.spark, "readiness") as scratch:
        arrivals_df = scratch.pin(readiness(batch))
        session_keys_df = arrivals_df.select(*SESSION)
        table.replace(
            session_keys_df,
            readiness(table.read_keys(session_keys_df).unionByName(arrivals_df)),
        )


def _merge_failures(lake: Lake, batch: DataFrame) -> None:
    """Upsert failures and recompute only overlapping or adjacent outages, reading just the months they span."""
    failures_table = lake.table(SILVER, FAILED_FETCHES)
    outages_table = lake.table(SILVER, FEED_OUTAGES)
    gap = f"INTERVAL {OUTAGE_GAP_MINUTES} MINUTES"
    with Scratch(lake.spark, "outages") as scratch:
        new_failures_df = scratch.pin(
            batch.withColumn("month", _month_index("landed_at"))
        )
        failures_table.replace(
            new_failures_df.select("month", "series_id", "fetch_id"), new_failures_df
        )

        new_outages_df = scratch.pin(outages(new_failures_df))
        within_gap = f"own.started_at <= other.ended_at + {gap} AND own.ended_at >= other.started_at - {gap}"
        affected_df = scratch.pin(
            new_outages_df.unionByName(
                _semi_join_on(
                    outages_table.read_around(new_outages_df),
                    new_outages_df,
                    _FEED_KEY,
                    within_gap,
                )
            )
        )
        months_df = affected_df.withColumn(
            "month",
            F.explode(F.sequence(_month_index("started_at"), _month_index("ended_at"))),
        )
        within_outage = "own.landed_at BETWEEN other.started_at AND other.ended_at"
        recomputed_df = outages(
            _semi_join_on(
                failures_table.read_around(months_df),
                months_df,
                [*_FEED_KEY, "month"],
                within_outage,
            )
        )
        outages_table.replace(
            affected_df.select(*_FEED_KEY, "started_at"), recomputed_df
        )


def _month_index(timestamp_column: str) -> Column:
    """Return a month index that increases continuously across years."""
    return F.year(day_of(timestamp_column)) * 12 + F.month(day_of(timestamp_column)) - 1


def _semi_join_on(
    df: DataFrame, other_df: DataFrame, join_keys: list[str], condition: str
) -> DataFrame:
    join_condition = " AND ".join(
        [*(f"own.{key} = other.{key}" for key in join_keys), condition]
    )
    return df.alias("own").join(
        other_df.alias("other"), F.expr(join_condition), "left_semi"
    )
