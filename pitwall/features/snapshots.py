"""Dated snapshots of the 42 statistics.

Statistics are computed once per *state*, a validity interval in which they do not change, and then
expanded to the snapshot days in that interval. The large output is therefore never aggregated or
shuffled, and the query plan has the same size for any number of dates.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitwall.features.calendar import SnapshotCalendar
from pitwall.features.careers import compute_statistics, compute_partial_aggregates
from pitwall.functions.clock import day_of
from pitwall.functions.statistics import (
    SEASONS_COUNT,
    STATISTICS_SCHEMA,
    PARTIAL_AGGREGATES_SCHEMA,
    statistics_from_aggregates,
)
from pitwall.operators.parallelism import (
    round_up_to_cores,
    default_task_count,
    task_count_for,
)
from pitwall.schemas import BIGINT

# Broadcast calendars of up to this many days (over five centuries, a few megabytes).
MOST_BROADCAST_DAYS = 200_000
# Target rows per task when writing snapshots. There is always at least one task per core.
ROWS_PER_WRITER = 20_000_000


def build_career_snapshot(results: DataFrame, date_ref: date | Column) -> DataFrame:
    """Build one lifetime snapshot, sorted by driver. ``date_ref`` is only a label and does not filter results."""
    return (
        compute_statistics(results, "driverid")
        .select(F.lit(date_ref).alias("date_ref"), "*")
        .orderBy("driverid")
    )


def lifetime_snapshots(
    results: DataFrame, calendar: DataFrame | SnapshotCalendar
) -> DataFrame:
    """Return each driver's whole-career statistics for every day of ``calendar``, even before their debut.

    These rows leak future results. Train models on ``point_in_time_snapshots`` instead.
    """
    null_date = F.lit(None).cast("date")
    careers = compute_statistics(results, "driverid").withColumns(
        {"valid_from": null_date, "valid_until": null_date}
    )
    return _on_days(
        careers,
        calendar,
        debuts=results.agg(
            null_date, F.approx_count_distinct("driverid") + 1
        ).collect(),
    )


def point_in_time_snapshots(
    results: DataFrame, calendar: DataFrame | SnapshotCalendar
) -> DataFrame:
    """Return each driver's statistics as of the end of each day of ``calendar``, from their debut onward."""
    debuts = (
        results.filter("date IS NOT NULL")
        .groupBy("driverid")
        .agg(F.min(day_of("date")).alias("debut"))
    )
    calendar = SnapshotCalendar.of(calendar)
    states = _compute_cumulative_states(
        _clamp_to_calendar(results, calendar), "driverid"
    )
    return _on_days(states, calendar, debuts.groupBy("debut").count().collect())


def trailing_snapshots(
    results: DataFrame, calendar: DataFrame, days: int = 365
) -> DataFrame:
    """Return rolling statistics over the ``days`` ending on each ``calendar`` day, for drivers active in that window."""
    return _on_days(_compute_trailing_states(results, "driverid", days), calendar)


def build_team_snapshots(results: DataFrame) -> DataFrame:
    """Build each team's cumulative statistics for every day on which it had a car in a session."""
    states = _compute_cumulative_states(results.filter("teamid IS NOT NULL"), "teamid")
    day = F.col("valid_from")
    return states.select(
        day.alias("date_ref"),
        "teamid",
        *STATISTICS_SCHEMA.names,
        F.year(day).alias("year_ref"),
    )


def _clamp_to_calendar(results: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Drop results after the calendar ends, and clamp those before it to its first day to avoid unused states."""
    if not calendar.years:
        return results
    first_day = min(year.first for year in calendar.years)
    last_day = max(year.last for year in calendar.years)
    return results.filter(day_of("date") <= last_day).withColumn(
        "date", F.greatest(day_of("date"), F.lit(first_day))
    )


def _compute_daily_aggregates(results: DataFrame, entity_key: str) -> DataFrame:
    """Compute daily partial aggregates, reducing even a heavily skewed team or driver to about one row per day.

    The aggregates have nearly as many rows as the results and are much wider, so a scan task could not hold them in
    memory. The results are first repartitioned into tasks sized by row count. Output is partitioned by ``entity_key``.
    """
    num_partitions = task_count_for(results)
    dated_results = results.filter("date IS NOT NULL").withColumn("day", day_of("date"))
    return compute_partial_aggregates(
        dated_results.repartition(num_partitions, entity_key, "day", "year"),
        entity_key,
        "day",
    ).repartition(num_partitions, entity_key)


def _compute_cumulative_states(results: DataFrame, entity_key: str) -> DataFrame:
    cumulative_window = _window_clause(entity_key, "UNBOUNDED")
    total_exprs = [
        f"sum({name}) {cumulative_window} AS {name}"
        for name in PARTIAL_AGGREGATES_SCHEMA.names
    ]
    return _build_state_intervals(
        _compute_daily_aggregates(results, entity_key),
        entity_key,
        total_exprs,
        f"collect_set(year) {cumulative_window}",
    )


def _compute_trailing_states(
    results: DataFrame, entity_key: str, days: int
) -> DataFrame:
    """Compute rolling-window states, emitting a retraction (sign -1) on the day each daily aggregate expires.

    Counts are then cheap running sums of the signed aggregates. Subtracting a value like 0.1 would leave
    floating-point error, so sums are recomputed over the window for every state.
    """
    changes = (
        _compute_daily_aggregates(results, entity_key)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn("day", F.expr(f"if(sign = 1, day, date_add(day, {days}))"))
    )
    cumulative_window = _window_clause(entity_key, "UNBOUNDED")
    trailing_window = _window_clause(entity_key, days - 1)

    def build_total_expr(name: str, is_count: bool) -> str:
        return (
            f"sum(sign * {name}) {cumulative_window}"
            if is_count
            else f"sum(if(sign = 1, {name}, NULL)) {trailing_window}"
        )

    total_exprs = [
        f"{build_total_expr(field.name, field.dataType == BIGINT)} AS {field.name}"
        for field in PARTIAL_AGGREGATES_SCHEMA
    ]
    return _build_state_intervals(
        changes,
        entity_key,
        total_exprs,
        f"collect_set(if(sign = 1, year, NULL)) {trailing_window}",
    )


def _window_clause(entity_key: str, lookback_days: int | str) -> str:
    return (
        f"OVER (PARTITION BY {entity_key} ORDER BY day RANGE {lookback_days} PRECEDING)"
    )


def _build_state_intervals(
    changes: DataFrame, entity_key: str, total_exprs: list[str], years: str
) -> DataFrame:
    """Compute the statistics per ``[valid_from, valid_until)`` interval. The last has a null ``valid_until``."""
    states = changes.selectExpr(
        entity_key,
        "day AS valid_from",
        f"lead(day) OVER (PARTITION BY {entity_key} ORDER BY day) AS valid_until",
        *total_exprs,
        f"CAST(size({years}) AS BIGINT) AS {SEASONS_COUNT}",
    )
    non_empty_states = states.filter(
        "total_sessions > 0 AND NOT valid_until <=> valid_from"
    )
    return non_empty_states.select(
        entity_key,
        "valid_from",
        "valid_until",
        *statistics_from_aggregates(),
        SEASONS_COUNT,
    )


def _on_days(
    states: DataFrame,
    calendar: DataFrame | SnapshotCalendar,
    debuts: list[Row] | None = None,
) -> DataFrame:
    """Expand each state to one row per day of ``calendar`` within its validity interval.

    If ``debuts`` (driver counts by debut date) is given, the result is partitioned and sorted for writing.
    """
    calendar = SnapshotCalendar.of(calendar)
    yearly_states = states.withColumn(
        "year_ref", F.explode(_overlapping_years(calendar.years))
    )
    if debuts and calendar.years:
        yearly_states = _repartition_for_write(
            yearly_states,
            {year.number: _estimate_year_rows(year, debuts) for year in calendar.years},
        )
    can_broadcast = sum(year.days for year in calendar.years) <= MOST_BROADCAST_DAYS
    return (
        yearly_states.join(
            (
                F.broadcast(calendar.days)
                if can_broadcast
                else calendar.days.hint("merge")
            ),
            "year_ref",
        )
        .filter(_overlaps_date_range("date_ref", "date_ref"))
        .selectExpr("date_ref", "driverid", *STATISTICS_SCHEMA.names, "year_ref")
    )


def _overlapping_years(years: list[Row]) -> Column:
    """Return an array of the years a state overlaps. Exploding it turns the range join on days into an equi-join."""
    spans_sql = ", ".join(
        f"({year.number}, DATE '{year.first}', DATE '{year.last}')" for year in years
    )
    array_sql = f"CAST(array({spans_sql}) AS ARRAY<STRUCT<year_ref INT, first DATE, last DATE>>)"
    return F.expr(
        f"filter({array_sql}, span -> {_overlaps_date_range('span.first', 'span.last')}).year_ref"
    )


def _overlaps_date_range(first_day: str, last_day: str) -> str:
    """Return a SQL predicate for states that overlap a date range. A null validity bound is treated as unbounded."""
    return f"(valid_from <= {last_day} AND valid_until > {first_day}) IS NOT FALSE"


def _estimate_year_rows(year: Row, debuts: list[Row]) -> float:
    """Estimate a year's row count as drivers times days, prorating drivers who debut during the year."""
    span_days = (year.last - year.first).days + 1
    cohorts = (
        ((year.last - (debut or year.first)).days + 1, num_drivers)
        for debut, num_drivers in debuts
    )
    return (
        1
        + year.days
        * sum(
            num_drivers * min(max(days, 0), span_days) for days, num_drivers in cohorts
        )
        / span_days
    )


def _repartition_for_write(
    states: DataFrame, rows_by_year: dict[int, float]
) -> DataFrame:
    """Repartition states to balance the expected output rows, and sort them, *before* they are expanded by day.

    Each year gets a contiguous range of partition ids proportional to its row count, and a hash of the driver id
    sets the offset within it. Each task therefore writes part of one large year or a few small years.
    """
    spark = states.sparkSession
    total_rows = sum(rows_by_year.values())
    num_partitions = round_up_to_cores(
        spark, max(default_task_count(spark), math.ceil(total_rows / ROWS_PER_WRITER))
    )
    range_widths = [
        num_partitions * row_count / total_rows for row_count in rows_by_year.values()
    ]

    def build_year_lookup(values) -> str:
        return f"map({', '.join(f'{year}, {value!r}D' for year, value in zip(rows_by_year, values))})[year_ref]"

    range_starts = accumulate(range_widths, initial=0.0)
    partition_id = F.expr(
        f"int({build_year_lookup(range_starts)} + {build_year_lookup(range_widths)} * pmod(xxhash64(driverid), 1000003) / 1000003)"
    )
    return states.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "year_ref", "driverid", "valid_from"
    )
