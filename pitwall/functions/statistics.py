"""Shared definitions of the 42 career statistics, used by every table that includes them.

Every statistic except the last is derived from *partial aggregates*: counts and sums that are additive
across days, seasons or partitions. This lets the same definitions serve career totals, running
totals and incremental updates. ``seasons_count`` is a distinct count, so ``year`` is kept alongside
the partial aggregates until the final aggregation.

Some legacy names do not match their formulas: a "pole position" is a start in the top three,
"top 5 classification" uses the grid position, and "overtakes" are net places gained. A pit-lane
start is grid position 0, which satisfies ``<= 3`` but not ``IN (1, 2, 3)``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pitwall.schemas import BIGINT, DOUBLE, struct


@dataclass(frozen=True)
class PartialAggregate:
    """An additive aggregate over result rows."""

    name: str
    aggregate: str
    kind: DataType


@dataclass(frozen=True)
class Statistic:
    """An output column, defined as a SQL expression over its partial aggregates."""

    name: str
    tallies: tuple[PartialAggregate, ...]
    formula: str
    kind: DataType


ANY_MODE_FILTER = "true"
RACE_FILTER = "mode = 'Race'"
SPRINT_FILTER = "mode = 'Sprint'"


def _count_statistic(name: str, mode_filter: str, condition: str = "true") -> Statistic:
    count_agg = PartialAggregate(
        name, f"count(if({mode_filter} AND {condition}, 1, NULL))", BIGINT
    )
    return Statistic(name, (count_agg,), f"coalesce({name}, 0)", BIGINT)


def _sum(name: str, mode_filter: str, value: str) -> Statistic:
    return Statistic(
        name,
        (PartialAggregate(name, f"sum(if({mode_filter}, {value}, NULL))", DOUBLE),),
        name,
        DOUBLE,
    )


def _mean_statistic(
    name: str, mode_filter: str, value: str, decimals: int
) -> Statistic:
    sum_agg = PartialAggregate(
        f"{name}_sum", f"sum(if({mode_filter}, {value}, NULL))", DOUBLE
    )
    count_agg = PartialAggregate(
        f"{name}_rows", f"count(if({mode_filter}, {value}, NULL))", BIGINT
    )
    return Statistic(
        name,
        (sum_agg, count_agg),
        f"round(try_divide({sum_agg.name}, {count_agg.name}), {decimals})",
        DOUBLE,
    )


# Feature table column definitions, in published order.
STATISTICS = (
    _count_statistic("total_sessions", ANY_MODE_FILTER),
    _count_statistic("total_races", RACE_FILTER),
    _count_statistic("total_sprints", SPRINT_FILTER),
    _count_statistic("finished_races", RACE_FILTER, "status = 'Finished'"),
    _count_statistic("finished_sprints", SPRINT_FILTER, "status = 'Finished'"),
    _count_statistic("total_victories", ANY_MODE_FILTER, "position = 1"),
    _count_statistic("race_victories_count", RACE_FILTER, "position = 1"),
    _count_statistic("sprint_victories_count", SPRINT_FILTER, "position = 1"),
    _sum("total_points", ANY_MODE_FILTER, "points"),
    _sum("total_race_points", RACE_FILTER, "points"),
    _sum("total_sprint_points", SPRINT_FILTER, "points"),
    _count_statistic("races_with_points", RACE_FILTER, "points >= 1"),
    _count_statistic("sprints_with_points", SPRINT_FILTER, "points >= 1"),
    _count_statistic("total_podiums", ANY_MODE_FILTER, "position <= 3"),
    _count_statistic("total_sprint_podiums", SPRINT_FILTER, "position <= 3"),
    _count_statistic("total_race_podiums", RACE_FILTER, "position <= 3"),
    _count_statistic("pole_positions_count", ANY_MODE_FILTER, "gridposition <= 3"),
    _count_statistic(
        "race_pole_positions_count", RACE_FILTER, "gridposition IN (1, 2, 3)"
    ),
    _count_statistic(
        "sprint_pole_positions_count", SPRINT_FILTER, "gridposition IN (1, 2, 3)"
    ),
    _count_statistic(
        "total_sessions_started_first", ANY_MODE_FILTER, "gridposition = 1"
    ),
    _count_statistic("total_races_started_first", RACE_FILTER, "gridposition = 1"),
    _count_statistic("total_sprint_started_first", SPRINT_FILTER, "gridposition = 1"),
    _count_statistic(
        "race_top_5_classification_count", RACE_FILTER, "gridposition <= 5"
    ),
    _count_statistic(
        "sprint_top_5_classification_count", SPRINT_FILTER, "gridposition <= 5"
    ),
    _mean_statistic("avg_gridposition", ANY_MODE_FILTER, "gridposition", 0),
    _mean_statistic("avg_race_gridposition", RACE_FILTER, "gridposition", 0),
    _mean_statistic("avg_sprint_gridposition", SPRINT_FILTER, "gridposition", 0),
    _mean_statistic("avg_finished_position", ANY_MODE_FILTER, "position", 0),
    _mean_statistic("avg_race_finished_position", RACE_FILTER, "position", 0),
    _mean_statistic("avg_sprint_finished_position", SPRINT_FILTER, "position", 0),
    _count_statistic(
        "started_and_finished_first",
        ANY_MODE_FILTER,
        "gridposition = 1 AND position = 1",
    ),
    _count_statistic(
        "started_poleposition_and_finished_first",
        ANY_MODE_FILTER,
        "gridposition <= 3 AND position = 1",
    ),
    _count_statistic(
        "finished_position_negative", ANY_MODE_FILTER, "position > gridposition"
    ),
    _count_statistic(
        "race_finished_position_negative", RACE_FILTER, "position > gridposition"
    ),
    _count_statistic(
        "sprint_finished_position_negative", SPRINT_FILTER, "position > gridposition"
    ),
    _count_statistic(
        "sessions_with_overtake", ANY_MODE_FILTER, "position < gridposition"
    ),
    _count_statistic("races_with_overtake", RACE_FILTER, "position < gridposition"),
    _count_statistic("sprints_with_overtake", SPRINT_FILTER, "position < gridposition"),
    _mean_statistic("avg_overtakes", ANY_MODE_FILTER, "gridposition - position", 2),
    _mean_statistic("avg_race_overtakes", RACE_FILTER, "gridposition - position", 2),
    _mean_statistic(
        "avg_sprint_overtakes", SPRINT_FILTER, "gridposition - position", 2
    ),
)
SEASONS_COUNT = "seasons_count"
# Columns of the results table that the statistics depend on.
RESULT_INPUT_COLUMNS = ("mode", "year", "status", "position", "gridposition", "points")

STATISTICS_SCHEMA = struct(
    **{stat.name: stat.kind for stat in STATISTICS}, **{SEASONS_COUNT: BIGINT}
)
PARTIAL_AGGREGATES_SCHEMA = struct(
    **{agg.name: agg.kind for stat in STATISTICS for agg in stat.tallies}
)


def named(*names: str) -> list[Statistic]:
    """Look up statistics by name, in the order given."""
    by_name = {stat.name: stat for stat in STATISTICS}
    return [by_name[name] for name in names]


def tallies(statistics: Iterable[Statistic] = STATISTICS) -> list[Column]:
    """Build the partial aggregate expressions for ``statistics``. NaN must already be replaced with null."""
    return [
        F.expr(f"{agg.aggregate} AS {agg.name}")
        for stat in statistics
        for agg in stat.tallies
    ]


def statistics_from_aggregates(
    statistics: Iterable[Statistic] = STATISTICS,
) -> list[Column]:
    """Derive the statistics from partial aggregates. With no rows, counts are 0 and sums and means are null."""
    return [F.expr(f"{stat.formula} AS {stat.name}") for stat in statistics]
