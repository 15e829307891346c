"""Race outcome reports: finishing position distributions and reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.aggregates import cube_level, most_frequent
from pitwall.operators.entries import race_entries, scoring_entries

# Normalized statuses that count as a finish. Any status starting with "+" also counts.
FINISHED_OUTCOMES = ("finished", "lapped")


def compute_grid_to_finish_distribution(results: DataFrame) -> DataFrame:
    """Compute the finishing position distribution per grid position for races and sprints.

    Unclassified results are included with a null position.
    """
    grid_keys = ["mode_code", "gridposition"]
    finish_counts = (
        scoring_entries(results, "gridposition", "position", "points")
        .filter("gridposition IS NOT NULL")
        .groupBy(*grid_keys, "position")
        .agg(F.count("*").alias("starts"), F.avg("points").alias("avg_points"))
    )
    grid_window = Window.partitionBy(*grid_keys).orderBy(F.asc_nulls_last("position"))
    total_starts = F.sum("starts").over(
        grid_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return finish_counts.select(
        *grid_keys,
        "position",
        "starts",
        (F.col("starts") / total_starts).alias("share"),
        (F.sum("starts").over(grid_window) / total_starts).alias("share_or_better"),
        "avg_points",
    )


def compute_reliability(results: DataFrame) -> DataFrame:
    """Compute the race retirement rate and most frequent cause by team and season, including all subtotals."""
    status = F.lower(F.trim("status"))
    cause = F.when(~status.isin(*FINISHED_OUTCOMES) & ~status.startswith("+"), status)
    cause_counts = (
        race_entries(results, "status", required=["teamid"])
        .filter(status != "")
        .groupBy("teamid", "season", cause.alias("cause"))
        .count()
    )
    team_col, season_col = "teamid", "season"
    grouping_sets = [
        ["cause", team_col, season_col],
        ["cause", team_col],
        ["cause", season_col],
        ["cause"],
    ]
    retirement_count = F.sum(
        F.when(F.col("cause").isNotNull(), F.col("cars")).otherwise(0)
    )
    return (
        cause_counts.groupingSets(grouping_sets, "cause", team_col, season_col)
        .agg(cube_level("team", "season"), F.sum("count").alias("cars"))
        .groupBy("level", team_col, season_col)
        .agg(
            F.sum("cars").alias("starts"),
            retirement_count.alias("retirements"),
            (retirement_count / F.sum("cars")).alias("retirement_rate"),
            most_frequent(F.col("cause"), "cars").alias("top_cause"),
        )
    )
