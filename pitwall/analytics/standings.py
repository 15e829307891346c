"""Championship standings from race and sprint points. Ties share a rank and leave a gap (1, 1, 3)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import nan_to_null
from pitwall.operators.entries import scoring_entries
from pitwall.schemas import DELIVERY_KEY, RACE, SEASON_KEY, SESSION, SPRINT, WEEKEND_KEY

# Points for first place, second place and so on, by mode code.
MODERN_POINTS_SCALE = {
    RACE: (25, 18, 15, 12, 10, 8, 6, 4, 2, 1),
    SPRINT: (8, 7, 6, 5, 4, 3, 2, 1),
}


def _round_points(points: Column) -> Column:
    """Round a points total so floating-point summation order cannot break a tie. Null becomes 0."""
    return F.round(F.coalesce(points, F.lit(0.0)), 3)


def _race_position() -> Column:
    return F.when(F.col("mode_code") == RACE, F.col("position"))


def _season_rank(*desc_columns: str) -> Column:
    return F.rank().over(
        Window.partitionBy(*SEASON_KEY).orderBy(*map(F.desc, desc_columns))
    )


def rank_drivers(results: DataFrame) -> DataFrame:
    """Rank each season's drivers by points, then by countback: most wins, most second places, and so on."""
    # Lexicographic comparison of negated finishing positions, sorted best first, is equivalent to a countback.
    countback_key = F.sort_array(
        F.collect_list(F.when(_race_position() >= 1, -F.col("position"))), asc=False
    )
    totals = (
        scoring_entries(results, "position", "points", required=["driverid"])
        .groupBy(*SEASON_KEY, "driverid")
        .agg(
            _round_points(F.sum("points")).alias("points"),
            F.count_if(F.col("mode_code") == RACE).alias("races"),
            F.count_if(_race_position() == 1).alias("wins"),
            countback_key.alias("countback"),
        )
    )
    return totals.withColumn("standing", _season_rank("points", "countback")).drop(
        "countback"
    )


def rank_teams(results: DataFrame) -> DataFrame:
    """Rank each season's teams by points, then wins, and add the places gained since the previous season."""
    first_place_rounds, second_place_rounds = (
        F.collect_set(F.when(_race_position() == position, F.col("roundnumber")))
        for position in (1, 2)
    )
    ranked = (
        scoring_entries(results, "driverid", "position", "points", required=["teamid"])
        .groupBy(*SEASON_KEY, "teamid")
        .agg(
            _round_points(F.sum("points")).alias("points"),
            F.count_if(_race_position() == 1).alias("wins"),
            F.size(F.array_intersect(first_place_rounds, second_place_rounds))
            .cast("bigint")
            .alias("one_twos"),
            F.size(F.collect_set("driverid")).cast("bigint").alias("drivers"),
        )
        .withColumn("standing", _season_rank("points", "wins"))
    )
    team_window = Window.partitionBy("series_id", "teamid").orderBy("season")
    previous_standing = F.when(
        F.lag("season").over(team_window) + 1 == F.col("season"),
        F.lag("standing").over(team_window),
    )
    return ranked.withColumn("places_gained", previous_standing - F.col("standing"))


def compute_standings_by_round(results: DataFrame) -> DataFrame:
    """Compute the driver standings after every round, forward-filling totals across missed rounds.

    Every step is keyed by series and season, so all steps reuse the partitioning from entry deduplication.
    Those partitions are sized by row count, which bounds memory for the deduplication and each later sort.
    """
    points_by_round = (
        scoring_entries(results, "points", required=["driverid"])
        .groupBy(*SEASON_KEY, "driverid", F.col("roundnumber").alias("entered"))
        .agg(F.sum("points").alias("scored"))
        .withColumn(
            "rounds", F.collect_set("entered").over(Window.partitionBy(*SEASON_KEY))
        )
    )
    driver_window = Window.partitionBy(*SEASON_KEY, "driverid").orderBy("entered")
    rounds_to_fill_expr = (
        "filter(rounds, r -> r >= entered AND (next_entry IS NULL OR r < next_entry))"
    )
    running_totals = (
        points_by_round.withColumn(
            "points", _round_points(F.sum("scored").over(driver_window))
        )
        .withColumn("next_entry", F.lead("entered").over(driver_window))
        .withColumn("roundnumber", F.explode(F.expr(rounds_to_fill_expr)))
    )
    round_window = Window.partitionBy(*WEEKEND_KEY).orderBy(F.desc("points"))
    return running_totals.select(
        *WEEKEND_KEY,
        "driverid",
        _round_points(
            F.when(F.col("roundnumber") == F.col("entered"), F.col("scored"))
        ).alias("round_points"),
        "points",
        F.rank().over(round_window).alias("standing"),
        (F.max("points").over(round_window) - F.col("points")).alias("gap_to_leader"),
    )


def rescore_seasons(
    results: DataFrame, scale: Mapping[str, Sequence[int]] = MODERN_POINTS_SCALE
) -> DataFrame:
    """Compare each season's actual standings with those under ``scale`` and flag a change of champion."""
    rescored_points = F.lit(0)
    for mode_code, points_by_position in scale.items():
        scoring_positions = range(1, len(points_by_position) + 1)
        earns_points = (F.col("mode_code") == mode_code) & F.col("position").isin(
            *scoring_positions
        )
        rescored_points = F.when(
            earns_points,
            F.element_at(
                F.lit(list(points_by_position)), F.col("position").cast("int")
            ),
        ).otherwise(rescored_points)
    ranked = (
        scoring_entries(results, "position", "points", required=["driverid"])
        .groupBy(*SEASON_KEY, "driverid")
        .agg(
            _round_points(F.sum("points")).alias("actual_points"),
            F.sum(rescored_points).alias("rescored_points"),
        )
        .withColumn("actual_standing", _season_rank("actual_points"))
        .withColumn("rescored_standing", _season_rank("rescored_points"))
    )
    title_differs = (F.col("actual_standing") == 1) != (F.col("rescored_standing") == 1)
    return ranked.withColumn(
        "title_changed", F.bool_or(title_differs).over(Window.partitionBy(*SEASON_KEY))
    )


def compare_corrected_standings(landed_results: DataFrame) -> DataFrame:
    """Compare each season's driver standings based on the first and latest delivery of every session."""
    scoring_results = landed_results.filter(F.col("mode_code").isin(RACE, SPRINT))
    distinct_entries = nan_to_null(
        scoring_results.select(*DELIVERY_KEY, "drivernumber", "driverid", "points")
    ).distinct()
    session_window = Window.partitionBy(*SESSION)
    deliveries = {
        "first": F.min("delivery").over(session_window),
        "final": F.max("delivery").over(session_window),
    }
    return (
        distinct_entries.withColumns(
            {
                f"is_{version}": F.col("delivery") == delivery
                for version, delivery in deliveries.items()
            }
        )
        .filter("driverid IS NOT NULL AND (is_first OR is_final)")
        .groupBy(*SEASON_KEY, "driverid")
        .agg(
            *(
                _round_points(F.expr(f"sum(if(is_{version}, points, NULL))")).alias(
                    f"{version}_points"
                )
                for version in deliveries
            )
        )
        .withColumns(
            {
                f"{version}_standing": _season_rank(f"{version}_points")
                for version in deliveries
            }
        )
        .withColumn("places_gained", F.col("first_standing") - F.col("final_standing"))
    )
