"""Predict championship winners and which drivers will leave their series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.standings import compute_standings_by_round
from pitwall.functions.cleaning import nan_to_null
from pitwall.models.training import (
    Forecast,
    LinearModel,
    TargetType,
    normalise_score_by_weekend,
    with_features,
)
from pitwall.schemas import RACE, SEASON_KEY, SPRINT, WEEKEND_KEY

# Assumed number of rounds in a series' first season. Later seasons use the previous season's count.
DEFAULT_SEASON_ROUNDS = 10

_TITLE_FEATURES = {
    "deficit_share": "least(try_divide(gap_to_leader, leader_points), 1)",
    "deficit_to_go": "least(try_divide(gap_to_leader * rounds_done, leader_points * sqrt(rounds_left + 0.5)), 6)",
    "log_standing": "ln(standing)",
    "late_log_standing": "ln(standing) * progress",
    "late_leader": "if(standing = 1, progress, 0)",
    "season_progress": "progress",
}
_EXIT_FEATURES = {
    "attendance": "rounds / series_rounds - 1",
    "missed_finale": "last_round < finale",
    "pace_rank": f"percent_rank() OVER (PARTITION BY {', '.join(SEASON_KEY)} ORDER BY mean_position NULLS LAST) - 0.5",
    "career_years": "least(season - debut_season, 15) / 10",
    "log_series": "least(ln(series_entered), 2)",
}


def build_title_examples(results: DataFrame) -> DataFrame:
    """Build one example per round and driver, with point-in-time standings features and a ``champion`` label.

    Using the actual season length would leak future data, so the previous season's length is used instead.
    """
    series_window = Window.partitionBy("series_id").orderBy("season")
    expected_rounds = (
        results.filter(F.col("mode_code").isin(RACE, SPRINT))
        .groupBy(*SEASON_KEY)
        .agg(F.count_distinct("roundnumber").alias("rounds"))
        .select(
            *SEASON_KEY,
            F.lag("rounds", 1, DEFAULT_SEASON_ROUNDS)
            .over(series_window)
            .alias("usual"),
        )
    )
    driver_season_window = Window.partitionBy(*SEASON_KEY, "driverid").orderBy(
        F.desc("roundnumber")
    )
    standings = (
        compute_standings_by_round(results)
        .withColumn("champion", F.first("standing").over(driver_season_window) == 1)
        .withColumn(
            "rounds_done",
            F.dense_rank().over(Window.partitionBy(*SEASON_KEY).orderBy("roundnumber")),
        )
        .join(expected_rounds, SEASON_KEY)
        .withColumn("rounds_left", F.expr("greatest(usual - rounds_done, 0)"))
        .withColumn("progress", F.expr("rounds_done / (rounds_done + rounds_left)"))
        .withColumn("leader_points", F.expr("greatest(points + gap_to_leader, 0)"))
    )
    return with_features(standings, _TITLE_FEATURES).select(
        *WEEKEND_KEY, "driverid", "champion", *_TITLE_FEATURES
    )


def _title_probabilities(scored: DataFrame) -> DataFrame:
    return scored.select(
        *WEEKEND_KEY,
        "driverid",
        "champion",
        normalise_score_by_weekend().alias("probability"),
    )


TITLE_FORECAST = Forecast(
    cases=lambda inputs: build_title_examples(inputs.results()),
    model=LinearModel(tuple(_TITLE_FEATURES), "champion", TargetType.CHANCE),
    answer=_title_probabilities,
    split=2022,
)


def build_exit_examples(results: DataFrame) -> DataFrame:
    """Build one example per series, season and driver, labelled ``departed`` if absent the next season.

    A season is included only if its series also ran the following year.
    """
    driver_seasons = (
        nan_to_null(results)
        .filter("driverid IS NOT NULL")
        .groupBy(*SEASON_KEY, "driverid")
        .agg(
            F.count_distinct("roundnumber").alias("rounds"),
            F.max("roundnumber").alias("last_round"),
            F.avg(F.when(F.col("position").between(1, 50), F.col("position"))).alias(
                "mean_position"
            ),
        )
    )
    eligible_seasons = (
        results.groupBy(*SEASON_KEY)
        .agg(
            F.count_distinct("roundnumber").alias("series_rounds"),
            F.max("roundnumber").alias("finale"),
        )
        .withColumn(
            "next_season",
            F.lead("season").over(Window.partitionBy("series_id").orderBy("season")),
        )
        .filter("next_season = season + 1")
    )
    career_stats = (
        driver_seasons.groupBy("driverid", "season")
        .agg(F.count("*").alias("series_entered"))
        .withColumn(
            "debut_season", F.min("season").over(Window.partitionBy("driverid"))
        )
    )
    next_driver_season = F.lead("season").over(
        Window.partitionBy("series_id", "driverid").orderBy("season")
    )
    examples = (
        driver_seasons.withColumn(
            "departed", ~next_driver_season.eqNullSafe(F.col("season") + 1)
        )
        .join(career_stats, ["driverid", "season"])
        .join(eligible_seasons, SEASON_KEY)
    )
    return with_features(examples, _EXIT_FEATURES).select(
        *SEASON_KEY, "driverid", "departed", *_EXIT_FEATURES
    )


def _exit_probabilities(scored: DataFrame) -> DataFrame:
    return scored.select(
        *SEASON_KEY, "driverid", "departed", F.col("score").alias("probability")
    )


EXIT_FORECAST = Forecast(
    cases=lambda inputs: build_exit_examples(inputs.results()),
    model=LinearModel(tuple(_EXIT_FEATURES), "departed", TargetType.CHANCE),
    answer=_exit_probabilities,
    split=2019,
)
