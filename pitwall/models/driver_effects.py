"""Separate driver performance from car performance across all series and eras.

Drivers move between series, so these models are fitted on the whole lake. Each is a single sparse linear
system with one unknown per driver or car, solved on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.teammates import build_teammate_pairs
from pitwall.operators.entries import race_entries
from pitwall.operators.joins import look_up
from pitwall.operators.linear import solve_fixed_point
from pitwall.schemas import SEASON_KEY
from pitwall.sources.scratch import Scratch


def _get_classified_entries(results: DataFrame) -> DataFrame:
    return race_entries(results, "position", required=["driverid", "teamid"]).filter(
        "position >= 1"
    )


def dominance(
    results: DataFrame, damping: float = 0.85, relative_error: float = 5e-4
) -> DataFrame:
    """Compute PageRank over teammate duels, with edges from loser to winner. Scores average 1.

    The base score and the scores of unbeaten drivers (dangling nodes) are distributed uniformly, so they
    only affect the scale. It is enough to solve ``y = 1 + damping * transition_matrix * y`` and divide by
    the mean. If every residual is at most t, every y has a relative error of at most t.
    """
    scratch = Scratch(results.sparkSession, "dominance")
    duels = scratch.pin(
        build_teammate_pairs(_get_classified_entries(results), "position", "driverid")
        .filter("a.position < b.position AND a.driverid <> b.driverid")
        .groupBy(
            F.col("a.driverid").alias("winner"), F.col("b.driverid").alias("loser")
        )
        .agg(F.count("*").alias("duels"))
    )
    duel_totals = (
        duels.selectExpr(
            "stack(2, winner, duels, 0L, loser, 0L, duels) AS (node, won, lost)"
        )
        .groupBy("node")
        .agg(F.sum("won").alias("duels_won"), F.sum("lost").alias("duels_lost"))
    )
    nodes = duel_totals.select(
        "node",
        F.lit(1.0).alias("constant"),
        F.lit(relative_error / 2).alias("tolerance"),
    )
    edges = look_up(duels, duel_totals, F.col("loser") == F.col("node")).select(
        F.col("loser").alias("source"),
        F.col("winner").alias("target"),
        (damping * F.col("duels") / F.col("duels_lost")).alias("weight"),
    )
    solution = solve_fixed_point(nodes, edges, scratch)
    score = F.col("value") / solution.agg(F.avg("value")).scalar()
    return duel_totals.join(solution, "node").select(
        F.col("node").alias("driverid"), "duels_won", "duels_lost", score.alias("score")
    )


def fit_driver_and_car_effects(
    results: DataFrame, penalty: float = 10.0, absolute_error: float = 5e-4
) -> DataFrame:
    """Decompose finishing positions into a driver effect and a car effect per team and season.

    This is a ridge regression with one coefficient per driver and car. At the optimum, each effect is
    the sum of its races' residuals after subtracting the other effect, divided by the number of
    races plus ``penalty``. Every estimate is within ``absolute_error`` positions of that optimum.
    """
    scratch = Scratch(results.sparkSession, "effects")
    driver_car_totals = scratch.pin(
        _get_classified_entries(results)
        .groupBy(
            "driverid",
            F.concat_ws("/", F.lit("car"), *SEASON_KEY, "teamid").alias("car"),
        )
        .agg(F.count("*").alias("races"), F.sum("position").alias("places"))
        .withColumn("person", F.concat(F.lit("driver/"), "driverid"))
    )
    mean_position = F.lit(
        driver_car_totals.agg(F.sum("places") / F.sum("races")).first()[0]
    ).cast("double")
    node_pairs = driver_car_totals.selectExpr(
        "stack(2, person, car, car, person) AS (node, other)", "races", "places"
    )
    node_totals = node_pairs.groupBy("node").agg(
        (F.sum("races") + penalty).alias("divisor"),
        F.sum(F.col("places") - mean_position * F.col("races")).alias("excess"),
    )
    nodes = node_totals.select(
        "node",
        (F.col("excess") / F.col("divisor")).alias("constant"),
        (absolute_error * penalty / F.col("divisor")).alias("tolerance"),
    )
    edges = look_up(node_pairs, node_totals, "node").selectExpr(
        "other AS source", "node AS target", "-races / divisor AS weight"
    )
    effects = solve_fixed_point(nodes, edges, scratch)

    driver_stats = (
        driver_car_totals.join(effects.toDF("car", "effect"), "car")
        .groupBy("driverid", "person")
        .agg(
            F.sum("races").alias("races"),
            (
                mean_position + F.sum(F.col("races") * F.col("effect")) / F.sum("races")
            ).alias("car_position"),
        )
    )
    return driver_stats.join(effects.toDF("person", "effect"), "person").select(
        "driverid",
        "races",
        (mean_position + F.col("effect")).alias("neutral_position"),
        "car_position",
    )
