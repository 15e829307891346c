"""Compute Elo ratings and Bradley-Terry strengths for drivers from race results.

Both models compare every pair of drivers in a race. Results are aggregated to one finish per race
and driver and partitioned by series or season. The pairwise comparisons are computed in small NumPy
matrices and are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitwall.functions.cleaning import nan_to_null
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    RACE,
    SEASON_KEY,
    STRING,
    WEEKEND_KEY,
    struct,
)


def _finishes(results: DataFrame) -> DataFrame:
    """Return each driver's best classified position in each race."""
    is_classified = (
        (F.col("mode_code") == RACE)
        & F.col("driverid").isNotNull()
        & (F.col("position") >= 1)
    )
    return (
        nan_to_null(results)
        .filter(is_classified)
        .groupBy(*WEEKEND_KEY, "driverid")
        .agg(F.min("position").alias("position"))
    )


def compute_elo_ratings(
    results: DataFrame, initial_rating: float = 1500.0, k_factor: float = 32.0
) -> DataFrame:
    """Compute per-series Elo ratings before and after each race with at least two classified drivers.

    Each update depends on the previous race, so a series is processed in order within one task.
    The task holds only one batch of races and the current series' ratings in memory.
    """
    races = (
        repartition_by_keys(_finishes(results), "series_id")
        .groupBy(*WEEKEND_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "driverid"))).alias(
                "field"
            )
        )
        .filter(F.size("field") >= 2)
        .select(*WEEKEND_KEY, "field.driverid", "field.position")
        .sortWithinPartitions(*WEEKEND_KEY)
    )

    def compute_partition_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_series, ratings = None, {}
        for batch in batches:
            ratings_before, ratings_after = [], []
            for race in batch.select(["series_id", "driverid", "position"]).to_pylist():
                if race["series_id"] != current_series:
                    current_series, ratings = race["series_id"], {}
                before = np.array(
                    [
                        ratings.get(driver, initial_rating)
                        for driver in race["driverid"]
                    ],
                    dtype=float,
                )
                after = before + k_factor * _compute_score_residuals(
                    before, np.array(race["position"])
                )
                ratings.update(zip(race["driverid"], after.tolist()))
                ratings_before.append(before)
                ratings_after.append(after)
            list_type = pa.list_(pa.float64())
            rated_batch = batch.drop_columns("position").append_column(
                "rating_before", pa.array(ratings_before, list_type)
            )
            yield rated_batch.append_column(
                "rating_after", pa.array(ratings_after, list_type)
            )

    schema = struct(
        races.drop("position").schema,
        rating_before=ArrayType(DOUBLE),
        rating_after=ArrayType(DOUBLE),
    )
    rated_races = races.mapInArrow(compute_partition_ratings, schema)
    return rated_races.select(
        *WEEKEND_KEY,
        F.inline(F.arrays_zip("driverid", "rating_before", "rating_after")),
    )


def _compute_score_residuals(
    ratings: np.ndarray, sorted_positions: np.ndarray
) -> np.ndarray:
    """Return each driver's actual minus expected fraction of opponents beaten. A tie counts as half a win."""
    num_drivers = len(ratings)
    num_ahead = sorted_positions.searchsorted(sorted_positions, "left")
    num_ahead_or_tied = sorted_positions.searchsorted(sorted_positions, "right")
    strengths = 10 ** ((ratings - ratings.max()) / 400)
    # The actual and expected scores both include a self-comparison worth 0.5, which cancels out.
    expected_scores = (strengths[:, None] / (strengths[:, None] + strengths)).sum(
        axis=1
    )
    return (num_drivers - (num_ahead + num_ahead_or_tied) / 2 - expected_scores) / (
        num_drivers - 1
    )


def fit_bradley_terry_strengths(results: DataFrame) -> DataFrame:
    """Fit each driver's Bradley-Terry strength per season, where P(a beats b) = a / (a + b).

    As a prior, each driver gets one win and one loss against a dummy opponent of strength 1. This
    fixes the scale and keeps the strength of an unbeaten driver finite.
    """
    schema = struct(
        series_id=BIGINT,
        season=INT,
        driverid=STRING,
        duels=BIGINT,
        duels_won=BIGINT,
        strength=DOUBLE,
    )
    return (
        repartition_by_keys(_finishes(results), *SEASON_KEY)
        .groupBy(*SEASON_KEY)
        .applyInArrow(_fit_season, schema)
        .filter("duels > 0")
    )


def _fit_season(key: tuple[pa.Scalar, ...], finishes: pa.Table) -> pa.Table:
    drivers = finishes["driverid"].combine_chunks().dictionary_encode()
    rounds, round_indices = np.unique(
        finishes["roundnumber"].to_numpy(), return_inverse=True
    )
    positions = np.full((len(rounds), len(drivers.dictionary)), np.nan)
    positions[round_indices, drivers.indices.to_numpy()] = finishes[
        "position"
    ].to_numpy()
    wins = sum(
        (race_positions[:, None] < race_positions).astype(np.int64)
        for race_positions in positions
    )
    return pa.table(
        {
            **{
                name: pa.repeat(value, len(wins))
                for name, value in zip(SEASON_KEY, key)
            },
            "driverid": drivers.dictionary,
            "duels": (wins + wins.T).sum(axis=1),
            "duels_won": wins.sum(axis=1),
            "strength": np.exp(_fit_log_strengths(wins)),
        }
    )


def _fit_log_strengths(wins: np.ndarray) -> np.ndarray:
    """Maximise the concave log-likelihood with Newton's method, capping the step size to avoid overshooting."""
    comparisons = wins + wins.T
    log_strengths = np.zeros(len(wins))
    for _ in range(500):
        win_prob = (1 + np.tanh((log_strengths[:, None] - log_strengths) / 2)) / 2
        win_prob_vs_dummy = (1 + np.tanh(log_strengths / 2)) / 2
        gradient = (
            (wins - comparisons * win_prob).sum(axis=1) + 1 - 2 * win_prob_vs_dummy
        )
        pair_variances = comparisons * win_prob * (1 - win_prob)
        neg_hessian = (
            np.diag(
                pair_variances.sum(axis=1)
                + 2 * win_prob_vs_dummy * (1 - win_prob_vs_dummy)
            )
            - pair_variances
        )
        step = np.linalg.solve(neg_hessian, gradient)
        step_norm = np.abs(step).max()
        log_strengths += step / max(1.0, step_norm)
        if step_norm < 1e-7:
            return log_strengths
    raise ArithmeticError("The strengths of a season did not settle")
