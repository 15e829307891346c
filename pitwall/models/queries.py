"""Query entry points that run ratings and models on a directory of input tables.

Queries that train a model store their examples and the fitted model under the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.models import (
    archetypes,
    driver_effects,
    lap_anomalies,
    lap_forecast,
    race_outcomes,
    ratings,
    season_outcomes,
    strategy,
    tyres,
)
from pitwall.models.training import Forecast
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import Lake
from pitwall.sources.scratch import Scratch


def _train_and_predict(forecast: Forecast, inputs: Inputs) -> DataFrame:
    """Train a model and return predictions. Examples are materialised first, as fitting scans them repeatedly."""
    scratch = Scratch(inputs.spark, "model")
    examples = forecast.pin_cases(inputs, scratch)
    model_path = f"{scratch.path}/fitted"
    forecast.train(examples, model_path)
    return forecast.predict(examples, model_path)


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's Elo rating before and after each race in their series.

    Ratings start at 1500 and change by up to 32 per race, based on how many rivals the driver beat
    compared with the expected number.
    """
    return ratings.compute_elo_ratings(Inputs(spark, data_dir).results())


def driver_duel_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's strength per season from head-to-head finishing results.

    Uses a Bradley-Terry model: the probability that one driver beats another is their strength divided by
    the sum of both strengths.
    """
    return ratings.fit_bradley_terry_strengths(Inputs(spark, data_dir).results())


def driver_dominance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drivers across series and eras using PageRank over teammate duels.

    Edges run from loser to winner, so beating a teammate who beat other teammates counts for more.
    Scores average 1.
    """
    return driver_effects.dominance(Inputs(spark, data_dir).results())


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate where each driver would finish in an average car, and an average driver in their cars.

    A ridge regression decomposes each finishing position into a driver effect and a car effect per team
    and season.
    """
    return driver_effects.fit_driver_and_car_effects(Inputs(spark, data_dir).results())


def driver_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into five clusters by how often they win, score, finish and gain positions.

    Covers drivers with at least ten races. The clusters come from k-means on the standardised rates,
    and cluster IDs are arbitrary.
    """
    return archetypes.cluster_drivers(Inputs(spark, data_dir).results())


def podium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the podium probability of each race entry from 2022 onwards.

    Uses a logistic regression on the starting grid and on prior driver and car form, trained on earlier
    seasons.
    """
    return _train_and_predict(race_outcomes.PODIUM, Inputs(spark, data_dir))


def finish_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the finishing position of each race entry from 2022 onwards.

    Uses a linear regression on the starting grid and on prior driver and car form, trained on earlier
    seasons.
    """
    return _train_and_predict(race_outcomes.FINISH, Inputs(spark, data_dir))


def win_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest win probabilities for each entry from 2021 to 2025, retraining the model every season.

    Each model is trained only on earlier seasons, so the reported errors reflect out-of-sample
    performance. Probabilities sum to 1 within each race.
    """
    inputs = Inputs(spark, data_dir)
    return race_outcomes.run_backtest(Lake.fresh(inputs), inputs.results())


def champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each driver's championship probability after every round from 2022 onwards.

    Trained on earlier seasons, using only the standings as of each round. Probabilities sum to 1 within
    each round.
    """
    return _train_and_predict(season_outcomes.TITLE_FORECAST, Inputs(spark, data_dir))


def driver_exit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each driver's probability of not returning to their series, for seasons from 2019 onwards.

    Based on attendance, pace and career length. Seasons after which the series itself paused are
    excluded.
    """
    return _train_and_predict(season_outcomes.EXIT_FORECAST, Inputs(spark, data_dir))


def next_lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each clean lap time from 2025 onwards, using earlier laps in the session and tyre state.

    The previous clean lap time is also returned as a naive baseline.
    """
    return _train_and_predict(lap_forecast.NEXT_LAP, Inputs(spark, data_dir))


def lap_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect laps that suggest a timing fault, a driving error or damage.

    Expected pace is estimated per session, lap and driver, so slow cars and rain are not flagged. Each row
    includes the expected time and the evidence.
    """
    return lap_anomalies.find_anomalies(Inputs(spark, data_dir).landed_laps())


def lap_anomaly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the anomaly flags, by type, on manually labelled races.

    The labels are subjective and also miss incidents, so neither metric can reach 1.
    """
    return lap_anomalies.compare_with_labels(Inputs(spark, data_dir).reviewed_laps())


def tyre_wear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lap time lost per lap of tyre age, by venue and compound.

    Fits a least-squares slope within stints, so differences between cars, drivers and days cancel out.
    """
    inputs = Inputs(spark, data_dir)
    return tyres.estimate_tyre_degradation(inputs.landed_laps(), inputs.schedule())


def pit_strategy_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend compounds and pit stop laps by venue and race distance, for dry and wet conditions.

    Strategies with zero or more stops are costed using estimated tyre grip and wear and the venue's
    pit loss; ``preference`` 1 is the fastest. ``pooled`` lists the estimates taken from other venues.
    """
    inputs = Inputs(spark, data_dir)
    return strategy.recommend_strategies(inputs.landed_laps(), inputs.schedule())


def pit_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest strategy recommendations from earlier seasons against each race from 2025 onwards.

    Reports how often the field stopped, and how closely the underlying tyre model matched actual lap times.
    """
    inputs = Inputs(spark, data_dir)
    return strategy.backtest_strategies(inputs.landed_laps(), inputs.schedule())
