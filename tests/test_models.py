"""Tests for the predictive models: row coverage, accuracy on held-out seasons, and data leakage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.catalog import QUERIES
from pitwall.models import (
    archetypes,
    lap_anomalies,
    lap_forecast,
    race_outcomes,
    season_outcomes,
    strategy,
)
from pitwall.schemas import (
    LAP_KEY,
    RACE_ENTRY_KEY,
    SEASON_KEY,
    SESSION_DRIVER_KEY,
    WEEKEND_KEY,
)
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import REPORTS
from tests.brute_force import read_results, newest_laps, read_race_results
from tests.comparison import assert_same_rows
from tests.rows import count_values, make_dataframe, lap, scheduled, stored


def collect_checked_predictions(spark, data_dir, query_name, expected, columns):
    """Run the query, assert that it matches ``expected`` on ``columns``, and return it as a pandas DataFrame."""
    predictions = QUERIES[query_name](spark, data_dir).toPandas()
    assert (
        len(predictions)
        == len(expected)
        == len(predictions.merge(expected[columns], on=columns))
        > 0
    )
    return predictions


def mean_squared_error(predicted, actual) -> float:
    return float(np.mean((predicted - actual.astype(float)) ** 2))


def assert_probabilities_sum_to_one(predictions) -> None:
    assert predictions.probability.between(0, 1).all()
    np.testing.assert_allclose(predictions.groupby(WEEKEND_KEY).probability.sum(), 1)


def uniform_probabilities(predictions):
    return 1 / predictions.groupby(WEEKEND_KEY).probability.transform("size")


@pytest.fixture
def has_signal(data_dir, sample_dir) -> bool:
    """Return True for the sample dataset. The edge-case tables are noise, so no model can beat its baseline on them."""
    return data_dir == sample_dir


def test_podium_model(spark, data_dir, has_signal):
    entries = read_race_results(data_dir, "date").eval("podium = position <= 3")
    columns = [*RACE_ENTRY_KEY, "driverid", "podium"]
    predictions = collect_checked_predictions(
        spark, data_dir, "podium_model", entries.query("season >= 2022"), columns
    )
    assert predictions.probability.between(0, 1).all()
    baseline_mse = mean_squared_error(
        entries.query("season < 2022").podium.mean(), predictions.podium
    )
    assert (
        not has_signal
        or mean_squared_error(predictions.probability, predictions.podium)
        < 0.8 * baseline_mse
    )


def test_finish_position_model(spark, data_dir, has_signal):
    entries = read_race_results(data_dir, "date")
    columns = [*RACE_ENTRY_KEY, "position"]
    predictions = collect_checked_predictions(
        spark,
        data_dir,
        "finish_position_model",
        entries.query("season >= 2022"),
        columns,
    )
    assert predictions.predicted_position.between(1, 30).all()
    classified = predictions.query("position >= 1")
    mean_position = entries.query("season < 2022 and position >= 1").position.mean()
    model_mae, baseline_mae = (
        (predicted - classified.position).abs().mean()
        for predicted in (classified.predicted_position, mean_position)
    )
    assert not has_signal or model_mae < 0.8 * baseline_mae


def test_win_backtest(spark, data_dir, has_signal):
    entries = read_race_results(data_dir, "date").eval("won = position == 1")
    entries["training_rows"] = np.searchsorted(np.sort(entries.season), entries.season)
    columns = [*RACE_ENTRY_KEY, "won", "training_rows"]
    predictions = collect_checked_predictions(
        spark,
        data_dir,
        "win_model_backtest",
        entries.query("2021 <= season <= 2025"),
        columns,
    )
    assert_probabilities_sum_to_one(predictions)
    baseline_mse = mean_squared_error(
        uniform_probabilities(predictions), predictions.won
    )
    assert (
        not has_signal
        or mean_squared_error(predictions.probability, predictions.won)
        < 0.88 * baseline_mse
    )


def test_backtest_reports_model_and_uniform_baseline_errors(spark, lake):
    """The pole sitter always wins. The first season has no training data to learn this from; the second does."""
    rows = [
        stored(
            f"{round_number}R",
            driver,
            season=season,
            position=position,
            gridposition=position,
        )
        for season in (2020, 2021)
        for round_number in range(1, 6)
        for driver, position in (("ann", 1.0), ("bob", 2.0))
    ]
    race_outcomes.run_backtest(
        lake, make_dataframe(spark, "driver_results", rows), [2020, 2021]
    )
    first_season, second_season = sorted(
        lake.read(REPORTS, race_outcomes.BACKTEST_ERRORS_REPORT).collect()
    )
    assert tuple(first_season) == (2020, 10, 0.25, 0.25)
    assert second_season.model_error < 0.01 and second_season.equal_chance_error == 0.25


def test_driver_exit_model(spark, data_dir, has_signal):
    driver_seasons = read_results(data_dir)[[*SEASON_KEY, "driverid"]].drop_duplicates()
    next_season_drivers = driver_seasons.assign(season=driver_seasons.season - 1)
    examples = (
        driver_seasons.dropna()
        .merge(next_season_drivers[SEASON_KEY].drop_duplicates())
        .merge(next_season_drivers, how="left", indicator="found")
    )
    examples["departed"] = examples.found == "left_only"
    columns = [*SEASON_KEY, "driverid", "departed"]
    predictions = collect_checked_predictions(
        spark, data_dir, "driver_exit_model", examples.query("season >= 2019"), columns
    )
    assert predictions.probability.between(0, 1).all()
    departed_scores, retained_scores = (
        predictions.probability[predictions.departed == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert not has_signal or np.mean(departed_scores[:, None] > retained_scores) > 0.7


def test_next_lap_time_model(spark, data_dir, has_signal):
    clean_laps = newest_laps(data_dir).query("clean").sort_values("lapnumber")
    examples = clean_laps.assign(
        previous_ms=clean_laps.groupby(SESSION_DRIVER_KEY).lap_time_ms.shift()
    ).dropna(subset="previous_ms")
    columns = [*LAP_KEY, "lap_time_ms", "previous_ms"]
    predictions = collect_checked_predictions(
        spark,
        data_dir,
        "next_lap_time_model",
        examples.query("season >= 2025"),
        columns,
    )
    assert (
        np.isfinite(predictions.predicted_ms) & (predictions.predicted_ms > 0)
    ).all()
    forecasts = (predictions.predicted_ms, predictions.previous_ms)
    model_rmse, baseline_rmse = (
        mean_squared_error(forecast, predictions.lap_time_ms) ** 0.5
        for forecast in forecasts
    )
    assert not has_signal or model_rmse < 0.85 * baseline_rmse


def test_archetypes(spark, data_dir, has_signal):
    results = read_race_results(data_dir)
    conditions = [
        results.position == 1,
        results.position <= 3,
        results.points >= 1,
        results.status == "Finished",
        results.position < results.gridposition,
    ]
    by_driver = (
        results[["driverid"]]
        .assign(**dict(zip(archetypes.RATE_CONDITIONS, conditions)))
        .groupby("driverid")
    )
    expected = (
        by_driver.mean()
        .assign(races=by_driver.size())
        .query("races >= 10")
        .reset_index()
    )
    predictions = collect_checked_predictions(
        spark, data_dir, "driver_archetypes", expected, list(expected.columns)
    )
    scaled_rates = predictions[list(archetypes.RATE_CONDITIONS)].transform(
        lambda rate: (rate - rate.mean()) / rate.std(ddof=0)
    )
    within_cluster_sse = (
        (
            (scaled_rates - scaled_rates.groupby(predictions.cluster).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert set(predictions.cluster) == set(range(5))
    assert (
        not has_signal or within_cluster_sse < 0.4 * (scaled_rates**2).to_numpy().sum()
    )


def test_identical_drivers_share_one_cluster(spark):
    rows = [
        stored(f"{round_number}R", driver)
        for round_number in range(1, 11)
        for driver in ("ann", "bob", "cy")
    ]
    assert count_values(
        archetypes.cluster_drivers(make_dataframe(spark, "driver_results", rows)),
        "cluster",
    ) == {0: 3}


def perturb_columns(df, condition: str, *columns: str):
    """Return ``df`` with ``columns`` perturbed in the rows matching ``condition``."""
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, {name} * 7 % 5 + 1, {name})")
            for name in columns
        }
    )


def test_race_features_do_not_leak_current_or_future_results(spark, sample_dir):
    results = Inputs(spark, sample_dir).results()
    cutoff_date = (
        results.where("mode_code = 'R' AND season = 2019")
        .agg(F.min(F.col("date").cast("date")))
        .first()[0]
    )
    cutoff_weekends = (
        results.where(f"date(date) = '{cutoff_date}' AND mode_code = 'R'")
        .select(*WEEKEND_KEY)
        .distinct()
    )
    original_df, perturbed_df = (
        race_outcomes.build_race_examples(df)
        .join(cutoff_weekends, WEEKEND_KEY)
        .select(*RACE_ENTRY_KEY, *race_outcomes.WIN_MODEL.features)
        for df in (
            results,
            perturb_columns(
                results, f"date(date) >= '{cutoff_date}'", "position", "points"
            ),
        )
    )
    assert_same_rows(perturbed_df, original_df)


def test_title_features_do_not_leak_future_rounds(spark, sample_dir):
    results = Inputs(spark, sample_dir).results()
    cutoff_filter = "(season, roundnumber) <= (2019, 3)"
    full_df, truncated_df = (
        season_outcomes.build_title_examples(df).drop("champion")
        for df in (results, results.where(cutoff_filter))
    )
    assert_same_rows(truncated_df, full_df.where(cutoff_filter))


def test_exit_features_do_not_leak_future_seasons(spark, sample_dir):
    results = Inputs(spark, sample_dir).results()
    perturbed_results = results.withColumn(
        "driverid", F.expr("if(season > 2019, drivernumber, driverid)")
    )
    original_df, perturbed_df = (
        season_outcomes.build_exit_examples(df).where("season <= 2019").drop("departed")
        for df in (results, perturbed_results)
    )
    assert_same_rows(perturbed_df, original_df)


def test_lap_features_do_not_leak_current_or_future_lap_times(spark, sample_dir):
    laps = Inputs(spark, sample_dir).landed_laps()
    input_columns = ["baseline_ms", *lap_forecast.NEXT_LAP.model.features]
    original_df, perturbed_df = (
        lap_forecast.build_lap_examples(df)
        .where("lapnumber <= 8")
        .select(*LAP_KEY, *input_columns)
        for df in (
            laps,
            perturb_columns(laps, "lapnumber >= 8 AND lap_time_ms > 0", "lap_time_ms"),
        )
    )
    assert_same_rows(perturbed_df, original_df)


def test_detects_injected_anomalies_and_ignores_slow_cars_and_rain(spark):
    rng = random.Random(3)
    injected_deltas_ms = {
        ("car1", 5): 6000,
        ("car2", 9): 4000,
        ("car2", 10): 4000,
        ("car3", 4): -30_000,
        ("car4", 7): 1_700_000,
    }

    def timed(lap_number: int, car: int, **columns) -> dict:
        baseline_ms = (
            90_000
            + 700 * car
            + (15_000 if lap_number > 15 else 0)
            + round(rng.gauss(0, 200))
        )
        return lap(
            lap_number,
            f"car{car}",
            lap_time_ms=baseline_ms
            + injected_deltas_ms.get((f"car{car}", lap_number), 0),
            **columns,
        )

    rows = [timed(lap_number, car) for lap_number in range(1, 21) for car in range(10)]
    rows += [
        lap(21, "car5", lap_time_ms=130_000, pit_in_ms=1),
        lap(21, "car6", lap_time_ms=None),
        timed(21, 7, elapsed_ms=5),
    ]
    anomalies = lap_anomalies.find_anomalies(make_dataframe(spark, "raw_laps", rows))
    assert set(
        count_values(anomalies, "driverid", "lapnumber", "anomaly", "evidence")
    ) == {
        ("car1", 5, "driving_error", "one_slow_lap"),
        ("car2", 9, "damage", "stayed_slow"),
        ("car2", 10, "damage", "stayed_slow"),
        ("car3", 4, "timing_fault", "impossibly_fast"),
        ("car4", 7, "timing_fault", "impossibly_slow"),
        ("car6", 21, "timing_fault", "no_time"),
        ("car7", 21, "timing_fault", "clock_ran_backwards"),
    }


def test_slow_laps_separated_by_safety_car_are_not_classified_as_damage(spark):
    def timed(lap_number: int, car: int) -> dict:
        lap_time_ms = (
            90_000
            + 50 * ((car + lap_number) % 3)
            + (5000 if car == 0 and lap_number in (5, 16) else 0)
        )
        return lap(
            lap_number,
            f"car{car}",
            lap_time_ms=lap_time_ms,
            trackstatus="4" if 5 < lap_number < 16 else "1",
        )

    rows = [timed(lap_number, car) for lap_number in range(1, 25) for car in range(8)]
    anomalies = lap_anomalies.find_anomalies(make_dataframe(spark, "raw_laps", rows))
    assert count_values(anomalies, "lapnumber", "anomaly") == {
        (5, "driving_error"): 1,
        (16, "driving_error"): 1,
    }


def test_anomalies_match_manually_labelled_incidents(spark, sample_dir):
    overall_metrics = (
        QUERIES["lap_anomaly_accuracy"](spark, sample_dir).where("kind = 'any'").first()
    )
    assert overall_metrics.precision > 0.75 and overall_metrics.recall > 0.5

    anomalies = QUERIES["lap_anomaly_detection"](spark, sample_dir)
    assert set(count_values(anomalies, "anomaly")) == {
        "timing_fault",
        "driving_error",
        "damage",
    }
    counts_by_lap = count_values(anomalies, *LAP_KEY)
    assert (
        len(counts_by_lap)
        == counts_by_lap.total()
        < 0.1 * Inputs(spark, sample_dir).landed_laps().count()
    )


COMPOUND_OFFSET_AND_DEGRADATION = {
    "SOFT": (0, 120),
    "MEDIUM": (500, 60),
    "HARD": (1000, 30),
}


def simulate_race_laps(
    plan: list[tuple[str, int]], driverid: str, slot: str, pit_loss_ms: int
) -> list[dict]:
    """Simulate one car's laps for a plan of (compound, stint length) pairs, including the effect of fuel burn."""
    rows = []
    for stint, (compound, stint_length) in enumerate(plan, 1):
        offset_ms, degradation_ms = COMPOUND_OFFSET_AND_DEGRADATION[compound]
        for tyre_age in range(1, stint_length + 1):
            is_in_lap = tyre_age == stint_length and stint < len(plan)
            is_out_lap = tyre_age == 1 and stint > 1
            pit_columns = (
                {"pit_in_ms": 1}
                if is_in_lap
                else {"pit_out_ms": 1} if is_out_lap else {}
            )
            lap_time_ms = (
                90_000
                - 40 * len(rows)
                + offset_ms
                + degradation_ms * tyre_age
                + (pit_loss_ms // 2 if pit_columns else 0)
            )
            tyre_columns = {"stint": stint, "compound": compound, "tyrelife": tyre_age}
            rows.append(
                lap(
                    len(rows) + 1,
                    driverid,
                    slot,
                    lap_time_ms=lap_time_ms,
                    **tyre_columns,
                    **pit_columns,
                )
            )
    return rows


def test_recommended_strategy_is_near_optimal_for_simulated_race(spark):
    rng = random.Random(4)
    rows = []
    pit_losses = {"1R": 30_000, "2R": 2_000}

    def make_random_plan(stops: int) -> list[tuple[str, int]]:
        stint_boundaries = [0, *sorted(rng.sample(range(2, 29, 2), stops)), 30]
        compounds = [
            *rng.sample(list(COMPOUND_OFFSET_AND_DEGRADATION), 2),
            *rng.choices(list(COMPOUND_OFFSET_AND_DEGRADATION), k=stops - 1),
        ]
        return list(zip(compounds, np.diff(stint_boundaries).tolist()))

    def simulate_race_time(plan, slot: str) -> int:
        return sum(
            row["lap_time_ms"]
            for row in simulate_race_laps(plan, "any", slot, pit_losses[slot])
        )

    for slot, car in np.broadcast([["1R"], ["2R"]], range(30)):
        rows += simulate_race_laps(
            make_random_plan(rng.randint(1, 2)),
            f"car{car}",
            str(slot),
            pit_losses[slot],
        )
    schedule = make_dataframe(
        spark,
        "session_schedule",
        [scheduled(slot, location=slot) for slot in pit_losses],
    )
    # Inject a one-minute outlier, which must not skew the fit.
    rows[4]["lap_time_ms"] += 60_000
    rows += simulate_race_laps([("SOFT", 3)], "sprinter", "3R", 0)
    extra_sessions = [scheduled("3R", location="2R"), scheduled("4R", location="new")]
    schedule = schedule.union(make_dataframe(spark, "session_schedule", extra_sessions))
    plans = (
        strategy.recommend_strategies(make_dataframe(spark, "raw_laps", rows), schedule)
        .where("preference = 1")
        .collect()
    )
    recommendations = {(row.venue, row.race_laps): row for row in plans}

    # With a low pit loss, four-stop and five-stop plans differ by only 0.2 seconds over the whole race.
    assert recommendations["1r", 30].stops == recommendations[
        "2r", 3
    ].stops == 0 and recommendations["2r", 30].stops in (4, 5)
    assert (recommendations["1r", 30].pooled, recommendations["new", 30].pooled) == (
        "",
        "lap_ms,pit_loss_ms,race_laps,severity",
    )
    for row in (recommendations["1r", 30], recommendations["2r", 30]):
        stint_boundaries = [
            0,
            *map(int, row.stop_laps.replace(",", " ").split()),
            row.race_laps,
        ]
        recommended_plan = list(
            zip(row.compounds.split(","), np.diff(stint_boundaries).tolist())
        )
        best_random_time = min(
            simulate_race_time(make_random_plan(rng.randint(1, 5)), row.venue.upper())
            for _ in range(1500)
        )
        assert (
            simulate_race_time(recommended_plan, row.venue.upper()) < best_random_time
        )


def test_recommendations_cover_all_venues_and_longer_races_get_more_stops(
    spark, large_sample_dir
):
    plans = QUERIES["pit_strategy_advice"](spark, large_sample_dir)
    recommendations = plans.where("preference = 1 AND conditions = 'dry'").toPandas()
    assert set(recommendations.venue) == set(
        count_values(
            Inputs(spark, large_sample_dir).schedule(), "lower(trim(location))"
        )
    ) - {None}
    assert (
        recommendations[recommendations.race_laps < 15].stops.mean() + 0.5
        < recommendations[recommendations.race_laps > 50].stops.mean()
    )


def test_tyre_model_beats_constant_pace_baseline_on_held_out_races(spark, sample_dir):
    races = QUERIES["pit_strategy_backtest"](spark, sample_dir).toPandas()
    assert (
        races.advised_stops.notna().all()
        and races.season.min() == strategy.FIRST_HELD_OUT_SEASON
    )
    assert races.model_error_ms.mean() < 0.9 * races.flat_error_ms.mean()
