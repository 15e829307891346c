"""Predict podiums, wins and finishing positions from the starting grid and prior form."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import day_of
from pitwall.models.training import (
    Forecast,
    LinearModel,
    TargetType,
    normalise_score_by_weekend,
    with_features,
    with_score,
)
from pitwall.operators.entries import race_entries
from pitwall.operators.history import with_prior_totals, with_window_totals
from pitwall.operators.parallelism import scans_sized_for, task_count_for
from pitwall.schemas import RACE_ENTRY_KEY, SEASON_KEY, WEEKEND_KEY
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import Lake
from pitwall.sources.scratch import Scratch, pinned

log = logging.getLogger(__name__)

FORM_DAYS = 730
BACKTEST_SEASONS = range(2021, 2026)
BACKTEST_PROBABILITIES_REPORT = "win_backtest_chances"
BACKTEST_ERRORS_REPORT = "win_backtest_errors"

# Form is the mean position, scaled from -0.5 (first) to 0.5 (last). The pseudo-counts in each denominator
# smooth it towards mid-field, so a single lucky result does not dominate a newcomer's form.
_FORM_FEATURES = {
    "driver_form": "driver_finishes / (driver_placed + 2)",
    "driver_grid_form": "driver_starts / (driver_qualified + 2)",
    "car_form": "car_finishes / (car_placed + 3)",
    "car_grid_form": "car_starts / (car_qualified + 3)",
}
_RACE_WINDOW = f"PARTITION BY {', '.join(WEEKEND_KEY)}"
_OVERALL_FORM = " + ".join(_FORM_FEATURES)
_FEATURES = {
    "start_place": "start",
    "log_grid": "if(start IS NULL, NULL, ln(1 + (start + 0.5) * (field - 1)))",
    "on_pole": "gridposition = 1",
    "grid_unknown": "start IS NULL",
    "log_field": "ln(field)",
    "newcomer": "coalesce(driver_placed, 0) = 0",
    **{
        f"{name}_to_field": f"{name} - avg({name}) OVER ({_RACE_WINDOW})"
        for name in _FORM_FEATURES
    },
    "log_form_rank": f"ln(count(*) OVER ({_RACE_WINDOW} ORDER BY {_OVERALL_FORM}))",
    "form_without_grid": f"if(start IS NULL, {_OVERALL_FORM}, 0)",
}

WIN_MODEL = LinearModel(tuple(_FEATURES), "won", TargetType.CHANCE)


def build_race_examples(results: DataFrame) -> DataFrame:
    """Build one example per dated race entry, with its outcome and the features known before the start.

    Features use the race's grid and line-up, plus results from strictly earlier days: the driver's over
    two years, and the team's within the same series and season. Only the driver history crosses
    season boundaries, so all later steps share one shuffle.
    """
    effective_grid_position = F.when(
        F.col("gridposition") == 0, F.col("field")
    ).otherwise(F.col("gridposition"))
    scaled_start = _scale_position(effective_grid_position)
    scaled_finish = _scale_position(F.col("position"))
    entries = (
        race_entries(
            results, "teamid", "position", "gridposition", required=["driverid", "date"]
        )
        .withColumns(
            {
                "day": day_of("date"),
                "field": F.count("*").over(Window.partitionBy(*WEEKEND_KEY)),
            }
        )
        .drop("mode_code", "date")
    )

    def build_form_aggregates(prefix: str) -> dict[str, Column]:
        return {
            f"{prefix}_finishes": F.sum(scaled_finish),
            f"{prefix}_placed": F.count(scaled_finish),
            f"{prefix}_starts": F.sum(scaled_start),
            f"{prefix}_qualified": F.count(scaled_start),
        }

    entries = pinned(entries, "entries")
    examples = with_prior_totals(
        entries, ["driverid"], build_form_aggregates("driver"), within_days=FORM_DAYS
    )
    examples = with_window_totals(
        examples.repartition(task_count_for(entries), *SEASON_KEY),
        [*SEASON_KEY, "teamid"],
        build_form_aggregates("car"),
    )
    examples = examples.withColumns({"start": scaled_start, "finish": scaled_finish})
    return with_features(with_features(examples, _FORM_FEATURES), _FEATURES).select(
        *RACE_ENTRY_KEY,
        "driverid",
        "field",
        "position",
        "finish",
        (F.col("position") <= 3).eqNullSafe(True).alias("podium"),
        F.col("position").eqNullSafe(1).alias("won"),
        *_FEATURES,
    )


def _scale_position(position: Column) -> Column:
    return F.when(
        position >= 1,
        F.try_divide(F.least(position, F.col("field")) - 1, F.col("field") - 1) - 0.5,
    )


def _select_podium_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        *RACE_ENTRY_KEY, "driverid", "podium", F.col("score").alias("probability")
    )


def _select_finish_predictions(scored: DataFrame) -> DataFrame:
    predicted_position = F.expr("1 + least(greatest(score + 0.5, 0), 1) * (field - 1)")
    return scored.select(
        *RACE_ENTRY_KEY,
        "driverid",
        "position",
        predicted_position.alias("predicted_position"),
    )


PODIUM = Forecast(
    cases=lambda inputs: build_race_examples(inputs.results()),
    model=LinearModel(tuple(_FEATURES), "podium", TargetType.CHANCE),
    answer=_select_podium_predictions,
    split=2022,
    sized_by=Inputs.results,
)
FINISH = Forecast(
    cases=lambda inputs: build_race_examples(inputs.results()),
    model=LinearModel(tuple(_FEATURES), "finish", TargetType.QUANTITY),
    answer=_select_finish_predictions,
    split=2022,
    sized_by=Inputs.results,
)


def run_backtest(
    lake: Lake, results: DataFrame, seasons: Sequence[int] = BACKTEST_SEASONS
) -> DataFrame:
    """Backtest the win model, save its predictions and errors as reports, and return the predictions."""
    with Scratch(lake.spark, "backtest") as scratch:
        with scans_sized_for(results):
            examples = scratch.pin(build_race_examples(results))
        predictions = lake.report(
            BACKTEST_PROBABILITIES_REPORT, backtest_wins(examples, seasons)
        )
    for season_metrics in sorted(
        lake.report(
            BACKTEST_ERRORS_REPORT, compute_backtest_errors(predictions)
        ).collect()
    ):
        log.info(
            "Season %d, %d entries: squared error %.5f, against %.5f for equal chances",
            *season_metrics,
        )
    return predictions


def backtest_wins(
    examples: DataFrame, seasons: Sequence[int] = BACKTEST_SEASONS
) -> DataFrame:
    """Predict each season's win probabilities with a model trained only on earlier seasons."""

    def run_fold(season: int) -> DataFrame:
        train_df = examples.filter(F.col("season") < season)
        scored = with_score(
            examples.filter(F.col("season") == season), WIN_MODEL.fit(train_df)
        )
        training_rows = F.lit(train_df.count()).cast("bigint").alias("training_rows")
        return scored.select(*RACE_ENTRY_KEY, "driverid", "won", training_rows, "score")

    # Each fit is a sequence of short Spark jobs, so running folds concurrently improves cluster utilisation.
    with ThreadPoolExecutor() as pool:
        fold_predictions = list(
            pool.map(
                inheritable_thread_target(examples.sparkSession)(run_fold), seasons
            )
        )
    return (
        reduce(DataFrame.union, fold_predictions)
        .withColumn("probability", normalise_score_by_weekend())
        .drop("score")
    )


def compute_backtest_errors(predictions: DataFrame) -> DataFrame:
    """Compute each season's mean squared error for the model and for a uniform per-race baseline."""
    label = F.col("won").cast("double")
    return (
        predictions.withColumn(
            "equal_chance", 1 / F.count("*").over(Window.partitionBy(*WEEKEND_KEY))
        )
        .groupBy("season")
        .agg(
            F.count("*").alias("entries"),
            F.avg((F.col("probability") - label) ** 2).alias("model_error"),
            F.avg((F.col("equal_chance") - label) ** 2).alias("equal_chance_error"),
        )
    )
