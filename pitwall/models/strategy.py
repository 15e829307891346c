"""Model the effect of fuel, compound and tyre wear on lap time, and find the fastest pit strategy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.functions.cleaning import COMPOUNDS, DRY_COMPOUNDS, compound_or_null
from pitwall.functions.laps import TRACK_CLEAR, clean_time, pitted
from pitwall.operators.deliveries import get_current_laps
from pitwall.operators.event_details import venues
from pitwall.operators.joins import look_up
from pitwall.schemas import (
    DOUBLE,
    INT,
    RACE,
    SESSION,
    SESSION_DRIVER_KEY,
    STRING,
    struct,
)
from pitwall.sources.scratch import Scratch, pinned

FIRST_HELD_OUT_SEASON = 2025

# Residual, in percent, at which a lap gets half weight. Outliers are downweighted but never dropped.
_HALF_WEIGHT_PERCENT = 1.0
_IRLS_ITERATIONS = 3
# Shrinkage strength: at this many laps, a venue's wear estimate has the same weight as the global one.
_PRIOR_LAPS = 500

_PACE_FEATURES = {
    "fuel": "lapnumber",
    **{f"grip_{name}": f"int(compound = '{name}')" for name in COMPOUNDS},
    **{f"wear_{name}": f"if(compound = '{name}', tyrelife, 0)" for name in COMPOUNDS},
}
_RACE_PROFILE_KEY = ["venue", "race_laps", "conditions"]


@dataclass(frozen=True)
class PaceModel:
    """Feature coefficients, in percent of the driver's median lap time, and the compounds seen in training."""

    effects: dict[str, float]
    compounds: tuple[str, ...] = ()

    def predicted(self, prefix: str = "") -> Column:
        terms = (
            f"{value!r}D * {name}"
            for name, value in self.effects.items()
            if name.startswith(prefix)
        )
        return F.expr(" + ".join(terms))


def recommend_strategies(landed_laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Rank the fastest plans per venue, race distance and ``conditions``; ``preference`` 1 is recommended.

    Returns one plan per stop count, from zero to one more than the optimum. ``time_lost_ms`` is relative
    to running every lap on the fastest new tyres. Every scheduled venue gets plans for the distances
    raced there. Missing venue statistics are imputed from all venues and listed in ``pooled``.
    """
    with Scratch(landed_laps.sparkSession, "strategy") as scratch:
        laps = scratch.pin(_prepare_race_laps(landed_laps, schedule))
        race_counts = (
            _races(laps).groupBy("venue", "race_laps").agg(F.count("*").alias("races"))
        )
        race_profiles = (
            venues(schedule)
            .select("venue")
            .dropna()
            .distinct()
            .join(race_counts, "venue", "left")
        )
        race_profiles = race_profiles.fillna({"races": 0}).withColumn(
            "conditions", F.explode(F.lit(["dry", "wet"]))
        )
        return pinned(
            _recommend_plans(race_profiles, laps, _fit_pace_model(laps)), "advice"
        )


def backtest_strategies(
    landed_laps: DataFrame,
    schedule: DataFrame,
    split_season: int = FIRST_HELD_OUT_SEASON,
) -> DataFrame:
    """Train on the seasons before ``split_season`` and evaluate on every race from that season onwards.

    Compares ``advised_stops`` with ``usual_stops``, the most common stop count among full-distance finishers.
    Errors are median absolute errors on clean laps, for the model and for a constant-pace baseline.
    """
    with Scratch(landed_laps.sparkSession, "strategy") as scratch:
        laps = scratch.pin(_prepare_race_laps(landed_laps, schedule))
        train_laps = laps.where(F.col("season") < split_season)
        test_laps = laps.where(F.col("season") >= split_season)
        model = _fit_pace_model(train_laps)
        test_races = _races(test_laps)
        best_plans = _recommend_plans(
            test_races.select(*_RACE_PROFILE_KEY).distinct(), train_laps, model
        ).where("preference = 1")
        best_plans = best_plans.select(
            *_RACE_PROFILE_KEY,
            F.col("stops").alias("advised_stops"),
            "compounds",
            "stop_laps",
        )

        driver_stops = test_laps.groupBy(*SESSION_DRIVER_KEY).agg(
            F.count_if("pitted").cast("int").alias("stops"),
            F.expr("bool_or(lapnumber >= race_laps) AS finished"),
        )
        modal_stops = (
            driver_stops.where("finished")
            .groupBy(*SESSION)
            .agg(F.mode("stops", True).alias("usual_stops"))
        )
        errors = (
            _with_residuals(test_laps, model)
            .groupBy(*SESSION)
            .agg(
                F.expr("median(abs(miss) * usual_ms / 100) AS model_error_ms"),
                F.expr("median(abs(slower) * usual_ms / 100) AS flat_error_ms"),
            )
        )
        evaluation = (
            look_up(test_races, best_plans, _RACE_PROFILE_KEY, "left")
            .join(modal_stops, SESSION, "left")
            .join(errors, SESSION, "left")
        )
        return pinned(evaluation, "strategy-backtest")


def find_fastest_plans(
    lap_costs: np.ndarray, pit_loss: float
) -> list[tuple[float, list[tuple[int, int]]]]:
    """Return the minimum time lost and its (compound index, length) stints for 0, 1, ... stops.

    ``lap_costs`` has a row per compound and a column per tyre age, up to the race distance. Dynamic
    programming adds one stint per iteration, until the lower bound on cost exceeds the best plan so far.
    """
    race_laps = lap_costs.shape[1]
    cumulative_costs = lap_costs.cumsum(axis=1)
    stint_costs = cumulative_costs.min(axis=0)
    min_costs, last_stint_lengths, plans = (
        np.append(0.0, np.full(race_laps, np.inf)),
        [],
        [],
    )
    for stops in range(race_laps):
        candidate_costs = [
            min_costs[:laps][::-1] + stint_costs[:laps]
            for laps in range(1, race_laps + 1)
        ]
        last_stint_lengths.append(
            [0, *(int(costs.argmin()) + 1 for costs in candidate_costs)]
        )
        min_costs = np.array([np.inf, *(costs.min() for costs in candidate_costs)])
        remaining_laps, stints = race_laps, []
        for lengths in reversed(last_stint_lengths):
            stints.append(
                (
                    int(cumulative_costs[:, lengths[remaining_laps] - 1].argmin()),
                    lengths[remaining_laps],
                )
            )
            remaining_laps -= lengths[remaining_laps]
        plans.append(
            (float(min_costs[-1]) + (stops * pit_loss if stops else 0), sorted(stints))
        )
        if (
            np.isinf(pit_loss)
            or stops * pit_loss + race_laps * lap_costs.min() > min(plans)[0]
        ):
            break
    return plans[: plans.index(min(plans)) + 2]


def _prepare_race_laps(landed_laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return race laps with green-flag pit loss and, for clean laps, percent ``slower`` than the driver's median."""
    green_lap_time = F.when(
        (F.col("trackstatus") == TRACK_CLEAR) & (F.col("lap_time_ms") > 0),
        F.col("lap_time_ms"),
    )
    columns = [
        compound_or_null().alias("compound"),
        "tyrelife",
        clean_time(),
        green_lap_time.alias("green_ms"),
        pitted(),
    ]
    race_window = Window.partitionBy(*SESSION)
    driver_window = Window.partitionBy(*SESSION_DRIVER_KEY)
    out_lap_time = F.max("green_ms").over(
        driver_window.orderBy("lapnumber").rangeBetween(1, 1)
    )
    is_known_compound = F.col("compound").isin(*COMPOUNDS)
    dry_fraction = F.avg(
        F.when(is_known_compound, F.col("compound").isin(*DRY_COMPOUNDS).cast("int"))
    ).over(race_window)
    return (
        get_current_laps(landed_laps.where(F.col("mode_code") == RACE), *columns)
        .withColumn("race_laps", F.size(F.collect_set("lapnumber").over(race_window)))
        .withColumn("conditions", F.when(dry_fraction < 0.5, "wet").otherwise("dry"))
        .withColumn("usual_ms", F.median("clean_ms").over(driver_window))
        .withColumn(
            "stop_ms",
            F.when(
                F.col("pitted"),
                F.col("green_ms") + out_lap_time - 2 * F.col("usual_ms"),
            ),
        )
        .withColumn(
            "slower",
            F.when(
                is_known_compound & F.col("tyrelife").isNotNull(),
                F.expr("100 * (clean_ms / usual_ms - 1)"),
            ),
        )
        .drop("clean_ms", "green_ms")
        .join(venues(schedule).dropna(), SESSION)
    )


def _races(laps: DataFrame) -> DataFrame:
    return laps.select(*SESSION, *_RACE_PROFILE_KEY).distinct()


def _with_residuals(laps: DataFrame, model: PaceModel) -> DataFrame:
    """Return clean laps with their features, median-centred residual (``miss``) and IRLS ``weight``."""
    clean_laps = laps.where("slower IS NOT NULL")
    features_df = clean_laps.withColumns(
        {
            name: F.expr(f"double({expression})")
            for name, expression in _PACE_FEATURES.items()
        }
    )
    residual = F.col("slower") - model.predicted()
    residuals_df = features_df.withColumn(
        "miss",
        residual - F.median(residual).over(Window.partitionBy(*SESSION_DRIVER_KEY)),
    )
    return residuals_df.withColumn(
        "weight", 1 / (1 + (F.col("miss") / _HALF_WEIGHT_PERCENT) ** 2)
    )


def _centre_by_car(laps: DataFrame, *columns: str) -> DataFrame:
    """Subtract the weighted mean per car and race from ``columns``, equivalent to a fixed effect per group."""
    over_clause = f"OVER (PARTITION BY {', '.join(SESSION_DRIVER_KEY)})"
    centred_columns = {
        name: F.expr(
            f"{name} - sum(weight * {name}) {over_clause} / sum(weight) {over_clause}"
        )
        for name in columns
    }
    return laps.withColumns(centred_columns)


def _fit_pace_model(laps: DataFrame) -> PaceModel:
    """Fit all clean laps by iteratively reweighted least squares, collecting only the normal equations."""
    columns = [*_PACE_FEATURES, "slower"]
    moment_exprs = [
        f"sum(weight * {left} * {right})"
        for left, right in combinations_with_replacement(columns, 2)
    ]
    model = PaceModel(dict.fromkeys(_PACE_FEATURES, 0.0))
    for _ in range(_IRLS_ITERATIONS):
        seen_compounds, *sums = (
            _centre_by_car(_with_residuals(laps, model), *columns)
            .selectExpr("collect_set(compound)", *moment_exprs)
            .first()
        )
        moments = np.zeros((len(columns), len(columns)))
        moments[np.triu_indices(len(columns))] = [value or 0 for value in sums]
        moments += np.triu(moments, 1).T
        coefficients = np.linalg.solve(
            moments[:-1, :-1] + 1e-3 * np.eye(len(_PACE_FEATURES)), moments[:-1, -1]
        )
        model = PaceModel(
            dict(zip(_PACE_FEATURES, coefficients.tolist())),
            tuple(name for name in COMPOUNDS if name in seen_compounds),
        )
    return model


def _recommend_plans(
    race_profiles: DataFrame, laps: DataFrame, model: PaceModel
) -> DataFrame:
    """Generate plans per race profile from venue statistics in ``laps``, falling back to global statistics."""
    median_aggs = [
        F.percentile_approx("usual_ms", 0.5).alias("lap_ms"),
        F.percentile_approx(F.when(F.col("stop_ms") > 0, F.col("stop_ms")), 0.5).alias(
            "pit_loss_ms"
        ),
    ]
    global_stats = laps.agg(
        *median_aggs, F.percentile_approx("race_laps", 0.5).alias("race_laps")
    ).first()
    defaults = global_stats.asDict() | {"severity": 1.0}

    wear_columns = {
        "wear": model.predicted("wear"),
        "rest": F.col("slower") - model.predicted(),
    }
    wear_df = _with_residuals(laps, model).withColumns(wear_columns)
    raw_severity = F.greatest(
        1
        + F.expr(
            "try_divide(sum(weight * wear * rest), sum(weight * wear * wear) + 1e-6)"
        ),
        F.lit(0),
    )
    severity = (
        (F.count("*") * raw_severity + _PRIOR_LAPS) / (F.count("*") + _PRIOR_LAPS)
    ).alias("severity")
    enriched_profiles = (
        race_profiles.join(laps.groupBy("venue").agg(*median_aggs), "venue", "left")
        .join(
            _centre_by_car(wear_df, "wear", "rest").groupBy("venue").agg(severity),
            "venue",
            "left",
        )
        .withColumn(
            "pooled",
            F.concat_ws(
                ",", *(F.when(F.col(name).isNull(), name) for name in defaults)
            ),
        )
        .fillna({name: value for name, value in defaults.items() if value is not None})
        .dropna(subset=["race_laps", "lap_ms"])
    )
    schema = struct(
        enriched_profiles.schema,
        preference=INT,
        stops=INT,
        compounds=STRING,
        stop_laps=STRING,
        time_lost_ms=DOUBLE,
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_plan_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [
                plan
                for profile in batch.to_pylist()
                for plan in _generate_plans(profile, model)
            ]
            yield pa.RecordBatch.from_pylist(plans, arrow_schema)

    return enriched_profiles.mapInArrow(generate_plan_batches, schema)


def _generate_plans(profile: dict, model: PaceModel) -> Iterator[dict]:
    compounds = [
        name
        for name in model.compounds
        if (name in DRY_COMPOUNDS) == (profile["conditions"] == "dry")
    ]
    if not compounds:
        return
    grip, wear = (
        np.array([[model.effects[f"{term}_{name}"]] for name in compounds])
        for term in ("grip", "wear")
    )
    slowdown_pct = grip + profile["severity"] * wear.clip(0) * np.arange(
        1, profile["race_laps"] + 1
    )
    plans = find_fastest_plans(
        (slowdown_pct - slowdown_pct.min()) * profile["lap_ms"] / 100,
        profile["pit_loss_ms"] or np.inf,
    )
    for preference, (time_lost, stints) in enumerate(sorted(plans), 1):
        yield profile | {
            "preference": preference,
            "stops": len(stints) - 1,
            "compounds": ",".join(
                compounds[compound_index] for compound_index, _ in stints
            ),
            "stop_laps": ",".join(
                map(str, accumulate(length for _, length in stints[:-1]))
            ),
            "time_lost_ms": time_lost,
        }
