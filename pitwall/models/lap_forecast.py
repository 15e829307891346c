"""Forecast a driver's next clean lap time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import COMPOUNDS, compound_or_null
from pitwall.functions.laps import clean_time
from pitwall.models.training import Forecast, LinearModel, TargetType, with_features
from pitwall.operators.deliveries import get_current_laps
from pitwall.schemas import LAP_KEY, SESSION, SESSION_DRIVER_KEY

_DRIVER_LAP_WINDOW = f"PARTITION BY {', '.join(SESSION_DRIVER_KEY)} ORDER BY lapnumber"
_RECENT_LAPS_WINDOW = (
    f"OVER ({_DRIVER_LAP_WINDOW} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)"
)


def _delta_from_baseline(expr: str) -> str:
    """Build SQL for the difference between ``expr`` on the target lap and its mean over the baseline laps."""
    return f"{expr} - avg({expr}) {_RECENT_LAPS_WINDOW}"


_FEATURES = {
    "last_lap": f"100 * (lag(steady_ms) OVER ({_DRIVER_LAP_WINDOW}) / baseline_ms - 1)",
    "best_recent_lap": f"100 * (min(steady_ms) {_RECENT_LAPS_WINDOW} / baseline_ms - 1)",
    "field_pull": f"least(greatest(100 * (field_before_ms / baseline_ms - 1), -5), 5) / count(*) {_RECENT_LAPS_WINDOW}",
    "laps_later": _delta_from_baseline("lapnumber"),
    **{
        f"onto_{compound.lower()}": _delta_from_baseline(f"int(tyre = '{compound}')")
        for compound in COMPOUNDS
    },
    **{
        f"older_{compound.lower()}": _delta_from_baseline(
            f"int(tyre = '{compound}') * tyrelife"
        )
        for compound in COMPOUNDS
    },
}


def build_lap_examples(landed_laps: DataFrame) -> DataFrame:
    """Build one example per clean lap with an earlier clean lap, using features from earlier laps and current tyres.

    The target is the percentage change from a baseline, the rolling mean of the driver's recent laps, so
    one model covers tracks of any length. Lap times far from the field median are clipped before
    computing the baseline, since a spin says little about the next lap.
    """
    driver_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("lapnumber")
    session_window = Window.partitionBy(*SESSION).orderBy("lapnumber")
    laps = (
        get_current_laps(
            landed_laps,
            compound_or_null().alias("compound"),
            "tyrelife",
            clean_time().alias("lap_time_ms"),
        )
        .filter("lap_time_ms IS NOT NULL")
        .withColumn(
            "field_ms",
            F.median("lap_time_ms").over(Window.partitionBy(*SESSION, "lapnumber")),
        )
        .withColumn(
            "field_before_ms",
            F.last("field_ms").over(
                session_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "steady_ms",
            F.expr("least(greatest(lap_time_ms, 0.95 * field_ms), 1.03 * field_ms)"),
        )
        .withColumns(
            {
                "tyre": F.last("compound", ignorenulls=True).over(driver_window),
                "previous_ms": F.lag("lap_time_ms").over(driver_window),
                "baseline_ms": F.expr(f"avg(steady_ms) {_RECENT_LAPS_WINDOW}"),
            }
        )
    )
    change_percent = F.expr(
        "least(greatest(100 * (lap_time_ms / baseline_ms - 1), -10), 10)"
    )
    return (
        with_features(laps, _FEATURES)
        .filter("previous_ms IS NOT NULL")
        .select(
            *LAP_KEY,
            "lap_time_ms",
            "previous_ms",
            "baseline_ms",
            change_percent.alias("change_percent"),
            *_FEATURES,
        )
    )


def _select_lap_time_predictions(scored: DataFrame) -> DataFrame:
    predicted_ms = F.expr("baseline_ms * (1 + least(greatest(score, -10), 10) / 100)")
    return scored.select(
        *LAP_KEY, "lap_time_ms", "previous_ms", predicted_ms.alias("predicted_ms")
    )


NEXT_LAP = Forecast(
    cases=lambda inputs: build_lap_examples(inputs.landed_laps()),
    model=LinearModel(tuple(_FEATURES), "change_percent", TargetType.QUANTITY),
    answer=_select_lap_time_predictions,
    split=2025,
)
