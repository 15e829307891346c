"""Estimate tyre degradation from lap times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.cleaning import normalize_compound
from pitwall.functions.laps import clean_time
from pitwall.operators.deliveries import get_current_laps
from pitwall.operators.event_details import venues
from pitwall.schemas import SESSION, SESSION_DRIVER_KEY


def estimate_tyre_degradation(landed_laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Estimate the milliseconds a clean lap loses per lap of tyre age, by venue and compound.

    Each run (session, driver and stint) has its own intercept. The pooled least-squares slope is
    then sum(Sxy) / sum(Sxx) over the runs, which takes only two aggregations.
    """
    run_stats = (
        get_current_laps(
            landed_laps,
            "stint",
            "tyrelife",
            normalize_compound().alias("compound"),
            clean_time(),
        )
        .dropna()
        .groupBy(*SESSION_DRIVER_KEY, "stint", "compound")
        .agg(
            F.count("*").alias("laps"),
            F.regr_sxy("clean_ms", "tyrelife").alias("covariation"),
            F.regr_sxx("clean_ms", "tyrelife").alias("variation"),
        )
    )
    return (
        run_stats.join(venues(schedule).dropna(), SESSION)
        .groupBy("venue", "compound")
        .agg(
            F.sum("laps").alias("laps"),
            F.count("*").alias("runs"),
            F.try_divide(F.sum("covariation"), F.sum("variation")).alias(
                "wear_ms_per_lap"
            ),
        )
    )
