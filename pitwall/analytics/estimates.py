"""Approximate distinct counts and quantiles using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.careers import compute_selected_statistics
from pitwall.functions.aggregates import cube_level
from pitwall.functions.cleaning import normalize_compound
from pitwall.functions.laps import valid_time
from pitwall.operators.deliveries import get_current_laps
from pitwall.operators.event_details import venues
from pitwall.schemas import SESSION

LAP_QUANTILES = {"p05_ms": 0.05, "p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
DECILE_STATISTICS = (
    "total_sessions",
    "total_podiums",
    "total_points",
    "avg_finished_position",
    "avg_overtakes",
)


def estimate_distinct_entrants(results: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct driver and team counts by season and country, including all subtotals.

    HyperLogLog sketches are built once and merged for the subtotals. The standard error is about
    2 ** (-precision / 2), which is 0.6% by default.
    """
    id_columns = {"drivers": "driverid", "teams": "teamid"}
    # Prefix every id because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit("#"), column), precision).alias(name)
        for name, column in id_columns.items()
    ]
    return (
        results.groupBy("season", "country")
        .agg(F.count("*").alias("result_rows"), *sketches)
        .cube("season", "country")
        .agg(
            cube_level("season", "country"),
            F.sum("result_rows").alias("result_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in id_columns
            ),
        )
        .select("level", "season", "country", "result_rows", *id_columns)
    )


def estimate_lap_time_quantiles(
    landed_laps: DataFrame, schedule: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate valid lap time quantiles per venue and compound, with a relative rank error of 1 / ``accuracy``."""
    quantiles = F.percentile_approx("valid_ms", list(LAP_QUANTILES.values()), accuracy)
    return (
        get_current_laps(
            landed_laps, normalize_compound().alias("compound"), valid_time()
        )
        .filter("valid_ms IS NOT NULL")
        .join(venues(schedule), SESSION)
        .groupBy("venue", "compound")
        .agg(
            F.count("*").alias("laps"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAP_QUANTILES)),
        )
    )


def estimate_career_deciles(results: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the nine decile boundaries across all drivers for each of ``DECILE_STATISTICS``."""
    career_stats = compute_selected_statistics(
        results.filter("driverid IS NOT NULL"), DECILE_STATISTICS, "driverid"
    )
    decile_boundaries = F.percentile_approx(
        "value", [decile / 10 for decile in range(1, 10)], accuracy
    )
    return (
        career_stats.unpivot([], list(DECILE_STATISTICS), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(F.count("*").alias("drivers"), decile_boundaries.alias("cuts"))
        .select("feature", "drivers", F.posexplode("cuts").alias("index", "cut"))
        .select("feature", (F.col("index") + 1).alias("decile"), "drivers", "cut")
    )
