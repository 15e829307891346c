"""Cluster drivers by their career statistics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.entries import entries_with_duplicates
from pitwall.schemas import RACE
from pitwall.sources.scratch import pinned

RATE_CONDITIONS = {
    "win_rate": "position = 1",
    "podium_rate": "position <= 3",
    "points_rate": "points >= 1",
    "finish_rate": "status = 'Finished'",
    "gain_rate": "position < gridposition",
}


def career_rates(results: DataFrame, min_races: int = 10) -> DataFrame:
    """Return the fraction of races matching each of ``RATE_CONDITIONS``, per driver with at least ``min_races``."""
    rate_columns = [
        F.expr(f"count_if({condition}) / count(*)").alias(name)
        for name, condition in RATE_CONDITIONS.items()
    ]
    races = results.filter(F.col("mode_code") == RACE)
    # k-means initialisation depends on row order, so aggregating season by season would change the clusters.
    return (
        entries_with_duplicates(
            races, "position", "gridposition", "points", "status", required=["driverid"]
        )
        .distinct()
        .groupBy("driverid")
        .agg(F.count("*").alias("races"), *rate_columns)
        .filter(F.col("races") >= min_races)
    )


def cluster_drivers(
    results: DataFrame, num_clusters: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return ``career_rates`` with a ``cluster`` column from the lowest-cost k-means run on standardised rates."""
    rates = pinned(career_rates(results), "career-rates")
    stats = rates.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in RATE_CONDITIONS
        )
    ).first()
    non_constant_stats = {
        name: (mean, stddev)
        for name, (mean, stddev) in stats.asDict().items()
        if stddev
    }
    if not non_constant_stats:
        return rates.withColumn("cluster", F.lit(0))
    standardised = F.array(
        *(
            (F.col(name) - mean) / stddev
            for name, (mean, stddev) in non_constant_stats.items()
        )
    )
    features_df = rates.withColumn("features", array_to_vector(standardised))
    models = [
        KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster").fit(
            features_df
        )
        for seed in range(num_runs)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
