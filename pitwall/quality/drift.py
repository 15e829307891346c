"""Season-over-season drift in the features used for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.features.careers import compute_statistics
from pitwall.functions.statistics import STATISTICS_SCHEMA

# A smaller standard deviation is rounding noise on a constant feature, so the standardised shift is undefined.
_MIN_STDDEV = 1e-9


def seasonal_drift(results: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation across drivers, and its drift, per season.

    ``mean_shift`` is the change in the mean from the previous season, divided by the previous season's
    standard deviation. It is null if that season is missing or has zero variance.
    """
    feature_stats = (
        compute_statistics(results, "season", "driverid")
        .unpivot("season", STATISTICS_SCHEMA.names, "feature", "value")
        .groupBy("feature", "season")
        .agg(
            F.count("*").alias("drivers"),
            F.avg(F.col("value").isNull().cast("int")).alias("null_share"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("stddev"),
        )
    )
    prev_season_window = (
        Window.partitionBy("feature").orderBy("season").rangeBetween(-1, -1)
    )
    prev_mean, prev_stddev = (
        F.max(name).over(prev_season_window) for name in ("mean", "stddev")
    )
    return feature_stats.withColumn(
        "mean_shift",
        F.when(prev_stddev > _MIN_STDDEV, (F.col("mean") - prev_mean) / prev_stddev),
    )
