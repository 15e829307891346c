"""Exact percentiles for groups of any size.

Spark's built-in ``percentile`` holds every distinct value of a group in one task's memory. Here a
mergeable sketch first brackets each target rank. Values outside all brackets are then clamped to a
bracket boundary, which preserves their order, and therefore the result, while allowing map-side
aggregation into counts per value. Only the narrow ranges inside the brackets are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import look_up


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group that has a non-null value, with a percentile column per name in ``fractions``.

    Fraction p of n sorted values lies at zero-based position p * (n - 1), interpolated linearly. Nulls
    are ignored. ``accuracy`` affects only the cost, never the result: in a large group, at most
    6 / ``accuracy`` of the values per fraction remain distinct.
    """
    values = df.select(*keys, F.col(value_col).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    histogram = (
        _clamp_to_brackets(values, list(keys), sorted(fractions.values()), accuracy)
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
    )
    window = Window.partitionBy(*keys).orderBy("value")
    ranked = histogram.select(
        *keys,
        "value",
        F.sum("copies").over(window).alias("through"),
        F.sum("copies")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("n"),
    )
    return ranked.groupBy(*keys).agg(
        *(_interpolate_percentile(p).alias(name) for name, p in fractions.items())
    )


def _clamp_to_brackets(
    values: DataFrame, keys: list[str], fractions: list[float], accuracy: int
) -> DataFrame:
    # The sketch's rank error is at most n / accuracy. The other half of the margin covers the two
    # neighbours of an interpolated position when n >= 2 * accuracy; smaller groups are not clamped.
    margin = 2 / accuracy
    quantiles = [
        min(max(p + sign * margin, 0.0), 1.0) for p in fractions for sign in (-1, 1)
    ]
    sketch = F.percentile_approx("value", quantiles, accuracy)
    exact_extremes = {0.0: F.min("value"), 1.0: F.max("value")}
    bounds_expr = F.array(
        *(
            exact_extremes.get(quantile, sketch[i])
            for i, quantile in enumerate(quantiles)
        )
    )
    brackets = values.groupBy(*keys).agg(
        bounds_expr.alias("edges"), F.count("*").alias("n")
    )

    value, bounds = F.col("value"), F.col("edges")
    clamped = [
        F.when(value >= bounds[i], F.least(value, bounds[i + 1]))
        for i in range(0, len(quantiles), 2)
    ]
    return look_up(
        values, brackets.filter(F.col("n") >= 2 * accuracy), keys, "left"
    ).select(*keys, F.coalesce(F.greatest(bounds[0], *clamped), value).alias("value"))


def _interpolate_percentile(fraction: float) -> Column:
    position = (F.col("n") - 1) * fraction
    lower = F.min(F.when(F.col("through") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("through") > F.ceil(position), F.col("value")))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - F.floor(position))
    )
