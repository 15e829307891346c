"""Running totals for as-of joins: point-in-time aggregates per key over the days before a given day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.parallelism import task_count_for

# Skew threshold: a key with more rows than this is a hot key, too large for one window partition.
MOST_ROWS_PER_WINDOW = 20_000


def compute_prior_totals(
    history: DataFrame,
    keys: Sequence[str],
    aggregations: Sequence[Column],
    at: DataFrame | None = None,
    within_days: int | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Return one row per key and ``day``, with the key's totals over strictly earlier days.

    ``aggregations`` are aliased counts and sums over ``history``; totals are null if there are no earlier
    rows. The output keys and days come from ``at``, or from ``history`` by default, so that
    ``join_prior_totals`` can attach the result with an equi-join. ``within_days`` limits the lookback,
    and ``last_day`` names an extra column holding the latest day included in the totals.

    The history is pre-aggregated by day, so even a hot key's window has only one row per day.
    """
    group_keys = [*keys, "day"]
    daily_totals = history.groupBy(*group_keys).agg(*aggregations)
    agg_names = daily_totals.columns[len(group_keys) :]
    daily_totals = daily_totals.withColumn("known", F.lit(True))
    if at is not None:
        requested_keys = at.select(*group_keys, F.lit(False).alias("known")).distinct()
        daily_totals = daily_totals.unionByName(
            requested_keys, allowMissingColumns=True
        )

    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_last("day_number"))
        .rangeBetween(-within_days if within_days else Window.unboundedPreceding, -1)
    )
    total_columns = [
        F.sum(name).over(lookback_window).alias(name) for name in agg_names
    ]
    if last_day:
        total_columns.append(
            F.max(F.when(F.col("known"), F.col("day")))
            .over(lookback_window)
            .alias(last_day)
        )
    running_totals = daily_totals.withColumn("day_number", F.unix_date("day")).select(
        *group_keys, "known", *total_columns
    )
    return (running_totals if at is None else running_totals.filter("NOT known")).drop(
        "known"
    )


def join_prior_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the output of ``compute_prior_totals`` on ``keys`` and ``day``. Null join keys get null totals.

    The join key is a single struct. With separate columns, Spark would infer not-null filters and push
    them down into the history scan, which would prevent shuffle reuse between the history and ``df``.
    """
    join_keys = [*keys, "day"]
    keys_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in join_keys))
    keyed_totals = totals.withColumn("as_of", F.struct(*join_keys)).drop(*join_keys)
    return df.join(
        keyed_totals, keys_not_null & (F.struct(*join_keys) == F.col("as_of")), "left"
    ).drop("as_of")


def with_prior_totals(
    df: DataFrame,
    keys: list[str],
    aggregations: Mapping[str, Column],
    within_days: int | None = None,
) -> DataFrame:
    """Add each key's totals over earlier days of ``df``, which is read several times and should be cheap to compute.

    Only hot keys use ``compute_prior_totals`` and ``join_prior_totals``, which take four shuffles.
    All other keys use a window, which takes one.
    """
    hot_keys = F.broadcast(
        df.groupBy(*keys).count().filter(F.col("count") > MOST_ROWS_PER_WINDOW)
    )
    skewed_df = df.join(hot_keys, keys, "left_semi")
    unskewed_df = df.join(hot_keys, keys, "left_anti")
    totals = compute_prior_totals(
        skewed_df,
        keys,
        [agg.alias(name) for name, agg in aggregations.items()],
        within_days=within_days,
    )
    windowed_df = with_window_totals(
        unskewed_df.repartition(task_count_for(df), *keys),
        keys,
        aggregations,
        within_days,
    )
    return windowed_df.unionByName(join_prior_totals(skewed_df, totals, keys))


def with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    within_days: int | None = None,
) -> DataFrame:
    """Add the same totals as ``with_prior_totals`` using only windows, for data with no hot keys.

    No shuffle is needed if ``df`` is already partitioned by a subset of ``keys``.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("day_number"))
    same_day_window = ordered_window.rangeBetween(0, 0)
    lookback_window = ordered_window.rangeBetween(
        -within_days if within_days else Window.unboundedPreceding, -1
    )
    is_first_row_of_day = ~F.lag("day").over(ordered_window).eqNullSafe(F.col("day"))
    keys_not_null = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in [*keys, "day"])
    )
    return (
        df.withColumn("day_number", F.unix_date("day"))
        .withColumns(
            {
                name: F.when(is_first_row_of_day, agg.over(same_day_window))
                for name, agg in aggregations.items()
            }
        )
        .withColumns(
            {
                name: F.when(keys_not_null, F.sum(name).over(lookback_window))
                for name in aggregations
            }
        )
        .drop("day_number")
    )
