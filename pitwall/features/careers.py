"""Grouped aggregation of result rows into the 42 statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.aggregates import count_distinct_years
from pitwall.functions.cleaning import nan_to_null
from pitwall.functions.statistics import (
    SEASONS_COUNT,
    PARTIAL_AGGREGATES_SCHEMA,
    statistics_from_aggregates,
    named,
    tallies,
)


def compute_statistics(results: DataFrame, *keys: str) -> DataFrame:
    """Compute all statistics grouped by ``keys``, including null keys. Rows are not deduplicated.

    Every aggregate is combined map-side, so a skewed key with a third of all rows costs no more to
    shuffle than any other.
    """
    return _finalize_statistics(nan_to_null(results), keys, tallies())


def compute_selected_statistics(
    results: DataFrame, names: Sequence[str], *keys: str
) -> DataFrame:
    """Like ``compute_statistics``, but only for the named statistics. ``seasons_count`` is not supported."""
    stats = named(*names)
    return (
        nan_to_null(results)
        .groupBy(*keys)
        .agg(*tallies(stats))
        .select(*keys, *statistics_from_aggregates(stats))
    )


def compute_partial_aggregates(results: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the additive partial aggregates of the statistics, grouped by ``keys`` and ``year``."""
    return nan_to_null(results).groupBy(*keys, "year").agg(*tallies())


def merge_partial_aggregates(
    partial_aggregates: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Merge the output of ``compute_partial_aggregates`` into the final statistics, plus any ``extra_aggs``."""
    return _finalize_statistics(
        partial_aggregates,
        keys,
        [F.expr(f"sum({name}) AS {name}") for name in PARTIAL_AGGREGATES_SCHEMA.names],
        **extra_aggs,
    )


def _finalize_statistics(
    rows: DataFrame,
    keys: tuple[str, ...],
    agg_exprs: list[Column],
    **extra_aggs: Column,
) -> DataFrame:
    named_aggs = {SEASONS_COUNT: count_distinct_years("year"), **extra_aggs}
    aggregated = rows.groupBy(*keys).agg(
        *agg_exprs, *(expr.alias(name) for name, expr in named_aggs.items())
    )
    return aggregated.select(*keys, *statistics_from_aggregates(), *named_aggs)
