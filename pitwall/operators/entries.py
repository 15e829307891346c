"""Deduplicate bronze results to one row per session and car."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.cleaning import nan_to_null
from pitwall.operators.parallelism import distinct_by_group
from pitwall.schemas import RACE, SEASON_KEY, SESSION, SPRINT


def entries(
    results: DataFrame, *columns: str, required: Sequence[str] = ()
) -> DataFrame:
    """Select distinct rows of the session key, ``drivernumber``, ``required`` and ``columns``.

    Rows with a null in a ``required`` column are dropped, and NaN is converted to null. Rows with the
    same session and car number are duplicates, so deduplicating this projection is equivalent to
    deduplicating full rows. The result is partitioned by series and season, so downstream per-season
    operations need no further shuffle.
    """
    return distinct_by_group(
        entries_with_duplicates(results, *columns, required=required), *SEASON_KEY
    )


def entries_with_duplicates(
    results: DataFrame, *columns: str, required: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as ``entries`` without deduplicating."""
    for name in required:
        results = results.filter(F.col(name).isNotNull())
    return nan_to_null(results.select(*SESSION, "drivernumber", *required, *columns))


def race_entries(
    results: DataFrame, *columns: str, required: Sequence[str] = ()
) -> DataFrame:
    """Return ``entries`` for races only."""
    return entries(
        results.filter(F.col("mode_code") == RACE), *columns, required=required
    )


def scoring_entries(
    results: DataFrame, *columns: str, required: Sequence[str] = ()
) -> DataFrame:
    """Return ``entries`` for the sessions that count towards a championship: races and sprints."""
    return entries(
        results.filter(F.col("mode_code").isin(RACE, SPRINT)),
        *columns,
        required=required,
    )
