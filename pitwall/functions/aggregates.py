"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value: Column, count_col: str) -> Column:
    """Return the non-null value with the highest count, or the smallest on a tie. Expects one row per value."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col(count_col), value.alias("value")))
    )["value"]


def cube_level(first_col: str, second_col: str) -> Column:
    """Return a ``level`` column that labels each row of a two-column cube with its grouping set."""
    return F.lit([f"{first_col}_{second_col}", first_col, second_col, "all"])[
        F.grouping_id().cast("int")
    ].alias("level")


def count_distinct_years(year_col: str, bitmap_start_year: int = 1980) -> Column:
    """Return the exact count of distinct years.

    ``count_distinct`` would carry every other aggregate in the query through both shuffles once per year.
    Instead, the 64 years from ``bitmap_start_year`` are counted in a bitmap, and only the rest use ``DISTINCT``.
    """
    in_bitmap_range = (
        f"{year_col} BETWEEN {bitmap_start_year} AND {bitmap_start_year + 63}"
    )
    bitmap_count = f"bit_count(bit_or(if({in_bitmap_range}, shiftleft(1L, int({year_col} - {bitmap_start_year})), 0L)))"
    return F.expr(
        f"{bitmap_count} + count(DISTINCT if({in_bitmap_range}, NULL, {year_col}))"
    )
