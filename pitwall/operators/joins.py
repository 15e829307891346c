"""Join helpers for nullable or skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_COALESCE_PARTITIONS = 2**30
# Size of the bitmap that ``split_by_candidate_keys`` broadcasts, regardless of the number of keys.
SIEVE_BITS = 2**24


def look_up(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregate with one row per key.

    Adaptive query execution splits a hot key across tasks only if both sides of the join come directly
    from a shuffle, which an aggregate on the join key does not. Coalescing the aggregate to more
    partitions than it has moves no data, but forces the planner to insert a separate shuffle for it.
    """
    return rows.join(per_key.coalesce(_MAX_COALESCE_PARTITIONS), on, how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns (null-safe semi join)."""
    return _null_safe_join(rows, keys, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match no row of ``keys`` on all its columns (null-safe anti join)."""
    return _null_safe_join(rows, keys, "left_anti")


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling ``rows``.

    Only the possible matches need to be joined. The bitmap is a single-hash Bloom filter, so false
    positives increase with the number of keys. Only columns with the same type on both sides are
    hashed, because equal values of different types can hash differently.
    """
    row_dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(
        F.lit(0),
        *(name for name, dtype in keys.dtypes if row_dtypes.get(name) == dtype),
    )
    bit_index = F.pmod(key_hash, F.lit(SIEVE_BITS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_candidate).drop(*bitmap.columns), joined.filter(
        ~is_candidate
    ).drop(*bitmap.columns)


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    condition = " AND ".join(
        f"candidate.{name} <=> wanted.{name}" for name in keys.columns
    )
    return look_up(
        rows.alias("candidate"), keys.alias("wanted"), F.expr(condition), how
    )
