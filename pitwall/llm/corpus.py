"""Shared Spark helpers for input tables, document identity and scratch storage."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.scratch import Scratch, list_committed_folders

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Broadcast tables with up to this many ids, which take a few tens of megabytes in memory.
MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path on the submitting machine. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def deduplicate_by_id(documents_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    Ties are broken by the other columns. Rows with a null id are all kept: results cannot reference them, so they
    are never compared or filtered out. Ids are checked first to avoid shuffling input that is already unique.
    """
    with_id_df = documents_df.filter(F.col("doc_id").isNotNull())
    if (
        with_id_df.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return documents_df
    row = row_as_struct(with_id_df)
    max_row = F.max_by(row, F.struct(text_or_empty(), F.to_json(row)))
    deduplicated_df = (
        with_id_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
    return deduplicated_df.union(documents_df.filter(F.col("doc_id").isNull()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a small table to avoid shuffling texts in a join. Counts ``df``, so keep it narrow and cheap to read."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_IDS else df


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive), quoted to handle special characters."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def row_as_struct(df: DataFrame, *excluded: str) -> Column:
    """Pack the input columns into a struct to avoid name collisions with operator columns. Unpack with ``.*``."""
    return F.struct(*columns_except(df, *excluded))


def choose_bucket_bits(num_rows: int) -> int:
    """Return log2 of the number of buckets to use for a running total over ``num_rows`` rows.

    The total is computed within buckets and then across them. Using on the order of ``sqrt(num_rows)``
    buckets keeps the work per task small in both steps.
    """
    return (4 * math.isqrt(num_rows + 1)).bit_length()


class Workspace(Scratch):
    """Scratch space for large intermediate results. Each step's shuffle files are freed once it is materialized."""

    def pin(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(self.spark):
            return super().pin(df)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the latest committed Parquet result under ``folder``, computing and writing it first if none exists.

    Each attempt writes to its own subfolder and commits it last. Output of failed attempts is ignored, not deleted.
    """
    if not list_committed_folders(spark, folder):
        attempt = Scratch.timestamped(spark, folder)
        df = compute()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(attempt.path)
        attempt.seal()
    return spark.read.parquet(list_committed_folders(spark, folder)[-1])


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
