"""Partitioning helpers for stages that are compute-bound or that expand the row count.

Adaptive query execution (AQE) sizes tasks by input bytes, so it would give these stages too few tasks.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import setting

# This many rows fit in a few hundred megabytes, even when a task sorts them several times.
ROWS_PER_TASK = 250_000


def default_task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster: one per shuffle partition, and at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count_for(df: DataFrame) -> int:
    """Return a task count: one per ``ROWS_PER_TASK`` rows, at least one per core. ``df`` should be cheap to count."""
    return _task_count_for_rows(df.sparkSession, df.count())


def scans_sized_for(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that splits file scans into ``task_count_for(df)`` tasks, where files are splittable.

    Spark packs millions of narrow rows into one scan task. When the downstream shuffle has over 200
    partitions, that task buffers all its rows for sorting and spills to disk.
    """
    return setting(
        df.sparkSession, "spark.sql.files.minPartitionNum", task_count_for(df)
    )


def distinct_by_group(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate whole rows, partitioning by ``keys`` into tasks sized by row count. ``df`` should be cheap to read.

    A plain ``distinct`` makes each scan task buffer all its rows, which spills on large files. Here only
    groups too large for one task are deduplicated map-side, so no task receives a large number of duplicates.
    """
    group_sizes = df.groupBy(*keys).count()
    total_rows, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    if total_rows and max_group_size > ROWS_PER_TASK:
        skewed_keys = F.broadcast(group_sizes.filter(F.col("count") > ROWS_PER_TASK))
        skewed, non_skewed = (
            df.join(skewed_keys, list(keys), how) for how in ("left_semi", "left_anti")
        )
        df = non_skewed.union(skewed.distinct()).select(df.columns)
    return df.repartition(
        _task_count_for_rows(df.sparkSession, total_rows or 0), *keys
    ).distinct()


def _task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def round_up_to_cores(spark: SparkSession, task_count: int) -> int:
    """Round ``task_count`` up to a multiple of the core count, so no core idles in the last wave of equal tasks."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(task_count / cores)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``default_task_count`` partitions, which AQE will not coalesce."""
    return df.repartition(default_task_count(df.sparkSession), *keys)
