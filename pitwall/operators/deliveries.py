"""Select the latest delivery of each session.

The feed resends whole sessions. The highest ``delivery`` is authoritative regardless of arrival
order. It fully replaces the others, because a correction can also remove a car.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import nan_to_null
from pitwall.operators.joins import look_up
from pitwall.operators.parallelism import task_count_for
from pitwall.schemas import DELIVERY_KEY, LAP_KEY, SESSION


def get_latest_deliveries(df: DataFrame) -> DataFrame:
    """Return one row per session with its highest ``delivery``."""
    return df.groupBy(*SESSION).agg(F.max("delivery").alias("delivery"))


def supersedes_stored() -> Column:
    """Return a predicate that is true when ``stored_delivery`` is null or older than ``delivery``."""
    return F.col("stored_delivery").isNull() | (
        F.col("delivery") > F.col("stored_delivery")
    )


def filter_newer_than_stored(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming sessions that are missing from ``stored_df`` or newer than the stored delivery."""
    stored_deliveries = get_latest_deliveries(stored_df).withColumnRenamed(
        "delivery", "stored_delivery"
    )
    return (
        incoming_df.join(stored_deliveries, SESSION, "left")
        .filter(supersedes_stored())
        .drop("stored_delivery")
    )


def rows_of(landed_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join landed rows to the selected ``deliveries``, keeping duplicates and adding the delivery columns.

    Uses a join instead of a window so that Spark can split sessions skewed by duplicates.
    """
    return look_up(nan_to_null(landed_df.drop("landed_at")), deliveries, DELIVERY_KEY)


def keep_latest_delivery(deduplicated_df: DataFrame) -> DataFrame:
    """Filter already deduplicated rows to each session's highest delivery.

    The result is partitioned by session, so downstream per-session operations need no further shuffle.
    """
    latest_delivery = F.max("delivery").over(Window.partitionBy(*SESSION))
    return (
        deduplicated_df.withColumn("newest", latest_delivery)
        .filter("delivery = newest")
        .drop("newest", "delivery")
    )


def get_current_laps(landed_laps: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the lap key and ``columns`` for the deduplicated laps of each session's highest delivery.

    Only those columns are shuffled, and duplicates are dropped map-side first. A session's size is then
    bounded by its cars, laps and deliveries. Partitions are sized by row count, because laps compress
    so well that sizing by shuffle bytes would leave each task sorting millions of rows.
    """
    laps = landed_laps.select(*LAP_KEY, "delivery", *columns).distinct()
    return keep_latest_delivery(laps.repartition(task_count_for(landed_laps), *SESSION))
