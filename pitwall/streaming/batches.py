"""Run a streaming query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import LANDED_FILE
from pitwall.sources.damage import damaged_lap_files, exclude_corrupt_files
from pitwall.sources.lake import Lake

_AQE_SETTING = "spark.sql.adaptive.enabled"


def process_available_batches(
    lake: Lake,
    checkpoint_name: str,
    stream_df: DataFrame,
    merge_fn: Callable[[Lake, DataFrame], None],
) -> None:
    """Pass every new micro-batch to ``merge_fn``, then stop. Progress is saved in the lake under ``checkpoint_name``.

    A batch is committed only after ``merge_fn`` returns. Exceptions propagate, and the next
    call retries the same batch. If the stream tolerates corrupt files, all their rows are excluded.
    """

    @cache
    def find_corrupt_files() -> dict[str, str]:
        """Scan for corrupt files once, during the first batch, when all input files for this run have landed."""
        source_metadata = stream_df.schema[LANDED_FILE].metadata
        return damaged_lap_files(
            lake.spark.read.schema(source_metadata["schema"]).parquet(
                source_metadata["path"]
            ),
            lake,
        )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A stream runs in a cloned SparkSession, where Spark may have disabled adaptive query
        # execution. The merges are batch queries and rely on it for skew handling and file sizing.
        batch_df.sparkSession.conf.set(_AQE_SETTING, lake.spark.conf.get(_AQE_SETTING))
        if LANDED_FILE in batch_df.columns:
            batch_df = exclude_corrupt_files(
                batch_df, F.col(LANDED_FILE), find_corrupt_files()
            ).drop(LANDED_FILE)
        merge_fn(replace(lake, spark=batch_df.sparkSession), batch_df)

    writer = stream_df.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", lake.checkpoint(checkpoint_name)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
