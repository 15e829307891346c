"""Publish session files as they are staged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.functions.file_names import LAPS_FOLDER, RESULTS_FOLDER, is_session_file
from pitwall.plans.publish import publish_files, published_files
from pitwall.sources.lake import BRONZE, PUBLISHED_FILES, Lake
from pitwall.streaming.batches import process_available_batches


class PublishError(RuntimeError):
    """Some files in a batch failed to copy. The rest were published, and a restart retries only the failures."""


def publish_writes(
    lake: Lake, writes_df: DataFrame, destination: str, prefix: str = BRONZE
) -> DataFrame:
    """Copy the latest write of each results and laps file to the destination, and return the published files.

    The stream shares the batch job's ledger, so a late-arriving older write cannot overwrite a newer
    one, and neither job republishes what the other has already published.
    """
    if not destination:
        raise ValueError("Name the destination root to publish to")

    def publish_batch(batch_lake: Lake, batch_df: DataFrame) -> None:
        publish_results_df = publish_files(
            batch_lake, batch_df, destination, prefix, (RESULTS_FOLDER, LAPS_FOLDER)
        )
        if failure := publish_results_df.filter("error IS NOT NULL").first():
            raise PublishError(
                f"Could not publish {failure.object_key}, and perhaps others: {failure.error}"
            )

    process_available_batches(
        lake, PUBLISHED_FILES, writes_df.filter(is_session_file()), publish_batch
    )
    return published_files(lake, destination)
