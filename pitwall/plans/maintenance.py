"""Maintenance jobs for bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.event_details import result_details
from pitwall.operators.joins import look_up, split_by_candidate_keys
from pitwall.schemas import RESULT_DETAILS, SESSION
from pitwall.sources.lake import BRONZE, RESULTS, Lake


class CompactionError(RuntimeError):
    """Raised when compaction would change the row counts. The original files are retained."""


def compact(
    lake: Lake, name: str = RESULTS, seasons: list[int] | None = None
) -> DataFrame:
    """Compact a bronze table, or the given seasons of it, into a few large files and return the table.

    The target file size is roughly ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. The original
    files are replaced only after the new ones are fully written and their row counts validated.
    """
    table = lake.table(BRONZE, name)
    original = (
        table.read()
        if seasons is None
        else table.read().filter(F.col("season").isin(seasons))
    )

    def validate_row_counts(compacted: DataFrame) -> None:
        before, after = (
            dict(df.groupBy("season").count().collect()) for df in (original, compacted)
        )
        if before != after:
            raise CompactionError(
                f"Rows per season of {table.path} would change from {before} to {after}"
            )

    table.rewrite(original, check=validate_row_counts)
    return table.read()


def rebucket(lake: Lake, buckets: int) -> None:
    """Change the bucket count of the lake and all its bucketed tables. Rerun if interrupted."""
    lake.record_buckets(buckets)
    for table in lake.tables():
        table.rebucket(buckets)


def sync_event_details(lake: Lake, schedule: DataFrame) -> DataFrame:
    """Update the event details in bronze from the schedule. Nulls in the schedule never overwrite stored values.

    Returns the number of changed rows per session and field. Only affected partitions are rewritten.
    """
    bronze = lake.table(BRONZE, RESULTS)
    fields = RESULT_DETAILS.names
    scheduled = result_details(schedule).select(
        *SESSION, F.struct(*fields).alias("scheduled")
    )
    updated_columns = {
        name: F.coalesce(F.col(f"scheduled.{name}"), F.col(name)) for name in fields
    }

    changed_fields = [
        F.when(~value.eqNullSafe(F.col(name)), name)
        for name, value in updated_columns.items()
    ]
    stored_details = (
        bronze.read().groupBy(*SESSION, *fields).agg(F.count("*").alias("copies"))
    )
    changes = lake.report(
        "restamped_details",
        stored_details.join(scheduled, SESSION)
        .withColumn("field", F.explode(F.array_compact(F.array(*changed_fields))))
        .groupBy(*SESSION, "field")
        .agg(F.sum("copies").alias("rows_changed")),
    )

    updates = scheduled.join(changes, SESSION, "left_semi")
    candidates, unchanged = split_by_candidate_keys(
        bronze.read_around(changes), changes.select(*SESSION)
    )
    joined = look_up(candidates, updates, SESSION, "left")
    bronze.rewrite(
        joined.withColumns(updated_columns).drop("scheduled").unionByName(unchanged)
    )
    return changes
