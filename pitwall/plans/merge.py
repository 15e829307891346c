"""Upsert delivered sessions into a table, replacing each session as a whole."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.cleaning import lowercase_column_names, nan_to_null
from pitwall.operators.deliveries import (
    filter_newer_than_stored,
    get_latest_deliveries,
    rows_of,
    supersedes_stored,
)
from pitwall.operators.event_details import result_details
from pitwall.operators.joins import split_by_candidate_keys, semi_join, without_keys
from pitwall.schemas import DELIVERY_KEY, SESSION, SOURCE_ID
from pitwall.sources.lake import BRONZE, RESULTS, Lake
from pitwall.sources.scratch import Scratch
from pitwall.sources.table import Table


@dataclass(frozen=True)
class PendingMerge:
    """The uncommitted changes of a merge, used to update tables derived from the target."""

    sessions: DataFrame
    added: DataFrame
    stored: DataFrame

    def removed(self) -> DataFrame:
        """Return the stored rows that the merge will replace."""
        return semi_join(self.stored, self.sessions)

    def outcome(self) -> DataFrame:
        """Return the post-merge contents of every partition with incoming rows."""
        return without_keys(self.stored, self.sessions).unionByName(
            self.added, allowMissingColumns=True
        )


def import_results(lake: Lake, results: DataFrame) -> Lake:
    """Import existing results into the bronze table, overwriting the seasons they cover."""
    lake.table(BRONZE, RESULTS).write(lowercase_column_names(results))
    return lake


@contextmanager
def merging(
    table: Table,
    delivered: DataFrame,
    details: DataFrame | None = None,
    appending: bool = False,
) -> Iterator[PendingMerge]:
    """Yield a pending merge of the sessions that are new or newer than stored, and commit it on exit.

    If ``details`` is given, only its sessions are merged, enriched with its columns. The table is
    written last, so if the block fails, the next run picks up the same changes.

    In a stream, one delivery may span several files in different micro-batches. When both the stored and
    delivered rows have a source ID, an equal delivery number is therefore also accepted, and its stored
    rows from other files are retained. A reprocessed file replaces only its own rows.

    With ``appending``, a merge containing only new sessions appends without rewriting any files. This
    increases the file count, so use it only for infrequent merges.
    """
    latest_deliveries = get_latest_deliveries(delivered)
    if details is not None:
        latest_deliveries = latest_deliveries.join(details, SESSION)
    stored = baseline = table.read_around(delivered)
    has_source_id = SOURCE_ID in delivered.columns and SOURCE_ID in stored.columns
    if has_source_id:
        baseline = stored.withColumn(
            "delivery", F.col("delivery") - F.col(SOURCE_ID).isNotNull().cast("bigint")
        )

    with Scratch(table.spark, "merge") as scratch:
        accepted = scratch.pin(filter_newer_than_stored(latest_deliveries, baseline))
        sessions = accepted.select(*SESSION)
        deliveries = accepted.select(*DELIVERY_KEY)
        append_only = (
            appending
            and semi_join(sessions, stored.select(*SESSION).distinct()).isEmpty()
        )
        candidates, _ = split_by_candidate_keys(delivered, deliveries)
        added = rows_of(candidates, accepted)
        if has_source_id and not append_only:
            stored_candidates, _ = split_by_candidate_keys(stored, deliveries)
            other_file_rows = without_keys(
                stored_candidates, delivered.select(*SESSION, SOURCE_ID).distinct()
            )
            added = added.unionByName(
                other_file_rows.join(accepted, DELIVERY_KEY, "left_semi"),
                allowMissingColumns=True,
            )
        merge = PendingMerge(sessions, added, stored)
        yield merge
        table.replace(merge.sessions, merge.added, append_only)


def merge_sessions(
    table: Table,
    delivered: DataFrame,
    details: DataFrame | None = None,
    appending: bool = False,
) -> None:
    """Upsert each session that is new or whose latest delivery supersedes the stored one. Idempotent."""
    with merging(table, delivered, details, appending):
        pass


def merge_landed_results(
    lake: Lake, landed: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Merge all landed results into bronze and return the merge action and statistics for each session."""
    bronze = lake.table(BRONZE, RESULTS)
    actions = lake.report(
        "merge_actions", _plan_actions(bronze.read(), landed, schedule)
    )
    merge_sessions(bronze, landed, result_details(schedule))
    stats_after = (
        nan_to_null(bronze.read())
        .groupBy(*SESSION)
        .agg(
            F.count("*").alias("rows_after"),
            F.max("delivery").alias("delivery_after"),
            F.sum("points").alias("points_after"),
        )
    )
    return actions.join(stats_after, SESSION, "left").fillna({"rows_after": 0})


def _plan_actions(
    stored: DataFrame, landed: DataFrame, schedule: DataFrame
) -> DataFrame:
    stats_before = stored.groupBy(*SESSION).agg(
        F.max("delivery").alias("stored_delivery"), F.count("*").alias("rows_before")
    )
    action = (
        F.when(F.col("delivery").isNull(), "untouched")
        .when(F.col("scheduled").isNull(), "unscheduled")
        .when(F.col("rows_before").isNull(), "inserted")
        .when(supersedes_stored(), "replaced")
        .otherwise("stale")
    )
    return (
        get_latest_deliveries(landed)
        .join(
            schedule.select(*SESSION, F.lit(True).alias("scheduled")), SESSION, "left"
        )
        .join(stats_before, SESSION, "full")
        .select(
            *SESSION,
            action.alias("action"),
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        )
    )
