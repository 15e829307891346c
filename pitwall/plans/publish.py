"""Publish staged files, byte for byte, to a folder or bucket.

A ledger table in the lake records every published write. A staged file is pending until its latest write is
in the ledger, so each run uploads only new, modified or still unpublished files. Pending files are identified
from names and timestamps alone, and their content is copied once, directly from the source, which is not modified.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.file_names import RESULTS_FOLDER, object_key
from pitwall.operators.staged_files import (
    fingerprint_columns,
    get_latest_write_metadata,
    with_content,
    write_order,
)
from pitwall.schemas import FILE_KEY
from pitwall.sources import filesystem
from pitwall.sources.lake import BRONZE, PUBLISHED_FILES, STAGING, Lake
from pitwall.sources.objects import get_objects, put_objects, read_listed_files
from pitwall.sources.scratch import Scratch

log = logging.getLogger(__name__)

PUBLISH_RECEIPTS = "publish_receipts"


def publish_files(
    lake: Lake,
    writes: DataFrame,
    destination: str,
    prefix: str = BRONZE,
    folders: Sequence[str] = (RESULTS_FOLDER,),
    staging_root: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Upload the pending files in ``folders`` (non-recursively) to ``<destination>/<prefix>/<series_id>/``.

    ``writes`` is either a write log that includes file content, or a file listing of ``staging_root``.
    Uploads are recorded in the ledger under ``run_id``, which defaults to the highest recorded run plus one.
    Returns one receipt per file, also saved as the ``publish_receipts`` report. A file whose receipt has an
    ``error`` stays pending and does not block the others.
    """
    if not destination:
        raise ValueError("Name the destination root to publish to")
    ledger = lake.table(STAGING, PUBLISHED_FILES)
    if run_id is None:
        run_id = (
            1 + (ledger.read().agg(F.max("run")).first()[0] or 0)
            if ledger.exists()
            else 1
        )

    with Scratch(lake.spark, "publish") as scratch:
        staged = writes.filter(F.col("folder").isin(*folders))
        pending = scratch.pin(find_pending_files(lake, staged, destination, prefix))
        log.info("%d files are waiting in %s", pending.count(), ", ".join(folders))
        uploads = (
            read_listed_files(pending, staging_root)
            if staging_root
            else with_content(pending, staged)
        )
        receipts = lake.report(
            PUBLISH_RECEIPTS,
            put_objects(uploads.select("*", *fingerprint_columns()), destination),
        )

    run_metadata = {
        "run": F.lit(run_id),
        "destination": F.lit(filesystem.qualify(lake.spark, destination)),
    }
    ledger_entries = (
        receipts.filter("error IS NULL")
        .withColumns(run_metadata)
        .select(*ledger.layout.schema.names)
    )
    copied_count, failed_count = receipts.agg(
        F.count_if(F.col("error").isNull()), F.count("error")
    ).first()
    if copied_count:
        ledger.append(ledger_entries)
    if failed_count:
        log.error(
            "%d files could not be copied and stay staged; see the report %s",
            failed_count,
            PUBLISH_RECEIPTS,
        )
    return receipts


def find_pending_files(
    lake: Lake, writes: DataFrame, destination: str, prefix: str = BRONZE
) -> DataFrame:
    """Return the metadata of each file's latest write, unless that write or a newer one is already published."""
    published = published_files(lake, destination, around=writes).select(
        *FILE_KEY, "object_key", write_order().alias("held")
    )
    return (
        get_latest_write_metadata(writes)
        .withColumn("object_key", object_key(prefix))
        .join(published, [*FILE_KEY, "object_key"], "left")
        .filter(F.col("held").isNull() | (write_order() > F.col("held")))
        .withColumn("replaced_file_id", F.col("held.file_id"))
        .drop("held")
    )


def published_files(
    lake: Lake, destination: str, around: DataFrame | None = None
) -> DataFrame:
    """Return each published file with its source write, reading only the buckets matching ``around`` if given."""
    ledger = lake.table(STAGING, PUBLISHED_FILES)
    ledger_entries = ledger.read() if around is None else ledger.read_around(around)
    files = ledger_entries.filter(
        F.col("destination") == filesystem.qualify(lake.spark, destination)
    ).groupBy(*FILE_KEY, "object_key")
    return files.agg(F.max(write_order()).alias("last")).select(
        *FILE_KEY, "object_key", "last.*"
    )


def locate_files(
    lake: Lake, writes: DataFrame, destination: str, prefix: str = BRONZE
) -> DataFrame:
    """Return each file's location after a run, with the size and hash of the content at that location."""
    pending = find_pending_files(lake, writes, destination, prefix)
    published = get_objects(
        published_files(lake, destination).join(pending, FILE_KEY, "left_anti"),
        destination,
    )
    staged = with_content(pending, writes).withColumn(
        "object_key", F.lit(None).cast("string")
    )
    columns = [
        *FILE_KEY,
        F.col("object_key").isNotNull().alias("published"),
        "object_key",
        *fingerprint_columns(),
    ]
    return published.select(*columns).union(staged.select(*columns))
