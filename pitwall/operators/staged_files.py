"""Derive the current state of the staging folders from their write log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.file_names import is_session_file, parse_session_file_name
from pitwall.operators.joins import look_up
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.schemas import FILE_KEY


def write_order(*payload: Column) -> Column:
    """Return a sort key that orders a file's writes by ``modified_at``, breaking ties by ``file_id``."""
    return F.struct("modified_at", "file_id", *payload)


def get_latest_write_metadata(writes: DataFrame) -> DataFrame:
    """Return the timestamp and ID of each file's latest write, without reading its content."""
    return (
        writes.groupBy(*FILE_KEY)
        .agg(F.max(write_order()).alias("last"))
        .select(*FILE_KEY, "last.*")
    )


def with_content(selected_writes: DataFrame, writes: DataFrame) -> DataFrame:
    """Join the ``content`` column onto ``selected_writes``."""
    return selected_writes.join(writes.select("file_id", "content"), "file_id")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return each file's latest write, evenly partitioned for decoding. The content is shuffled only once."""
    return repartition_by_keys(writes, "file_id").join(
        get_latest_write_metadata(writes).select("file_id").hint("shuffle_hash"),
        "file_id",
    )


def build_file_inventory(writes: DataFrame) -> DataFrame:
    """Return one row per staged file, with its size, write count and the session parsed from its name."""
    files = writes.groupBy(*FILE_KEY).agg(
        F.max(
            write_order(F.length("content").cast("bigint").alias("size_bytes"))
        ).alias("newest"),
        F.count("*").alias("writes"),
    )
    folder_key = ["series_id", "folder"]
    folder_counts = writes.groupBy(*folder_key).agg(
        F.count_distinct("file_name").alias("files_in_folder")
    )
    return look_up(files, folder_counts, folder_key).select(
        *FILE_KEY,
        "newest.size_bytes",
        "newest.modified_at",
        "writes",
        is_session_file().alias("is_session"),
        *(column.alias(name) for name, column in parse_session_file_name().items()),
        "files_in_folder",
    )


def fingerprint_columns() -> list[Column]:
    """Return the ``size_bytes`` and ``sha256`` expressions for the ``content`` column."""
    return [
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    ]
