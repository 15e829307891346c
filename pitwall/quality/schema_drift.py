"""Detect schema drift across staged session files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.file_names import is_session_file
from pitwall.operators.staged_files import get_latest_writes
from pitwall.sources.scratch import pinned
from pitwall.sources.session_files import describe_files

REPORTED_KINDS = ("integer", "float", "string", "timestamp_ns", "timestamp_us")


def column_drift(file_writes: DataFrame) -> DataFrame:
    """Count readable files and column name case variants per folder, column and data type.

    Files are grouped by schema, so every step after decoding processes very little data.
    """
    file_metadata = describe_files(
        get_latest_writes(file_writes.filter(is_session_file())).select(
            "folder", "content"
        )
    )
    schema_counts = pinned(
        file_metadata.filter("columns IS NOT NULL")
        .groupBy("folder", "columns")
        .count(),
        "file-layouts",
    )
    files_per_folder = schema_counts.groupBy("folder").agg(
        F.sum("count").alias("files_in_folder")
    )

    # A file with several case variants of the same column is counted only once.
    column_key = ["folder", "column_name"]
    type_category = F.when(
        F.col("kind").isin(*REPORTED_KINDS), F.col("kind")
    ).otherwise("other")
    exploded_columns = schema_counts.select("*", F.inline("columns")).withColumns(
        {"column_name": F.lower("name"), "kind": type_category}
    )
    files_per_type = _count_files(exploded_columns, [*column_key, "kind"], "files")
    files_per_column = _count_files(exploded_columns, column_key, "files_with")
    variant_counts = exploded_columns.groupBy(*column_key, "kind").agg(
        F.count_distinct("name").alias("spellings")
    )
    return (
        files_per_type.join(variant_counts, [*column_key, "kind"])
        .join(files_per_column, column_key)
        .join(files_per_folder, "folder")
        .select(
            *column_key,
            "kind",
            "files",
            "spellings",
            (F.col("files_in_folder") - F.col("files_with")).alias("files_without"),
            (F.count("*").over(Window.partitionBy(*column_key)) > 1).alias(
                "type_conflict"
            ),
        )
    )


def _count_files(
    exploded_columns: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    return (
        exploded_columns.select(*keys, "columns", "count")
        .distinct()
        .groupBy(*keys)
        .agg(F.sum("count").alias(output_col))
    )
