"""Detect and exclude corrupt landed files to prevent partial reads.

With ``ignoreCorruptFiles``, Spark returns a file's rows up to the point of corruption, and only detects
corruption in the columns and row groups it reads. A job could therefore select a session by its keys and
then read few or none of its rows. To prevent this, each file is fully decoded once, before any filtering,
and is excluded unless the decoded row count matches the count in its Parquet footer.
"""

from __future__ import annotations

import logging
import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.cleaning import quoted
from pitwall.schemas import LANDED_FILE
from pitwall.sources import filesystem
from pitwall.sources.lake import CHECKED_LAP_FILES, STAGING, Lake
from pitwall.sources.session_files import describe_files

log = logging.getLogger(__name__)

CORRUPT_LAP_FILES = "damaged_lap_files"

_FILE_VERSION_KEY = [LANDED_FILE, "size_bytes", "modified_ms"]
# An empty Parquet file contains only a footer, so larger files are not opened to check whether they are empty.
_MAX_FOOTER_BYTES = 64 << 20


def filter_readable_laps(landed_df: DataFrame, lake: Lake | None = None) -> DataFrame:
    """Return the rows of ``landed_df`` whose source files are fully readable."""
    return exclude_corrupt_files(
        landed_df, F.col("_metadata.file_path"), damaged_lap_files(landed_df, lake)
    )


def damaged_lap_files(landed_df: DataFrame, lake: Lake | None = None) -> dict[str, str]:
    """Map each corrupt input file of ``landed_df`` to an error message.

    If ``lake`` is given, validation results are cached there so that only new or modified files are decoded,
    and the ``damaged_lap_files`` report is written. Only per-file metadata is collected to the Spark driver,
    which has already listed the files.
    """
    spark = landed_df.sparkSession
    files = {_normalise_uri(uri) for uri in landed_df.inputFiles()}
    if lake is None:
        corrupt_files = _problems(spark, files, landed_df.schema)
    else:
        corrupt_files = (
            _check_files_cached(lake, files, landed_df.schema) if files else {}
        )
        lake.report(CORRUPT_LAP_FILES, _errors_to_dataframe(spark, corrupt_files))
    if corrupt_files:
        log.warning(
            "%d lap files cannot be read in full and are left out, such as %s",
            len(corrupt_files),
            min(corrupt_files),
        )
    return corrupt_files


def exclude_corrupt_files(
    rows: DataFrame, file: Column, corrupt_files: dict[str, str]
) -> DataFrame:
    """Filter out rows whose ``file`` is in ``corrupt_files``."""
    return (
        rows.filter(~F.regexp_replace(file, r"^(\w+):///", "$1:/").isin(*corrupt_files))
        if corrupt_files
        else rows
    )


def _check_files_cached(
    lake: Lake, files: set[str], schema: StructType
) -> dict[str, str]:
    cache_table = lake.table(STAGING, CHECKED_LAP_FILES)
    listing = _read_binary_files(lake.spark, files).select(
        "_metadata.file_path", "length", F.unix_millis("modificationTime")
    )
    versions = {
        (_normalise_uri(uri), size, modified_ms)
        for uri, size, modified_ms in listing.collect()
    }
    cached_rows = (
        cache_table.read().select(*_FILE_VERSION_KEY, "problem").collect()
        if cache_table.exists()
        else []
    )
    cached_results = {row[0]: row.problem for row in cached_rows if row[:3] in versions}

    new_problems = _problems(lake.spark, files - cached_results.keys(), schema)
    if new_rows := [
        (*version, new_problems.get(version[0]))
        for version in versions
        if version[0] not in cached_results
    ]:
        cache_table.append(
            lake.spark.createDataFrame(
                pa.table(list(zip(*new_rows)), [*_FILE_VERSION_KEY, "problem"]),
                cache_table.layout.schema,
            )
        )
    return {
        file: problem
        for file, problem in {**cached_results, **new_problems}.items()
        if problem
    }


def _problems(
    spark: SparkSession, files: set[str], schema: StructType
) -> dict[str, str]:
    if not files:
        return {}
    df = (
        spark.read.schema(schema)
        .option("ignoreCorruptFiles", True)
        .parquet(*_to_escaped_paths(files))
    )
    by_file = df.groupBy("_metadata.file_path")
    # A plain count uses only footer metadata. Counting each column's values forces a full decode.
    footer_counts = {
        _normalise_uri(uri): count for uri, count in by_file.count().collect()
    }
    non_null_counts = F.array(*(F.count(quoted(name)) for name in schema.names))
    decoded_counts = {
        _normalise_uri(uri): count
        for uri, count, _ in by_file.agg(
            F.count("*"), F.hash(non_null_counts)
        ).collect()
    }

    problems = {
        file: f"only {decoded_counts.get(file, 0)} of {count} rows can be read"
        for file, count in footer_counts.items()
        if decoded_counts.get(file) != count
    }
    if files_without_rows := files - footer_counts.keys():
        small_files = _read_binary_files(spark, files_without_rows).filter(
            F.col("length") <= _MAX_FOOTER_BYTES
        )
        empty_files = (
            describe_files(small_files.select("_metadata.file_path", "content"))
            .filter("file_rows = 0")
            .collect()
        )
        problems |= dict.fromkeys(
            files_without_rows - {_normalise_uri(row.file_path) for row in empty_files},
            "not a readable Parquet file",
        )
    return problems


def _read_binary_files(spark: SparkSession, files: set[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(_to_escaped_paths(files))


def _to_escaped_paths(files: set[str]) -> list[str]:
    return [filesystem.escape_glob(unquote(uri)) for uri in sorted(files)]


def _normalise_uri(uri: str) -> str:
    """Normalise ``scheme:///`` to ``scheme:/``, since Spark uses both forms for URIs without a host."""
    return re.sub(r"^(\w+):///", r"\1:/", uri)


def _errors_to_dataframe(spark: SparkSession, problems: dict[str, str]) -> DataFrame:
    columns = [
        pa.array(column, pa.string()) for column in (problems.keys(), problems.values())
    ]
    return spark.createDataFrame(pa.table(columns, [LANDED_FILE, "problem"]))
