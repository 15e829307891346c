"""Copy files from within Spark tasks, preserving their exact contents and names.

Spark's writers generate their own file names, and its ``binaryFile`` source skips hidden and empty
files, so neither can publish an exact copy of a staging folder. These tasks use Arrow's file
systems (local, HDFS, S3, GCS, Azure), which read credentials from the executor's environment.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.file_names import LAPS_FOLDER, RESULTS_FOLDER
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.schemas import BINARY, FILE_KEY, FILE_WRITES, STRING, struct
from pitwall.session import setting
from pitwall.sources import filesystem

# File systems that expose partially written files and require folders to be created explicitly.
_HIERARCHICAL_FILESYSTEMS = ("local", "hdfs")
# Soft limit: a batch is flushed after the file that makes it reach or exceed this size.
_BYTES_PER_BATCH = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the Arrow batch size, so Python workers don't buffer several batches of thousands of files."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BYTES_PER_BATCH
    )


def put_objects(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``<root>/<object_key>``, overwriting any existing file.

    Returns the other columns and ``error``, which is null on success; one failure does not stop the
    rest. Writes run lazily when the result is evaluated and are idempotent, so task retries are safe.
    """
    uri = filesystem.qualify(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = _open_store(uri)
        for batch in batches:
            objects = zip(batch["object_key"].to_pylist(), batch["content"])
            errors = [
                _try_put(store, base_path, key, content.as_buffer())
                for key, content in objects
            ]
            yield batch.drop_columns("content").append_column(
                "error", pa.array(errors, pa.string())
            )

    return files_df.mapInArrow(
        write_partition, struct(files_df.drop("content").schema, error=STRING)
    )


def get_objects(
    keys_df: DataFrame, root: str, key_column: str = "object_key"
) -> DataFrame:
    """Read the file at ``<root>/<key>`` into ``content`` for each key in ``key_column``. A missing file fails the job."""
    uri = filesystem.qualify(keys_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = _open_store(uri)
        for batch in batches:
            offset = 0
            for contents in _read_in_chunks(
                store, [f"{base_path}/{key}" for key in batch[key_column].to_pylist()]
            ):
                yield batch.slice(offset, len(contents)).append_column(
                    "content", pa.array(contents, pa.binary())
                )
                offset += len(contents)

    return repartition_by_keys(keys_df, key_column).mapInArrow(
        read_partition, struct(keys_df.schema, content=BINARY)
    )


def read_staging_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the staged files under ``root`` and read their contents."""
    return read_listed_files(list_staging_folders(spark, root), root).select(
        *FILE_WRITES.names
    )


def read_listed_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add ``content`` to a subset of the files that ``list_staging_folders`` found under ``root``."""
    return get_objects(
        files_df.withColumn("source", F.concat_ws("/", *FILE_KEY)), root, "source"
    ).drop("source")


def find_files_missing_columns(df: DataFrame, required_columns: list[str]) -> DataFrame:
    """Return each input ``file`` of ``df`` whose Parquet footer lacks required columns, listing them in ``absent``."""

    def check_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing_columns = []
            for store, path in map(_open_store, batch["file"].to_pylist()):
                file_columns = {
                    name.lower()
                    for name in pq.read_schema(path, filesystem=store).names
                }
                missing_columns.append(
                    ", ".join(
                        name for name in required_columns if name not in file_columns
                    )
                )
            yield batch.append_column("absent", pa.array(missing_columns, pa.string()))

    files_df = df.sparkSession.createDataFrame(
        pa.table({"file": pa.array(df.inputFiles(), pa.string())})
    )
    return files_df.mapInArrow(
        check_partition, struct(file=STRING, absent=STRING)
    ).filter("absent <> ''")


def list_staging_folders(
    spark: SparkSession,
    root: str,
    folders: tuple[str, ...] = (RESULTS_FOLDER, LAPS_FOLDER),
) -> DataFrame:
    """List the files in each ``<root>/<series_id>/<folder>`` as ``FILE_WRITES`` rows without ``content``.

    The listing is non-recursive and includes hidden and empty files. Series folders are listed in parallel.
    """
    root_entries_df = _list_folders(
        spark.range(1, numPartitions=1).select(F.lit("").alias("parent")), root
    )
    folders_df = (
        root_entries_df.filter(~F.col("is_file"))
        .select(
            F.col("name").try_cast("bigint").alias("series_id"),
            "name",
            F.explode(F.lit(list(folders))),
        )
        .select(
            "series_id",
            F.col("col").alias("folder"),
            F.concat_ws("/", "name", "col").alias("parent"),
        )
        .filter("string(series_id) = split(parent, '/')[0]")
    )
    files_df = (
        _list_folders(repartition_by_keys(folders_df, "parent"), root)
        .filter("is_file")
        .withColumnRenamed("name", "file_name")
    )
    return files_df.select(
        F.xxhash64(*FILE_KEY, "modified_at").alias("file_id"), *FILE_KEY, "modified_at"
    )


def _list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """Expand each input row into one row per entry in ``<root>/<parent>``."""
    uri = filesystem.qualify(folders_df.sparkSession, root)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base_path = _open_store(uri)
        for batch in batches:
            for row_index, parent in enumerate(batch["parent"].to_pylist()):
                entries = store.get_file_info(
                    fs.FileSelector(f"{base_path}/{parent}", allow_not_found=True)
                )
                mtimes_us = [(entry.mtime_ns or 0) // 1000 for entry in entries]
                yield (
                    batch.take(pa.array([row_index] * len(entries), pa.int64()))
                    .append_column(
                        "name",
                        pa.array([entry.base_name for entry in entries], pa.string()),
                    )
                    .append_column(
                        "is_file",
                        pa.array([entry.is_file for entry in entries], pa.bool_()),
                    )
                    .append_column(
                        "modified_at", pa.array(mtimes_us, pa.timestamp("us"))
                    )
                )

    schema = struct(folders_df.schema).add("name", "string").add("is_file", "boolean")
    return folders_df.mapInArrow(
        list_partition, schema.add("modified_at", "timestamp_ntz")
    )


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _read_in_chunks(
    store: fs.FileSystem, paths: list[str], target_bytes: int = _BYTES_PER_BATCH
) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for path in paths:
        with store.open_input_stream(path, compression=None) as source:
            chunk.append(source.read())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _try_put(
    store: fs.FileSystem, base_path: str, key: str, content: pa.Buffer
) -> str | None:
    if {"", ".", ".."} & set(key.split("/")):
        return "the name does not stay inside its destination folder"
    try:
        _put_atomic(store, f"{base_path}/{key}", content)
    except (OSError, pa.ArrowException) as error:
        return f"{type(error).__name__}: {error}"
    return None


def _put_atomic(store: fs.FileSystem, path: str, content: pa.Buffer) -> None:
    """Write a file atomically, so readers never see a partial write."""
    if store.type_name not in _HIERARCHICAL_FILESYSTEMS:
        _write(store, path, content)
        return
    folder = posixpath.dirname(path)
    store.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    try:
        _write(store, temp_path, content)
        store.move(temp_path, path)
    except (OSError, pa.ArrowException):
        with suppress(OSError):
            store.delete_file(temp_path)
        raise


def _write(store: fs.FileSystem, path: str, content: pa.Buffer) -> None:
    with store.open_output_stream(path, compression=None) as sink:
        sink.write(content)
