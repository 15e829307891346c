"""Read per-session Parquet files with schema drift.

Files from different sessions vary in column name casing, numeric types (integer or double) and
timestamp units, none of which Spark's Parquet reader can merge. The files are small, so Spark
distributes their raw bytes across tasks, where Arrow decodes them into a common schema.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DayTimeIntervalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.functions.cleaning import quoted
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    struct,
)
from pitwall.sources.widening import MAX_EXACT_DOUBLE

_READ_ERRORS = (pa.ArrowException, OSError, ValueError)
_ROWS_PER_BATCH = 20_000
_COLUMN_INFO_SCHEMA = struct(name=STRING, kind=STRING, beyond_double=BOOLEAN)

# Maps the kinds a column has across files to a common Spark type. Other combinations fall back to string.
_TYPE_BY_KINDS = (
    ({"integer"}, BIGINT),
    ({"integer", "float"}, DOUBLE),
    ({"boolean"}, BOOLEAN),
    ({"binary"}, BINARY),
    ({"date"}, DATE),
    ({"date", "timestamp_ms", "timestamp_us", "timestamp_ns"}, TIMESTAMP),
    ({"duration"}, DayTimeIntervalType()),
)


def describe_files(files_df: DataFrame, verify: bool = True) -> DataFrame:
    """Replace ``content`` with ``file_rows`` and ``columns``, which holds each column's ``name`` and ``kind``.

    Both are null for unreadable files. Without ``verify``, only footers are read, so corrupt data goes undetected.
    """
    metadata_schema = struct(columns=ArrayType(_COLUMN_INFO_SCHEMA), file_rows=BIGINT)
    arrow_schema = to_arrow_schema(metadata_schema)

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_infos = [
                _describe(content.as_buffer(), verify) for content in batch["content"]
            ]
            batch = batch.drop_columns("content")
            for field in arrow_schema:
                batch = batch.append_column(
                    field,
                    pa.array([info.get(field.name) for info in file_infos], field.type),
                )
            yield batch

    return files_df.mapInArrow(
        describe_partition, struct(files_df.drop("content").schema, metadata_schema)
    )


def common_schema(files_df: DataFrame) -> StructType:
    """Merge the schemas of all files, lowercasing column names and widening conflicting types."""
    columns_df = (
        describe_files(files_df.select("content"), verify=False)
        .select(F.inline("columns"))
        .groupBy(F.lower("name").alias("name"))
        .agg(F.collect_set(F.nullif("kind", F.lit("null"))), F.max("beyond_double"))
    )
    return struct(
        **{
            name: _resolve_common_type(set(kinds), exceeds_double)
            for name, kinds, exceeds_double in sorted(columns_df.collect())
        }
    )


def decode_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Decode each file into one row per record, replacing ``content`` with ``problem``, ``unfit`` and ``row``.

    ``row`` is a struct of ``schema``. Columns are matched case-insensitively, and missing ones are null.
    Values that cannot be cast are also null, and ``unfit`` lists the affected columns. An unreadable
    file produces a single row with the error message in ``problem``.
    """
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_metadata = batch.drop_columns("content")
            file_indices = []
            read_errors = []
            cast_failures = []
            row_arrays = []
            for file_index, content in enumerate(batch["content"]):
                read_error, file_cast_failures, rows = _decode(
                    content.as_buffer(), arrow_schema
                )
                file_indices += [file_index] * len(rows)
                read_errors += [read_error] * len(rows)
                cast_failures += file_cast_failures
                row_arrays.append(rows)
                if len(file_indices) >= _ROWS_PER_BATCH or file_index == len(batch) - 1:
                    yield (
                        file_metadata.take(pa.array(file_indices, pa.int64()))
                        .append_column("problem", pa.array(read_errors, pa.string()))
                        .append_column(
                            "unfit", pa.array(cast_failures, pa.list_(pa.string()))
                        )
                        .append_column("row", pa.concat_arrays(row_arrays))
                    )
                    file_indices = []
                    read_errors = []
                    cast_failures = []
                    row_arrays = []

    decoded_schema = struct(problem=STRING, unfit=ArrayType(STRING), row=schema)
    return files_df.mapInArrow(
        decode_partition, struct(files_df.drop("content").schema, decoded_schema)
    )


def encode_files(
    df: DataFrame, key_columns: list[str], column_mapping: Mapping[str, str]
) -> DataFrame:
    """Group by ``key_columns`` and return one row per group, with its rows serialized as Parquet in ``content``.

    ``column_mapping`` maps the columns to write to their names in the file. Duplicate rows are shuffled
    as a single row with a count and are only expanded by the task that builds the file.
    """
    columns = list(dict.fromkeys([*key_columns, *column_mapping]))
    schema = struct(df.select(*key_columns).schema, content=BINARY)
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, keyed_batches in groupby(
            _split_batches_by_key(batches, key_columns), itemgetter(0)
        ):
            group = pa.Table.from_batches([batch for _, batch in keyed_batches])
            content = _encode(
                group.select(list(column_mapping)).rename_columns(
                    list(column_mapping.values())
                ),
                group["_copies"],
            )
            yield pa.record_batch(
                [[value] for value in (*key, content)], schema=arrow_schema
            )

    counts_df = df.groupBy(*map(quoted, columns)).agg(F.count("*").alias("_copies"))
    return (
        repartition_by_keys(counts_df, *key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(encode_partition, schema)
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_columns: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at key boundaries. For small groups this is far cheaper than ``applyInArrow``."""
    for batch in filter(len, batches):
        key_changed = np.zeros(len(batch) - 1, bool)
        for name in key_columns:
            codes = (
                batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            key_changed |= codes[1:] != codes[:-1]
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            yield tuple(batch[name][start].as_py() for name in key_columns), batch[
                start:end
            ]


def _encode(table: pa.Table, repeat_counts: pa.ChunkedArray) -> bytes:
    end_offsets = pc.cumulative_sum(repeat_counts).to_numpy()
    sink = pa.BufferOutputStream()
    with pq.ParquetWriter(sink, table.schema) as writer:
        for start in range(0, end_offsets[-1], _ROWS_PER_BATCH):
            positions = np.arange(start, min(start + _ROWS_PER_BATCH, end_offsets[-1]))
            writer.write_table(
                table.take(end_offsets.searchsorted(positions, side="right"))
            )
    return sink.getvalue().to_pybytes()


def _resolve_common_type(kinds: set[str], exceeds_double: bool) -> DataType:
    common_type = next(
        (
            spark_type
            for supported_kinds, spark_type in _TYPE_BY_KINDS
            if kinds and kinds <= supported_kinds
        ),
        STRING,
    )
    return STRING if common_type == DOUBLE and exceeds_double else common_type


def _classify_arrow_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_dictionary(arrow_type):
        return _classify_arrow_type(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        return f"timestamp_{arrow_type.unit}"
    kind_matches = {
        "integer": pa.types.is_integer(arrow_type),
        "float": pa.types.is_floating(arrow_type),
        "string": arrow_type in (pa.string(), pa.large_string(), pa.string_view()),
        "binary": arrow_type in (pa.binary(), pa.large_binary()),
        "boolean": pa.types.is_boolean(arrow_type),
        "date": pa.types.is_date(arrow_type),
        "duration": pa.types.is_duration(arrow_type),
        "null": pa.types.is_null(arrow_type),
    }
    return next((kind for kind, matches in kind_matches.items() if matches), "other")


def _read_full_table(parquet_file: pq.ParquetFile) -> pa.Table:
    table = parquet_file.read(use_threads=False)
    if len(table) != parquet_file.metadata.num_rows:
        raise ValueError(
            f"{len(table)} of {parquet_file.metadata.num_rows} declared rows"
        )
    return table


def _describe(content: pa.Buffer, verify: bool) -> dict:
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        file_schema = (
            _read_full_table(parquet_file).schema
            if verify
            else parquet_file.schema_arrow
        )
        large_int_columns = _find_columns_exceeding_double(parquet_file.metadata)
    except _READ_ERRORS:
        return {}
    columns = [
        (field.name, _classify_arrow_type(field.type), field.name in large_int_columns)
        for field in file_schema
    ]
    return {"columns": columns, "file_rows": parquet_file.metadata.num_rows}


def _find_columns_exceeding_double(footer: pq.FileMetaData) -> set[str]:
    """Return the INT64 columns whose min/max statistics fall outside the exact integer range of a double."""
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    int64_indices = [
        index
        for index in range(footer.num_columns)
        if footer.schema.column(index).physical_type == "INT64"
    ]
    column_stats = (
        (chunk.path_in_schema, chunk.statistics)
        for row_group in row_groups
        for chunk in map(row_group.column, int64_indices)
    )
    return {
        name
        for name, stats in column_stats
        if stats
        and stats.has_min_max
        and max(abs(stats.min_raw), abs(stats.max_raw)) > MAX_EXACT_DOUBLE
    }


def _decode(
    content: pa.Buffer, arrow_schema: pa.Schema
) -> tuple[str | None, list[list[str] | None], pa.StructArray]:
    try:
        table = _read_full_table(pq.ParquetFile(pa.BufferReader(content)))
    except _READ_ERRORS as error:
        return f"unreadable: {error}", [None], pa.nulls(1, pa.struct(arrow_schema))
    source_columns = {
        name.lower(): column
        for name, column in reversed(list(zip(table.column_names, table.columns)))
    }
    columns, cast_failures = [], [None] * len(table)
    for field in arrow_schema:
        values = (
            source_columns[field.name].combine_chunks()
            if field.name in source_columns
            else pa.nulls(len(table))
        )
        cast_values, failed_indices = _cast_or_null(values, field.type)
        columns.append(cast_values)
        for row_index in failed_indices:
            cast_failures[row_index] = [*(cast_failures[row_index] or []), field.name]
    return (
        None,
        cast_failures,
        pa.StructArray.from_arrays(columns, fields=list(arrow_schema)),
    )


def _cast_or_null(
    values: pa.Array, target_type: pa.DataType
) -> tuple[pa.Array, list[int]]:
    """Return the cast values, with null where the cast fails, and the failing indices, found by bisection."""
    try:
        return _cast_lossless(values, target_type), []
    except _READ_ERRORS:
        if len(values) == 1:
            return pa.nulls(1, target_type), [0]
    middle = len(values) // 2
    (left, left_failures), (right, right_failures) = (
        _cast_or_null(half, target_type) for half in (values[:middle], values[middle:])
    )
    return pa.concat_arrays([left, right]), [
        *left_failures,
        *(middle + index for index in right_failures),
    ]


def _cast_lossless(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to ``target_type``, raising if a value does not fit. NaN becomes null, and nanoseconds may be truncated."""
    source_type = values.type
    if source_type == target_type:
        return values
    if values.null_count == len(values):
        return pa.nulls(len(values), target_type)
    if pa.types.is_floating(source_type):
        values = pc.if_else(pc.is_nan(values), None, values)
    elif pa.types.is_timestamp(source_type):
        values = pc.floor_temporal(
            values.cast(pa.timestamp(source_type.unit)), unit="microsecond"
        )
    elif pa.types.is_duration(source_type):
        values = values.cast(
            pa.duration("us" if pa.types.is_duration(target_type) else "ns"), safe=False
        )
    elif pa.types.is_nested(source_type) and pa.types.is_string(target_type):
        json_strings = [
            None if item is None else json.dumps(item, default=str)
            for item in values.to_pylist()
        ]
        return pa.array(json_strings, target_type)
    return values.cast(target_type)
