"""Compare Spark results with DuckDB's, or with each other, regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def open_database(data_dir: str | Path):
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} differs from {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        index = _first_mismatch_index(actual[name], expected[name])
        assert (
            index is None
        ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _to_sorted_table(rows) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else pa.table(rows)
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _first_mismatch_index(left: pa.ChunkedArray, right: pa.ChunkedArray) -> int | None:
    if pa.types.is_floating(left.type):
        is_close = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
        mismatches = np.flatnonzero(
            ~is_close | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        return int(mismatches[0]) if len(mismatches) else None
    if left.equals(right):
        return None
    return next(
        index
        for index, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist()))
        if a != b
    )
