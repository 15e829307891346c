"""Type widening for columns whose stored and incoming types differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from pitwall.functions.cleaning import quoted
from pitwall.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP

# A double represents every integer up to this magnitude exactly.
MAX_EXACT_DOUBLE = 2**53


def widen_type(stored_df: DataFrame, incoming_df: DataFrame, column: str) -> DataType:
    """Return the narrowest type that holds the column's values in both DataFrames, falling back to string."""
    dtypes = [df.schema[column].dataType for df in (stored_df, incoming_df)]
    if incoming_df.filter(F.col(quoted(column)).isNotNull()).isEmpty():
        return dtypes[0]
    if stored_df.filter(F.col(quoted(column)).isNotNull()).isEmpty():
        return dtypes[1]
    integral_dfs = [
        df
        for df, dtype in zip((stored_df, incoming_df), dtypes)
        if isinstance(dtype, IntegralType)
    ]
    if len(integral_dfs) == 2:
        return BIGINT
    if all(
        isinstance(dtype, (IntegralType, FloatType, DoubleType)) for dtype in dtypes
    ):
        outside_exact_range = ~F.col(quoted(column)).between(
            -MAX_EXACT_DOUBLE, MAX_EXACT_DOUBLE
        )
        return (
            DOUBLE
            if all(df.filter(outside_exact_range).isEmpty() for df in integral_dfs)
            else STRING
        )
    return TIMESTAMP if set(dtypes) == {DATE, TIMESTAMP} else STRING


def cast_columns(df: DataFrame, column_types: dict[str, DataType]) -> DataFrame:
    return df.withColumns(
        {name: F.col(quoted(name)).cast(dtype) for name, dtype in column_types.items()}
    )
