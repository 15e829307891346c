"""Helpers for cleaning column names and values from the source feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The feed's tyre compounds (trimmed and upper-cased) and its placeholders for an unknown compound.
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
COMPOUNDS = (*DRY_COMPOUNDS, "INTERMEDIATE", "WET")
UNKNOWN_COMPOUNDS = ("", "NAN", "UNKNOWN")


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names to match the lake, since writers vary between ``Mode``, ``mode`` and ``MODE``."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the ``schema`` columns in order, filling missing ones with null, followed by any extra columns."""
    existing_cols = df.columns
    schema_exprs = [
        (
            quoted(field.name)
            if field.name in existing_cols
            else f"NULL::{field.dataType.simpleString()} AS {quoted(field.name)}"
        )
        for field in schema
    ]
    return df.selectExpr(
        *schema_exprs,
        *(quoted(name) for name in existing_cols if name not in schema.names),
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums and means."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def venue(location_col: str = "location") -> Column:
    """Trim and lowercase a location, since the schedule's casing and spacing are inconsistent."""
    return F.lower(F.trim(location_col))


def normalize_compound(compound_col: str = "compound") -> Column:
    """Trim and uppercase a tyre compound name."""
    return F.upper(F.trim(compound_col))


def compound_or_null(compound_col: str = "compound") -> Column:
    """Return the normalized compound, or null if the feed sent a placeholder."""
    normalized = normalize_compound(compound_col)
    return F.when(~normalized.isin(*UNKNOWN_COMPOUNDS), normalized)
