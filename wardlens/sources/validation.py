"""Schema and row-level validation for input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NullType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# A record needs a patient ID and a start time to be assigned to a stay, day or period.
REQUIRED_COLUMNS = ("project_id", "start_datetime")

REASON = "rejection_reason"

_COMPATIBLE_TYPES = (IntegralType, (TimestampNTZType, TimestampType))


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has an incompatible type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    is_same_family = any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _COMPATIBLE_TYPES
    )
    return is_same_family or actual in (expected, NullType())


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast columns to match ``schema``, or raise a ``SchemaError`` listing every mismatch."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{name} is missing" for name in schema.names if name not in actual_types
    ] + [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if field.name in actual_types
        and not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    casts = {
        f.name: F.col(f.name).cast(f.dataType)
        for f in schema
        if actual_types[f.name] != f.dataType
    }
    return df.withColumns(casts).select(schema.names)


def _present_required_columns(df: DataFrame, required_cols: Sequence[str]) -> list[str]:
    return [name for name in required_cols if name in df.columns]


def is_complete(required_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that is true when every required column is non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in required_cols))


def missing_reason(required_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a rejection reason naming the first null required column, or null for a complete row."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing {name}") for name in required_cols)
    )


def filter_valid_rows(
    df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the rows with no nulls in the required columns present in ``df``."""
    return df.where(is_complete(_present_required_columns(df, required_cols)))


def filter_rejected_rows(
    df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the rows that :func:`filter_valid_rows` drops, each with its ``rejection_reason``."""
    required_cols = _present_required_columns(df, required_cols)
    return df.where(~is_complete(required_cols)).withColumn(
        REASON, missing_reason(required_cols)
    )
