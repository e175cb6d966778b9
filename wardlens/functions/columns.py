"""Helpers for naming and labelling columns."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning expressions unchanged."""
    return F.col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Build an array or map literal. The value is sent in one JVM call, whereas ``F.lit`` makes one per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than or equal to ``value``, using binary search."""
    highest_bit = F.floor(F.log2(F.array_size(sorted_array) + 1)).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)


def with_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Attach display labels as column metadata, which is saved with the table and shown in summaries."""
    labelled_columns = {
        name: F.col(name).alias(name, metadata={"label": label})
        for name, label in labels.items()
    }
    return df.select([labelled_columns.get(name, name) for name in df.columns])


def get_column_label(df: DataFrame, column: str) -> str:
    """Return a column's display label, falling back to its name."""
    return df.schema[column].metadata.get("label", column)
