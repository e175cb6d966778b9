"""Column profiling: completeness and cardinality of each column in a table."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
)

from wardlens.operators.reshape import constant_table
from wardlens.stats.counts import (
    CATEGORICAL,
    CONTINUOUS,
    DICHOTOMOUS,
    MIN_CONTINUOUS_VALUES,
)


def profile_tables(
    tables: Mapping[str, DataFrame], identifiers: Collection[str] = ()
) -> DataFrame:
    """Return one row per table and column with ``n_rows``, ``n_missing``, the exact ``n_distinct`` and ``kind``.

    Null counts as one distinct value. ``kind`` is the column's statistical variable type; it is null for dates,
    times and ``identifiers``. Each table is scanned once.
    """
    counts = _count_values(_unpivot_tables(tables.values()))
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    column_metadata = [
        (
            position,
            table,
            field.name,
            None if field.name in identifiers else _kind_by_type(field.dataType),
        )
        for position, (table, field) in enumerate(columns)
    ]
    is_numeric = F.col("kind") == CONTINUOUS
    kind = (
        F.when(
            is_numeric & (F.col("values") == 2) & (F.col("zeros_and_ones") == 2),
            DICHOTOMOUS,
        )
        .when(is_numeric & (F.col("values") < MIN_CONTINUOUS_VALUES), CATEGORICAL)
        .otherwise(F.col("kind"))
    )
    metadata_schema = "position int, table_name string, column_name string, kind string"
    return (
        constant_table(counts.sparkSession, metadata_schema, column_metadata)
        .join(counts, "position", "left")
        .fillna(0)
        .select(
            "table_name",
            "column_name",
            "n_rows",
            "n_missing",
            "n_distinct",
            kind.alias("kind"),
        )
    )


def _unpivot_tables(tables: Collection[DataFrame]) -> DataFrame:
    """Unpivot to one row per cell, holding its value and its column's ``position`` across all tables.

    There is one value column per data type, which avoids casting values to strings.
    """
    dtypes = list(dict.fromkeys(field.dataType for df in tables for field in df.schema))
    positions = count()

    def build_cell_struct(field: StructField) -> Column:
        values = [
            F.col(field.name) if dtype == field.dataType else F.lit(None).cast(dtype)
            for dtype in dtypes
        ]
        value_cols = (
            value.alias(f"value_{index}") for index, value in enumerate(values)
        )
        return F.struct(F.lit(next(positions)).alias("position"), *value_cols)

    return reduce(
        DataFrame.union,
        (
            df.select(F.inline(F.array(*map(build_cell_struct, df.schema))))
            for df in tables
        ),
    )


def _count_values(cells: DataFrame) -> DataFrame:
    value_schema = cells.drop("position").schema
    is_missing = reduce(and_, (F.col(name).isNull() for name in value_schema.names))
    numeric_cols = [
        F.col(field.name)
        for field in value_schema
        if isinstance(field.dataType, NumericType)
    ]
    return (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_missing, F.col("count"))).alias("n_missing"),
            F.count("*").alias("n_distinct"),
            F.count_if(~is_missing).alias("values"),
            F.count_if(F.coalesce(*numeric_cols, F.lit(None)).isin(0, 1)).alias(
                "zeros_and_ones"
            ),
        )
    )


def _kind_by_type(data_type: DataType) -> str | None:
    kinds = {BooleanType: DICHOTOMOUS, StringType: CATEGORICAL, NumericType: CONTINUOUS}
    return next(
        (kind for base_type, kind in kinds.items() if isinstance(data_type, base_type)),
        None,
    )
