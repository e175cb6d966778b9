"""Reshaping operators: spines for zero-filling, and pivots from levels to columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.columns import nested_literal
from wardlens.functions.text import NULL_MARKER, sentence_case, snake_case
from wardlens.operators.skew import repartition_by_row_count


def constant_table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small table of numbers and strings. Unlike ``createDataFrame``, reading it starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = nested_literal(
        [dict(zip(schema.names, row)) for row in rows],
        f"array<{schema.simpleString()}>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def cross_join_values(df: DataFrame, **values: Sequence) -> DataFrame:
    """Cross join ``df`` with short lists of literal values, one list per new column."""
    for name, column_values in values.items():
        df = df.withColumn(name, F.explode(F.lit(list(column_values))))
    return df


def combinations_table(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Build the Cartesian product of short lists of values, so reports can include rows with zero counts."""
    return cross_join_values(spark.range(1, numPartitions=1).drop("id"), **values)


def assign_unique_column_names(
    levels_df: DataFrame, prefix: Column, level_col: str
) -> DataFrame:
    """Assign each distinct level a unique snake-case ``column_name`` and a readable ``label``.

    Names are assigned in code-point order of the levels. On a collision, the first unused suffix of ``_2``,
    ``_3`` and so on is appended. This is usually the level's rank among those with the same base name, which only
    needs a sort. Ranked names can collide only within a family of names that differ just by numeric suffixes.
    Only families with such a collision are collected into an array and resolved sequentially.
    """

    def append_unique_name(used_names: Column, member: Column) -> Column:
        base = member["_base"]
        suffixes = F.sequence(F.lit(2), F.size(used_names) + 2)
        candidates = F.array_prepend(
            F.transform(suffixes, lambda suffix: F.concat_ws("_", base, suffix)), base
        )
        return F.array_append(used_names, F.array_except(candidates, used_names)[0])

    other_cols = [name for name in levels_df.columns if name != level_col]
    label_text = F.translate(F.substr("column_name", F.length(prefix) + 2), "_", " ")
    rank = F.row_number().over(
        Window.partitionBy("_family", "_base").orderBy(level_col)
    )
    has_no_collision = F.max("_claims").over(Window.partitionBy("_family")) == 1
    return (
        levels_df.withColumn(
            "_base",
            snake_case(
                F.concat_ws("_", prefix, F.coalesce(level_col, F.lit(NULL_MARKER)))
            ),
        )
        .withColumn("_family", F.regexp_replace("_base", "(_[0-9]+)+$", ""))
        .repartition("_family")
        .withColumn("_ranked", F.concat_ws("_", "_base", F.when(rank > 1, rank)))
        .withColumn(
            "_claims", F.count("*").over(Window.partitionBy("_family", "_ranked"))
        )
        .withColumn("_settled", F.when(has_no_collision, F.col("_ranked")))
        .withColumn("_base", F.coalesce("_settled", "_base"))
        .groupBy("_family", "_settled")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(level_col, "_base", *other_cols))
            ).alias("_member")
        )
        .withColumn(
            "column_name",
            F.aggregate("_member", F.array().cast("array<string>"), append_unique_name),
        )
        .select(F.inline(F.arrays_zip("_member", "column_name")))
        .select("_member.*", "column_name")
        .select(
            *levels_df.columns, "column_name", sentence_case(label_text).alias("label")
        )
    )


def get_pivot_columns(df: DataFrame, column: str, prefix: str) -> dict[str, str | None]:
    """Map a sanitized column name to each level in ``column``, sorted by name. These define the pivoted schema."""
    rows = (
        assign_unique_column_names(df.select(column).distinct(), F.lit(prefix), column)
        .drop("label")
        .collect()
    )
    return {
        row["column_name"]: row[column]
        for row in sorted(rows, key=lambda row: row["column_name"])
    }


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, str | None],
    agg_expr: Column,
    fill: int | None = None,
) -> DataFrame:
    """Pivot to one row per key and one named column of ``agg_expr`` per level, replacing nulls with ``fill``."""
    if not levels:
        return df.select(*keys).distinct()
    wide_df = (
        df.groupBy(*keys)
        .pivot(column, list(levels.values()))
        .agg(agg_expr)
        .toDF(*keys, *levels)
    )
    return wide_df if fill is None else wide_df.fillna(fill, list(levels))


def pivot_indicators(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    prefix: str,
    *,
    size: int | None = None,
) -> DataFrame:
    """Pivot to one 0/1 column per level in the data, indicating whether the key has a row with that level.

    For many keys with few rows each, pass the row count as ``size``. The rows are then shuffled once, while still
    narrow, and each task pivots a bounded number of them.
    """
    levels = get_pivot_columns(df, column, prefix)
    partitioned_df = df if size is None else repartition_by_row_count(df, keys, size)
    return pivot_wide(partitioned_df, keys, column, levels, F.max(F.lit(1)), fill=0)
