"""Pooling, ranking and ordering the levels of a categorical column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column
from wardlens.operators.joins import LookupTable
from wardlens.settings import OTHER_LEVEL

# Maximum number of levels to inline in an isin() predicate; larger sets use a join.
MAX_LISTED_LEVELS = 500


def top_k_with_ties(
    df: DataFrame,
    k: int,
    by: ColumnOrName,
    keys: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group in descending order of ``by``, including ties, with their rank.

    Spark applies the limit within each task before the shuffle, which reduces the data shuffled per group.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(by))
    return df.withColumn(rank, F.rank().over(rank_window)).where(F.col(rank) <= k)


def lump_other_levels(
    df: DataFrame, column: str, kept: DataFrame, other_label: str = OTHER_LEVEL
) -> DataFrame:
    """Replace values of ``column`` that are not among the distinct levels in ``kept`` with ``other_label``.

    Null is treated as a regular value. Categorical columns have low cardinality and many rows per level, so
    a short list of levels is inlined to avoid shuffling ``df`` on a heavily skewed column.
    """
    value = F.col(column)
    levels = [row[0] for row in kept.select(column).take(MAX_LISTED_LEVELS + 1)]
    if len(levels) > MAX_LISTED_LEVELS:
        flagged_df = LookupTable(
            kept.select(column, F.lit(True).alias("_kept")), [column]
        ).join_to(df)
        return flagged_df.withColumn(
            column, F.when(F.col("_kept"), value).otherwise(other_label)
        ).drop("_kept")
    is_retained = value.isin(sorted(level for level in levels if level is not None))
    if None in levels:
        is_retained |= value.isNull()
    return df.withColumn(column, F.when(is_retained, value).otherwise(other_label))


def find_common_levels(
    df: DataFrame,
    column: str,
    min_rows: int,
    *,
    weight: str | None = None,
    keep_missing: bool = True,
) -> DataFrame:
    """Return the levels that occur in at least ``min_rows`` rows. Null is included if and only if ``keep_missing``.

    For pre-aggregated input, ``weight`` names the column of row counts.
    """
    counts_df = df.groupBy(column).agg(
        (F.sum(weight) if weight else F.count("*")).alias("_rows")
    )
    is_retained = F.when(F.col(column).isNull(), keep_missing).otherwise(
        F.col("_rows") >= min_rows
    )
    return counts_df.where(is_retained).select(column)


def lump_rare(
    df: DataFrame,
    column: str,
    min_rows: int,
    *,
    weight: str | None = None,
    keep_missing: bool = True,
) -> DataFrame:
    """Pool all but the :func:`common_levels` as ``Other/missing``."""
    return lump_other_levels(
        df,
        column,
        find_common_levels(
            df, column, min_rows, weight=weight, keep_missing=keep_missing
        ),
    )


def lump_top_n(df: DataFrame, column: str, n: int) -> DataFrame:
    """Keep the ``n`` most frequent levels, including ties, and pool the rest. Null is ranked like any other level."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("_rows"))
    min_count = counts_df.orderBy(F.desc("_rows")).limit(n).agg(F.min("_rows")).scalar()
    return lump_other_levels(df, column, counts_df.where(F.col("_rows") >= min_count))


def display_order(level: ColumnOrName, last: str = OTHER_LEVEL) -> list[Column]:
    """Return sort keys that put null first, then the levels in code-point order, then ``last``."""
    level = as_column(level)
    return [level.eqNullSafe(last), level.asc_nulls_first()]
