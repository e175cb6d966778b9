"""Build the frequency table shared by all statistics and reshape their results to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column

CONTINUOUS = "continuous"
CATEGORICAL = "categorical"
DICHOTOMOUS = "dichotomous"

# A numeric variable with fewer distinct values than this is better summarised as categorical.
MIN_CONTINUOUS_VALUES = 10

PERIODS = ("before", "after")


def count_by_period(
    df: DataFrame, keys: Sequence[ColumnOrName], is_after: ColumnOrName
) -> DataFrame:
    """Count rows per key as ``n_before`` and ``n_after``. Rows with a null ``is_after`` are excluded from both."""
    is_after = as_column(is_after)
    return df.groupBy(*keys).agg(
        F.count_if(~is_after).alias("n_before"), F.count_if(is_after).alias("n_after")
    )


def reaggregate_counts(counts_df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Roll up a frequency table to coarser grouping keys."""
    return counts_df.groupBy(*keys).agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )


def unpivot_periods(df: DataFrame, labels: tuple[str, str]) -> DataFrame:
    """Unpivot the ``before`` and ``after`` structs into two rows, labelled by a ``period`` column."""
    period_structs = [
        F.col(period).withField("period", F.lit(label))
        for period, label in zip(PERIODS, labels)
    ]
    return df.select("*", F.inline(F.array(*period_structs))).drop(*PERIODS)
