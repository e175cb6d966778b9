"""Exact quartiles and the Wilcoxon rank-sum test, computed from cumulative counts per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.probability import exact_rank_sum_tail, two_sided_normal_tail
from wardlens.operators.ordered import OrderedGroups, group_sum, running_sum
from wardlens.stats.counts import PERIODS

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# The exact distribution is used when both samples are smaller than this and there are no ties.
EXACT_SAMPLE_LIMIT = 50


def compare_values(
    counts_df: DataFrame, keys: Sequence[str], *, bounded: bool = False
) -> DataFrame:
    """Summarise ``value`` in both periods and run a rank-sum test, returning one row per key.

    ``counts_df`` has one row per key and ``value``, with ``n_before`` and ``n_after``; missing values are
    counted under a null value. The result has the structs ``before`` and ``after`` (``n``, ``n_total``,
    ``n_missing`` and linearly interpolated quartiles), the U ``statistic`` of the earlier sample, the
    ``method`` and the two-sided ``p_value``. The last three are null if a period is empty or all values
    are equal.

    Groups are split across tasks unless ``bounded`` indicates that they are small. When ``bounded`` is
    false, ``counts_df`` is scanned more than once and should be materialized.
    """
    if bounded:
        ordered_groups = OrderedGroups.bounded(counts_df, keys, ["value"])
    else:
        ordered_groups = OrderedGroups.split(counts_df, keys, ["value"])
    cumulative_counts = {
        f"through_{period}": running_sum(_non_null_count(period)) for period in PERIODS
    }
    sample_sizes = {
        f"size_{period}": group_sum(_non_null_count(period)) for period in PERIODS
    }
    cumulative_df = ordered_groups.scan(**cumulative_counts, **sample_sizes).rows

    tie_size = (_non_null_count("before") + _non_null_count("after")).cast("double")
    n_pooled = F.col("size_before") + F.col("size_after")
    summary_df = cumulative_df.groupBy(*keys).agg(
        *(_describe(period).alias(period) for period in PERIODS),
        F.sum(
            _non_null_count("before")
            * (F.col("through_after") - _non_null_count("after") / 2)
        ).alias("_u"),
        # Equals N^3 - sum(t^3) over the tie sizes t, rearranged to avoid catastrophic cancellation.
        F.sum(tie_size * (n_pooled - tie_size) * (n_pooled + tie_size)).alias(
            "_spread"
        ),
        F.count("value").alias("_values"),
    )
    return _with_rank_sum_test(summary_df).drop("_u", "_spread", "_values")


def _non_null_count(period: str) -> Column:
    return F.when(F.col("value").isNotNull(), F.col(f"n_{period}")).otherwise(0)


def _describe(period: str) -> Column:
    n_non_null = F.sum(_non_null_count(period))
    n_total = F.sum(f"n_{period}")

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col(f"through_{period}") > index, F.col("value")))

    def quantile(probability: float) -> Column:
        position = (F.col(f"size_{period}") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return F.when(
            n_non_null > 0,
            lower + (upper - lower) * F.max(position - F.floor(position)),
        )

    return F.struct(
        n_non_null.alias("n"),
        n_total.alias("n_total"),
        (n_total - n_non_null).alias("n_missing"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
    )


def _with_rank_sum_test(summary_df: DataFrame) -> DataFrame:
    n1 = F.col("before.n").cast("double")
    n2 = F.col("after.n").cast("double")
    u = F.col("_u")
    n_pooled = n1 + n2
    is_testable = (n1 > 0) & (n2 > 0) & (F.col("_values") > 1)
    is_exact = (F.greatest(n1, n2) < EXACT_SAMPLE_LIMIT) & (
        F.col("_values") == n_pooled
    )
    u_deviation = u - n1 * n2 / 2
    variance = n1 * n2 / 12 * F.col("_spread") / (n_pooled * (n_pooled - 1))
    z = (u_deviation - F.signum(u_deviation) / 2) / F.sqrt(variance)
    p_value = F.when(is_exact, exact_rank_sum_tail(n1, n2, u)).otherwise(
        two_sided_normal_tail(z)
    )
    return summary_df.withColumns(
        {
            "statistic": F.when(is_testable, u),
            "method": F.when(
                is_testable, F.when(is_exact, "exact").otherwise("normal")
            ),
            "p_value": F.when(is_testable, p_value),
        }
    )
