"""Counts and percentages per level, and tests of independence between level and period.

The input is a frequency table with one row per key and ``level``, holding ``n_before`` and ``n_after``.
Missing values are counted under a null level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.probability import chi_square_tail
from wardlens.stats.counts import PERIODS

# The chi-square approximation is unreliable if any cell's expected count is below this threshold.
MIN_EXPECTED_COUNT = 5

# Contingency tables whose probabilities differ by less than this factor are treated as equally likely.
_PROBABILITY_TOLERANCE_FACTOR = 1.0000001

# By Bernstein's inequality, the total probability of all tables further than this from the expected
# table is below the smallest double, so truncating these tails cannot change the result.
_REACH_IN_DEVIATIONS, _REACH_SLACK = 39, 500

_TABLES_PER_CHUNK = 4096


def _with_margins(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    margins = {}
    for period in PERIODS:
        n = F.col(f"n_{period}")
        margins[f"total_{period}"] = F.sum(n).over(key_window)
        margins[f"known_{period}"] = F.sum(
            F.when(F.col("level").isNotNull(), n).otherwise(0)
        ).over(key_window)
    return counts_df.withColumns(margins)


def _level_summary(n: Column, n_non_null: Column, n_total: Column) -> Column:
    return F.struct(
        n.alias("n"),
        n_total.alias("n_total"),
        (n_total - n_non_null).alias("n_missing"),
        F.try_divide(100.0 * n, n_non_null).alias("pct"),
    )


def describe_levels(
    counts_df: DataFrame, keys: Sequence[str], is_flag: Column
) -> DataFrame:
    """Summarise each level as ``before`` and ``after`` structs of ``n``, ``n_total``, ``n_missing`` and ``pct``.

    Percentages exclude missing values. A key matching ``is_flag`` has the levels ``true`` and ``false``
    and is reported as a single row for ``true``, even if that level never occurs.
    """
    is_reported = ~is_flag | (F.col("level") == "true")
    period_summaries = [
        _level_summary(
            F.sum(F.when(is_reported, F.col(f"n_{period}")).otherwise(0)),
            F.max(f"known_{period}"),
            F.max(f"total_{period}"),
        ).alias(period)
        for period in PERIODS
    ]
    return (
        _with_margins(counts_df, keys)
        .groupBy(
            *keys, F.when(is_flag, "true").otherwise(F.col("level")).alias("_shown")
        )
        .agg(*period_summaries)
        .withColumnRenamed("_shown", "level")
        .where(F.col("level").isNotNull())
    )


def chi_square(
    counts_df: DataFrame, keys: Sequence[str], *, yates: bool = True
) -> DataFrame:
    """Run Pearson's chi-square test per key.

    Returns ``n``, ``statistic``, ``df``, ``p_value`` and ``low_expected``. ``yates`` applies the
    continuity correction to 2x2 tables, whose four counts are also returned as ``cells``. With fewer
    than two levels or an empty period, all results except ``n`` are null.
    """
    has_level = F.col("level").isNotNull()
    n = F.col("known_before") + F.col("known_after")
    level_proportion = F.try_divide(
        (F.col("n_before") + F.col("n_after")).cast("double"), n
    )
    correction = F.when((F.col("_levels") == 2) & F.lit(yates), 0.5).otherwise(0.0)

    def cell_contribution(period: str) -> Column:
        expected = level_proportion * F.col(f"known_{period}")
        deviation = F.greatest(
            F.abs(F.col(f"n_{period}") - expected) - correction, F.lit(0.0)
        )
        return F.try_divide(deviation * deviation, expected)

    # Compare without dividing, so that rounding error cannot flag an expected count of exactly 5 as low.
    level_total = (F.col("n_before") + F.col("n_after")).cast("double")
    is_low_expected = (
        level_total * F.least("known_before", "known_after") < MIN_EXPECTED_COUNT * n
    )
    level_counts = F.when(has_level, F.array("n_before", "n_after"))
    contingency_df = (
        _with_margins(counts_df, keys)
        .withColumn("_levels", F.count("level").over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            F.max(n).alias("n"),
            F.sum(
                F.when(
                    has_level, cell_contribution("before") + cell_contribution("after")
                )
            ).alias("statistic"),
            (F.count("level") - 1).cast("int").alias("df"),
            F.bool_or(has_level & is_low_expected).alias("low_expected"),
            F.concat(F.min(level_counts), F.max(level_counts)).alias("cells"),
            F.min(F.least("known_before", "known_after")).alias("_smaller_period"),
        )
    )
    is_testable = (F.col("df") > 0) & (F.col("_smaller_period") > 0)
    results = {
        "statistic": F.col("statistic"),
        "df": F.col("df"),
        "p_value": chi_square_tail(F.col("statistic"), F.col("df")),
        "low_expected": F.col("low_expected"),
        "cells": F.when(F.col("df") == 1, F.col("cells")),
    }
    return contingency_df.select(
        *keys,
        "n",
        *(F.when(is_testable, value).alias(name) for name, value in results.items()),
    )


def fisher_exact(
    contingency_df: DataFrame, cells: Column, output_col: str = "p_value"
) -> DataFrame:
    """Add the two-sided p-value of Fisher's exact test for each row's 2x2 table. Rows must be distinct.

    ``cells`` is an array of the four counts in row-major order. The result is null for a null array or a
    zero margin. Each row is exploded into the tables with the same margins, indexed by their top-left cell
    (``_corner``); the number with non-negligible probability grows only with the square root of the counts.
    Each probability is computed relative to the previous table's, which avoids factorials and preserves
    precision for counts in the billions.
    """
    a, b, c, d = (cells[index].cast("double") for index in range(4))
    margins = {"_top": a + b, "_bottom": c + d, "_left": a + c, "_right": b + d}
    top, bottom, left, right = map(F.col, margins)
    total = top + bottom
    top_left = F.col("_corner")
    log_weight = F.col("_log_weight")

    is_testable = top * bottom * left * right > 0
    max_deviation = (
        _REACH_IN_DEVIATIONS * F.sqrt(top * bottom * left * right / (total - 1)) / total
        + _REACH_SLACK
    )
    lower_bound = F.ceil(
        F.greatest(F.lit(0.0), left - bottom, top * left / total - max_deviation)
    )
    upper_bound = F.floor(F.least(top, left, top * left / total + max_deviation))

    probability_ratio = (
        (top - top_left + 1)
        * (left - top_left + 1)
        / (top_left * (bottom - left + top_left))
    )
    log_ratio = F.when(top_left > F.col("_lowest"), F.log(probability_ratio)).when(
        is_testable, 0.0
    )
    table_window = Window.partitionBy(*contingency_df.columns)
    relative_prob = F.exp(log_weight - F.col("_peak"))
    is_as_extreme = log_weight <= F.col("_observed") + math.log(
        _PROBABILITY_TOLERANCE_FACTOR
    )
    return (
        contingency_df.withColumns(margins)
        .withColumns(
            {
                "_lowest": F.when(is_testable, lower_bound),
                "_highest": F.when(is_testable, upper_bound),
            }
        )
        .withColumn(
            "_corner",
            F.explode_outer(
                F.sequence("_lowest", "_highest", F.lit(_TABLES_PER_CHUNK))
            ),
        )
        .withColumn(
            "_corner",
            F.explode_outer(
                F.sequence(
                    top_left, F.least(top_left + _TABLES_PER_CHUNK - 1, "_highest")
                )
            ),
        )
        .withColumn(
            "_log_weight", F.sum(log_ratio).over(table_window.orderBy(top_left))
        )
        .withColumn("_peak", F.max(log_weight).over(table_window))
        .withColumn(
            "_observed", F.max(F.when(top_left == a, log_weight)).over(table_window)
        )
        .groupBy(*contingency_df.columns)
        .agg(
            (
                F.sum(F.when(is_as_extreme, relative_prob).otherwise(0.0))
                / F.sum(relative_prob)
            ).alias(output_col)
        )
    )


def independence_test(
    counts_df: DataFrame, keys: Sequence[str], *, yates: bool = True
) -> DataFrame:
    """Run Fisher's exact test on sparse 2x2 tables and the chi-square test on all others.

    The ``test`` column names the test used. Larger sparse tables keep their chi-square result and are
    flagged by ``low_expected``.
    """
    is_sparse = F.col("low_expected") & (F.col("df") == 1)
    results_df = fisher_exact(
        chi_square(counts_df, keys, yates=yates),
        F.when(is_sparse, F.col("cells")),
        "_exact",
    )
    return results_df.select(
        *keys,
        F.when(is_sparse, "fisher").when(~is_sparse, "chi_square").alias("test"),
        F.when(~is_sparse, F.col("statistic")).alias("statistic"),
        F.when(is_sparse, F.col("_exact")).otherwise(F.col("p_value")).alias("p_value"),
        "low_expected",
    )
