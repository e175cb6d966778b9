"""Before-and-after comparison tables with summary statistics and a test per variable and stratum."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from wardlens.functions.columns import ColumnOrName, as_column, get_column_label
from wardlens.functions.display import format_plain_number
from wardlens.operators.joins import join_null_safe
from wardlens.sources.scratch import materialize
from wardlens.stats.categorical import describe_levels, independence_test
from wardlens.stats.continuous import compare_values
from wardlens.stats.counts import (
    CATEGORICAL,
    CONTINUOUS,
    DICHOTOMOUS,
    MIN_CONTINUOUS_VALUES,
    count_by_period,
    unpivot_periods,
    reaggregate_counts,
)

SUMMARY_COLUMNS = (
    "variable label kind level period n n_total n_missing pct p25 median p75 "
    "test statistic p_value low_expected"
).split()


def compare_series(
    series_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    is_after: ColumnOrName,
    labels: tuple[str, str],
) -> DataFrame:
    """Compute quartiles and a rank-sum test for each daily or weekly series, with one row per key and period."""
    observed_value = F.when(
        as_column(is_after).isNotNull(), F.col(value_col).cast("double")
    )
    counts_df = count_by_period(
        series_df, [*keys, observed_value.alias("value")], is_after
    )
    return _continuous_rows(compare_values(counts_df, keys, bounded=True), labels)


def compare_periods(
    df: DataFrame,
    strata: Sequence[str],
    variables: Sequence[str],
    is_after: ColumnOrName,
    labels: tuple[str, str],
    *,
    kinds: Mapping[str, str] | None = None,
    yates: bool = True,
) -> DataFrame:
    """Compare columns of any type between periods, returning one row per stratum, variable, level and period.

    Boolean columns are ``dichotomous``, as are numeric columns with exactly the values 0 and 1 in a stratum.
    String columns are ``categorical``, as are numeric columns with fewer than ten distinct values. Other
    numeric columns are ``continuous``; ``kinds`` can force a numeric column to ``continuous`` or ``categorical``.

    Continuous variables get quartiles and a rank-sum test; the others get counts, percentages and a test of
    independence. Missing values are counted but excluded from the statistics. Strata become rows of a printed
    table, so they must have low cardinality.
    """
    keys = [*strata, "variable"]
    observations_df = df.where(as_column(is_after).isNotNull()).select(
        *strata,
        as_column(is_after).alias("_is_later"),
        F.inline(F.array(*(_observation(df, name) for name in variables))),
    )
    counts_df = materialize(
        count_by_period(observations_df, [*keys, "value", "level"], "_is_later")
    )

    fixed_kind = _lookup_by_variable(
        {name: _fixed_kind(df, name, kinds or {}) for name in variables}
    )
    is_binary = (F.count("value") == 2) & (F.min("value") == 0) & (F.max("value") == 1)
    inferred_kind = F.when(is_binary, DICHOTOMOUS).when(
        F.count("value") < MIN_CONTINUOUS_VALUES, CATEGORICAL
    )
    resolved_kind = F.coalesce(fixed_kind, inferred_kind, F.lit(CONTINUOUS))
    kinds_df = F.broadcast(counts_df.groupBy(*keys).agg(resolved_kind.alias("kind")))

    is_continuous = F.col("kind") == CONTINUOUS
    numeric_stats_df = compare_values(counts_df.where(F.col("level").isNull()), keys)
    continuous_df = _continuous_rows(
        join_null_safe(numeric_stats_df, kinds_df, keys).where(is_continuous), labels
    )
    flag_level = F.when(
        F.col("kind") == DICHOTOMOUS, (F.col("value") == 1).cast("string")
    )
    level = F.coalesce("level", flag_level, format_plain_number("value")).alias("level")
    level_counts_df = materialize(
        reaggregate_counts(
            join_null_safe(counts_df, kinds_df, keys).where(~is_continuous),
            [*keys, "kind", level],
        )
    )
    level_summary_df = describe_levels(
        level_counts_df, [*keys, "kind"], F.col("kind") == DICHOTOMOUS
    )
    categorical_df = join_null_safe(
        level_summary_df, independence_test(level_counts_df, keys, yates=yates), keys
    )
    return (
        continuous_df.unionByName(
            unpivot_periods(categorical_df, labels), allowMissingColumns=True
        )
        .withColumn(
            "label",
            _lookup_by_variable(
                {name: get_column_label(df, name) for name in variables}
            ),
        )
        .select(*strata, *SUMMARY_COLUMNS)
    )


def _continuous_rows(comparison_df: DataFrame, labels: tuple[str, str]) -> DataFrame:
    metadata_cols = {
        "kind": F.lit(CONTINUOUS),
        "test": F.when(F.col("method").isNotNull(), "rank_sum"),
    }
    return unpivot_periods(comparison_df.withColumns(metadata_cols), labels)


def _is_numeric_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _observation(df: DataFrame, name: str) -> Column:
    value, level = (
        (F.col(name), F.lit(None))
        if _is_numeric_column(df, name)
        else (F.lit(None), F.col(name))
    )
    return F.struct(
        F.lit(name).alias("variable"),
        F.nanvl(value.cast("double"), F.lit(None)).alias("value"),
        level.cast("string").alias("level"),
    )


def _fixed_kind(df: DataFrame, name: str, kinds: Mapping[str, str]) -> str | None:
    if name in kinds and not (
        _is_numeric_column(df, name) and kinds[name] in (CONTINUOUS, CATEGORICAL)
    ):
        raise ValueError(f"{name} cannot be summarised as {kinds[name]}")
    if _is_numeric_column(df, name):
        return kinds.get(name)
    return (
        DICHOTOMOUS
        if isinstance(df.schema[name].dataType, BooleanType)
        else CATEGORICAL
    )


def _lookup_by_variable(mapping: Mapping[str, str | None]) -> Column:
    values = F.lit(list(mapping.values())).cast("array<string>")
    return F.map_from_arrays(F.lit(list(mapping)), values)[F.col("variable")]
