"""K-anonymity by local suppression of quasi-identifiers (Sweeney, 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import LookupTable
from wardlens.sources.scratch import materialize


def k_anonymize(
    df: DataFrame,
    person_col: str,
    retained_cols: Sequence[str],
    suppression_order: Sequence[str],
    min_people: int,
) -> DataFrame:
    """Add each row's release ``stage`` and set the first ``stage`` columns of ``suppression_order`` to null.

    Each stage groups the pending rows by their unsuppressed quasi-identifiers and releases every group with at least
    ``min_people`` distinct people. Rows remaining after the last stage get a null ``stage`` and must not be released.
    Null is a valid quasi-identifier value, but a null ``person_col`` is not counted. ``df`` is read twice.

    Rows with the same quasi-identifiers share a stage, so the stages run on deduplicated quasi-identifiers and people.
    After the first stage, fewer than ``min_people`` people remain for each combination of quasi-identifiers.
    """
    if min_people < 1:
        raise ValueError("A group needs at least one person")
    quasi_identifiers = [*retained_cols, *suppression_order]
    pending_df = df.select(*quasi_identifiers, person_col).distinct()
    released_dfs = []
    for stage in range(len(suppression_order) + 1):
        pending_df = materialize(pending_df)
        group_keys = [*retained_cols, *suppression_order[stage:]]
        counts_df = pending_df.groupBy(group_keys).agg(
            F.count_distinct(person_col).alias("_people")
        )
        safe_groups = LookupTable(
            counts_df.where(F.col("_people") >= min_people).select(group_keys),
            group_keys,
        )
        released_dfs.append(
            safe_groups.join_to(pending_df, "left_semi").select(
                *quasi_identifiers, F.lit(stage).alias("stage")
            )
        )
        pending_df = safe_groups.join_to(pending_df, "left_anti")

    staged_df = LookupTable(
        reduce(DataFrame.unionByName, released_dfs).distinct(), quasi_identifiers
    ).join_to(df)
    masked_cols = {
        name: F.when(F.col("stage") <= index, F.col(name))
        for index, name in enumerate(suppression_order)
    }
    return staged_df.withColumns(masked_cols)
