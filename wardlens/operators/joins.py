"""Null-safe joins, and joins between a table of days and a table of events.

The day joins expect events that are either salted with ``salt_hot_keys`` or aggregated to one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.skew import SALT, salt_hot_keys, replicate_for_salted_join
from wardlens.sources.scratch import materialize

# Default size limit for broadcasting a lookup table. The session setting overrides it.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_BYTES_SETTING = "spark.wardlens.maxBroadcastBytes"

_BYTES_PER_FIELD = 16
_BYTES_PER_ELEMENT = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys that have the same names on both sides.

    ``left`` may already be salted on those keys with ``salt_hot_keys``.
    """
    right, keys = replicate_for_salted_join(right, left, keys)
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        SALT, *aliases.values()
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of flat columns and numeric arrays, which can far exceed the compressed file size."""
    string_sizes = [
        F.octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        F.array_size(name) * _BYTES_PER_ELEMENT
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    row_size = sum(
        map(F.zeroifnull, string_sizes + array_sizes),
        F.lit(_BYTES_PER_FIELD * len(table.columns)),
    )
    return table.agg(F.sum(row_size)).first()[0] or 0


def _get_max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)))


def get_max_broadcast_rows(spark: SparkSession, columns: int) -> int:
    """Return the maximum row count for broadcasting a table with the given number of numeric columns."""
    return _get_max_broadcast_bytes(spark) // (_BYTES_PER_FIELD * columns)


class LookupTable:
    """A lookup for joining to large tables, derived from data and therefore of unknown size.

    The table is materialized once and its size estimated. If it is small, it is broadcast to avoid shuffling
    the large side. Otherwise the large side is shuffled with its hot keys salted. Joins are null-safe.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table, self.keys = materialize(table), keys
        self.is_small = _estimate_size_bytes(self.table) <= _get_max_broadcast_bytes(
            table.sparkSession
        )

    def join_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` (the left side) to the lookup table."""
        if self.is_small:
            return join_null_safe(df, F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe sort-merge join, salting the hot keys of ``df`` to spread them across tasks."""
    return join_null_safe(
        salt_hot_keys(df, keys), force_sort_merge_join(table), keys, how
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that a join with ``df`` should use the sort-merge strategy.

    Spark's size estimate does not account for ``explode``, so it would otherwise broadcast a table of
    patient-days based on the size of the much smaller stays table it is derived from.
    """
    return df.hint("merge")


def inner_join_events(
    days: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join days to events on ``keys``, returning one row per matching pair."""
    days, keys = replicate_for_salted_join(days, events, keys)
    return force_sort_merge_join(days).join(events, keys).drop(SALT)


def left_join_days(
    events: DataFrame, days: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Left join events to days on ``keys`` and ``condition``. Unmatched events get null day columns."""
    days, keys = replicate_for_salted_join(days, events, keys)
    aliases = {key: f"_day_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    joined_df = events.join(
        force_sort_merge_join(days.withColumnsRenamed(aliases)),
        [*key_conditions, condition],
        "left",
    )
    return joined_df.drop(SALT, *aliases.values())


def anti_join_events(
    days: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the days with no matching event. Events are reduced to their distinct keys before the shuffle."""
    return force_sort_merge_join(days).join(
        events.select(*keys).distinct(), list(keys), "left_anti"
    )


def left_join_events(
    days: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join days to events. A day with no events appears once, with null event columns.

    In a salted join, each replica of a day sees only a subset of its events, so unmatched days are
    found with a separate anti join.
    """
    if SALT in events.columns:
        return inner_join_events(days, events, keys).unionByName(
            anti_join_events(days, events, keys), allowMissingColumns=True
        )
    return force_sort_merge_join(days).join(events, list(keys), "left")
