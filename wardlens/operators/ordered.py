"""Order-dependent calculations on groups of any size.

A window function processes each group in a single task, which fails when one patient, drug or consultant
accounts for a third of a table. :class:`OrderedGroups` detects such skewed groups, range-partitions their rows
into similarly sized ranges, runs the window within each range, and merges in the totals of the group's other
ranges. Row numbering, forward fill, as-of joins and exact quantiles are built on it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column
from wardlens.operators.joins import join_null_safe
from wardlens.operators.skew import HotKeys
from wardlens.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_GLOBAL_GROUP_COLUMN = "_whole_table"
_UNSPLIT_RANGE = -1
_PREVIOUS_ROW = -1


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` from the start of a group to ``last_row``, relative to each row.

    ``merge`` combines the carry-over from other ranges with the result within the row's own range.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def within(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )

    def across(self, window: WindowSpec, range_total: Column) -> Column:
        last_range = (
            self.last_row
            if self.last_row == Window.unboundedFollowing
            else _PREVIOUS_ROW
        )
        return self.aggregate(range_total).over(
            window.rowsBetween(Window.unboundedPreceding, last_range)
        )


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """The sum up to and including each row."""
    return WindowAggregate(
        as_column(value),
        F.sum,
        lambda carry, local: F.coalesce(carry + local, carry, local),
    )


def running_max(value: ColumnOrName) -> WindowAggregate:
    """The largest non-null value up to and including each row."""
    return WindowAggregate(as_column(value), F.max, F.greatest)


def running_min(value: ColumnOrName) -> WindowAggregate:
    """The smallest non-null value up to and including each row."""
    return WindowAggregate(as_column(value), F.min, F.least)


def preceding_max(value: ColumnOrName) -> WindowAggregate:
    """The largest non-null value before each row."""
    return WindowAggregate(as_column(value), F.max, F.greatest, _PREVIOUS_ROW)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """The sum over the whole group, repeated on each of its rows."""
    return WindowAggregate(
        as_column(value), F.sum, F.coalesce, Window.unboundedFollowing
    )


def _assign_range_ids(partitioned_df: DataFrame) -> DataFrame:
    """Tag each row with its range ID. Spark samples to choose range boundaries, so the IDs are materialized."""
    return materialize(partitioned_df.withColumn(_RANGE_COLUMN, F.spark_partition_id()))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ready for running aggregates.

    The order must be unique within a group: tied rows cannot be split across ranges, so aggregate them first
    or add a tie-breaker. Null is treated as a regular key value.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    @classmethod
    def split(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Group rows and range-partition skewed groups. ``df`` is read more than once, so it should be materialized."""
        if not keys:
            single_group_df = df.repartitionByRange(*order).withColumn(
                _GLOBAL_GROUP_COLUMN, F.lit(True)
            )
            return cls(
                _assign_range_ids(single_group_df), [_GLOBAL_GROUP_COLUMN], order
            )
        hot = HotKeys.find(df, keys)
        if hot is None:
            return cls.bounded(df, keys, order)
        unsplit_df = df.where(~hot.is_hot()).withColumn(
            _RANGE_COLUMN, F.lit(_UNSPLIT_RANGE)
        )
        split_df = _assign_range_ids(
            df.where(hot.is_hot()).repartitionByRange(hot.total_tasks, *keys, *order)
        )
        return cls(unsplit_df.unionByName(split_df), keys, order)

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Group rows without splitting. Use for groups that always fit in one task, such as one row per day."""
        return cls(df, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_RANGE_COLUMN, _GLOBAL_GROUP_COLUMN)

    def scan(self, **aggs: WindowAggregate) -> OrderedGroups:
        """Add or replace one column per aggregate. Chained scans can use these columns and reuse the same ranges."""
        if _RANGE_COLUMN not in self.frame.columns:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            results = {name: agg.within(group_window) for name, agg in aggs.items()}
            return replace(self, frame=self.frame.withColumns(results))

        range_window = Window.partitionBy(_RANGE_COLUMN, *self.keys).orderBy(
            *self.order
        )
        local_df = self.frame.withColumns(
            {name: agg.within(range_window) for name, agg in aggs.items()}
        )
        # Safe to broadcast: only a range's first and last groups can cross a boundary, so at most two rows per range.
        carry_df = F.broadcast(self._carried(aggs))
        merged = {
            name: agg.merge(F.col("_carried")[name], F.col(name))
            for name, agg in aggs.items()
        }
        joined_df = join_null_safe(local_df, carry_df, [_RANGE_COLUMN, *self.keys])
        return replace(self, frame=joined_df.withColumns(merged).drop("_carried"))

    def _carried(self, aggs: dict[str, WindowAggregate]) -> DataFrame:
        by_range = self.frame.where(F.col(_RANGE_COLUMN) != _UNSPLIT_RANGE).groupBy(
            _RANGE_COLUMN, *self.keys
        )
        totals_df = by_range.agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        window = Window.partitionBy(*self.keys)
        carry_cols = [
            agg.across(window.orderBy(_RANGE_COLUMN), F.col(name)).alias(name)
            for name, agg in aggs.items()
        ]
        return (
            totals_df.withColumns(
                {
                    "_carried": F.struct(*carry_cols),
                    "_ranges": F.count("*").over(window),
                }
            )
            .where(F.col("_ranges") > 1)
            .select(_RANGE_COLUMN, *self.keys, "_carried")
        )


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Number rows consecutively from 1 in a unique ``order``, over the whole table or per group."""
    return (
        OrderedGroups.split(df, keys, order)
        .scan(**{output_col: running_sum(F.lit(1))})
        .rows
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each null with the last non-null value in its group. Columns are filled independently."""
    last_non_null = {
        name: running_max(F.when(F.col(name).isNotNull(), F.struct(order_col, name)))
        for name in columns
    }
    filled_df = OrderedGroups.split(df, keys, [order_col]).scan(**last_non_null).rows
    return filled_df.withColumns({name: F.col(name)[name] for name in columns})


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark applies the window group limit in every task before the shuffle, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key. Nulls in ``order`` count as earliest."""
    return first_row_per_key(df, keys, [F.desc_nulls_last(name) for name in order])


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key at or before its time (``forward``: at or after).

    Both sides are unioned and sorted by time, which avoids join fan-out however many rows a key has. If
    ``inclusive`` is false, right rows at exactly the same time are excluded. Unmatched left rows get
    nulls. Times must not be null, and each side should be aggregated to one row per key and time.
    """
    right_struct = F.struct(
        right_time, *(name for name in right.columns if name not in (*keys, right_time))
    )
    tagged_left = left.withColumns({"_time": F.col(left_time), "_asks": F.lit(True)})
    tagged_right = right.select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(False).alias("_asks"),
        right_struct.alias("_partner"),
    )
    order = [
        F.desc("_time") if forward else F.asc("_time"),
        F.asc("_asks") if inclusive else F.desc("_asks"),
    ]
    nearest_match = running_min("_partner") if forward else running_max("_partner")
    timeline_df = materialize(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    )
    matched_df = (
        OrderedGroups.split(timeline_df, keys, order).scan(_partner=nearest_match).rows
    )
    return matched_df.where("_asks").select(*left.columns, "_partner.*")
