"""Operators on time intervals. Both endpoints are inclusive unless documented otherwise."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column
from wardlens.functions.dates import day_start
from wardlens.operators.joins import inner_join_events
from wardlens.operators.ordered import OrderedGroups, preceding_max, running_max
from wardlens.operators.skew import salt_hot_keys
from wardlens.sources.scratch import materialize

# The resolution of Spark's timestamps.
TIME_RESOLUTION = timedelta(microseconds=1)


def fill_open_end(df: DataFrame, end: str, horizon: ColumnOrName) -> Column:
    """Return ``end``, falling back to the maximum ``horizon`` in ``df`` for open-ended intervals."""
    return F.coalesce(end, df.agg(F.max(horizon)).scalar())


def explode_days(
    df: DataFrame, start_date: ColumnOrName, end_date: ColumnOrName
) -> DataFrame:
    """Explode each interval into one row per ``date``, dropping intervals that end before they start."""
    start_date = as_column(start_date)
    end_date = as_column(end_date)
    return df.withColumn(
        "date",
        F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date))),
    )


def interval_census(
    df: DataFrame,
    keys: Sequence[str],
    start_tick: Column,
    end_tick: Column,
    *,
    departs: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Count the intervals that cover each ``tick``, an integer time index such as a day or an hour.

    Returns ``present``, ``arrivals`` and ``departures`` per key and covered tick. ``departs`` flags the intervals
    that count as departures at their last tick, and ``weight`` is each interval's contribution to ``present``.
    Intervals are reduced to their endpoints before the shuffle, so shuffle size is independent of their
    length and the running total processes at most one row per tick.
    """
    weight = F.lit(1) if weight is None else weight
    departs = F.lit(1) if departs is None else departs.cast("int")

    def build_event(
        tick: Column, delta: Column, arrivals: Column, departures: Column
    ) -> Column:
        return F.struct(
            tick.alias("at"),
            delta.alias("change"),
            arrivals.alias("in"),
            departures.alias("out"),
        )

    zero = F.lit(0)
    events = F.array(
        build_event(start_tick, weight, F.lit(1), zero),
        build_event(end_tick, zero, zero, departs),
        build_event(end_tick + 1, -weight, zero, zero),
    )
    time_window = Window.partitionBy(*keys).orderBy("at")
    is_event_tick = F.col("tick") == F.col("at")
    return (
        df.where(start_tick <= end_tick)
        .select(*keys, F.inline(events))
        .groupBy(*keys, "at")
        .agg(*(F.sum(name).alias(name) for name in ("change", "in", "out")))
        .withColumns(
            {
                "present": F.sum("change").over(time_window),
                "until": F.lead("at").over(time_window) - 1,
            }
        )
        .where(F.col("present") != 0)
        .withColumn("tick", F.explode(F.sequence("at", "until")))
        .select(
            *keys,
            "tick",
            "present",
            F.when(is_event_tick, F.col("in")).otherwise(0).alias("arrivals"),
            F.when(is_event_tick, F.col("out")).otherwise(0).alias("departures"),
        )
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    aggregations: Mapping[str, Callable[[str], Column]],
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    ``aggregations`` maps additional columns to their aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
    """
    agg_exprs = [
        F.max(end).alias(end),
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
    ]
    starts_new_interval = F.col("_reach").isNull() | (
        F.col(start) > F.col("_reach") + F.lit(max_gap)
    )
    return (
        OrderedGroups.split(
            materialize(df.groupBy(*keys, start).agg(*agg_exprs)), keys, [start]
        )
        .scan(_reach=preceding_max(end))
        .scan(_merged_start=running_max(F.when(starts_new_interval, F.col(start))))
        .rows.groupBy(*keys, F.col("_merged_start").alias(start))
        .agg(*agg_exprs)
    )


def find_overlapping_intervals(
    df: DataFrame, keys: Sequence[str], row_id: str, start: str, end: str
) -> DataFrame:
    """Return each key's interval pairs that overlap for a non-zero duration, as structs ``earlier`` and ``later``.

    Two intervals overlap if and only if one starts inside the other. Each start is therefore joined to
    the intervals active on that date, so the cost scales with the number of overlaps found.
    """
    nonempty_df = df.where(F.col(start) < F.col(end))
    row_struct = F.struct(*df.columns)
    active_df = explode_days(nonempty_df, F.to_date(start), F.to_date(end)).select(
        *keys, "date", row_struct.alias("earlier")
    )
    starts_df = nonempty_df.select(
        *keys, F.to_date(start).alias("date"), row_struct.alias("later")
    )
    earlier, later = F.col("earlier"), F.col("later")
    is_ordered_pair = (later[start] > earlier[start]) | (
        (later[start] == earlier[start]) & (later[row_id] > earlier[row_id])
    )
    return (
        inner_join_events(
            active_df,
            salt_hot_keys(starts_df, [*keys, "date"], against=active_df),
            [*keys, "date"],
        )
        .where(is_ordered_pair & (later[start] < earlier[end]))
        .select(*keys, "earlier", "later")
    )


def daily_coverage(
    df: DataFrame, keys: Sequence[str], start: str, end: str, max_depth: int
) -> DataFrame:
    """Split each date spanned by a key's intervals into segments of constant ``depth``.

    The depth is the number of active intervals, capped at ``max_depth``. Segments are half-open,
    ``[since, until)``, so a timestamp joins to exactly one segment of its ``date``.
    """

    def build_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("since"), F.lit(delta).alias("change"))

    midnight = day_start("date")
    next_midnight = day_start(F.date_add("date", 1))
    clipped_start = F.greatest(F.col(start), midnight)
    exclusive_end = F.col(end) + F.lit(TIME_RESOLUTION)
    events = F.when(
        clipped_start < exclusive_end,
        F.array(
            build_event(midnight, 0),
            build_event(clipped_start, 1),
            build_event(exclusive_end, -1),
        ),
    )
    day_window = Window.partitionBy(*keys, "date").orderBy("since")
    return (
        explode_days(df, F.to_date(start), F.to_date(end))
        .select(
            *keys, "date", F.inline(events.otherwise(F.array(build_event(midnight, 0))))
        )
        .where(F.col("since") < next_midnight)
        .groupBy(*keys, "date", "since")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "depth", F.least(F.sum("change").over(day_window), F.lit(max_depth))
        )
        .withColumn(
            "unchanged", F.lag("depth").over(day_window).eqNullSafe(F.col("depth"))
        )
        .where(~F.col("unchanged"))
        .withColumn(
            "until", F.coalesce(F.lead("since").over(day_window), next_midnight)
        )
        .select(*keys, "date", "since", "until", "depth")
    )
