"""Daily and weekly time series.

A series has at most one row per date, so its length is bounded by the date range rather than the input
data volume. A plain window over one series is therefore safe here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.dates import is_weekend


def _dates_between(start: Column, end: Column, step_days: int) -> Column:
    return F.when(
        start <= end, F.sequence(start, end, F.make_interval(days=F.lit(step_days)))
    )


def calendar(
    spark: SparkSession, date_col: str, start: date, end: date, step_days: int = 1
) -> DataFrame:
    """Build a date spine from ``start`` to ``end``, inclusive."""
    dates = _dates_between(F.lit(start), F.lit(end), step_days)
    return spark.range(1, numPartitions=1).select(F.explode(dates).alias(date_col))


def with_working_day(df: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Add ``working_day``: 0 at weekends and on any ``holiday_date``, otherwise 1."""
    # The number of distinct dates is bounded by the date range, so they are always safe to broadcast.
    holiday_dates = F.broadcast(holidays.select("holiday_date").distinct())
    is_non_working_day = is_weekend(date_col) | F.col("holiday_date").isNotNull()
    return (
        df.join(holiday_dates, F.col(date_col) == F.col("holiday_date"), "left")
        .withColumn("working_day", F.when(is_non_working_day, 0).otherwise(1))
        .drop("holiday_date")
    )


def rolling_mean(
    value_col: str, keys: Sequence[str], order_col: str, width: int
) -> Column:
    """Return the centred rolling mean over ``width`` rows, or null where the window is incomplete."""
    if width < 1 or width % 2 == 0:
        raise ValueError("a centred mean needs an odd, positive width")
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(-(width // 2), width // 2)
    )
    return F.when(
        F.count(value_col).over(window) == width, F.avg(value_col).over(window)
    )


def complete_dates(
    series: DataFrame, keys: Sequence[str], date_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Fill in missing dates between each series' first and last date, with zeros in ``count_cols``."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    is_observed = F.col("_day") == F.col(date_col)
    return (
        series.withColumn("_until", F.coalesce(F.date_sub(next_date, 1), date_col))
        .withColumn("_day", F.explode(F.sequence(date_col, "_until")))
        .select(
            *keys,
            F.col("_day").alias(date_col),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )


def repeat_per_level(
    df: DataFrame, date_col: str, levels: DataFrame, step_days: int = 1
) -> DataFrame:
    """Replicate the series ``df`` for each row of ``levels``, giving a spine for zero-filling counts by level.

    Each level is exploded over the dates and joined to the series on date, so this scales to any number of levels.
    The series is broadcast because its size is bounded by the date range.
    """
    dates = df.agg(_dates_between(F.min(date_col), F.max(date_col), step_days)).scalar()
    return (
        levels.withColumn(date_col, dates)
        .withColumn(date_col, F.explode(date_col))
        .join(F.broadcast(df), date_col)
    )


def run_id(keys: Sequence[str], date_col: str) -> Column:
    """Return an ID for each run of consecutive dates within a series (gaps and islands)."""
    return F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
