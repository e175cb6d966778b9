"""Clean and filter surgery bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.dates import elapsed_time, month_start, week_start, weekday_name
from wardlens.operators.series import with_working_day
from wardlens.sources.validation import filter_valid_rows


def procedure_minutes() -> Column:
    """Return the booked duration of an operation in fractional minutes."""
    return elapsed_time("start_datetime", "end_datetime", "minute")


def was_performed() -> Column:
    """Check whether a booking's cancelled and not-performed flags are both explicitly 0."""
    return (F.col("procedure_cancelled") == 0) & (F.col("procedure_not_performed") == 0)


def filter_bookings_with_duration(bookings: DataFrame) -> DataFrame:
    """Keep valid bookings with a non-zero duration. Negative durations mean swapped times, not missing operations."""
    return filter_valid_rows(bookings).where(
        F.col("end_datetime") != F.col("start_datetime")
    )


def clean_theatre(bookings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Filter to bookings with a non-zero duration, performed or not, and add calendar features."""
    start_date = F.to_date("start_datetime")
    features = {
        "start_date": start_date,
        "start_dow": weekday_name(start_date),
        "start_year_month": month_start(start_date),
        "first_day_of_week": week_start(start_date),
    }
    enriched = with_working_day(
        filter_bookings_with_duration(bookings).withColumns(features),
        "start_date",
        holidays,
    )
    return enriched.withColumn("procedure_length", procedure_minutes())


def operations(bookings: DataFrame) -> DataFrame:
    """Return performed bookings with columns renamed for the join to stays."""
    return (
        filter_bookings_with_duration(bookings)
        .where(was_performed())
        .select(
            "project_id",
            F.to_date("start_datetime").alias("date"),
            F.col("start_datetime").alias("start_datetime_theatre"),
            F.col("end_datetime").alias("end_datetime_theatre"),
            procedure_minutes().alias("procedure_length"),
            "number_of_procedures",
        )
    )
