"""Calendar and duration expressions.

Timestamps are wall-clock times (``timestamp_ntz``). Spark's ``date_trunc``, ``date_format`` and
``timestamp_diff`` convert them through the session time zone, which shifts them at daylight saving
transitions. These expressions avoid all three, so results are independent of time zone and locale.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}
DAYS_PER_YEAR = 365.25
HOURS_PER_DAY = 24


def day_start(day: ColumnOrName | date) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return (F.lit(day) if isinstance(day, date) else as_column(day)).cast(
        "timestamp_ntz"
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "month")


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= WEEKDAYS.index("Saturday")


def elapsed_time(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Return the fractional seconds, minutes, hours or days from ``start`` to ``end``; negative if reversed."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
    return seconds / SECONDS_PER_UNIT[unit]


def age_in_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age in fractional years on ``as_of_date``; 0 if the birth date is later, null if it is null."""
    days = F.datediff(as_of_date, birth_date)
    return F.when(days < 0, 0.0).otherwise(days / DAYS_PER_YEAR)


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole wall-clock hours since 1970-01-01, treating every day as 24 hours."""
    return F.unix_date(F.to_date(timestamp)) * HOURS_PER_DAY + F.hour(timestamp)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert a :func:`to_epoch_hour` value to the timestamp at the start of that hour."""
    return day_start(date(1970, 1, 1)) + F.make_dt_interval(hours=as_column(epoch_hour))


def on_or_after(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a date or timestamp falls on or after ``day``."""
    return as_column(timestamp) >= F.lit(day)


def period_label(is_later: ColumnOrName, labels: tuple[str, str]) -> Column:
    """Return the label for the earlier or later period, or null if ``is_later`` is null."""
    is_later = as_column(is_later)
    return F.when(is_later, labels[1]).when(~is_later, labels[0])
