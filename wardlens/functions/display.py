"""Number and date formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column


def _round_to_six_decimals(number: ColumnOrName) -> Column:
    """Remove floating-point error, so that 0.35 stored as 0.34999... still rounds up to 0.4."""
    return as_column(number).cast("decimal(38,6)")


def format_with_thousands(number: ColumnOrName, decimals: int = 0) -> Column:
    """Format a number with thousands separators and fixed decimal places, rounding half up."""
    return F.format_number(F.round(_round_to_six_decimals(number), decimals), decimals)


def format_plain_number(number: ColumnOrName) -> Column:
    """Format a number to six decimal places without trailing zeros, e.g. ``2`` or ``0.333333``."""
    return F.regexp_replace(
        _round_to_six_decimals(number).cast("string"), r"\.?0{1,6}$", ""
    )


def format_percent(fraction: ColumnOrName, decimals: int = 0) -> Column:
    """Format a fraction as a percentage, e.g. ``37%``."""
    return F.concat(
        format_with_thousands(as_column(fraction) * 100, decimals), F.lit("%")
    )


def format_long_date(date: ColumnOrName) -> Column:
    """Format a date with the full English month name, e.g. ``05 September 2020``."""
    return F.date_format(date, "dd MMMM yyyy")


def format_median_iqr(
    median: ColumnOrName, p25: ColumnOrName, p75: ColumnOrName
) -> Column:
    """``1,204.5 (998.0, 1,310.3)``; null without a median."""
    median_str, p25_str, p75_str = (
        format_with_thousands(value, 1) for value in (median, p25, p75)
    )
    return F.concat(median_str, F.lit(" ("), p25_str, F.lit(", "), p75_str, F.lit(")"))


def format_count_percent(count: ColumnOrName, percent: ColumnOrName) -> Column:
    """Format a count and percentage, e.g. ``1,250 (48.2%)``. Returns null if either input is null."""
    return F.concat(
        format_with_thousands(count),
        F.lit(" ("),
        format_with_thousands(percent, 1),
        F.lit("%)"),
    )
