"""Rate and sum expressions with explicit handling of nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column


def rate(events: ColumnOrName, exposure: ColumnOrName, scale: int = 1) -> Column:
    """Return events per ``scale`` units of exposure, or null if the exposure is 0 or null.

    Dividing before scaling gives equal fractions bit-identical results, so rank tests treat them as ties.
    """
    return F.try_divide(events, exposure) * scale


def relative_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the change as a fraction of ``before``, or null if ``before`` is 0."""
    return F.try_divide(as_column(after) - as_column(before), before)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def sum_if_complete(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning null if any value is null."""
    return F.when(F.count(value) == F.count("*"), F.sum(value))
