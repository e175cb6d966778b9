"""Features and helpers shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Boundaries in years between the age bands: infant, pre-school, school age, adolescent.
AGE_BAND_STARTS = (1, 5, 12)


def age_band(age_column: str = "age_years") -> Column:
    """Bucket age in years into 0 (under 1), 1 (under 5), 2 (under 12) or 3 (12 and over); null if age is null."""
    return sum(
        (F.col(age_column) >= start).cast("int") for start in AGE_BAND_STARTS
    ).alias("age_band")


def collect_summary(summary: DataFrame) -> list[Row]:
    """Collect totals per patient class, age band and pooled specialty to the driver, in a deterministic order.

    There are 2 x 4 x 21 strata by default, plus those of any specialties tied at the pooling threshold.
    """
    return sorted(summary.collect(), key=repr)
