"""Daily occupancy and medication rates per patient-day.

Dose rows in this module are weighted: each represents ``stays`` equivalent stays, ``meds_given`` rows of the linked
table and ``doses`` actual doses. The weights are additive, so they can be aggregated in any number of stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.datasets.linkage import (
    DOSE_TIME,
    PATIENT_DAY_KEY,
    STAY_DAY_KEY,
    with_dose_counts,
)
from wardlens.functions.arithmetic import rate
from wardlens.functions.dates import on_or_after
from wardlens.operators.categories import lump_rare
from wardlens.operators.joins import join_null_safe, inner_join_events
from wardlens.operators.reshape import get_pivot_columns, pivot_indicators, pivot_wide
from wardlens.operators.series import repeat_per_level
from wardlens.settings import OTHER_LEVEL, StudySettings
from wardlens.sources.schemas import PHARMACEUTICAL_CLASS, THERAPEUTIC_CLASS
from wardlens.sources.scratch import materialize

CLASS_DAY_KEY = ["date", "patient_class"]
_THERAPY_DAY_KEY = [*STAY_DAY_KEY, "patient_class", "stays", "drug_class"]

# Column prefixes for the wide tables, keyed by drug classification level.
CLASS_PREFIXES = {THERAPEUTIC_CLASS: "dtc", PHARMACEUTICAL_CLASS: "dpc"}

# Rates are reported per this many patient-days.
THERAPY_DAYS_RATE_SCALE = 1000
DOSE_RATE_SCALE = 100


def occupancy_by_specialty(days: DataFrame, settings: StudySettings) -> DataFrame:
    """Count patient-days by date, patient class and specialty, from the study start date onwards."""
    study_days = days.where(on_or_after("date", settings.window_start))
    return study_days.groupBy(*CLASS_DAY_KEY, "tfc_name").agg(
        F.count("*").alias("patient_days")
    )


def count_daily_patient_days(days: DataFrame) -> DataFrame:
    """Count patient-days by date and patient class. This is the denominator for every daily rate."""
    return days.groupBy(*CLASS_DAY_KEY).agg(F.count("*").alias("patient_days"))


def daily_operations(days: DataFrame, operations: DataFrame) -> DataFrame:
    """Count surgical encounters by date and patient class. An operation counts once per stay on its date."""
    per_stay = inner_join_events(
        days, operations.groupBy(*PATIENT_DAY_KEY).count(), PATIENT_DAY_KEY
    )
    return per_stay.groupBy(*CLASS_DAY_KEY).agg(
        F.sum("count").alias("theatre_encounter")
    )


def aggregate_doses(dose_rows: DataFrame, *keys: str) -> DataFrame:
    """Sum ``meds_given`` and ``doses``, grouped by ``keys``."""
    return dose_rows.groupBy(*keys).agg(
        F.sum("meds_given").alias("meds_given"), F.sum("doses").alias("doses")
    )


def aggregate_weighted_doses(
    linked_doses: DataFrame, weight_columns: Sequence[str], *keys: str
) -> list[DataFrame]:
    """Compute :func:`aggregate_doses` using each weight column as the stay count, in a single pass over the input."""
    # Placeholder rows are grouped separately, so one dose time per group is enough to identify them.
    grouped = linked_doses.groupBy(*keys, F.isnull(DOSE_TIME).alias("is_placeholder"))
    sums = materialize(
        grouped.agg(
            F.min(DOSE_TIME).alias(DOSE_TIME),
            *(F.sum(name).alias(name) for name in weight_columns),
        )
    )
    weighted_dfs = (
        sums.withColumnRenamed(name, "stays").where(F.col("stays") > 0)
        for name in weight_columns
    )
    return [aggregate_doses(with_dose_counts(df), *keys) for df in weighted_dfs]


def compute_exposures(dose_rows: DataFrame) -> DataFrame:
    """Sum ``meds_given`` by stay, date and therapeutic class, and materialize the result."""
    return materialize(
        aggregate_doses(
            dose_rows, *STAY_DAY_KEY, "patient_class", "stays", THERAPEUTIC_CLASS
        ).drop("doses")
    )


def daily_administration_rate(
    dose_rows: DataFrame, patient_days: DataFrame
) -> DataFrame:
    """Compute dose rows per patient-day; the rate is null for an occupied date with no dose rows."""
    return join_null_safe(
        patient_days, aggregate_doses(dose_rows, *CLASS_DAY_KEY), CLASS_DAY_KEY
    ).select(
        *CLASS_DAY_KEY,
        "meds_given",
        "patient_days",
        rate("meds_given", "patient_days").alias("meds_given_per_pd"),
    )


def _pool_rare_classes(counts: DataFrame, settings: StudySettings) -> DataFrame:
    counts = counts.withColumnRenamed(THERAPEUTIC_CLASS, "drug_class")
    return lump_rare(
        counts,
        "drug_class",
        settings.min_level_rows,
        weight="meds_given",
        keep_missing=False,
    )


def _compute_class_rates(
    counts: DataFrame, patient_days: DataFrame, scale: int, settings: StudySettings
) -> DataFrame:
    """Compute a rate for every drug class on each occupied date and patient class.

    The last column of ``counts`` is the numerator. It is filled with 0 for classes that were not administered,
    but remains null for all classes when the date and patient class have no rows in ``counts``.
    """
    measure = counts.columns[-1]
    grid = repeat_per_level(
        patient_days, "date", counts.select("drug_class").distinct()
    )
    has_rows = F.count(measure).over(Window.partitionBy(*CLASS_DAY_KEY)) > 0
    return (
        join_null_safe(grid, counts, [*CLASS_DAY_KEY, "drug_class"])
        .withColumn(measure, F.when(has_rows, F.zeroifnull(measure)))
        .select(
            *CLASS_DAY_KEY,
            "drug_class",
            measure,
            "patient_days",
            rate(measure, "patient_days", scale).alias("rate"),
            F.lit(scale).alias("per"),
            on_or_after("date", settings.cutoff).alias("covid"),
        )
    )


def therapeutic_class_rate(
    daily_counts: DataFrame, patient_days: DataFrame, settings: StudySettings
) -> DataFrame:
    """Compute administrations per 100 patient-days by date and therapeutic class from the daily class counts."""
    counts = _pool_rare_classes(daily_counts, settings)
    pooled = counts.groupBy(*CLASS_DAY_KEY, "drug_class").agg(
        F.sum("meds_given").alias("meds_given")
    )
    return _compute_class_rates(pooled, patient_days, DOSE_RATE_SCALE, settings)


def _compute_days_of_therapy(
    exposures: DataFrame, patient_days: DataFrame, settings: StudySettings
) -> DataFrame:
    counts = materialize(
        exposures.groupBy(*CLASS_DAY_KEY, "drug_class").agg(
            F.sum("stays").alias("days_of_therapy")
        )
    )
    return _compute_class_rates(counts, patient_days, THERAPY_DAYS_RATE_SCALE, settings)


def therapeutic_class_dot(
    class_exposures: DataFrame, patient_days: DataFrame, settings: StudySettings
) -> DataFrame:
    """Compute days of therapy per 1000 patient-days by date and therapeutic class from :func:`compute_exposures`.

    A day of therapy is one stay receiving the class on one date, regardless of dose count. Only pooling can
    introduce duplicates, so rows for the common classes skip deduplication and its shuffle.
    """
    pooled = _pool_rare_classes(class_exposures, settings).select(_THERAPY_DAY_KEY)
    is_other = F.col("drug_class") == OTHER_LEVEL
    exposures = pooled.where(is_other).distinct().unionByName(pooled.where(~is_other))
    return _compute_days_of_therapy(exposures, patient_days, settings)


def pharmaceutical_class_dot(
    dose_rows: DataFrame, patient_days: DataFrame, settings: StudySettings
) -> DataFrame:
    """Compute days of therapy per 1000 patient-days by date and pharmaceutical class, treating null as a class."""
    exposures = (
        dose_rows.withColumnRenamed(PHARMACEUTICAL_CLASS, "drug_class")
        .select(_THERAPY_DAY_KEY)
        .distinct()
    )
    return _compute_days_of_therapy(exposures, patient_days, settings)


def pivot_rates(rates: DataFrame, level: str) -> DataFrame:
    """Pivot class rates to one row per date and patient class, with one column per drug class."""
    columns = get_pivot_columns(rates, "drug_class", CLASS_PREFIXES[level])
    return pivot_wide(
        rates,
        [*CLASS_DAY_KEY, "covid", "patient_days", "per"],
        "drug_class",
        columns,
        F.max("rate"),
    )


def build_class_indicator_matrix(
    dose_rows: DataFrame, settings: StudySettings
) -> DataFrame:
    """Build a 0/1 indicator matrix of hospital days by therapeutic class. Each dose row must represent one stay."""
    exposures = compute_exposures(dose_rows)
    day_keys = ["adms_id", "date"]
    pooled = _pool_rare_classes(exposures, settings)
    return pivot_indicators(
        pooled,
        day_keys,
        "drug_class",
        CLASS_PREFIXES[THERAPEUTIC_CLASS],
        size=exposures.count(),
    )
