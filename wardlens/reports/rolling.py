"""Daily time series with a centred rolling mean, used for the study's charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.intervals import TIME_RESOLUTION, interval_census
from wardlens.operators.series import complete_dates, rolling_mean
from wardlens.settings import INPATIENT, StudySettings


def _with_rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    count_column: str,
    settings: StudySettings,
) -> DataFrame:
    if settings.fill_series_gaps:
        df = complete_dates(df, keys, date_column, [count_column])
    return df.select(
        *keys,
        date_column,
        count_column,
        rolling_mean(count_column, keys, date_column, settings.rolling_width).alias(
            "roll_mean"
        ),
    )


def rolling_admissions_discharges(
    cohort: DataFrame, settings: StudySettings
) -> DataFrame:
    """Count daily inpatient admissions, inpatient discharges and day cases. Open stays have no discharge event."""
    is_inpatient = F.col("patient_class") == INPATIENT
    admission_event = F.struct(
        F.when(is_inpatient, "Admissions").otherwise("Day Cases").alias("type"),
        F.to_date("start_datetime_adms").alias("date"),
    )
    discharge_event = F.struct(
        F.lit("Discharges").alias("type"),
        F.when(is_inpatient, F.col("original_end_date")).alias("date"),
    )
    events = cohort.select(F.inline(F.array(admission_event, discharge_event))).where(
        F.col("date").isNotNull()
    )
    daily_counts = events.groupBy("type", "date").agg(F.count("*").alias("n"))
    return _with_rolling_mean(daily_counts, ["type"], "date", "n", settings)


def rolling_administrations(
    doses_per_stay_day: DataFrame, settings: StudySettings
) -> DataFrame:
    """Sum doses by patient class and admission date, for stays admitted after the study's first day."""
    daily_counts = (
        doses_per_stay_day.where(F.col("start_date") > F.lit(settings.window_start))
        .groupBy("patient_class", "start_date")
        .agg(F.sum("doses").alias("n"))
    )
    return _with_rolling_mean(
        daily_counts, ["patient_class"], "start_date", "n", settings
    )


def rolling_theatre(daily_operations: DataFrame, settings: StudySettings) -> DataFrame:
    """Return surgical encounters by patient class and date, for dates after the study's first day."""
    daily_counts = daily_operations.where(F.col("date") > F.lit(settings.window_start))
    return _with_rolling_mean(
        daily_counts, ["patient_class"], "date", "theatre_encounter", settings
    )


def rolling_occupancy(cohort: DataFrame, settings: StudySettings) -> DataFrame:
    """Count the inpatient stays that overlap each date. A stay ending at 00:00 is last counted the day before."""
    first_day = F.unix_date(F.to_date("start_datetime_adms"))
    last_day = F.unix_date(
        F.to_date(F.col("end_datetime_adms") - F.lit(TIME_RESOLUTION))
    )
    inpatients = cohort.where(F.col("patient_class") == INPATIENT)
    census = interval_census(inpatients, ["patient_class"], first_day, last_day)
    daily_counts = census.withColumns(
        {"base_date": F.date_from_unix_date("tick"), "n": F.col("present")}
    )
    return _with_rolling_mean(
        daily_counts, ["patient_class"], "base_date", "n", settings
    ).drop("patient_class")
