"""Hospital activity aggregated by week (Monday to Sunday)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.datasets.admissions import explode_hospital_days
from wardlens.functions.arithmetic import rate
from wardlens.functions.columns import with_labels
from wardlens.functions.dates import on_or_after, period_label, week_start
from wardlens.settings import DAY_CASE, INPATIENT, StudySettings

BED_DAYS_PER = 1000

# Display labels for the weekly measures in the report.
WEEKLY_LABELS = {
    "weekly_admissions": "Weekly admissions",
    "weekly_discharges": "Weekly discharges",
    "weekly_bed_nights": "Weekly bed nights",
    "weekly_bed_days": "Weekly bed days",
    "drugs_per_bed_days": "Weekly medication administrations per patient bed days",
    "theatre_encounters_per_bed_days": "Weekly surgical encounters per patient bed days",
    "weekly_drugs_given": "Weekly medication administrations",
    "weekly_theatre": "Weekly surgical encounters",
}


def _week_of(date_column: str) -> Column:
    return week_start(date_column).alias("week_start")


def weekly_bed_use(cohort: DataFrame) -> DataFrame:
    """Count bed days and bed nights per week. Every day of a stay except the last adds a bed night."""
    has_bed_night = F.col("date") != F.to_date("end_datetime_adms")
    return (
        explode_hospital_days(cohort)
        .groupBy(_week_of("date"))
        .agg(
            F.count("*").alias("weekly_bed_days"),
            F.count_if(has_bed_night).alias("weekly_bed_nights"),
        )
    )


def _aggregate_weekly_admissions(cohort: DataFrame, patient_class: str) -> DataFrame:
    return (
        cohort.where(F.col("patient_class") == patient_class)
        .groupBy(_week_of("start_datetime_adms"))
        .agg(
            F.count("*").alias("weekly_admissions"),
            F.sum("total_drugs_admin").alias("weekly_drugs_given"),
            F.sum("theatre_performed_per_adms").alias("weekly_theatre"),
        )
    )


def _with_rates(
    weekly_df: DataFrame, bed_days_column: str, settings: StudySettings
) -> DataFrame:
    weekly_df = weekly_df.withColumns(
        {
            "period": period_label(
                on_or_after("week_start", settings.cutoff), settings.period_labels
            ),
            "drugs_per_bed_days": rate(
                "weekly_drugs_given", bed_days_column, BED_DAYS_PER
            ),
            "theatre_encounters_per_bed_days": rate(
                "weekly_theatre", bed_days_column, BED_DAYS_PER
            ),
        }
    )
    measure_columns = [name for name in WEEKLY_LABELS if name in weekly_df.columns]
    return with_labels(
        weekly_df.select("week_start", "period", *measure_columns), WEEKLY_LABELS
    )


def weekly_day_case_activity(cohort: DataFrame, settings: StudySettings) -> DataFrame:
    """Aggregate day cases, order-reported doses and procedures by week. Each day case counts as one bed day."""
    return _with_rates(
        _aggregate_weekly_admissions(cohort, DAY_CASE), "weekly_admissions", settings
    )


def weekly_inpatient_activity(
    cohort: DataFrame, daily_doses: DataFrame, settings: StudySettings
) -> DataFrame:
    """Aggregate inpatient activity for each week with an admission. Counts with no matching rows are null.

    Doses include all those recorded for inpatients that week, including stays outside the cohort. Bed use
    covers the whole cohort, including day cases.
    """
    is_inpatient = F.col("patient_class") == INPATIENT
    discharges_by_week = cohort.where(is_inpatient & F.col("discharged")).groupBy(
        _week_of("end_datetime_adms")
    )
    doses_by_week = daily_doses.where(is_inpatient & (F.col("doses") > 0)).groupBy(
        _week_of("date")
    )
    weekly_df = _aggregate_weekly_admissions(cohort, INPATIENT).drop(
        "weekly_drugs_given"
    )
    for measure_df in (
        discharges_by_week.agg(F.count("*").alias("weekly_discharges")),
        weekly_bed_use(cohort),
        doses_by_week.agg(F.sum("doses").alias("weekly_drugs_given")),
    ):
        weekly_df = weekly_df.join(measure_df, "week_start", "left")
    return _with_rates(weekly_df, "weekly_bed_days", settings)
