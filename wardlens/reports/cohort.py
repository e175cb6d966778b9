"""Cohort selection, cohort totals and per-stay measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import rate
from wardlens.functions.columns import with_labels
from wardlens.functions.dates import day_start, period_label, week_start
from wardlens.operators.reshape import combinations_table
from wardlens.settings import PATIENT_CLASSES, StudySettings

ALL_CLASSES = "All"

COHORT_COLUMNS = (
    "adms_id project_id patient_class tfc_name start_datetime_adms end_datetime_adms original_end_date "
    "hosp_days_adms sex age_years admission_type admission_source theatre_performed_per_adms "
    "theatre_procedure_ever total_drugs_ordered total_drugs_admin covid start_year start_week discharged "
    "end_year end_week"
).split()

DAY_ORDER_COLUMNS = (
    "adms_id date project_id patient_class tfc_name directorate admission_type admission_source principal_problem "
    "start_datetime_adms end_datetime_adms hosp_days_adms original_end_date start_datetime_meds drug_code drug_name "
    "drug_therapeutic_class_name drug_pharmaceutical_class_name drug_pharmaceutical_subclass_name "
    "admins_this_period adm_no_drugs theatre_performed_per_adms theatre_procedure_ever sex age_years"
).split()

# Display labels for the per-stay measures in the report.
MEASURE_LABELS = {
    "age_years": "Age at admission, years",
    "male": "Male",
    "hosp_days_adms": "Length of stay, days",
    "admission_type": "Admission type",
    "admission_source": "Admission source",
    "drug_admins_per_hosp_days": "Medication administrations per day in hospital",
    "drug_orders_per_hosp_days": "Medication orders per day in hospital",
    "drug_orders_per_hosp_days_if_any": "Medication orders per day in hospital, stays with orders only",
    "at_least_one_drug_admin": "At least one medication administration",
    "theatre_procedure_ever": "At least one surgical encounter",
}


def admitted_in_window(start_column: str, settings: StudySettings) -> Column:
    """Check whether an admission time is in the study window, up to and including 00:00 on ``window_end``."""
    return F.col(start_column).between(
        day_start(settings.window_start), day_start(settings.window_end)
    )


def select_cohort(stays: DataFrame, settings: StudySettings) -> DataFrame:
    """Filter to day cases and inpatients admitted in the window; ``discharged`` flags stays that also end in it."""
    in_cohort = F.col("patient_class").isin(*PATIENT_CLASSES) & admitted_in_window(
        "start_datetime_adms", settings
    )
    return stays.where(in_cohort).withColumn(
        "discharged", F.col("end_datetime_adms") <= day_start(settings.window_end)
    )


def study_cohort(admission_facts: DataFrame, settings: StudySettings) -> DataFrame:
    """Build the cohort analysis table, adding the calendar year and ISO week of admission and discharge."""
    admission_date = F.to_date("start_datetime_adms")
    discharge_date = F.when(F.col("discharged"), F.to_date("end_datetime_adms"))
    calendar_columns = {
        "start_year": F.year(admission_date),
        "start_week": F.weekofyear(admission_date),
        "end_year": F.year(discharge_date),
        "end_week": F.weekofyear(discharge_date),
    }
    return (
        select_cohort(admission_facts, settings)
        .withColumns(calendar_columns)
        .select(COHORT_COLUMNS)
    )


def cohort_totals(cohort: DataFrame) -> DataFrame:
    """Aggregate cohort totals per patient class and for ``All``, zero-filling classes with no stays."""
    admission_week = week_start("start_datetime_adms")
    totals = (
        cohort.rollup("patient_class")
        .agg(
            F.count("*").alias("admissions"),
            F.count_distinct("project_id").alias("patients"),
            F.sum("total_drugs_admin").alias("administrations"),
            F.sum("theatre_performed_per_adms").alias("procedures"),
            F.count_if(F.col("total_drugs_admin") == 0).alias(
                "admissions_without_medication"
            ),
            F.to_date(F.max("start_datetime_adms")).alias("last_admission_date"),
            F.count_distinct(F.when(~F.col("covid"), admission_week)).alias(
                "weeks_pre"
            ),
            F.count_distinct(F.when(F.col("covid"), admission_week)).alias(
                "weeks_post"
            ),
        )
        .fillna({"patient_class": ALL_CLASSES})
    )
    patient_classes = combinations_table(
        cohort.sparkSession, patient_class=[*PATIENT_CLASSES, ALL_CLASSES]
    )
    return patient_classes.join(totals, "patient_class", "left").fillna(0)


def case_mix_measures(cohort: DataFrame, settings: StudySettings) -> DataFrame:
    """Derive the per-stay measures for the period comparison and attach their display labels."""
    orders_per_day = rate("total_drugs_ordered", "hosp_days_adms")
    derived_columns = {
        "period": period_label("covid", settings.period_labels),
        "male": F.col("sex") == "M",
        "drug_admins_per_hosp_days": rate("total_drugs_admin", "hosp_days_adms"),
        "drug_orders_per_hosp_days": orders_per_day,
        "drug_orders_per_hosp_days_if_any": F.when(
            F.col("total_drugs_ordered") != 0, orders_per_day
        ),
        "at_least_one_drug_admin": F.col("total_drugs_admin") > 0,
    }
    measures = cohort.withColumns(derived_columns).select(
        "adms_id", "patient_class", "period", *MEASURE_LABELS
    )
    return with_labels(measures, MEASURE_LABELS)
