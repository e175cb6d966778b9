"""Jobs that build a single dataset from the raw extracts.

Each job writes its dataset under ``output_dir``, overwriting any previous version, and returns the saved
rows. If ``output_dir`` is not set, output goes to scratch storage. To build multiple datasets, use
``build_study_datasets``, which reuses intermediate results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.datasets import admissions, rates
from wardlens.datasets.linkage import ORDER_DETAIL_COLUMNS, STAY_DETAIL_COLUMNS
from wardlens.plans.build import publish
from wardlens.plans.study import Study
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import THERAPEUTIC_CLASS
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.store import TableStore


def _build_dataset(
    dataset: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: StudySettings,
) -> DataFrame:
    with scratch_scope(spark, output_dir):
        return publish(
            Study(spark, data_dir, settings), TableStore(spark, output_dir), dataset
        )


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Filter out non-drug orders and add calendar features.

    Prescribing systems also record feeds, devices and deliveries, which would inflate every count, so
    denylisted and unnamed entries are removed. Rows are not deduplicated. Inpatient and outpatient
    orders are also saved as separate tables.
    """
    return _build_dataset("clean_orders", spark, data_dir, output_dir, settings)


def clean_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean and deduplicate admissions to one row per hospital stay.

    Open stays are closed, each stay is classified by the dates it spans and assigned its first specialty, and
    false starts and duplicates are removed. The saved table also includes the ``stay_calendar`` columns.
    """
    stays = _build_dataset("clean_admissions", spark, data_dir, output_dir, settings)
    return stays.select(*admissions.STAY_COLUMNS, "number_of_stays")


def patient_day_spine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the date spine of patient-days.

    The result has one row per cleaned stay and date from admission to discharge. It provides the
    denominator for every rate and is the base table for joining orders, doses and operations.
    """
    return _build_dataset("patient_day_spine", spark, data_dir, output_dir, settings)


def clean_theatre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean surgery bookings, keeping those with a non-zero duration.

    Cancelled bookings are retained so they can still be counted. A profile of missing and distinct values
    per input column is saved as ``theatre_profile``.
    """
    return _build_dataset("clean_theatre", spark, data_dir, output_dir, settings)


def clean_administrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enrich doses with drug classes looked up from the orders.

    The dose feed has no drug classes, so each dose gets one row per classification its drug code has in the
    orders, or a single row with null classes if the code was never ordered.
    """
    return _build_dataset(
        "clean_administrations", spark, data_dir, output_dir, settings
    )


def occupancy_by_specialty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute daily bed occupancy by patient class and specialty.

    The top specialties by stay count are kept and the rest are pooled. The result covers patients of all
    ages from the study start date onwards.
    """
    return _build_dataset(
        "occupancy_by_specialty", spark, data_dir, output_dir, settings
    )


def admission_theatre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Link operations to hospital stays.

    Bookings have no stay ID, so a performed operation matches every stay the patient has on that date.
    Counts per date and patient class are saved as ``daily_operations``.
    """
    return _build_dataset("admission_theatre", spark, data_dir, output_dir, settings)


def admission_day_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Link medication orders to each day of each stay.

    The result has one row per day and order; a day without orders gets one row with null order columns. Each
    row includes the stay's surgery total and the patient's sex and age. Patients over the age limit are
    excluded. The saved table also includes the stay and drug detail columns.
    """
    saved = _build_dataset(
        "admission_day_orders", spark, data_dir, output_dir, settings
    )
    return saved.drop(*STAY_DETAIL_COLUMNS, *ORDER_DETAIL_COLUMNS)


def cohort_day_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build day-level orders for the study cohort, for analyses that need a finer grain than per-stay totals.

    The result is ``admission_day_orders`` filtered to ``study_cohort`` stays, including days after the study
    window, with the stay's directorate, route and problem and the order's drug name and lower-level classes.
    """
    return _build_dataset("cohort_day_orders", spark, data_dir, output_dir, settings)


def admission_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the stay-level fact table used by downstream analyses.

    Each stay within the age limit has its length and totals for orders, reported doses and procedures. Rare
    admission types and sources are pooled. The study window filter is not applied at this stage.
    """
    return _build_dataset("admission_facts", spark, data_dir, output_dir, settings)


def admission_administrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Link administered doses to hospital stays.

    A dose matches a stay only if it falls between the admission and discharge times. A day on which the
    patient had no doses is kept as a row with null drug columns. No age limit is applied. The saved table
    also includes the stay detail columns.
    """
    return _build_dataset(
        "admission_administrations", spark, data_dir, output_dir, settings
    ).drop(*STAY_DETAIL_COLUMNS)


def daily_administration_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the daily medication administration rate per patient class.

    The ``admission_administrations`` row count is divided by patient-days so that a drop in occupancy is
    not mistaken for less treatment.
    """
    return _build_dataset(
        "daily_administration_rate", spark, data_dir, output_dir, settings
    )


def therapeutic_class_dot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute days of therapy (DOT) per 1000 patient-days by date and therapeutic class.

    DOT ignores dosing frequency, so classes with different dosing schedules are comparable. Rare and
    missing classes are pooled. A wide table with one column per class is also saved.
    """
    return _build_dataset(
        "therapeutic_class_dot", spark, data_dir, output_dir, settings
    )


def therapeutic_class_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute doses per 100 patient-days by date and therapeutic class.

    Rare and missing classes are pooled, and a class with no doses has a rate of 0. A wide table with one
    column per class is also saved.
    """
    return _build_dataset(
        "therapeutic_class_rate", spark, data_dir, output_dir, settings
    )


def pharmaceutical_class_dot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute days of therapy as in ``therapeutic_class_dot``, at the finer pharmaceutical class level.

    Classes are not pooled, and unclassified rows form a separate class. A wide table is also saved.
    """
    return _build_dataset(
        "pharmaceutical_class_dot", spark, data_dir, output_dir, settings
    )


def pivot_class_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save a 0/1 indicator matrix of hospital days by therapeutic class and return the classes flagged per day.

    The matrix schema depends on the data, so the result summarises each row using a fixed schema.
    """
    with scratch_scope(spark, output_dir):
        matrix = rates.build_class_indicator_matrix(
            Study(spark, data_dir, settings).single_dose_rows, settings
        )
        saved = TableStore(spark, output_dir).save("class_indicators", matrix)
    indicator_columns = [
        name
        for name in saved.columns
        if name.startswith(f"{rates.CLASS_PREFIXES[THERAPEUTIC_CLASS]}_")
    ]
    return saved.select(
        "adms_id",
        "date",
        F.lit(len(indicator_columns)).alias("class_columns"),
        sum(map(F.col, indicator_columns), F.lit(0)).alias("classes_given"),
        F.concat_ws(
            ",", *(F.when(F.col(name) == 1, name) for name in indicator_columns)
        ).alias("columns_set"),
    )


def eligible_orders(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the orders included in the per-stay medication totals.

    Only inpatient orders are included. Ingredients, equipment and intravenous nutrition (identified by name
    when its class is missing) do not count as medication.
    """
    return Study(spark, data_dir, settings).eligible_orders


def daily_operations(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count operations on admitted patients by date and patient class.

    An operation counts once per stay active on its date, regardless of its number of procedures.
    """
    return Study(spark, data_dir, settings).daily_operations


def stay_calendar(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute calendar features for each recorded stay.

    Stays are not cleaned or closed, so the result shows weekdays, weeks and nights as recorded, and which
    stays began before the record system went live.
    """
    stays = admissions.get_recorded_stays(Extracts(spark, data_dir).admissions)
    features = admissions.calendar_features(settings)
    return stays.withColumns(features).select("adms_id", "start_date", *features)
