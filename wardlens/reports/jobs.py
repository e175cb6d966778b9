"""Jobs that build individual parts of the study report directly from the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.study import Study
from wardlens.reports import cohort, comparisons, rolling, weekly
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.store import TableStore

_SERIES_COLUMNS = (
    "patient_class variable period n n_missing p25 median p75 statistic p_value".split()
)


def study_cohort(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the stays in the study cohort.

    These are the rows of ``admission_facts`` that have a patient class and start in the study window.
    ``discharged`` flags stays that also end in the window.
    """
    return Study(spark, data_dir, settings).study_cohort


def cohort_totals(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute summary totals for the cohort.

    Returns one row per patient class and an ``All`` row, in which a patient seen in both classes counts once.
    """
    return cohort.cohort_totals(Study(spark, data_dir, settings).cohort_with_activity)


def case_mix_measures(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the case-mix measures for each cohort stay.

    Covers age, sex, length of stay, admission route, medication per day and surgery, each with a display
    label in its column metadata.
    """
    return Study(spark, data_dir, settings).case_mix_measures


def weekly_bed_use(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the cohort's bed days and bed nights per week.

    Day cases add a bed day but no bed night. Stays are counted until they end, even after the study window.
    """
    return weekly.weekly_bed_use(Study(spark, data_dir, settings).cohort)


def weekly_inpatient_activity(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate inpatient activity by week.

    Reports admissions, discharges, bed days and nights, doses and procedures for each week with an admission.
    Doses and procedures are also reported per 1000 bed days.
    """
    return Study(spark, data_dir, settings).weekly_inpatient_activity


def weekly_day_case_activity(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate day-case activity by week.

    Dose counts come from the orders. Doses and procedures are also reported per 1000 admissions.
    """
    return Study(spark, data_dir, settings).weekly_day_case_activity


def rolling_admissions_discharges(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count daily admissions and discharges, with a rolling mean.

    ``type`` distinguishes inpatient admissions, inpatient discharges and day cases. The rolling mean removes
    weekly seasonality, which would otherwise hide the trend.
    """
    return rolling.rolling_admissions_discharges(
        Study(spark, data_dir, settings).cohort, settings
    )


def rolling_administrations(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum doses by admission date, with a rolling mean.

    All doses in a stay are attributed to its start date.
    """
    return rolling.rolling_administrations(
        Study(spark, data_dir, settings).doses_per_stay_day, settings
    )


def rolling_theatre(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count daily operations on admitted patients, with a rolling mean.

    Returns one series per patient class. By default, dates without surgery have no row.
    """
    return rolling.rolling_theatre(
        Study(spark, data_dir, settings).daily_operations, settings
    )


def rolling_occupancy(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily inpatient occupancy, with a rolling mean.

    Only cohort stays are counted, so the series starts low and extends past the study window.
    """
    return rolling.rolling_occupancy(Study(spark, data_dir, settings).cohort, settings)


def weekly_activity_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare weekly activity between periods (report table 1).

    Computes quartiles per period and a rank-sum test for each weekly measure. The saved table is
    partitioned by patient class.
    """
    with scratch_scope(spark, output_dir):
        comparison = Study(spark, data_dir, settings).weekly_activity_comparison.select(
            _SERIES_COLUMNS
        )
        return TableStore(spark, output_dir).save(
            "weekly_activity_comparison", comparison, partition_by=["patient_class"]
        )


def case_mix_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the case mix between periods (report table 2).

    The summary and test depend on each measure's type. The saved table is partitioned by patient class
    and also includes labels, missing counts and test statistics.
    """
    with scratch_scope(spark, output_dir):
        comparison = Study(spark, data_dir, settings).case_mix_comparison
        saved = TableStore(spark, output_dir).save(
            "case_mix_comparison", comparison, partition_by=["patient_class"]
        )
    return saved.select(comparisons.TABLE_COLUMNS)


def specialty_bed_day_comparison(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare bed days per specialty between periods (report table 3).

    Computes quartiles per period and a rank-sum test on weekly bed days. Low-volume specialties are pooled.
    """
    return (
        Study(spark, data_dir, settings)
        .specialty_bed_day_comparison.select(_SERIES_COLUMNS)
        .drop("n_missing")
    )


def therapeutic_class_comparison(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare drug use per therapeutic class between periods (report table 4).

    Computes quartiles per period and a rank-sum test on the daily rates in ``therapeutic_class_rate``.
    """
    return (
        Study(spark, data_dir, settings)
        .therapeutic_class_comparison.select(_SERIES_COLUMNS)
        .drop("n_missing")
    )


def pharmaceutical_class_comparison(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare days of therapy per pharmaceutical class between periods.

    A therapeutic class's rate can stay flat while its drug mix shifts, or rise only because dosing became
    more frequent. Comparing the days of therapy in ``pharmaceutical_class_dot`` reveals both effects.
    """
    comparison = comparisons.drug_class_comparison(
        Study(spark, data_dir, settings).pharmaceutical_class_dot, settings
    )
    return comparison.select(_SERIES_COLUMNS).drop("n_missing")


def headline_changes(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the study's two headline metrics.

    These are the relative changes, from the pre-period to the post-period, in median weekly day cases and
    in median inpatient doses per bed day.
    """
    weekly_tables = Study(spark, data_dir, settings).prepare(
        "weekly_day_case_activity", "weekly_inpatient_activity"
    )
    return comparisons.headline_changes(*weekly_tables, settings)


def key_figures(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Format the cohort totals and the two headline changes for use in a written report."""
    study = Study(spark, data_dir, settings)
    cohort_df, _ = study.prepare("cohort_with_activity", "daily_doses")
    study.use_saved("cohort_with_activity", materialize(cohort_df))
    changes = comparisons.headline_changes(
        study.weekly_day_case_activity, study.weekly_inpatient_activity, settings
    )
    return comparisons.key_figures(
        cohort.cohort_totals(study.cohort_with_activity), changes
    )
