"""Hospital activity jobs, each running one analysis directly on the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.activity import beds, history, look_back, workload
from wardlens.datasets.admissions import explode_hospital_days, with_last_date
from wardlens.datasets.medication import filter_drug_orders
from wardlens.plans.study import Study
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.extracts import Extracts


def union_admission_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the admissions from the current and legacy record systems.

    Columns are matched by name and no cleaning is applied. ``source`` identifies each row's source system.
    """
    extracts = Extracts(spark, data_dir)
    return history.union_admissions(extracts.admissions, extracts.legacy_admissions)


def unpivot_stay_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot stays into admission and discharge events.

    Each recorded stay produces two rows. The discharge row of an open stay has a null date.
    """
    return history.unpivot_stay_dates(Extracts(spark, data_dir).admissions)


def seasonal_baseline(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare weekly admissions and discharges with a seasonal baseline.

    Each study week's counts are divided by the mean for the same ISO week across the years covered by
    the legacy record system.
    """
    extracts = Extracts(spark, data_dir)
    return history.compute_seasonal_baseline(
        extracts.admissions, extracts.legacy_admissions, settings
    )


def continuous_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's stays into continuous hospital spells.

    Transfers and duplicate records split one visit across several rows. Overlapping or adjacent stays are
    merged transitively into a single spell.
    """
    return beds.merge_stays_into_spells(Extracts(spark, data_dir).admissions)


def hourly_census(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the hourly bed census per directorate.

    Counts arrivals, departures and patients present. Daily counts hide the midday peak, when arrivals
    overlap with patients awaiting discharge.
    """
    return beds.compute_hourly_census(Study(spark, data_dir, settings).detailed_stays)


def episode_bed_days(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute weekly bed days by admitting and treating specialty.

    The study attributes a whole stay to its admitting specialty. This job also attributes each day to the
    specialty responsible at the end of that day.
    """
    study = Study(spark, data_dir, settings)
    return beds.episode_bed_days(study.stays, study.extracts.episodes)


def readmission_rates(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute 30-day inpatient readmission rates.

    Rates are grouped by specialty and discharge period, to check whether shorter or fewer stays were offset
    by readmissions.
    """
    return beds.compute_readmission_rates(
        Study(spark, data_dir, settings).stays, settings
    )


def patient_history_at_admission(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute patient history features to compare case mix before and after the cut-off.

    For each cleaned stay, counts the patient's stays, hospital days, operations, doses and distinct drugs in the
    previous 90 days, and the days since their last discharge in either record system. ``full_look_back`` is false
    when the look-back window starts before the current records do, in which case the counts may be too low.
    """
    study = Study(spark, data_dir, settings)
    return look_back.with_look_back_features(
        study.stays,
        study.operations,
        study.extracts.doses,
        study.extracts.legacy_admissions,
        settings,
    )


def approx_stay_quantiles(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate length-of-stay quantiles per service and period.

    Computes the quartiles and 95th percentile in a single pass over the raw admissions, with a rank error
    of at most 0.1%.
    """
    return beds.estimate_stay_quantiles(Extracts(spark, data_dir).admissions, settings)


def weekly_theatre_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise weekly theatre bookings by outcome.

    Unlike ``admission_theatre``, this covers all bookings, including cancellations that never led to an
    admission.
    """
    return workload.compute_weekly_theatre_use(Extracts(spark, data_dir).theatre)


def surgery_backlog(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the cumulative surgery backlog per specialty.

    Most postponed operations are still needed, so weekly shortfalls against the baseline before the cut-off
    are accumulated. A negative backlog means that a specialty has exceeded its baseline.
    """
    stays, operations = Study(spark, data_dir, settings).prepare("stays", "operations")
    return workload.compute_surgery_backlog(
        explode_hospital_days(with_last_date(stays)), operations, settings
    )


def working_day_activity(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare mean daily activity on working and non-working days.

    Inpatient orders, outpatient orders and operations are averaged by day type and period, including days
    with no activity.
    """
    study = Study(spark, data_dir, settings)
    orders = filter_drug_orders(study.extracts.orders, settings.drugs)
    return workload.compute_working_day_activity(
        orders, study.operations, study.extracts.holidays, settings
    )


def pivot_specialty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weekly consultant episode counts into one column per tracked specialty.

    The output schema is fixed, so dashboards can rely on it regardless of which specialties are in the data.
    """
    return workload.pivot_weekly_episodes_by_specialty(
        Extracts(spark, data_dir).episodes
    )


def care_team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consultants into care teams based on shared stays.

    Consultants who share at least two stays are joined by an edge, and each connected component is a team.
    A consultant with no edges forms a single-member team.
    """
    return workload.find_care_teams(Extracts(spark, data_dir).episodes)
