"""Jobs that each run one prescribing analysis directly from the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.study import Study
from wardlens.prescribing import outpatients, pathways, surgery, treatment, usage
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.extracts import Extracts


def top_drugs_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 drugs by dose count, including ties.

    A drug is included if fewer than 20 others had more doses that month, so a tie at the last rank
    can produce more than 20 rows.
    """
    return usage.top_drugs(Extracts(spark, data_dir).doses)


def complete_drug_dates(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a daily time series of dose counts per drug for charting or forecasting.

    Missing dates between a drug's first and last dose are zero-filled, so the rolling mean spans calendar days.
    """
    return usage.daily_doses_per_drug(
        Extracts(spark, data_dir).doses, settings.rolling_width
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each drug, per month and overall.

    Distinct counts are not additive, so exact totals would require shuffling patient IDs for every
    aggregation level. Sketches produce all levels in one pass.
    """
    return usage.approx_distinct_patients(Extracts(spark, data_dir).doses)


def clean_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary for the drug class columns of wide tables.

    Class names that differ only in case or punctuation would collide, so each gets a unique column name,
    along with a label and its order count.
    """
    return usage.class_column_names(Extracts(spark, data_dir).orders)


def antimicrobial_use_by_specialty(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the monthly antimicrobial stewardship report.

    For each specialty and patient class, report the days with any antimicrobial per 1000 hospital days, and
    the total number of drug-days.
    """
    study = Study(spark, data_dir, settings)
    return usage.antimicrobial_use(*study.prepare("days", "stay_doses"), settings.drugs)


def dose_to_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dose was covered by an active order.

    Each dose is matched to the latest order for that patient and drug as of the dose time. ``status`` is
    ``covered``, ``expired`` if the order had ended, or ``no_order``.
    """
    extracts = Extracts(spark, data_dir)
    return treatment.match_doses_to_orders(extracts.doses, extracts.orders)


def therapy_courses(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the duration of treatment courses for each pharmaceutical class.

    A course is a run of consecutive treatment dates within one stay.
    """
    return treatment.therapy_courses(Study(spark, data_dir, settings).stay_doses)


def antimicrobial_pathways(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the sequences in which antimicrobials are started, combined and switched within stays.

    A pathway such as ``Penicillins > Aminoglycosides + Penicillins`` lists the classes on each treatment date, with
    consecutive duplicates removed. Cohort stays are counted by pathway, patient class and period to show whether
    treatment became broader or changed more often after the cut-off.
    """
    return pathways.treatment_pathways(
        *Study(spark, data_dir, settings).prepare("cohort", "medication_doses"),
        settings.drugs.antimicrobial_class,
    )


def drug_pairs_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of drugs that are frequently co-administered.

    Useful for spotting regimens and possible interactions. A pair must co-occur on at least five patient-days.
    ``lift`` is the ratio of observed co-occurrence to that expected by chance.
    """
    return treatment.drug_pairs_same_day(Extracts(spark, data_dir).doses)


def surgical_prophylaxis(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether antimicrobial prophylaxis started and stopped on time for each operation.

    ``timing`` is ``on_time`` for a dose in the hour before the start, ``early`` for one in the 24 hours before,
    ``late`` for one during the operation, otherwise ``none``. ``doses_after`` counts doses in the 72 hours after
    the end, and ``prolonged`` flags whether any of them came after the first 24 hours.
    """
    extracts = Extracts(spark, data_dir)
    return surgery.surgical_prophylaxis(
        extracts.theatre, extracts.doses, extracts.orders, settings
    )


def outpatient_treatment_continuity(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure weekly outpatient treatment continuity to assess the effect of clinic closures.

    Each week's ``patients`` on a drug class have ``started`` it, ``continued`` it from the previous week or
    ``resumed`` it after a gap. ``lapsed`` counts patients whose coverage ended the previous week.
    """
    return outpatients.treatment_continuity(Extracts(spark, data_dir).orders, settings)
