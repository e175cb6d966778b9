"""Jobs that profile, audit or repair the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.datasets.admissions import group_duplicate_stays
from wardlens.datasets.medication import count_drug_classifications
from wardlens.operators.ordered import forward_fill, number_rows
from wardlens.plans.study import Study
from wardlens.quality import audits
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import IDENTIFIERS, STUDY_EXTRACTS
from wardlens.stats.profiling import profile_tables


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six raw extracts.

    Reports row, null and distinct counts, and whether each column is best summarised as binary,
    categorical or continuous.
    """
    extracts = Extracts(spark, data_dir)
    extracts.check(STUDY_EXTRACTS)
    return profile_tables(
        {name: extracts.table(name) for name in STUDY_EXTRACTS}, IDENTIFIERS
    )


def forward_fill_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each consultant's main specialty.

    The specialty is often entered only once, so a null code or name is filled from the consultant's previous
    episode in source row order.
    """
    specialty_columns = ["spect_nat_code", "spect_nat_name"]
    episodes = Extracts(spark, data_dir).episodes.select(
        "src_row", "consultant_code", *specialty_columns
    )
    return forward_fill(episodes, ["consultant_code"], "src_row", specialty_columns)


def surrogate_admission_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate IDs to admissions for tools that require them.

    ``src_row`` has gaps. ``file_position`` numbers rows from 1 in ``src_row`` order, and ``time_position``
    numbers them by admission time, nulls last.
    """
    admissions = Extracts(spark, data_dir).admissions.select(
        "src_row", "start_datetime"
    )
    with_file_position = number_rows(admissions, "file_position", ["src_row"])
    return number_rows(
        with_file_position,
        "time_position",
        [F.asc_nulls_last("start_datetime"), "src_row"],
    )


def cohort_attrition(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the admissions excluded at each step, for a cohort flow diagram.

    Each raw row is counted once, under its first matching exclusion rule or as part of the cohort.
    """
    extracts = Extracts(spark, data_dir)
    grouped_stays = group_duplicate_stays(
        extracts.admissions, extracts.episodes, settings
    )
    return audits.cohort_attrition(
        extracts.admissions, grouped_stays, extracts.demographics, settings
    )


def drug_lookup_conflicts(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find drug codes with more than one classification in the orders.

    Each additional classification duplicates all of the code's doses in ``clean_administrations``;
    ``extra_rows`` counts the rows added by this join fan-out.
    """
    extracts = Extracts(spark, data_dir)
    return audits.drug_lookup_conflicts(
        count_drug_classifications(extracts.orders, settings.drugs), extracts.doses
    )


def event_linkage_audit(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit how well raw orders, doses and theatre bookings link to cleaned stays.

    Shows the impact of the linkage rules: the study double-counts events that match multiple stays, and a
    date-only match is accepted for orders but not for doses.
    """
    study = Study(spark, data_dir, settings)
    events_by_source = {
        "order": study.extracts.orders,
        "dose": study.extracts.doses,
        "theatre": study.extracts.theatre,
    }
    return audits.event_linkage_audit(events_by_source, study.stays)


def dose_count_reconciliation(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile order-reported dose counts with recorded dose rows.

    The study uses both sources. They are compared for each stay within the age limit.
    """
    study = Study(spark, data_dir, settings)
    return audits.dose_count_reconciliation(
        *study.prepare("stays_with_activity", "stay_doses")
    )


def overlapping_stays(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find overlapping stays for the same patient.

    Cleaning retains these stays, and each contributes its own bed days. Stays that only share an endpoint
    are not reported.
    """
    return audits.overlapping_stays(Study(spark, data_dir, settings).stays)
