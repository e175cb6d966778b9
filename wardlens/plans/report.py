"""Build and save the study report, and restate it after amendments."""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from wardlens.amendments.merge import amended_admissions, quarantine_invalid
from wardlens.plans.build import input_fingerprint
from wardlens.plans.study import Study
from wardlens.reports import comparisons, rolling
from wardlens.reports.labels import variable_labels
from wardlens.session import run_concurrently
from wardlens.settings import DEFAULT_SETTINGS, StudySettings
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.store import TableStore

REPORT, LABELS = "study_report", "report_labels"
RESTATED_REPORT = "restated_study_report"
RESTATEMENT = "restatement"

REPORT_PARTITION_COLUMNS = ["report_table", "patient_class"]

REPORT_TABLES = (
    "weekly_activity_comparison",
    "case_mix_comparison",
    "specialty_bed_day_comparison",
    "therapeutic_class_comparison",
)
FIGURES = {
    "rolling_admissions_discharges": rolling.rolling_admissions_discharges,
    "rolling_occupancy": rolling.rolling_occupancy,
}

# Reusing these saved datasets avoids most of the report's computation.
REUSABLE_DATASETS = (
    "clean_admissions",
    "eligible_orders",
    "daily_class_doses",
    "therapeutic_class_rate",
)


def reuse_finished_build(study: Study, store: TableStore) -> None:
    """Reuse saved datasets whose fingerprint matches the current input files and settings."""
    saved_fingerprints = {
        dataset: store.stamp(dataset) for dataset in REUSABLE_DATASETS
    }
    if any(saved_fingerprints.values()):
        current_fingerprint = input_fingerprint(study)
        for dataset in (
            dataset
            for dataset, saved in saved_fingerprints.items()
            if saved == current_fingerprint
        ):
            study.use_saved(dataset, store.read(dataset))


def build_report_rows(study: Study) -> DataFrame:
    """Combine the four comparison tables in long format. With ``sharing``, orders and doses are linked only once."""
    tables = run_concurrently(
        study.extracts.spark,
        lambda name: materialize(getattr(study, name)),
        REPORT_TABLES,
    )
    return comparisons.combine_tables(tables, study.settings)


def _save_report(study: Study, store: TableStore) -> DataFrame:
    def save_tables() -> None:
        report_df = build_report_rows(study)
        specs = {
            REPORT: (report_df, REPORT_PARTITION_COLUMNS),
            LABELS: (variable_labels(report_df), []),
        }
        run_concurrently(
            store.spark,
            lambda name: store.save(name, specs[name][0], partition_by=specs[name][1]),
            specs,
        )

    def save_output(name: str) -> None:
        if name in FIGURES:
            store.save(name, FIGURES[name](study.cohort, study.settings))
        else:
            save_tables()

    run_concurrently(store.spark, save_output, [REPORT, *FIGURES])
    return store.read(REPORT)


def study_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare weekly activity, case mix, specialties and drug classes before and after the cut-off.

    The report is partitioned by table and patient class and saved alongside its labels and the data for the two
    figures, overwriting any previous report. ``settings`` holds the cut-off date and the study window.
    """
    study = Study(spark, data_dir, settings, sharing=True)
    store = TableStore(spark, output_dir)
    with scratch_scope(spark, output_dir):
        reuse_finished_build(study, store)
        return _save_report(study, store)


def report_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the study report and return the display label and scale for each variable."""
    store = TableStore(spark, output_dir)
    study_report(spark, data_dir, store.root.path, settings)
    return store.read(LABELS)


def restate_study_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the study results before and after applying late discharges, corrections and withdrawals.

    The full study is rerun on the amended admissions. Each row of either report is returned with its original and
    restated values and whether its significance changed. Both reports and the comparison are saved.
    """
    study = Study(spark, data_dir, settings, sharing=True)
    store = TableStore(spark, output_dir)

    def save_restated(amended: Study) -> DataFrame:
        return store.save(
            RESTATED_REPORT,
            build_report_rows(amended),
            partition_by=REPORT_PARTITION_COLUMNS,
        )

    with scratch_scope(spark, output_dir):
        reuse_finished_build(study, store)
        setup_tasks = [
            partial(
                amended_admissions, study.extracts.admissions, study.extracts.amendments
            ),
            partial(quarantine_invalid, store, study.extracts.amendments),
            partial(study.prepare, "doses", "days"),
        ]
        amended = study.with_admissions(run_concurrently(spark, call, setup_tasks)[0])
        study.count_doses_with(amended)
        reports = run_concurrently(
            spark,
            call,
            [partial(_save_report, study, store), partial(save_restated, amended)],
        )
        return store.save(RESTATEMENT, comparisons.restatement(*reports))


def merge_summaries(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Format the study report for display, with day cases and inpatients side by side."""
    return comparisons.side_by_side(
        build_report_rows(Study(spark, data_dir, settings, sharing=True)), settings
    )
