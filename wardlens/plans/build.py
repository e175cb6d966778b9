"""Build and save the study's datasets, with support for resuming interrupted runs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial, reduce
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.datasets.rates import pivot_rates
from wardlens.functions.dates import month_start
from wardlens.operators.reshape import constant_table
from wardlens.plans.study import Study
from wardlens.session import run_concurrently
from wardlens.settings import (
    DEFAULT_SETTINGS,
    INPATIENT_MODE,
    OUTPATIENT_MODE,
    StudySettings,
)
from wardlens.sources import schemas
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.store import TableStore, quarantine_table_name
from wardlens.sources.validation import filter_rejected_rows
from wardlens.stats.profiling import profile_tables

Plan = Callable[[Study], DataFrame]

INPUTS = (*schemas.STUDY_EXTRACTS, schemas.HOLIDAYS)

# Datasets depend only on those of earlier stages. Each stage mixes large tables with small ones, whose many
# short jobs would otherwise leave the cluster idle.
STAGES = (
    (
        "clean_admissions",
        "clean_administrations",
        "clean_orders",
        "clean_theatre",
        "eligible_orders",
    ),
    (
        "admission_administrations",
        "admission_facts",
        "admission_theatre",
        "occupancy_by_specialty",
    ),
    (
        "therapeutic_class_dot",
        "pharmaceutical_class_dot",
        "therapeutic_class_rate",
        "daily_administration_rate",
        "admission_day_orders",
        "patient_day_spine",
    ),
)
DATASETS = tuple(dataset for stage in STAGES for dataset in stage)

# Tables with one row per dose or order are partitioned by the month of these date columns.
MONTH = "month"
PARTITION_DATES = {
    "clean_administrations": "start_date",
    "admission_administrations": "date",
    "admission_day_orders": "date",
    "cohort_day_orders": "date",
}


def _quarantine_plans(*extracts: str) -> dict[str, Plan]:
    def get_rejected_rows(extract: str, study: Study) -> DataFrame:
        return filter_rejected_rows(study.extracts.table(extract))

    return {
        quarantine_table_name(extract): partial(get_rejected_rows, extract)
        for extract in extracts
    }


def _theatre_profile(study: Study) -> DataFrame:
    return profile_tables(
        {schemas.THEATRE: study.extracts.theatre}, schemas.IDENTIFIERS
    )


def _order_mode_plan(mode: str) -> Plan:
    return lambda study: study.clean_orders.where(F.col(schemas.ORDER_MODE) == mode)


def _wide(dataset: str, level_col: str) -> dict[str, Plan]:
    return {
        f"{dataset}_wide": lambda study: pivot_rates(getattr(study, dataset), level_col)
    }


# Quarantine and profile tables for a dataset's inputs, saved alongside it.
INPUT_REPORTS: dict[str, dict[str, Plan]] = {
    "clean_orders": _quarantine_plans(schemas.ORDERS),
    "clean_admissions": _quarantine_plans(schemas.ADMISSIONS, schemas.EPISODES),
    "clean_theatre": {
        **_quarantine_plans(schemas.THEATRE),
        "theatre_profile": _theatre_profile,
    },
    "clean_administrations": _quarantine_plans(schemas.DOSES),
}

# Subsets, aggregates and pivots of a dataset, saved after it.
COMPANION_TABLES: dict[str, dict[str, Plan]] = {
    "clean_orders": {
        "inpatient_orders": _order_mode_plan(INPATIENT_MODE),
        "outpatient_orders": _order_mode_plan(OUTPATIENT_MODE),
    },
    "admission_theatre": {"daily_operations": attrgetter("daily_operations")},
    "therapeutic_class_dot": _wide("therapeutic_class_dot", schemas.THERAPEUTIC_CLASS),
    "therapeutic_class_rate": {
        **_wide("therapeutic_class_rate", schemas.THERAPEUTIC_CLASS),
        "daily_class_doses": attrgetter("daily_class_doses"),
    },
    "pharmaceutical_class_dot": _wide(
        "pharmaceutical_class_dot", schemas.PHARMACEUTICAL_CLASS
    ),
}


def input_fingerprint(study: Study) -> str:
    """Fingerprint a study's input files and settings. Equal fingerprints imply identical datasets."""
    files_fingerprint = study.extracts.fingerprint(INPUTS)
    return hashlib.sha256(
        f"{files_fingerprint} {study.settings!r}".encode()
    ).hexdigest()


def publish(
    study: Study, store: TableStore, dataset: str, fingerprint: str = ""
) -> DataFrame:
    """Save a dataset and its related tables, skipping any already saved with ``fingerprint``; return the saved data."""

    def save_table(table: str, df: DataFrame) -> None:
        if table in PARTITION_DATES:
            with_month_df = df.withColumn(MONTH, month_start(PARTITION_DATES[table]))
            store.save(table, with_month_df, partition_by=[MONTH], stamp=fingerprint)
        else:
            store.save(table, df, stamp=fingerprint)

    def save_stale_tables(plans: dict[str, Plan]) -> None:
        stale_tables = [
            table
            for table in plans
            if not fingerprint or store.stamp(table) != fingerprint
        ]
        run_concurrently(
            store.spark,
            lambda table: save_table(table, plans[table](study)),
            stale_tables,
        )

    save_stale_tables({dataset: attrgetter(dataset), **INPUT_REPORTS.get(dataset, {})})
    df = store.read(dataset).drop(MONTH)
    study.use_saved(dataset, df)
    save_stale_tables(COMPANION_TABLES.get(dataset, {}))
    return df


def _sizes(store: TableStore) -> DataFrame:
    """Count the rows and distinct patients of every saved dataset in a single aggregation."""
    tables = {dataset: store.read(dataset) for dataset in DATASETS}
    dataset_flags = [
        (dataset, "project_id" in df.columns) for dataset, df in tables.items()
    ]
    dfs = [
        constant_table(
            store.spark, "dataset string, has_patients boolean", dataset_flags
        )
    ]
    for dataset, has_patients in dataset_flags:
        patient_cols = ["project_id"] if has_patients else []
        dfs.append(
            tables[dataset].select(F.lit(dataset).alias("dataset"), *patient_cols)
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("dataset")
        .agg(
            F.count_if(F.col("has_patients").isNull()).alias("row_count"),
            F.when(F.bool_or("has_patients"), F.count_distinct("project_id")).alias(
                "patients"
            ),
        )
    )


def build_study_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and save all cleaned, linked and daily datasets; return their row and patient counts.

    Inputs are validated before anything is written. Datasets already built from the same files and
    settings are skipped, so an interrupted build resumes where it left off.
    """
    study = Study(spark, data_dir, settings, sharing=True)
    study.extracts.check(INPUTS)
    store = TableStore(spark, output_dir)
    fingerprint = input_fingerprint(study)
    with scratch_scope(spark, output_dir):
        for stage in STAGES:
            run_concurrently(
                spark,
                lambda dataset: publish(study, store, dataset, fingerprint),
                stage,
            )
    return _sizes(store)
