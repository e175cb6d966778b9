"""Test on synthetic data that per-task row counts stay bounded regardless of table size."""

from __future__ import annotations

from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    at,
    run_reference_sql,
    collect_sorted_rows,
    spark_settings,
    task_totals,
    write_extracts,
)
from wardlens.catalog import JOBS
from wardlens.operators import skew
from wardlens.sources import schemas
from wardlens.streaming import dose_counts

PATIENTS, DOSES_EACH, TASK_ROWS = 800, 80, 2000


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture(scope="module")
def busy_ward(tmp_path_factory) -> str:
    """Write extracts of day cases that each receive many drugs across 20 classes. An amendment deletes the first stay."""
    start_times = {
        patient_id: at("2020-01-01 08:00") + timedelta(patient_id % 200)
        for patient_id in range(PATIENTS)
    }
    drugs = [
        {"drug_code": str(index), "drug_name": "SALINE"} for index in range(DOSES_EACH)
    ]
    stays = [
        {"src_row": n, "project_id": n, "encounter_key": n, "start_datetime": start}
        for n, start in start_times.items()
    ]
    deletion = {
        "amendment_id": 1,
        "changed_at": "2020-09-01 00:00",
        "change_type": "delete",
        "encounter_key": 0,
    }
    tables = {
        schemas.ADMISSIONS: [
            {**stay, "end_datetime": stay["start_datetime"] + timedelta(hours=9)}
            for stay in stays
        ],
        schemas.DEMOGRAPHICS: [
            {"project_id": n, "sex": "F", "date_of_birth": "2010-01-01"}
            for n in start_times
        ],
        schemas.ORDERS: [
            {
                "project_id": 0,
                "start_datetime": start_times[0],
                schemas.THERAPEUTIC_CLASS: f"class {index % 20}",
                **drug,
            }
            for index, drug in enumerate(drugs)
        ],
        schemas.DOSES: [
            {"project_id": n, "start_datetime": start_times[n], **drug}
            for n in start_times
            for drug in drugs
        ],
        schemas.AMENDMENTS: [deletion],
    }
    return write_extracts(tmp_path_factory.mktemp("busy_ward"), tables)


@pytest.fixture
def small_tasks(spark):
    with spark_settings(spark, {"spark.wardlens.maxTaskRows": str(TASK_ROWS)}):
        yield


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "job",
    [
        "patient_history_at_admission",
        "pivot_class_indicators",
        "dose_count_reconciliation",
    ],
)
def test_rows_per_task_are_bounded(spark, busy_ward, tmp_path, job):
    with task_totals(spark, tmp_path) as metrics:
        result = JOBS[job](spark, busy_ward).toArrow()
    assert_same_table(result, run_reference_sql(job, busy_ward))
    assert metrics["most_received"] < 2.5 * TASK_ROWS


@pytest.mark.usefixtures("small_tasks")
def test_hot_key_duplicates_are_pre_aggregated(spark, tmp_path):
    skewed_df = spark.range(30_000).select(
        F.when(F.col("id") % 2 == 1, F.col("id")).alias("key")
    )
    with task_totals(spark, tmp_path) as metrics:
        counts = collect_sorted_rows(skew.count_duplicates(skewed_df, ["key"]))
    assert counts == [*((key, 1) for key in range(1, 30_000, 2)), (None, 15_000)]
    assert metrics["most_received"] < 2.5 * TASK_ROWS


@pytest.mark.usefixtures("small_tasks")
def test_large_dose_batch_is_deduplicated_in_bounded_partitions(spark, busy_ward):
    partition_sizes = []
    original_materialize = dose_counts.materialize

    def record_size_and_materialize(df):
        partition_sizes.append(get_max_partition_size(df))
        return original_materialize(df)

    with mock.patch.object(dose_counts, "materialize", record_size_and_materialize):
        counts = JOBS["stream_daily_class_doses"](spark, busy_ward).toArrow()
    assert_same_table(counts, run_reference_sql("stream_daily_class_doses", busy_ward))
    assert max(partition_sizes) < 2.5 * TASK_ROWS
