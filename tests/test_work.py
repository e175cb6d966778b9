"""Test how much data jobs read, shuffle and write, using task metrics on synthetic data."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    at,
    collect_sorted_rows,
    spark_settings,
    task_totals,
    write_extracts,
)
from wardlens import Study, TableStore
from wardlens.amendments.merge import merge_amendments, initialize_base_table
from wardlens.datasets import linkage
from wardlens.datasets.linkage import PATIENT_DAY_KEY, salt_events
from wardlens.functions.dates import month_start
from wardlens.operators.lanes import LANE, LanePartitioner
from wardlens.operators.skew import SALT
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import (
    ADMISSIONS,
    AMENDMENTS,
    DOSES,
    ORDER_MODE,
    ORDERS,
    SCHEMAS,
)
from wardlens.sources.scratch import scratch_scope
from wardlens.streaming.amended_activity import AmendedActivityTracker
from wardlens.streaming.courses import CourseTracker
from wardlens.streaming.dose_counts import ClassDoseTracker, StayDoseTracker
from wardlens.streaming.first_dose import FirstDoseTracker, union_orders_and_doses

PATIENTS_PER_DAY = 1000
LINKED_DATASETS = {"admission_administrations": DOSES, "admission_day_orders": ORDERS}


def generate_records(
    spark, table: str, start_id: int, count: int, hour: int
) -> DataFrame:
    """Generate one row for each of ``count`` patients, with one stay each and a constant daily arrival rate."""
    start = F.expr(
        f"TIMESTAMP_NTZ '2020-01-01 {hour:02}:00:00' + make_dt_interval(int(id / {PATIENTS_PER_DAY}))"
    )
    exprs = dict.fromkeys(
        ["src_row", "project_id", "encounter_key", "amendment_id"], F.col("id")
    )
    exprs |= {
        "start_datetime": start,
        "changed_at": start,
        "end_datetime": start + F.lit(timedelta(hours=9)),
    }
    exprs |= {
        "drug_code": F.lit("d"),
        ORDER_MODE: F.lit("Inpatient"),
        "change_type": F.lit("upsert"),
    }
    columns = [
        exprs.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in SCHEMAS[table]
    ]
    return spark.range(start_id, start_id + count, numPartitions=2).select(columns)


def setup_job_with_history(spark, job: str, folder: Path, num_patients: int):
    """Populate a job's tables with history and return a function that processes one late-arriving row."""

    def generate_history(table: str) -> DataFrame:
        return generate_records(spark, table, 0, num_patients, hour=8)

    store = TableStore(spark, str(folder))
    late_dose = generate_records(spark, DOSES, 5000, 1, hour=9)
    amendment = generate_records(spark, AMENDMENTS, 5000, 1, hour=20)
    if job == "merge":
        generate_history(ADMISSIONS).write.parquet(
            str(folder / f"{ADMISSIONS}.parquet")
        )
        initialize_base_table(Extracts(spark, str(folder)), store)
        return lambda: merge_amendments(store, amendment)
    if job == "amended activity":
        activity_tracker = AmendedActivityTracker(
            store, "t", generate_history(ADMISSIONS)
        )
        return lambda: activity_tracker.take_in(amendment, 0)
    if job == "first doses":
        first_dose_tracker = FirstDoseTracker(store, "t")
        first_dose_tracker.take_in(
            union_orders_and_doses(generate_history(ORDERS), generate_history(DOSES)), 0
        )
        return lambda: first_dose_tracker.take_in(
            union_orders_and_doses(generate_history(ORDERS).limit(0), late_dose), 1
        )
    if job == "stay totals":
        tracker = StayDoseTracker(
            store,
            "t",
            generate_history(ADMISSIONS).withColumnRenamed("src_row", "adms_id"),
        )
    else:
        tracker = {"class doses": ClassDoseTracker, "courses": CourseTracker}[job](
            store, "t", generate_history(ORDERS).limit(1)
        )
    tracker.take_in(generate_history(DOSES), 0)
    return lambda: tracker.take_in(late_dose, 1)


@pytest.mark.parametrize(
    "job",
    [
        "class doses",
        "stay totals",
        "courses",
        "first doses",
        "amended activity",
        "merge",
    ],
)
def test_late_row_cost_does_not_scale_with_history_size(spark, tmp_path, job):
    def measure_cost(num_patients: int) -> Counter:
        process_late_row = setup_job_with_history(
            spark, job, tmp_path / str(num_patients), num_patients
        )
        with task_totals(spark, tmp_path) as metrics:
            process_late_row()
        return metrics

    small = measure_cost(30_000)
    large = measure_cost(300_000)
    assert (
        0 < large["wrote"] == small["wrote"] < 20
        and large["shuffled"] <= small["shuffled"] < 5 * PATIENTS_PER_DAY
    )
    # Parquet is read in whole pages, and the row's bucket may span two of them.
    assert large["read"] <= 2 * small["read"]


@pytest.mark.parametrize("job", ["stay totals", "courses"])
def test_batch_with_scattered_patient_ids_does_not_scan_history(spark, tmp_path, job):
    num_patients = 50_000

    def generate_visits(table: str, num_visits: int, hour: int) -> DataFrame:
        """Generate visits 120 days apart for the same patients, with IDs spread across the key range."""
        df = generate_records(spark, table, 0, num_visits * num_patients, hour)
        offset = F.make_dt_interval(
            (F.floor(F.col("project_id") / num_patients) * 120).cast("int")
        )
        shifted_times = {
            name: F.col(name) - offset for name in ("start_datetime", "end_datetime")
        }
        return df.withColumns(
            {**shifted_times, "project_id": F.col("project_id") % num_patients * 7919}
        )

    def measure_rows_read(num_visits: int) -> int:
        store = TableStore(spark, str(tmp_path / str(num_visits)))
        stays = generate_visits(ADMISSIONS, num_visits, 8)
        if job == "courses":
            tracker = CourseTracker(store, "t", generate_visits(ORDERS, 1, 8).limit(1))
        else:
            tracker = StayDoseTracker(
                store, "t", stays.withColumn("adms_id", F.xxhash64("src_row"))
            )
        tracker.take_in(generate_visits(DOSES, num_visits, 8), 0)
        with task_totals(spark, tmp_path) as metrics:
            tracker.take_in(generate_visits(DOSES, 1, 9), 1)
        output_table = tracker.courses if job == "courses" else tracker.totals
        assert output_table.read().where("doses = 2").count() == num_patients
        return metrics["read"]

    # The first matching page in each file may include rows before the batch's dates. Use small pages to suit the tables.
    with spark_settings(spark, {"parquet.page.row.count.limit": "1000"}):
        assert measure_rows_read(10) <= 1.05 * measure_rows_read(1)


@pytest.mark.parametrize("dataset", LINKED_DATASETS)
def test_linked_dataset_writes_few_files_without_materializing_descriptions(
    spark, sample_dir, tmp_path, dataset
):
    with scratch_scope(spark), mock.patch.object(
        linkage, "materialize", wraps=linkage.materialize
    ) as materialize_spy:
        linked_df = getattr(Study(spark, sample_dir), dataset)
        plan = linked_df._jdf.queryExecution().executedPlan().toString()
        linked_df.withColumn("month", F.trunc("date", "month")).write.parquet(
            str(tmp_path / "t"), partitionBy="month"
        )
    assert all(
        "principal_problem" not in call.args[0].columns
        for call in materialize_spy.call_args_list
    )
    assert not re.search(r"Exchange hashpartitioning\(.*_lane", plan)
    assert (
        len(list(tmp_path.glob("t/*/*.parquet")))
        < len(list(tmp_path.glob("t/month=*"))) + 8
    )


@pytest.mark.parametrize("dataset", LINKED_DATASETS)
def test_linked_dataset_is_already_sorted_by_month_within_partitions(
    spark, sample_dir, dataset
):
    def count_sorts(df: DataFrame) -> int:
        return df._jdf.queryExecution().executedPlan().toString().count("Sort [")

    linked_df = getattr(Study(spark, sample_dir), dataset).withColumn(
        "month", month_start("date")
    )
    assert (
        count_sorts(linked_df.sortWithinPartitions("month"))
        == count_sorts(linked_df)
        < count_sorts(linked_df.sortWithinPartitions("sex"))
    )


@pytest.mark.parametrize(("dataset", "table"), LINKED_DATASETS.items())
@pytest.mark.usefixtures("splitting")
def test_events_for_patient_without_stay_are_distributed_across_tasks(
    spark, tmp_path, dataset, table
):
    input_dir = write_extracts(
        tmp_path,
        {ADMISSIONS: generate_records(spark, ADMISSIONS, 0, 10, hour=8).toArrow()},
    )
    events = generate_records(spark, table, 0, 8000, hour=9).withColumn(
        "drug_name", F.lit("SALINE")
    )
    events = events.withColumn("project_id", F.lit(-1).cast("long"))
    events.write.parquet(f"{input_dir}/{table}.parquet", mode="append")
    with mock.patch.object(
        LanePartitioner, "dealt", autospec=True, side_effect=LanePartitioner.dealt
    ) as partitioner_spy:
        getattr(Study(spark, input_dir), dataset)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            LanePartitioner.dealt(*partitioner_spy.call_args.args).groupBy(LANE).count()
        )
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1500


def test_dose_counting_avoids_row_explosion_from_overlapping_stays(spark, tmp_path):
    base_time = at("2020-01-01 10:00")
    intervals = enumerate(
        (base_time + timedelta(n % 20), base_time + timedelta(30 + n // 20))
        for n in range(500)
    )
    stays = [
        {"src_row": n, "project_id": 1, "start_datetime": start, "end_datetime": end}
        for n, (start, end) in intervals
    ]
    dose_times = (base_time + timedelta(21, minutes=n) for n in range(4000))
    doses = [
        {"project_id": 1, "drug_name": "SALINE", "start_datetime": time}
        for time in dose_times
    ]
    study = Study(spark, write_extracts(tmp_path, {ADMISSIONS: stays, DOSES: doses}))
    assert study.dose_rows.count() < len(doses) + 200
    assert collect_sorted_rows(study.daily_doses.agg(F.sum("doses"))) == [(500 * 4000,)]
    assert collect_sorted_rows(
        study.doses_per_stay_day.agg(F.count("*"), F.sum("doses"))
    ) == [(500 * 4, 500 * 4000)]
    # No date is a hot key by dose count alone, but each dose joins to many stays.
    assert (
        SALT not in salt_events(study.medication_doses).columns
        and SALT in study.doses_to_pair.columns
    )
    assert study.doses_to_pair.select(*PATIENT_DAY_KEY, SALT).distinct().count() >= 8


def test_linkage_scans_doses_at_most_twice(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path,
        {ADMISSIONS: generate_records(spark, ADMISSIONS, 0, 10, hour=8).toArrow()},
    )
    generate_records(spark, DOSES, 0, 50_000, hour=9).write.parquet(
        f"{input_dir}/{DOSES}.parquet", mode="append"
    )
    with task_totals(spark, tmp_path) as metrics:
        assert len(Study(spark, input_dir).admission_administrations.collect()) == 10
    assert metrics["read"] < 2.1 * 50_000
