"""Data skew tests: one patient ID (a shared placeholder) has a third of the stays, all with null encounter keys."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    at,
    run_reference_sql,
    collect_sorted_rows,
    spark_settings,
    write_extracts,
)
from wardlens import Study
from wardlens.amendments import merge
from wardlens.catalog import JOBS
from wardlens.operators.joins import MAX_BROADCAST_BYTES_SETTING
from wardlens.sources import schemas

STAYS, PLACEHOLDER = 900, 0
SHUFFLE_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_BYTES_SETTING: "0",
    "spark.sql.shuffle.partitions": "24",
}

pytestmark = pytest.mark.usefixtures("splitting")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_stay(stay_id: int) -> dict:
        start = at("2019-05-01 08:00") + timedelta(days=stay_id // 3)
        is_identified = stay_id % 3 > 0
        return {
            "src_row": stay_id,
            "project_id": stay_id if is_identified else PLACEHOLDER,
            "encounter_key": stay_id if is_identified else None,
            "start_datetime": start,
            "end_datetime": start + timedelta(days=2),
        }

    stays = [make_stay(stay_id) for stay_id in range(STAYS)]
    episodes = [
        {name: row[name] for name in row if name != "end_datetime"}
        | {"tfc_name": "Renal"}
        for row in stays
    ]
    patient_ids = {row["project_id"] for row in stays}
    deletion = {
        "amendment_id": 1,
        "changed_at": "2020-09-01 00:00",
        "change_type": "delete",
        "encounter_key": 1,
    }
    tables = {
        schemas.ADMISSIONS: stays,
        schemas.EPISODES: episodes,
        schemas.DEMOGRAPHICS: [
            {"project_id": key, "sex": "F", "date_of_birth": "2010-01-01"}
            for key in patient_ids
        ],
        schemas.AMENDMENTS: [deletion],
    }
    return write_extracts(tmp_path_factory.mktemp("frequent_patient"), tables)


def assert_hot_key_complete_and_distributed(df: DataFrame) -> None:
    counts_df = (
        df.select("project_id", F.spark_partition_id().alias("task"))
        .groupBy("project_id", "task")
        .count()
    )
    partition_sizes = [
        size
        for patient_id, _, size in collect_sorted_rows(counts_df)
        if patient_id == PLACEHOLDER
    ]
    assert (
        sum(partition_sizes) == STAYS // 3
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


@pytest.mark.parametrize(
    ("dataset", "joined"),
    [("clean_admissions", "number_of_stays"), ("paediatric_stays", "sex")],
)
def test_patient_join_distributes_hot_key_across_partitions(
    spark, folder, dataset, joined
):
    with spark_settings(spark, SHUFFLE_ONLY_CONF):
        assert_hot_key_complete_and_distributed(
            getattr(Study(spark, folder), dataset).where(F.col(joined).isNotNull())
        )


def test_amendment_merge_preserves_and_distributes_null_key_stays(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(merge, "materialize", lambda df: df)
    extracts = Study(spark, folder).extracts
    with spark_settings(spark, SHUFFLE_ONLY_CONF):
        amended_df = merge.amended_admissions(extracts.admissions, extracts.amendments)
        assert_hot_key_complete_and_distributed(amended_df)
        assert collect_sorted_rows(amended_df, "src_row") == [
            (stay_id,) for stay_id in range(STAYS) if stay_id != 1
        ]


@pytest.mark.parametrize(
    "job",
    [
        "clean_admissions",
        "admission_facts",
        "admission_administrations",
        "cohort_attrition",
        "episode_bed_days",
    ],
)
def test_results_with_skew_handling_match_reference_sql(spark, folder, job):
    assert_same_table(
        JOBS[job](spark, folder).toArrow(), run_reference_sql(job, folder)
    )
