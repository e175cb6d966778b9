"""Tests for shuffle volume, sorting and output compression in dataset builds. All rows are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    frame,
    collect_sorted_rows,
    spark_settings,
    task_totals,
    write_extracts,
)
from wardlens import Study, TableStore
from wardlens.operators import codebook
from wardlens.sources.schemas import ADMISSIONS, DEMOGRAPHICS, DOSES, ORDER_MODE, ORDERS


@pytest.mark.parametrize(
    "dataset", ["admission_administrations", "admission_day_orders"]
)
def test_drug_names_are_not_shuffled_with_every_event(spark, tmp_path, dataset):
    drug_names = [Random(seed).randbytes(300).hex() for seed in range(200)] * 100
    base_event = {"project_id": 1, "start_datetime": "2020-01-01 09:00"}
    doses = [
        {**base_event, "drug_code": name[:8], "drug_name": name} for name in drug_names
    ]
    orders = [{**dose, ORDER_MODE: "Inpatient"} for dose in doses]
    stay = {**base_event, "src_row": 1, "end_datetime": "2020-01-01 18:00"}
    patient = {"project_id": 1, "date_of_birth": "2010-01-01"}
    input_dir = write_extracts(
        tmp_path,
        {ADMISSIONS: [stay], DEMOGRAPHICS: [patient], ORDERS: orders, DOSES: doses},
    )
    with task_totals(spark, tmp_path) as metrics:
        linked_table = getattr(Study(spark, input_dir), dataset).toArrow()
    assert sorted(linked_table["drug_name"].to_pylist()) == sorted(drug_names)
    assert metrics["shuffled_bytes"] < sum(map(len, drug_names)) / 10


def test_codebook_round_trips_encoded_and_unencoded_values(spark, monkeypatch):
    monkeypatch.setattr(codebook, "MAX_ENTRIES", 2)
    frequent = [("a", None), (None, "a")]
    rare = ("b", "")
    oversized = ("c", "x" * 2000)
    encoder = codebook.Codebook(
        frame(
            spark, "code string, name string", [*frequent * 2, rare, *[oversized] * 3]
        )
    )
    df = frame(
        spark,
        "code string, name string",
        [*frequent, *frequent, rare, oversized, ("A", None), (None, None)],
    )
    assert collect_sorted_rows(
        encoder.encode(df).dropna("all", subset=df.columns), *df.columns
    ) == [("A", None), rare, oversized]
    assert collect_sorted_rows(
        encoder.decode(encoder.encode(df))
    ) == collect_sorted_rows(df)


def test_partitioned_write_avoids_sort_and_uses_session_compression_codec(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "saved"))
    df = spark.range(1000).withColumn("month", F.col("id") % 18)
    with task_totals(spark, tmp_path) as metrics:
        saved_df = store.save("t", df.coalesce(1), partition_by=["month"])
    assert metrics["most_memory"] == 0 and collect_sorted_rows(
        saved_df
    ) == collect_sorted_rows(df)
    assert all(".zstd." in file for file in saved_df.inputFiles())
    with spark_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert all(".snappy." in file for file in store.save("t", df).inputFiles())


def test_stay_screening_and_per_patient_counts_share_one_shuffle(spark, tmp_path):
    stay_interval = {
        "start_datetime": "2020-01-01 09:00",
        "end_datetime": "2020-01-01 18:00",
    }
    input_dir = write_extracts(
        tmp_path,
        {
            ADMISSIONS: [
                {"src_row": n, "project_id": n, **stay_interval} for n in range(5000)
            ]
        },
    )
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), task_totals(spark, tmp_path) as metrics:
        assert Study(spark, input_dir).clean_admissions.toArrow().num_rows == 5000
    # Expect three shuffled records per stay: the episode join, the repartition by patient and the per-patient count.
    assert metrics["shuffled"] < 3.5 * 5000
