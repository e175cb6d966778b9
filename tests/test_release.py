"""Test k-anonymization of rare quasi-identifiers on synthetic patients."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.records import Records
from tests.support import day, frame, collect_sorted_rows, sorted_rows, spark_settings
from wardlens import TableStore, cli
from wardlens.operators.anonymity import k_anonymize
from wardlens.operators.joins import MAX_BROADCAST_BYTES_SETTING
from wardlens.plans.release import (
    RELEASE,
    RELEASE_AUDIT,
    RELEASE_COLUMNS,
    release_study_cohort,
)


def reference_release(rows: list[tuple], min_people: int) -> list[tuple]:
    def suppress(row: tuple, stage: int) -> tuple:
        return (*row[:2], *[None] * stage, *row[2 + stage :])

    released = []
    for stage in range(3):
        people_by_group = defaultdict(set)
        for row in rows:
            people_by_group[suppress(row, stage)[1:]] |= {row[0]} - {None}
        is_safe = [
            len(people_by_group[suppress(row, stage)[1:]]) >= min_people for row in rows
        ]
        released += [
            (*suppress(row, stage), stage) for row, safe in zip(rows, is_safe) if safe
        ]
        rows = [row for row, safe in zip(rows, is_safe) if not safe]
    return sorted_rows(released + [(*suppress(row, 2), None) for row in rows])


@pytest.mark.parametrize("broadcast_bytes", ["32000000", "0"])
def test_k_anonymize_stages_match_reference(spark, splitting, broadcast_bytes):
    rng = random.Random(5)
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in (40, 5, 4, 3))
        for _ in range(220)
    ]
    rows += [(7, 9, 0, 0)] * 100 + [(person, 8, 0, person) for person in range(3)]
    df = frame(spark, "person int, ward int, month int, age int", rows)
    with spark_settings(spark, {MAX_BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = collect_sorted_rows(
            k_anonymize(df, "person", ["ward"], ["month", "age"], 3)
        )
    assert actual == reference_release(rows, 3) and {row[-1] for row in actual} == {
        0,
        1,
        2,
        None,
    }


def test_release_counts_distinct_patients_and_overwrites_previous_release(
    spark, tmp_path
):
    records = Records(tmp_path / "extracts")
    output_dir = str(tmp_path / "shared")
    for patient in range(5):
        records.stay(patient, "2020-01-10 09:00", "2020-01-10 15:00", "Renal")
        records.patient(10 + patient, sex="MF"[patient % 2], born="2019-06-01")
        records.stay(10 + patient, "2020-02-10 09:00", "2020-02-10 15:00", "Renal")
        records.stay(
            99, f"2020-04-1{patient} 09:00", f"2020-04-1{patient} 15:00", "Renal"
        )
    input_dir = records.written()
    store = TableStore(spark, output_dir)

    assert collect_sorted_rows(release_study_cohort(spark, input_dir, output_dir)) == [
        *[(0, "Day Case", False, "Renal", "F", 2, day("2020-01-01"), 1, 0, False)] * 5,
        *[(2, "Day Case", False, "Renal", None, 0, None, 1, 0, False)] * 5,
    ]
    assert spark.read.parquet(*store.paths(RELEASE)).columns == RELEASE_COLUMNS
    assert collect_sorted_rows(store.read(RELEASE_AUDIT)) == [(5, 10, 5)]

    arguments = [
        "release_study_cohort",
        "--input",
        input_dir,
        "--output",
        output_dir,
        "--min-patients",
        "6",
    ]
    cli.run(spark, cli.parse_arguments(arguments))
    assert (
        collect_sorted_rows(store.read(RELEASE), "stage", "tfc_name", "age_band")
        == [(3, "Renal", None)] * 10
    )
    assert collect_sorted_rows(store.read(RELEASE_AUDIT)) == [(6, 10, 5)]
