"""Test surgery and outpatient metrics on synthetic data against hand-calculated results."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, create_input_df, collect_sorted_rows, write_extracts
from wardlens import StudySettings
from wardlens.activity.jobs import surgery_backlog
from wardlens.prescribing.outpatients import treatment_continuity
from wardlens.prescribing.surgery import surgical_prophylaxis
from wardlens.sources.schemas import (
    ADMISSIONS,
    DOSES,
    EPISODES,
    ORDER_MODE,
    ORDERS,
    THEATRE,
    THERAPEUTIC_CLASS,
)


def make_operation(patient_id: int, start: str) -> dict:
    times = {
        "start_datetime": at(start),
        "end_datetime": at(start) + timedelta(hours=2),
    }
    return {
        "project_id": patient_id,
        "procedure_cancelled": 0,
        "procedure_not_performed": 0,
        **times,
    }


def test_operation_matching_two_stays_or_none_is_counted_once(spark, tmp_path):
    stays = [
        (1, "Renal", "2020-03-16 08:00", "2020-03-25 12:00"),
        (2, "Dental", "2020-03-24 15:00", "2020-03-24 19:00"),
    ]
    keys = [
        {"src_row": n, "encounter_key": n, "project_id": 1, "start_datetime": start}
        for n, _, start, _ in stays
    ]
    start_times = ["2020-03-17 10:00"] * 3 + ["2020-03-24 10:00", "2020-03-24 16:00"]
    tables = {
        ADMISSIONS: [key | {"end_datetime": stay[3]} for key, stay in zip(keys, stays)],
        EPISODES: [key | {"tfc_name": stay[1]} for key, stay in zip(keys, stays)],
        THEATRE: [make_operation(1, start) for start in start_times]
        + [make_operation(2, "2020-03-26 10:00")],
    }
    settings = StudySettings(
        window_start=day("2020-03-16"), window_end=day("2020-03-30"), top_specialties=1
    )
    backlog = surgery_backlog(spark, write_extracts(tmp_path, tables), settings)
    assert collect_sorted_rows(backlog.drop("week_start")) == [
        ("Dental", 1, 0, -1),
        ("Renal", 1, 3, 2),
        (None, 1, 0, -1),
    ]


@pytest.mark.usefixtures("with_and_without_splitting")
def test_surgical_prophylaxis_timing_boundaries(spark):
    start = at("2020-03-23 10:00")
    # One case per patient: dose offsets in hours from the operation start, and the expected audit result.
    cases = [
        ([-5, -1], (-1, "on_time", 0, False)),
        ([0, 26], (0, "on_time", 1, False)),
        ([-24, 1, 26.5], (-24, "early", 1, True)),
        ([-24.5, 2], (None, "late", 0, False)),
        ([3, 3, 74, 74.5], (None, "none", 2, True)),
        ([], (None, "none", 0, False)),
    ]
    doses = [
        {
            "project_id": patient_id,
            "drug_code": "abx",
            "start_datetime": start + timedelta(hours=offset),
        }
        for patient_id, (offsets, _) in enumerate(cases)
        for offset in offsets
    ]
    orders = [
        {"drug_code": "abx", THERAPEUTIC_CLASS: "Infection"},
        {"drug_code": "x", THERAPEUTIC_CLASS: "INFECTION"},
    ]
    audit = surgical_prophylaxis(
        create_input_df(
            spark,
            THEATRE,
            [make_operation(patient_id, str(start)) for patient_id in range(len(cases))]
            * 2,
        ),
        create_input_df(
            spark,
            DOSES,
            [*doses, {"project_id": 5, "drug_code": "x", "start_datetime": start}],
        ),
        create_input_df(spark, ORDERS, orders),
        StudySettings(),
    )
    actual = [
        (last_dose and (last_dose - start) / timedelta(hours=1), *rest)
        for _, _, _, _, last_dose, *rest in collect_sorted_rows(audit)
    ]
    assert actual == [expected for _, expected in cases]


def test_treatment_continuity_counts_started_continued_lapsed_and_resumed(spark):
    intervals = [
        (1, "2020-01-01", "2020-03-10"),
        (1, "2020-02-03", "2020-02-04"),
        (1, "2020-03-29", None),
        (2, "2020-03-15", "2020-03-01"),
        (2, "2020-03-16", "2030-01-01"),
        (3, "2020-02-25", None),
    ]
    base_order = {"drug_name": "INSULIN", ORDER_MODE: "Outpatient"}
    orders = [
        base_order | {"project_id": n, "start_datetime": start, "end_datetime": end}
        for n, start, end in intervals
    ]
    settings = StudySettings(
        window_start=day("2020-03-02"), window_end=day("2020-04-05")
    )
    weekly_counts = treatment_continuity(
        create_input_df(spark, ORDERS, orders * 2), settings
    )
    assert collect_sorted_rows(
        weekly_counts,
        F.day("week_start"),
        "patients",
        "started",
        "continued",
        "resumed",
        "lapsed",
    ) == [
        (2, 1, 0, 1, 0, 1),
        (9, 2, 1, 1, 0, 0),
        (16, 1, 0, 1, 0, 1),
        (23, 2, 0, 1, 1, 0),
        (30, 1, 0, 1, 0, 1),
    ]
