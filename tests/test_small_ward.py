"""Validate the study on a small set of stays against manually calculated results."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import small_ward
from tests.support import day, collect_sorted_rows, write_extracts
from wardlens import DrugRules, Study, StudySettings
from wardlens.quality import jobs as quality
from wardlens.reports import rolling, weekly
from wardlens.sources.schemas import ADMISSIONS, ORDERS, THERAPEUTIC_CLASS

SETTINGS = StudySettings(min_level_rows=1)


@pytest.fixture(scope="module")
def ward_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("ward"), small_ward.TABLES)


@pytest.fixture(scope="module")
def study(spark, ward_dir) -> Study:
    return Study(spark, ward_dir, SETTINGS)


def test_short_repeat_admission_is_dropped_before_deduplication(study):
    columns = (
        "adms_id",
        "patient_class",
        "hosp_days_adms",
        "tfc_name",
        "number_of_stays",
    )
    assert collect_sorted_rows(study.clean_admissions, *columns) == [
        (1, "Inpatient", 5, "Oncology", 1),
        (3, "Day Case", 1, "Renal", 2),
        (6, "Inpatient", 3, None, 1),
        (7, "Day Case", 1, "Renal", 1),
    ]


def test_open_stay_spine_ends_at_latest_admission_date(study):
    assert collect_sorted_rows(study.patient_day_spine.groupBy("adms_id").count()) == [
        (1, 5),
        (3, 1),
        (6, 2),
        (7, 1),
    ]


def test_facts_count_orders_by_date_and_apply_age_limit(study):
    columns = (
        "adms_id",
        "total_drugs_ordered",
        "total_drugs_admin",
        "theatre_performed_per_adms",
        "covid",
    )
    assert collect_sorted_rows(study.admission_facts, *columns) == [
        (1, 2, 3, 2, False),
        (3, 1, 2, 0, True),
        (6, 0, 0, 0, False),
    ]
    assert collect_sorted_rows(
        study.admission_facts.where("adms_id = 6"), "age_years"
    ) == [(0.0,)]


def test_day_with_only_post_discharge_dose_is_dropped(study):
    columns = ("adms_id", F.day("date"), "drug_therapeutic_class_name", "adm_no_drugs")
    assert collect_sorted_rows(study.admission_administrations, *columns) == [
        (1, 20, "Infection", False),
        (1, 20, "Infection", False),
        (1, 21, "Parenteral nutrition", False),
        (1, 22, None, False),
        (1, 23, None, False),
        (3, 23, None, True),
        (6, 22, None, True),
        (6, 23, None, True),
        (7, 23, "Infection", False),
    ]


def collect_daily_inpatient_doses(study) -> list[tuple]:
    inpatients = study.daily_administration_rate.where("patient_class = 'Inpatient'")
    return collect_sorted_rows(inpatients, F.day("date"), "meds_given", "patient_days")


def test_days_without_doses_are_counted_unless_disabled(spark, ward_dir, study):
    assert collect_daily_inpatient_doses(study) == [
        (20, 2, 1),
        (21, 1, 1),
        (22, 2, 2),
        (23, 2, 2),
        (24, None, 1),
    ]
    without_empty_days = Study(
        spark, ward_dir, replace(SETTINGS, count_empty_days=False)
    )
    assert collect_daily_inpatient_doses(without_empty_days) == [
        (20, 2, 1),
        (21, 1, 1),
        (22, None, 2),
        (23, None, 2),
        (24, None, 1),
    ]


def test_same_day_doses_count_as_one_day_of_therapy(study):
    predicate = "drug_class = 'Infection' AND patient_class = 'Inpatient'"
    later_days = [(21, 0), (22, 0), (23, 0), (24, None)]
    assert collect_sorted_rows(
        study.therapeutic_class_dot.where(predicate), F.day("date"), "rate"
    ) == [(20, 1000), *later_days]
    assert collect_sorted_rows(
        study.therapeutic_class_rate.where(predicate), F.day("date"), "rate"
    ) == [(20, 200), *later_days]


def test_bed_use_and_census(study):
    assert collect_sorted_rows(weekly.weekly_bed_use(study.cohort)) == [
        (day("2020-03-16"), 4, 4),
        (day("2020-03-23"), 4, 2),
    ]
    census = rolling.rolling_occupancy(study.cohort, replace(SETTINGS, rolling_width=3))
    assert [row[1:] for row in collect_sorted_rows(census)] == [
        (1, None),
        (1, 4 / 3),
        (2, 5 / 3),
        (2, 2),
        (2, None),
    ]


def test_series_gaps_can_be_filled(study):
    settings = replace(SETTINGS, rolling_width=3, fill_series_gaps=True)
    series = rolling.rolling_admissions_discharges(study.cohort, settings)
    admissions = collect_sorted_rows(
        series.where("type = 'Admissions'"), F.day("date"), "n", "roll_mean"
    )
    assert admissions == [(20, 1, None), (21, 0, 2 / 3), (22, 1, None)]


def test_audits_account_for_every_admission_and_event(spark, ward_dir):
    attrition = collect_sorted_rows(
        quality.cohort_attrition(spark, ward_dir).where("admissions > 0"),
        "fate",
        "admissions",
        "patients",
    )
    assert attrition == [
        ("duplicate", 2, 1),
        ("in_cohort", 3, 3),
        ("over_25", 1, 1),
        ("rejected", 1, 0),
        ("short_repeat", 1, 1),
    ]

    events = quality.event_linkage_audit(spark, ward_dir).where("n_events > 0")
    # One order occurs before admission on the same date, and one dose occurs after discharge.
    assert collect_sorted_rows(events, "outcome", "n_events") == [
        ("date_only", 1)
    ] * 2 + [("one_stay", n) for n in (3, 4, 5)]

    doses = collect_sorted_rows(
        quality.dose_count_reconciliation(spark, ward_dir),
        "adms_id",
        "reported",
        "recorded",
        "status",
    )
    assert doses == [(1, 3, 3, "equal"), (3, 2, 0, "more_reported"), (6, 0, 0, "equal")]


def test_reports_drug_class_conflicts_and_overlapping_stays(spark, tmp_path):
    tables = {name: list(rows) for name, rows in small_ward.TABLES.items()}
    tables[ORDERS].append(tables[ORDERS][0] | {THERAPEUTIC_CLASS: "Skin"})
    nested_stay = {
        "start_datetime": "2020-03-22 08:00",
        "end_datetime": "2020-03-22 09:30",
    }
    tables[ADMISSIONS].append({"src_row": 9, "project_id": 1, **nested_stay})
    input_dir = write_extracts(tmp_path, tables)

    assert collect_sorted_rows(quality.drug_lookup_conflicts(spark, input_dir)) == [
        ("d1", 2, 4, 4, 4)
    ]
    overlaps = quality.overlapping_stays(spark, input_dir)
    assert collect_sorted_rows(
        overlaps, "adms_id_a", "adms_id_b", "overlap_minutes", "involves_open_stay"
    ) == [(1, 9, 90, False)]


def test_counts_only_performed_operations_with_positive_duration(study):
    assert collect_sorted_rows(study.daily_operations) == [
        (day("2020-03-21"), "Inpatient", 1)
    ]


def test_study_applies_custom_settings(spark, ward_dir):
    settings = StudySettings(
        cutoff=day("2020-03-22"),
        window_start=day("2020-03-21"),
        period_labels=("old", "new"),
        max_age_years=40,
        top_specialties=1,
        drugs=DrugRules(order_denylist=("SALINE",)),
    )
    custom_study = Study(spark, ward_dir, settings)
    cohort_rows = collect_sorted_rows(
        custom_study.study_cohort, "adms_id", "tfc_name", "total_drugs_ordered"
    )
    assert cohort_rows == [(3, "Renal", 0), (6, "Other/missing", 0), (7, "Renal", 0)]
    assert (
        collect_sorted_rows(custom_study.case_mix_measures, "period") == [("new",)] * 3
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"window_end": day("2019-01-01")},
        {"rolling_width": 4},
        {"top_specialties": 0},
        {"period_labels": ("a", "a")},
    ],
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        StudySettings(**mistake)


def test_links_dose_to_open_stay_shorter_than_its_day_spine(spark, tmp_path):
    stays = [
        (1, "2020-03-20 08:00", None),
        (2, "2020-03-20 09:00", "2020-03-20 12:00"),
        (3, "2020-03-21 09:00", None),
    ]
    tables = {
        "patient_hospital_admissions": [
            {
                "src_row": n,
                "project_id": n,
                "start_datetime": start,
                "end_datetime": end,
            }
            for n, start, end in stays
        ],
        "patient_medication_admins": [
            {
                "project_id": 1,
                "drug_name": "SALINE",
                "start_datetime": f"2020-03-20 {hour}:00",
            }
            for hour in ("07", "10", "13")
        ],
    }
    linked = Study(
        spark, write_extracts(tmp_path, tables)
    ).admission_administrations.where("adms_id = 1")
    assert collect_sorted_rows(linked, F.day("date"), "drug_name", "adm_no_drugs") == [
        (20, "SALINE", False),
        (21, None, False),
    ]
