"""Test jobs on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests import small_ward
from tests.records import DRUGS, Records
from tests.support import at, day, collect_sorted_rows, write_extracts
from wardlens import StudySettings, TableStore
from wardlens.activity import jobs as activity
from wardlens.datasets import jobs as datasets
from wardlens.models import jobs as models
from wardlens.prescribing import jobs as prescribing


@pytest.fixture
def records(tmp_path) -> Records:
    return Records(tmp_path / "extracts")


def test_cohort_day_orders_are_saved_and_overwritten_on_rerun(spark, tmp_path):
    folder = write_extracts(tmp_path / "ward", small_ward.TABLES)
    output_dir = str(tmp_path / "study")
    columns = "adms_id", F.day("date"), "drug_name", "adm_no_drugs", "hosp_days_adms"
    oncology_rows = [(1, 20, "AMOXICILLIN")] * 2 + [
        (1, date, None) for date in (21, 22, 23, 24)
    ]
    later_rows = [
        (3, 23, "SALINE", False, 1),
        (6, 22, None, True, 3),
        (6, 23, None, True, 3),
    ]
    expected = [(*row, False, 5) for row in oncology_rows] + later_rows
    assert (
        collect_sorted_rows(
            datasets.cohort_day_orders(spark, folder, output_dir), *columns
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            TableStore(spark, output_dir).read("cohort_day_orders"), *columns
        )
        == expected
    )
    datasets.cohort_day_orders(
        spark, folder, output_dir, StudySettings(window_start=day("2020-03-21"))
    )
    assert (
        collect_sorted_rows(
            TableStore(spark, output_dir).read("cohort_day_orders"), *columns
        )
        == later_rows
    )


def test_admission_systems_are_unioned_by_name_and_stay_endpoints_are_unpivoted(
    spark, records
):
    records.stay(1, "2020-01-02 09:00", None, admission_type="Elective")
    records.stay(2, "2020-01-05 09:00", "2020-01-04 09:00")
    records.stay(None, "2020-01-06 09:00", None)
    for _ in range(2):
        records.legacy_stay(
            1,
            "2017-01-01 08:00",
            "2017-01-03 08:00",
            ward_code="W1",
            admission_type="ELECTIVE",
        )
    folder = records.written()
    columns = (
        "source",
        "project_id",
        F.day("start_datetime"),
        F.day("end_datetime"),
        "admission_type",
        "ward_code",
    )
    assert collect_sorted_rows(
        activity.union_admission_systems(spark, folder), *columns
    ) == [
        ("current", 1, 2, None, "Elective", None),
        ("current", 2, 5, 4, None, None),
        ("current", None, 6, None, None, None),
        *[("legacy", 1, 1, 3, "ELECTIVE", "W1")] * 2,
    ]
    endpoints = collect_sorted_rows(
        activity.unpivot_stay_endpoints(spark, folder), "adms_id", "type", F.day("date")
    )
    assert endpoints == [
        (1, "end_date", None),
        (1, "start_date", 2),
        (2, "end_date", 4),
        (2, "start_date", 5),
    ]


def test_seasonal_baseline_is_three_year_mean_of_same_iso_week(spark, records):
    for patient_id in (1, 1, 2, 3):
        records.stay(patient_id, "2020-03-04 09:00", "2020-03-04 15:00")
    # Week 10 of 2016, week 10 of 2017 (duplicated), week 11 of 2018, and week 10 of a year outside the baseline.
    for date in ("2016-03-07", "2017-03-12", "2017-03-12", "2018-03-12", "2015-03-04"):
        records.legacy_stay(9, f"{date} 09:00", f"{date} 15:00")
    weekly_df = activity.seasonal_baseline(spark, records.written()).where(
        "measure = 'admissions' AND n + baseline > 0"
    )
    assert collect_sorted_rows(
        weekly_df, "patient_class", "week_start", "iso_week", "n", "baseline", "ratio"
    ) == [
        ("Day Case", day("2020-03-02"), 10, 3, approx(2 / 3), approx(4.5)),
        ("Day Case", day("2020-03-09"), 11, 0, approx(1 / 3), 0),
    ]


def test_bed_day_is_attributed_to_latest_episode_as_of_date(spark, records):
    stay = records.stay(1, "2020-01-04 09:00", "2020-01-08 09:00", "Renal")
    for specialty in ("Surgery", "Cardiology"):
        records.episode(1, stay, "2020-01-07 23:00", specialty)
    records.episode(2, stay, "2020-01-05 10:00", "Another patient's")
    assert collect_sorted_rows(activity.episode_bed_days(spark, records.written())) == [
        (day("2019-12-30"), "Renal", "Renal", 2),
        (day("2020-01-06"), "Renal", "Cardiology", 2),
        (day("2020-01-06"), "Renal", "Renal", 1),
    ]


def test_readmission_requires_inpatient_stay_within_30_calendar_days(spark, records):
    for patient_id in (1, 2, 3):
        records.stay(patient_id, "2019-12-30 09:00", "2020-01-01 09:00", "Renal")
    records.stay(1, "2020-01-31 23:00", "2020-02-02 09:00")
    records.stay(2, "2020-02-01 00:00", "2020-02-02 09:00")
    records.stay(3, "2020-01-10 09:00", "2020-01-10 15:00")
    rates_df = activity.readmission_rates(spark, records.written())
    assert collect_sorted_rows(rates_df) == [
        ("Renal", "Pre-COVID-19", 3, 1, approx(1 / 3))
    ]


def test_theatre_use_counts_one_outcome_per_booking_and_sums_only_positive_durations(
    spark, records
):
    outcomes = [("10:30", 0, 0, 2), ("08:00", 0, 0, None), ("10:00", 1, 1, 1)]
    outcomes += [("10:00", None, 1, 1), ("10:00", None, 0, 1)]
    for end, *flags_and_procedures in outcomes:
        records.booking(
            1, "2020-01-12 09:00", f"2020-01-12 {end}", *flags_and_procedures
        )
    records.booking(1, "2020-01-13 09:00", None, 1, 0, 1)
    assert collect_sorted_rows(
        activity.weekly_theatre_use(spark, records.written())
    ) == [
        (day("2020-01-06"), 5, 1, 1, 2, 1, 0.2, 2, 90),
        (day("2020-01-13"), 1, 1, 0, 0, 0, 1, 0, 0),
    ]


def test_activity_rate_divides_by_all_days_of_same_type(spark, records):
    records.holidays("2020-03-24", "2020-03-24")
    for date in ("2020-03-20", "2020-03-20", "2020-03-21", "2020-03-24", "2020-03-30"):
        records.order(1, f"{date} 09:00")
    records.booking(1, "2020-03-23 09:00", "2020-03-23 10:00")
    settings = StudySettings(
        window_start=day("2020-03-16"), window_end=day("2020-03-30")
    )
    result_df = activity.working_day_activity(spark, records.written(), settings)
    assert result_df.count() == 12 and collect_sorted_rows(
        result_df.where("n_events > 0")
    ) == [
        ("inpatient_orders", "COVID-19", 0, 3, 1, approx(1 / 3)),
        ("inpatient_orders", "Pre-COVID-19", 0, 2, 1, 0.5),
        ("inpatient_orders", "Pre-COVID-19", 1, 5, 2, 0.4),
        ("operations", "COVID-19", 1, 4, 1, 0.25),
    ]


def test_two_antimicrobials_on_same_date_count_as_one_day_of_therapy(spark, records):
    records.stay(1, "2020-01-28 09:00", "2020-02-01 09:00", "Renal")
    records.doses(1, "2020-01-28 10:00", "penicillin", "penicillin", "macrolide")
    records.doses(1, "2020-01-29 10:00", "painkiller")
    records.doses(1, "2020-02-01 10:00", "penicillin")
    assert collect_sorted_rows(
        prescribing.antimicrobial_use_by_specialty(spark, records.written())
    ) == [
        (day("2020-01-01"), "Inpatient", "Renal", 4, 1, 2, 250),
        (day("2020-02-01"), "Inpatient", "Renal", 1, 0, 0, 0),
    ]


def test_dose_change_decomposes_into_mix_and_rate_effects(spark, records):
    pre_cutoff_stays = [("2020-03-02", "Renal", 1)] * 3 + [
        ("2020-03-02", "Oncology", 5)
    ]
    for patient_id, (date, specialty, dose_count) in enumerate(
        [*pre_cutoff_stays, ("2020-04-01", "Oncology", 9)]
    ):
        records.stay(patient_id, f"{date} 09:00", f"{date} 15:00", specialty)
        records.order(patient_id, f"{date} 10:00", reported_doses=dose_count)
    # Doses per day rise from 2 to 9. The increase of 7 decomposes into 5.25 + 2.5 - 0.75.
    assert collect_sorted_rows(
        models.case_mix_decomposition(spark, records.written())
    ) == [
        ("Day Case", "Oncology", 0.25, 1, 5, 9, 5.25, 2.5),
        ("Day Case", "Renal", 0.75, 0, 1, 1, -0.75, 0),
    ]


def test_cutoff_sensitivity_evaluates_every_observed_week_except_first(spark, records):
    patient_ids = count()
    for date, stay_count in {
        "2020-01-06": 4,
        "2020-01-13": 6,
        "2020-01-27": 1,
        "2020-02-03": 2,
    }.items():
        for _ in range(stay_count):
            records.stay(next(patient_ids), f"{date} 09:00", f"{date} 15:00")
    result_df = models.cutoff_sensitivity(spark, records.written()).drop(
        "patient_class"
    )
    assert collect_sorted_rows(result_df) == [
        (day("2020-01-13"), 1, 3, 4, 2, -0.5, 2, 1),
        (day("2020-01-27"), 2, 2, 5, 1.5, approx(-0.7), 4, approx(2 / 6)),
        (day("2020-02-03"), 3, 1, 4, 2, -0.5, 2, 1),
    ]


def test_interrupted_time_series_recovers_level_and_slope_changes(spark, records):
    records.stay(1, "2020-03-20 08:00", "2020-03-25 20:00")
    for offset, dose_count in enumerate([1, 2, 3, 9, 7, 5]):
        records.doses(
            1,
            str(at("2020-03-20 12:00") + timedelta(offset)),
            *["penicillin"] * dose_count,
        )
    (fit,) = collect_sorted_rows(
        models.interrupted_time_series(
            spark, records.written(), StudySettings(min_level_rows=1)
        )
    )
    assert fit[:3] == ("Inpatient", DRUGS["penicillin"][0], 6) and fit[3:] == approx(
        (400, 100, 500, -300, 0)
    )


def test_survival_treats_open_stays_as_censored(spark, records):
    intervals = [("01", "02"), ("01", "03"), ("03", None), ("01", "05"), ("01", None)]
    for patient_id, (start, end) in enumerate(intervals):
        records.stay(
            patient_id, f"2020-01-{start} 09:00", end and f"2020-01-{end} 09:00"
        )
    assert collect_sorted_rows(
        models.stay_length_survival(spark, records.written()).drop("period")
    ) == [
        (2, 5, 1, 0, approx(0.8)),
        (3, 4, 1, 1, approx(0.6)),
        (5, 2, 1, 1, approx(0.3)),
    ]


def test_pathway_skips_untreated_days_and_consecutive_duplicates(spark, records):
    records.stay(1, "2020-01-01 09:00", "2020-01-08 09:00")
    regimens = [
        "penicillin",
        "painkiller",
        "penicillin",
        "unclassified macrolide penicillin",
        "penicillin penicillin",
    ]
    for date, drugs in enumerate(regimens, 1):
        records.doses(1, f"2020-01-0{date} 12:00", *drugs.split())
    records.doses(1, "2020-01-08 12:00", "macrolide")
    for patient_id, month in [(1, "02"), (1, "03"), (2, "02"), (2, "04")]:
        records.stay(patient_id, f"2020-{month}-01 09:00", f"2020-{month}-02 09:00")
        records.doses(patient_id, f"2020-{month}-01 12:00", "macrolide")
    records.stay(3, "2020-01-01 09:00", "2020-01-08 09:00")
    assert collect_sorted_rows(
        prescribing.antimicrobial_pathways(spark, records.written()).drop(
            "patient_class"
        )
    ) == [
        (False, "Macrolides", 3, 2, 3, 0.75),
        (
            False,
            "Penicillins > Macrolides + Other/missing + Penicillins > Penicillins",
            1,
            1,
            4,
            0.25,
        ),
        (True, "Macrolides", 1, 1, 1, 1),
    ]


@pytest.mark.usefixtures("with_and_without_splitting")
def test_patient_history_covers_exactly_90_calendar_days_before_admission(
    spark, records
):
    records.legacy_stay(1, "2018-12-01 09:00", "2018-12-31 09:00")
    records.legacy_stay(1, "2019-01-20 09:00", "2019-01-10 09:00")
    records.stay(1, "2019-12-31 09:00", "2020-01-03 09:00")
    records.stay(1, "2020-01-02 09:00", "2020-01-04 09:00")
    records.stay(1, "2020-04-01 09:00", "2020-04-01 15:00")
    records.stay(2, "2019-07-17 09:00", "2019-07-18 08:00")
    records.stay(2, "2019-07-18 09:00", "2019-07-18 15:00")
    # The lookback window for the 1 April admission starts on 2 January.
    records.doses(1, "2020-01-01 12:00", "macrolide", "penicillin")
    records.doses(1, "2020-01-02 12:00", "penicillin", "penicillin", None)
    records.doses(1, "2020-03-31 23:59", "penicillin", "painkiller")
    records.doses(1, "2020-04-01 00:00", "unclassified")
    for cancelled in (0, 0, 1):
        records.booking(1, "2020-02-01 09:00", "2020-02-01 10:00", cancelled)
    assert collect_sorted_rows(
        activity.patient_history_at_admission(spark, records.written())
    ) == [
        (1, 1, False, 0, 0, 0, 0, 0, 365, True),
        (2, 1, False, 1, 0, 2, 2, 2, 367, True),
        (3, 1, True, 1, 2, 5, 2, 3, 88, True),
        (4, 2, False, 0, 0, 0, 0, 0, None, False),
        (5, 2, False, 1, 0, 0, 0, 1, None, True),
    ]
