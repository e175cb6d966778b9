"""Test the report on four weeks of synthetic data around the cut-off against hand-calculated results.

The weeks have 4, 3, 2 and 1 renal day cases on the Tuesday. Each has an order that reports one dose, and the
first has an operation. Each Monday one oncology patient is admitted, for 1, 2, 3 and 4 nights, and receives 3,
6, 9 and 12 doses that day; after the cut-off their order reports one dose per day. Each week has 6 bed days.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import at, day, collect_sorted_rows, write_extracts
from wardlens import StudySettings, TableStore
from wardlens.catalog import JOBS
from wardlens.plans import report
from wardlens.reports.comparisons import side_by_side
from wardlens.sources import schemas
from wardlens.sources.store import quarantine_table_name

SETTINGS = StudySettings(
    min_level_rows=1, rolling_width=3, period_labels=("earlier", "later")
)

# With two weeks per period, 2 of the 6 possible rank assignments are as extreme as complete separation.
FULL_SEPARATION_P_VALUE = approx(1 / 3)


def four_weeks() -> dict[str, list[dict]]:
    tables = defaultdict(list)
    drug = {"drug_code": "d1", "drug_name": "AMOXICILLIN"}
    drug_classes = {
        schemas.THERAPEUTIC_CLASS: "Infection",
        schemas.PHARMACEUTICAL_CLASS: "Penicillins",
    }

    def add_admission(start, hours: int, specialty: str, reported_doses: int) -> dict:
        stay_id = len(tables[schemas.ADMISSIONS]) + 1
        event = {
            "project_id": stay_id,
            "start_datetime": start,
            "end_datetime": start + timedelta(hours=hours),
        }
        stay = {"src_row": stay_id, "encounter_key": stay_id, **event}
        tables[schemas.ADMISSIONS].append(stay)
        tables[schemas.EPISODES].append(
            {name: stay[name] for name in list(stay)[:4]} | {"tfc_name": specialty}
        )
        tables[schemas.DEMOGRAPHICS].append(
            {"project_id": stay_id, "sex": "F", "date_of_birth": "2010-01-01"}
        )
        tables[schemas.ORDERS].append(
            event | drug | drug_classes | {schemas.ORDER_MODE: "Inpatient"}
        )
        tables[schemas.ORDERS][-1]["admins_this_period"] = reported_doses
        return event

    for week in range(4):
        monday = at("2020-03-09 10:00") + timedelta(weeks=week)
        inpatient = add_admission(
            monday, 24 * (week + 1), "Oncology", reported_doses=(week + 2) * (week >= 2)
        )
        tables[schemas.DOSES] += [inpatient | drug] * 3 * (week + 1)
        first, *_ = [
            add_admission(monday + timedelta(days=1), 4, "Renal", reported_doses=1)
            for _ in range(4 - week)
        ]
        performed_fields = {
            "procedure_cancelled": 0,
            "procedure_not_performed": 0,
            "number_of_procedures": 1,
        }
        tables[schemas.THEATRE].append(first | performed_fields)

    # Delete the last week's only day case and upsert an admission type for the first inpatient.
    amendment = {"amendment_id": 1, "changed_at": "2020-10-01"}
    corrected = {
        name: value
        for name, value in tables[schemas.ADMISSIONS][0].items()
        if name != "src_row"
    }
    tables[schemas.AMENDMENTS] = [
        amendment | {"change_type": "delete", "encounter_key": 14},
        amendment
        | corrected
        | {"amendment_id": 2, "change_type": "upsert", "admission_type": "Emergency"},
        amendment
        | {"amendment_id": 3, "change_type": "unheard of", "encounter_key": 2},
    ]
    return tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("four_weeks"), four_weeks())


@pytest.fixture(scope="module")
def run(spark, folder):
    return lambda job: JOBS[job](spark, folder, settings=SETTINGS)


@pytest.fixture(scope="module")
def saved(spark, folder, tmp_path_factory) -> TableStore:
    output_dir = str(tmp_path_factory.mktemp("reports"))
    report.restate_study_results(spark, folder, output_dir, SETTINGS)
    return TableStore(spark, output_dir)


def lines(
    store: TableStore,
    patient_class: str,
    variable: str,
    *columns: str,
    table: str = report.REPORT,
):
    df = store.read(table).where(
        (F.col("patient_class") == patient_class) & (F.col("variable") == variable)
    )
    return [row[2:] for row in collect_sorted_rows(df, "level", "period", *columns)]


def test_weekly_activity(run):
    assert collect_sorted_rows(run("weekly_inpatient_activity")) == [
        (day("2020-03-09"), "earlier", 1, 1, 1, 6, 500, 0, 3, 0),
        (day("2020-03-16"), "earlier", 1, 1, 2, 6, 1000, 0, 6, 0),
        (day("2020-03-23"), "later", 1, 1, 3, 6, 1500, 0, 9, 0),
        (day("2020-03-30"), "later", 1, 1, 4, 6, 2000, 0, 12, 0),
    ]
    assert collect_sorted_rows(run("weekly_day_case_activity")) == [
        (day("2020-03-09"), "earlier", 4, 1000, 250, 4, 1),
        (day("2020-03-16"), "earlier", 3, 1000, approx(1000 / 3), 3, 1),
        (day("2020-03-23"), "later", 2, 1000, 500, 2, 1),
        (day("2020-03-30"), "later", 1, 1000, 1000, 1, 1),
    ]


def test_rolling_doses_and_operations(run):
    doses = collect_sorted_rows(
        run("rolling_administrations"), F.day("start_date"), "n", "roll_mean"
    )
    assert doses == [(9, 3, None), (16, 6, 6), (23, 9, 9), (30, 12, None)]
    operations = collect_sorted_rows(
        run("rolling_theatre"), F.day("date"), "theatre_encounter", "roll_mean"
    )
    assert operations == [(10, 1, None), (17, 1, 1), (24, 1, 1), (31, 1, None)]


def test_weekly_measures_are_compared(saved):
    columns = ("n", "p25", "median", "p75", "p_value")
    assert lines(saved, "Day Case", "weekly_admissions", *columns) == [
        (2, 3.25, 3.5, 3.75, FULL_SEPARATION_P_VALUE),
        (2, 1.25, 1.5, 1.75, FULL_SEPARATION_P_VALUE),
    ]
    assert (
        lines(saved, "Inpatient", "weekly_bed_days", *columns)
        == [(2, 6, 6, 6, None)] * 2
    )


def test_case_mix_is_compared_by_variable_kind(saved):
    columns = ("kind", "n", "pct", "test", "p_value")
    # Of the 120 ways to choose the 3 later day cases, 20, 60, 36 and 4 include 0, 1, 2 and 3 of the 4 surgical cases.
    assert lines(saved, "Day Case", "theatre_procedure_ever", *columns) == [
        ("dichotomous", 2, approx(200 / 7), "fisher", approx(0.5)),
        ("dichotomous", 2, approx(200 / 3), "fisher", approx(0.5)),
    ]
    assert lines(saved, "Inpatient", "drug_admins_per_hosp_days", *columns) == [
        ("dichotomous", 0, 0, "fisher", FULL_SEPARATION_P_VALUE),
        ("dichotomous", 2, 100, "fisher", FULL_SEPARATION_P_VALUE),
    ]
    # All eight cells differ by 0.5 from an expected count of 0.5, so chi-square is 4 with 3 degrees of freedom.
    assert lines(saved, "Inpatient", "hosp_days_adms", *columns)[:2] == [
        ("categorical", 1, 50, "chi_square", approx(0.261464, abs=1e-6)),
        ("categorical", 0, 0, "chi_square", approx(0.261464, abs=1e-6)),
    ]


def test_specialties_and_drug_classes_are_compared(saved, run):
    assert lines(saved, "Inpatient", "Oncology", "median", "p_value") == [
        (2.5, FULL_SEPARATION_P_VALUE),
        (4.5, FULL_SEPARATION_P_VALUE),
    ]
    assert lines(saved, "Inpatient", "Renal", "median", "p_value") == [
        (0, None),
        (0, None),
    ]
    # Daily doses per 100 beds are 300, 0, 600, 0 and 0 before the cut-off, and 900, 1200 and seven zeros after it.
    assert lines(saved, "Inpatient", "Infection", "n", "median", "p75") == [
        (5, 0, 300),
        (9, 0, 0),
    ]
    assert lines(saved, "Inpatient", "Other/missing", "n", "p25", "median") == [
        (5, 0, 100),
        (9, 100, 100),
    ]
    class_df = run("pharmaceutical_class_comparison").where(
        "patient_class = 'Inpatient' AND variable = 'Penicillins'"
    )
    assert collect_sorted_rows(class_df, "n", "median", "p75") == [
        (5, 0, 1000),
        (9, 0, 0),
    ]


def test_headline_changes_and_key_figures(run):
    assert collect_sorted_rows(run("headline_changes")) == [
        ("Day Case", "weekly_admissions", 3.5, 1.5, approx(-4 / 7), approx(4 / 7)),
        ("Inpatient", "drugs_per_bed_days", 750, 1750, approx(4 / 3), approx(4 / 3)),
    ]
    key_figures = {row[:2]: row[2] for row in collect_sorted_rows(run("key_figures"))}
    assert (
        key_figures["All", "admissions"] == "14"
        and key_figures["All", "last_admission_date"] == "31 March 2020"
    )
    assert key_figures["Inpatient", "drugs_per_bed_days"].endswith(
        "%, from 750.0 to 1,750.0"
    )


def test_formatted_report_rows_and_labels(saved):
    formatted_df = side_by_side(saved.read(report.REPORT), SETTINGS)
    zeros = "0.0 (0.0, 0.0)"
    assert collect_sorted_rows(
        formatted_df.where("report_table = 3").drop("report_table", "level")
    ) == [
        (
            "Oncology",
            1,
            zeros,
            zeros,
            None,
            "2.5 (2.3, 2.8)",
            "4.5 (4.3, 4.8)",
            FULL_SEPARATION_P_VALUE,
        ),
        (
            "Renal",
            2,
            "3.5 (3.3, 3.8)",
            "1.5 (1.3, 1.8)",
            FULL_SEPARATION_P_VALUE,
            zeros,
            zeros,
            None,
        ),
    ]
    surgery_df = formatted_df.where("variable = 'theatre_procedure_ever'")
    assert collect_sorted_rows(surgery_df, "day_case_before", "day_case_after") == [
        ("2 (28.6%)", "2 (66.7%)")
    ]
    assert set(collect_sorted_rows(saved.read(report.LABELS))) >= {
        (1, "weekly_bed_nights", "Weekly bed nights", None),
        (
            1,
            "theatre_encounters_per_bed_days",
            "Weekly surgical encounters per patient bed days",
            1000,
        ),
        (2, "hosp_days_adms", "Length of stay, days", None),
        (3, "Renal", "Renal", None),
        (4, "Other/missing", "Other missing", 100),
    }


def test_amendments_propagate_to_restated_report(saved):
    columns = (
        "status",
        "n_original",
        "n",
        "median_original",
        "median",
        "conclusion_changed",
    )
    assert lines(
        saved, "Day Case", "weekly_admissions", *columns, table=report.RESTATEMENT
    ) == [
        ("both", 2, 2, 3.5, 3.5, False),
        ("both", 2, 1, 1.5, 2, False),
    ]
    assert lines(
        saved, "Inpatient", "admission_type", *columns, table=report.RESTATEMENT
    ) == [
        ("added", None, 1, None, None, None),
        ("added", None, 0, None, None, None),
    ]
    removed_df = saved.read(report.RESTATEMENT).where("status = 'removed'")
    assert collect_sorted_rows(removed_df, "variable", "n_original", "n") == [
        ("age_years", 0, None),
        ("age_years", 1, None),
    ]
    assert lines(
        saved, "Day Case", "weekly_admissions", "n", table=report.RESTATED_REPORT
    ) == [(2,), (1,)]
    assert collect_sorted_rows(
        saved.read(quarantine_table_name(schemas.AMENDMENTS)), "amendment_id"
    ) == [(3,)]
