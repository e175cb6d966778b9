from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest

from tests import small_ward
from tests.support import (
    assert_same_table,
    run_reference_sql,
    day,
    append_input_file,
    interrupted_before_commit,
    collect_sorted_rows,
    spark_settings,
    write_extracts,
)
from wardlens import (
    Study,
    StudySettings,
    TableStore,
    build_study_datasets,
    study_report,
)
from wardlens.cli import parse_arguments, run
from wardlens.datasets import linkage
from wardlens.plans.build import DATASETS, STAGES, input_fingerprint
from wardlens.sources import schemas
from wardlens.sources.extracts import Extracts
from wardlens.sources.scratch import resolve_shared_folder
from wardlens.sources.store import quarantine_table_name
from wardlens.sources.validation import REASON, SchemaError


@pytest.fixture(scope="module")
def scratch_before(spark) -> list[str]:
    return resolve_shared_folder(spark).names()


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory, scratch_before) -> TableStore:
    """Return the output store of a build that was interrupted, resumed and then rerun."""
    output_dir = str(tmp_path_factory.mktemp("study"))
    store = TableStore(spark, output_dir)
    with spark_settings(spark, {"spark.sql.pivotMaxValues": "1"}):
        with interrupted_before_commit("admission_facts"):
            build_study_datasets(spark, awkward_dir, output_dir)
        assert all(store.commit(dataset) for dataset in STAGES[0]) and not store.commit(
            "admission_facts"
        )
        for _ in range(2):
            build_study_datasets(spark, awkward_dir, output_dir)
    return store


def test_build_cleans_up_scratch_tables(spark, scratch_before, built):
    assert resolve_shared_folder(spark).names() == scratch_before


@pytest.mark.parametrize(
    "dataset", ["admission_day_orders", "admission_administrations"]
)
def test_linked_tables_are_partitioned_by_month_and_include_stay_details(
    built, dataset
):
    stay_columns = ["adms_id", *linkage.STAY_DETAIL_COLUMNS]
    saved_df = built.read(dataset)
    assert set(collect_sorted_rows(saved_df, *stay_columns)) <= set(
        collect_sorted_rows(built.read("clean_admissions"), *stay_columns)
    )
    assert set(linkage.ORDER_DETAIL_COLUMNS) <= set(saved_df.columns)
    assert all("/month=" in file for file in saved_df.inputFiles())


@pytest.mark.parametrize("dataset", DATASETS)
def test_dataset_is_built_once_and_matches_reference_sql(built, awkward_dir, dataset):
    expected = run_reference_sql(dataset, awkward_dir)
    assert built.commit(dataset).version == 1
    assert_same_table(
        built.read(dataset).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    "extract", [name for name in schemas.STUDY_EXTRACTS if name != schemas.DEMOGRAPHICS]
)
def test_rejected_rows_are_quarantined(spark, built, awkward_dir, extract):
    quarantined_df = built.read(quarantine_table_name(extract))
    incomplete_df = (
        Extracts(spark, awkward_dir)
        .table(extract)
        .where("project_id IS NULL OR start_datetime IS NULL")
    )
    assert collect_sorted_rows(quarantined_df.drop(REASON)) == collect_sorted_rows(
        incomplete_df
    )
    assert set(collect_sorted_rows(quarantined_df, REASON)) == {
        ("missing project_id",),
        ("missing start_datetime",),
    }


def test_build_writes_auxiliary_tables(built, awkward_dir):
    for table, mode in (
        ("inpatient_orders", "Inpatient"),
        ("outpatient_orders", "Outpatient"),
    ):
        expected_df = built.read("clean_orders").where(
            f"{schemas.ORDER_MODE} = '{mode}'"
        )
        assert collect_sorted_rows(built.read(table)) == collect_sorted_rows(
            expected_df
        )
    assert set(run_reference_sql("stay_calendar", awkward_dir).column_names) <= set(
        built.read("clean_admissions").columns
    )
    assert built.read("theatre_profile").count() == len(
        schemas.SCHEMAS[schemas.THEATRE]
    )
    assert_same_table(
        built.read("daily_operations").toArrow(),
        run_reference_sql("daily_operations", awkward_dir),
    )


@pytest.mark.parametrize(
    ("dataset", "column", "drug_class"),
    [
        ("therapeutic_class_dot", "dtc_infection", "'Infection'"),
        ("therapeutic_class_rate", "dtc_other_missing", "'Other/missing'"),
        ("pharmaceutical_class_dot", "dpc_na", "NULL"),
    ],
)
def test_wide_format_rates_match_long_format(built, dataset, column, drug_class):
    long_rows = collect_sorted_rows(
        built.read(dataset).where(f"drug_class <=> {drug_class}"),
        "date",
        "patient_class",
        "rate",
    )
    assert (
        long_rows
        and collect_sorted_rows(
            built.read(f"{dataset}_wide"), "date", "patient_class", column
        )
        == long_rows
    )


def test_new_files_or_settings_invalidate_build(spark, tmp_path):
    input_dir = write_extracts(tmp_path, small_ward.TABLES)
    fingerprint = input_fingerprint(Study(spark, input_dir))
    assert input_fingerprint(Study(spark, input_dir)) == fingerprint
    assert (
        input_fingerprint(Study(spark, input_dir, StudySettings(max_age_years=18)))
        != fingerprint
    )
    append_input_file(tmp_path, schemas.DOSES, [{"project_id": 1}])
    assert input_fingerprint(Study(spark, input_dir)) != fingerprint


def test_build_writes_nothing_on_schema_mismatch(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "in", {schemas.DEMOGRAPHICS: pa.table({"project_id": ["p1"]})}
    )
    with pytest.raises(SchemaError, match="project_id is string"):
        build_study_datasets(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_writes_result_table_and_csv(spark, tmp_path):
    input_dir = write_extracts(tmp_path / "in", small_ward.TABLES)
    output_dir = str(tmp_path / "out")
    csv_dir = tmp_path / "csv"
    arguments = [
        "cohort_totals",
        "--input",
        input_dir,
        "--output",
        output_dir,
        "--csv",
        str(csv_dir),
        "--max-age-years",
        "40",
    ]
    run(spark, parse_arguments(arguments))
    saved_rows = collect_sorted_rows(
        TableStore(spark, output_dir).read("cohort_totals"),
        "patient_class",
        "admissions",
    )
    assert saved_rows == [("All", 4), ("Day Case", 2), ("Inpatient", 2)]
    assert "All,4,4," in "".join(file.read_text() for file in csv_dir.glob("*.csv"))
