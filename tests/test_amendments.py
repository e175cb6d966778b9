from __future__ import annotations

import pytest

from tests.awkward_hospital import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    run_reference_sql,
    append_input_file,
    create_input_df,
    interrupted_before_commit,
    collect_sorted_rows,
    write_extracts,
)
from wardlens.amendments import jobs
from wardlens.amendments.merge import (
    AMENDED_STAYS_TABLE,
    get_invalid_amendments,
    merge_amendments,
    drop_withdrawn_stays,
    initialize_base_table,
    read_latest_versions,
)
from wardlens.amendments.occupancy import (
    DAILY_OCCUPANCY_TABLE,
    compute_daily_occupancy,
    refresh_occupancy,
    initialize_occupancy,
)
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import ADMISSIONS, AMENDMENTS
from wardlens.sources.store import TableStore, quarantine_table_name


@pytest.fixture
def store(spark, awkward_dir, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path))
    initialize_base_table(Extracts(spark, awkward_dir), store)
    return store


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, store):
    amendments_desc = sorted(
        generate_edge_case_tables()[AMENDMENTS],
        key=lambda row: row["changed_at"],
        reverse=True,
    )
    initialize_occupancy(store)
    for batch in (amendments_desc[::7], amendments_desc[:250], amendments_desc[200:]):
        merged_df = merge_amendments(store, create_input_df(spark, AMENDMENTS, batch))
        refresh_occupancy(store)
        assert collect_sorted_rows(
            store.read(DAILY_OCCUPANCY_TABLE)
        ) == collect_sorted_rows(compute_daily_occupancy(read_latest_versions(store)))

    assert_same_table(
        merged_df.toArrow(),
        run_reference_sql("merge_admission_amendments", awkward_dir),
    )
    invalid_df = get_invalid_amendments(
        create_input_df(spark, AMENDMENTS, amendments_desc)
    ).distinct()
    assert collect_sorted_rows(
        store.read(quarantine_table_name(AMENDMENTS))
    ) == collect_sorted_rows(invalid_df)

    commit_before_replay = store.commit(DAILY_OCCUPANCY_TABLE)
    merge_amendments(store, create_input_df(spark, AMENDMENTS, amendments_desc))
    refresh_occupancy(store)
    assert store.commit(DAILY_OCCUPANCY_TABLE) == commit_before_replay


def test_interrupted_merge_leaves_table_unchanged(spark, awkward_dir, store):
    with interrupted_before_commit(AMENDED_STAYS_TABLE):
        merge_amendments(store, Extracts(spark, awkward_dir).amendments)
    stays_df = drop_withdrawn_stays(read_latest_versions(store)).drop("amendment_id")
    assert_same_table(
        stays_df.toArrow(), run_reference_sql("unamended_stays", awkward_dir)
    )


def test_occupancy_is_rebuilt_after_source_version_is_vacuumed(
    spark, awkward_dir, store, monkeypatch
):
    monkeypatch.setattr("wardlens.sources.store.MERGE_FACTOR", 2)
    initialize_occupancy(store)
    merge_amendments(store, Extracts(spark, awkward_dir).amendments)
    store.release_superseded(AMENDED_STAYS_TABLE)
    refresh_occupancy(store)
    assert collect_sorted_rows(
        store.read(DAILY_OCCUPANCY_TABLE)
    ) == collect_sorted_rows(compute_daily_occupancy(read_latest_versions(store)))


def test_new_admission_extends_open_stays_and_new_extract_triggers_rebuild(
    spark, tmp_path
):
    def make_stay(encounter_key: int, start: str, end: str | None) -> dict:
        return {
            "encounter_key": encounter_key,
            "project_id": 1,
            "start_datetime": start,
            "end_datetime": end,
        }

    def run_refresh() -> list[tuple]:
        changes = collect_sorted_rows(
            jobs.refresh_daily_occupancy(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
        )
        return [(date.day, before, after) for date, _, before, after, _ in changes]

    change_metadata = {
        "amendment_id": 1,
        "changed_at": "2020-10-09",
        "change_type": "upsert",
    }
    admissions = [{"src_row": 1, **make_stay(1, "2020-10-01", None)}]
    amendments = [change_metadata | make_stay(2, "2020-10-02", "2020-10-02")]
    write_extracts(tmp_path / "in", {ADMISSIONS: admissions, AMENDMENTS: amendments})
    assert run_refresh() == [(1, 1, 1), (2, 0, 2)]
    assert run_refresh() == [(1, 1, 1), (2, 0, 2)]
    append_input_file(
        tmp_path / "in",
        ADMISSIONS,
        [{"src_row": 2, **make_stay(1, "2020-10-01", "2020-10-01")}],
    )
    assert run_refresh() == [(1, 1, 1), (2, 0, 1)]
