"""Test that streaming jobs match their batch reference SQL regardless of arrival order or interruptions."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType
from tests.awkward_hospital import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    at,
    run_reference_sql,
    append_input_file,
    create_input_df,
    frame,
    interrupted_before_commit,
    collect_sorted_rows,
    create_duckdb_connection,
    write_extracts,
)
from wardlens.amendments.merge import get_invalid_amendments
from wardlens.catalog import JOBS
from wardlens.definitions import definition
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import (
    ADMISSIONS,
    AMENDMENTS,
    DOSES,
    ORDERS,
    THERAPEUTIC_CLASS,
)
from wardlens.sources.store import TableStore, quarantine_table_name
from wardlens.streaming import jobs, tables
from wardlens.streaming.courses import CourseTracker
from wardlens.streaming.feeds import FeedOptions

SINGLE_FILE_BATCH_OPTIONS = FeedOptions(files_per_batch=1)


def run_with_crash_and_resume(
    spark, tmp_path, job: str, feeds: list[str], failing_table: str | None
):
    """Run the job on a third of each feed, then append the remaining rows and resume.

    If ``failing_table`` is set, simulate a crash before its commit in the last micro-batch, then restart.
    """
    data = generate_edge_case_tables()
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    def run_job():
        return JOBS[job](
            spark, str(input_dir), output_dir, feed=SINGLE_FILE_BATCH_OPTIONS
        )

    write_extracts(input_dir, {**data, **{feed: data[feed][0::3] for feed in feeds}})
    run_job()
    for feed in feeds:
        append_input_file(input_dir, feed, data[feed][1::3])
        append_input_file(input_dir, feed, data[feed][2::3])
    if failing_table:
        with interrupted_before_commit(
            f"out/{failing_table}",
            TableStore(spark, output_dir).commit(failing_table).version + 2,
        ):
            run_job()
    return run_job(), TableStore(spark, output_dir)


@pytest.mark.parametrize(
    ("job", "feeds", "stop_at"),
    [
        ("stream_order_routing", [ORDERS], None),
        ("stream_rolling_admissions", [ADMISSIONS], "rolling_admissions"),
        ("stream_daily_class_doses", [DOSES], "daily_class_doses_doses_seen"),
        ("stream_antimicrobial_courses", [DOSES], "antimicrobial_courses"),
        ("stream_time_to_first_dose", [ORDERS, DOSES], "time_to_first_dose_doses_seen"),
    ],
)
def test_resumed_stream_matches_reference_sql(
    spark, awkward_dir, tmp_path, job, feeds, stop_at
):
    result, _ = run_with_crash_and_resume(spark, tmp_path, job, feeds, stop_at)
    assert_same_table(result.toArrow(), run_reference_sql(job, awkward_dir))


def test_each_dose_is_aggregated_or_saved_as_unlinked_exactly_once(
    spark, awkward_dir, tmp_path
):
    result, store = run_with_crash_and_resume(
        spark, tmp_path, "stream_stay_dose_totals", [DOSES], "stay_dose_totals"
    )
    assert_same_table(
        result.toArrow(), run_reference_sql("stream_stay_dose_totals", awkward_dir)
    )
    expected_unlinked = create_duckdb_connection(awkward_dir).sql(
        f"FROM {DOSES} d ANTI JOIN ({definition('clean_admissions')}) s "
        "ON s.project_id = d.project_id AND d.start_datetime BETWEEN s.start_datetime AND s.end_datetime"
    )
    assert_same_table(
        store.read("stay_dose_totals_unlinked_doses").toArrow(),
        expected_unlinked.to_arrow_table(),
    )


def test_each_amendment_is_applied_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    job = "stream_amended_weekly_activity"
    result, store = run_with_crash_and_resume(
        spark, tmp_path, job, [AMENDMENTS], "amended_weekly_activity_stays"
    )
    assert_same_table(result.toArrow(), run_reference_sql(job, awkward_dir))
    invalid_df = get_invalid_amendments(Extracts(spark, awkward_dir).amendments)
    assert collect_sorted_rows(
        store.read(quarantine_table_name("amended_weekly_activity"))
    ) == collect_sorted_rows(invalid_df)


@pytest.mark.parametrize(
    ("job", "feed"),
    [("stream_order_routing", ORDERS), ("stream_rolling_admissions", ADMISSIONS)],
)
def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, awkward_dir, tmp_path, job, feed
):
    rows = generate_edge_case_tables()[feed]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_input_file(input_dir, feed, rows[:300])
    JOBS[job](spark, str(input_dir), str(output_dir))
    # Delete the checkpoint commit file so that Spark treats the first batch as incomplete and replays it.
    for commit_file in output_dir.glob("_progress/*/commits/*0*"):
        commit_file.unlink()
    append_input_file(input_dir, feed, rows[300:])
    assert_same_table(
        JOBS[job](spark, str(input_dir), str(output_dir)).toArrow(),
        run_reference_sql(job, awkward_dir),
    )


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("stream_")])
def test_missing_feed_raises_error(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="No extract"):
        JOBS[job](spark, str(tmp_path))


def test_late_dose_merges_two_courses_in_running_stream(spark, tmp_path):
    def make_doses(*days: int) -> list[dict]:
        return [
            {"project_id": 1, "drug_code": "d", "start_datetime": f"2020-01-0{day}"}
            for day in days
        ]

    def wait_for_courses(batch_id: int) -> list[tuple]:
        deadline = time.monotonic() + 120
        while not tracker.courses.has(batch_id):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)
        return collect_sorted_rows(
            tracker.courses.read(), "first_dose", "doses", "needs_review"
        )

    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_extracts(
        input_dir,
        {
            ORDERS: [{"drug_code": "d", THERAPEUTIC_CLASS: "Infection"}],
            DOSES: make_doses(1, 5),
        },
    )
    tracker = CourseTracker(
        TableStore(spark, output_dir),
        "antimicrobial_courses",
        frame(spark, "drug_code string", []),
    )
    with ThreadPoolExecutor(1) as pool:
        feed_options = FeedOptions(poll_interval="1 second")
        future = pool.submit(
            jobs.stream_antimicrobial_courses,
            spark,
            str(input_dir),
            output_dir,
            feed=feed_options,
        )
        try:
            assert wait_for_courses(0) == [
                (at("2020-01-01"), 1, False),
                (at("2020-01-05"), 1, False),
            ]
            append_input_file(input_dir, DOSES, make_doses(3))
            assert wait_for_courses(1) == [(at("2020-01-01"), 3, True)]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_keyed_table_compaction_limits_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardlens.sources.store.MERGE_FACTOR", 2)
    store, schema, expected = TableStore(spark, str(tmp_path)), "key int, value int", {}
    table = tables.KeyedTable(store, "t", StructType.fromDDL(schema), ["key"])
    for batch_id in range(10):
        updates, deleted_key = {batch_id % 5: batch_id, None: -batch_id}, (
            batch_id + 2
        ) % 5
        table.upsert(
            frame(spark, schema, updates.items()),
            batch_id,
            removed=frame(spark, "key int", [(deleted_key,)]),
        )
        table.upsert(frame(spark, schema, [(0, 99)]), batch_id)
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key != deleted_key
        }
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            frame(spark, schema, expected.items())
        )
        assert len(store.commit("t").folders) == (batch_id + 1).bit_count()
    assert len(store.superseded("t")) == 1
