"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tests.support import at, frame, collect_sorted_rows
from wardlens.sources import schemas
from wardlens.sources.csv_lines import parse_admission_csv
from wardlens.sources.store import TableStore, quarantine_table_name

SCHEMA = "project_id long, start_datetime timestamp_ntz, note string"


characters = st.sampled_from(' ,"\n\r\t\\#NA0') | st.characters(
    codec="utf-8", min_codepoint=1
)
notes = st.none() | st.text(characters, max_size=8)
timestamps = st.datetimes(datetime(1000, 1, 1))


def test_raw_lines_are_either_saved_or_quarantined(spark, awkward_dir, tmp_path):
    statuses = dict(
        collect_sorted_rows(
            parse_admission_csv(spark, awkward_dir, str(tmp_path)), "line_no", "status"
        )
    )
    store = TableStore(spark, str(tmp_path))
    parsed = dict(
        collect_sorted_rows(
            store.read("parsed_admissions"), "line_no", "principal_problem"
        )
    )
    quarantined = dict(
        collect_sorted_rows(
            store.read(quarantine_table_name(schemas.ADMISSION_LINES)), "line", "status"
        )
    )
    assert set(parsed) == {
        line_no for line_no, status in statuses.items() if status == "ok"
    }
    assert len(parsed) + len(quarantined) == len(statuses)
    assert (parsed[2], parsed[3], parsed[4]) == (None, 'a, "b"', None)
    assert (quarantined["7,70"], quarantined[",".join(schemas.STAY_SCHEMA.names)]) == (
        "malformed",
        "bad_value",
    )
