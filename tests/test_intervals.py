"""Test interval operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, frame, collect_sorted_rows
from wardlens.operators.intervals import (
    TIME_RESOLUTION,
    fill_open_end,
    daily_coverage,
    explode_days,
    interval_census,
    merge_intervals,
    find_overlapping_intervals,
)

SCHEMA = "id int, key int, start timestamp_ntz, end timestamp_ntz"
ORIGIN = at("2020-03-20")
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    """Generate random intervals on a coarse grid so that many are adjacent, tied, nested, zero-length or reversed."""
    rng = random.Random(11)
    starts = [ORIGIN + 6 * HOUR * rng.randrange(150) for _ in range(120)]
    durations = [-30, -6, 0, 6, 6, 12, 60]
    return [
        (n, rng.choice([0, 0, 1]), start, start + HOUR * rng.choice(durations))
        for n, start in enumerate(starts)
    ]


def test_open_intervals_end_at_latest_date_and_reversed_intervals_yield_no_days(spark):
    df = frame(
        spark,
        "id int, first date, last date",
        [
            (1, "2020-02-28", None),
            (2, "2020-03-01", "2020-03-01"),
            (3, "2020-02-02", "2020-02-01"),
        ],
    )
    closed_df = df.withColumn("last", fill_open_end(df, "last", "first"))
    open_rows = [(1, day(text)) for text in ("2020-02-28", "2020-02-29", "2020-03-01")]
    assert collect_sorted_rows(
        explode_days(closed_df, "first", "last"), "id", "date"
    ) == [*open_rows, (2, day("2020-03-01"))]


def test_interval_census_matches_brute_force(spark, spans):
    hourly_spans = [
        (key, (start - ORIGIN) // HOUR, (end - ORIGIN) // HOUR, n % 3 > 0)
        for n, key, start, end in spans
    ]
    df = frame(spark, "key int, first int, last int, closed boolean", hourly_spans)
    census_df = interval_census(
        df, ["key"], F.col("first"), F.col("last"), departs=F.col("closed")
    )
    valid_spans = [span for span in hourly_spans if span[1] <= span[2]]
    present = Counter(
        (key, hour)
        for key, first, last, _ in valid_spans
        for hour in range(first, last + 1)
    )
    arrivals = Counter((key, first) for key, first, _, _ in valid_spans)
    departures = Counter(
        (key, last) for key, _, last, is_closed in valid_spans if is_closed
    )
    assert collect_sorted_rows(census_df) == [
        (*slot, present[slot], arrivals[slot], departures[slot])
        for slot in sorted(present)
    ]


@pytest.mark.usefixtures("with_and_without_splitting")
@pytest.mark.parametrize("gap", [timedelta(0), 6 * HOUR])
def test_merge_intervals_matches_sequential_merge(spark, spans, gap):
    valid_spans = sorted(
        (span for span in spans if span[2] <= span[3]), key=lambda span: span[1:]
    )
    expected = []
    for span_id, key, start, end in valid_spans:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, merged_start, merged_end, min_id = expected.pop()
            expected.append(
                (key, merged_start, max(merged_end, end), min(min_id, span_id))
            )
        else:
            expected.append((key, start, end, span_id))
    assert (
        collect_sorted_rows(
            merge_intervals(
                frame(spark, SCHEMA, valid_spans),
                ["key"],
                "start",
                "end",
                {"id": F.min},
                gap,
            )
        )
        == expected
    )


def test_each_overlap_is_found_once(spark, spans):
    overlaps_df = find_overlapping_intervals(
        frame(spark, SCHEMA, spans), ["key"], "id", "start", "end"
    )
    expected = [
        [a[0], b[0]]
        for a, b in combinations(spans, 2)
        if a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    assert (
        sorted(map(sorted, collect_sorted_rows(overlaps_df, "earlier.id", "later.id")))
        == expected
    )


def test_daily_coverage_assigns_one_depth_per_timestamp_on_covered_dates(spark, spans):
    segments = collect_sorted_rows(
        daily_coverage(
            frame(spark, SCHEMA, spans), ["key"], "start", "end", max_depth=2
        )
    )
    timestamps = [
        ORIGIN + 6 * HOUR * step + offset * TIME_RESOLUTION
        for step in range(165)
        for offset in (-1, 0, 1)
    ]
    for key in (0, 1):
        key_spans = [(start, end) for _, row_key, start, end in spans if row_key == key]
        for ts in timestamps:
            depths = [
                depth
                for row_key, _, since, until, depth in segments
                if row_key == key and since <= ts < until
            ]
            is_covered_date = any(
                start.date() <= ts.date() <= end.date() for start, end in key_spans
            )
            assert (
                depths
                == [min(2, sum(start <= ts <= end for start, end in key_spans))]
                * is_covered_date
            )
