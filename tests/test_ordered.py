"""Compare order-dependent operators with pure-Python references, with and without range splitting of groups."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_sorted_rows
from wardlens.operators.ordered import (
    OrderedGroups,
    first_row_per_key,
    forward_fill,
    group_sum,
    join_as_of,
    last_row_per_key,
    number_rows,
    preceding_max,
    running_min,
    running_sum,
)

pytestmark = pytest.mark.usefixtures("with_and_without_splitting")

SCHEMA = "key string, position long, value long"


@pytest.fixture(scope="module")
def entries() -> list[tuple]:
    """Generate rows with two hot keys (one null), many rare keys, and runs of nulls longer than a range partition."""
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None] * 25 + [f"k{n}" for n in range(35)]
    rows = [
        (rng.choice(keys), 7 * n, rng.randint(-9, 9) if rng.random() < 0.04 else None)
        for n in range(600)
    ]
    return rng.sample(rows, len(rows))


def sort_and_group_by_key(entries):
    ordered = sorted(entries, key=lambda entry: (entry[0] is None, entry[0], entry[1]))
    return [list(group) for _, group in groupby(ordered, key=lambda entry: entry[0])]


def get_non_null_values(entries) -> list[int]:
    return [value for _, _, value in entries if value is not None]


def test_scan_computes_window_aggregates(spark, entries):
    scanned = OrderedGroups.split(
        frame(spark, SCHEMA, entries), ["key"], ["position"]
    ).scan(
        so_far=running_sum("value"),
        low=running_min("value"),
        high=preceding_max("value"),
        total=group_sum("value"),
    )

    def agg(func, rows):
        return func(get_non_null_values(rows)) if get_non_null_values(rows) else None

    assert collect_sorted_rows(scanned.rows) == [
        (
            *entry,
            agg(sum, group[: i + 1]),
            agg(min, group[: i + 1]),
            agg(max, group[:i]),
            agg(sum, group),
        )
        for group in sort_and_group_by_key(entries)
        for i, entry in enumerate(group)
    ]


def test_forward_fill_crosses_range_boundaries_and_is_idempotent(spark, entries):
    filled = forward_fill(frame(spark, SCHEMA, entries), ["key"], "position", ["value"])
    expected = [
        (key, position, [None, *get_non_null_values(group[: i + 1])][-1])
        for group in sort_and_group_by_key(entries)
        for i, (key, position, _) in enumerate(group)
    ]
    assert collect_sorted_rows(filled) == expected
    assert (
        collect_sorted_rows(forward_fill(filled, ["key"], "position", ["value"]))
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, entries, partitions
):
    df = frame(spark, SCHEMA, entries).repartition(partitions)
    numbered = number_rows(df, "number", [F.asc_nulls_last("value"), "position"])
    ordered = sorted(entries, key=lambda entry: (entry[2] is None, entry[2], entry[1]))
    assert collect_sorted_rows(numbered, "number", "position") == [
        (n, entry[1]) for n, entry in enumerate(ordered, 1)
    ]


def test_first_and_last_row_per_key_preserve_nulls(spark, entries):
    df = frame(spark, SCHEMA, entries)
    groups = sort_and_group_by_key(entries)
    assert collect_sorted_rows(first_row_per_key(df, ["key"], ["position"])) == [
        group[0] for group in groups
    ]
    assert collect_sorted_rows(last_row_per_key(df, ["key"], ["position"])) == [
        group[-1] for group in groups
    ]


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("forward", [True, False])
def test_as_of_join(spark, forward, inclusive):
    rng = random.Random(5)
    left, right = (
        {(rng.choice([0, 0, 0, 1, n]), rng.randrange(200)) for n in range(size)}
        for size in (300, 50)
    )
    joined = join_as_of(
        frame(spark, "key int, asked int", left),
        frame(
            spark,
            "key int, offered int, note string",
            [(key, time, f"at {time}") for key, time in right],
        ),
        ["key"],
        "asked",
        "offered",
        forward=forward,
        inclusive=inclusive,
    )

    def find_match(key, left_time):
        distances = {
            time: time - left_time if forward else left_time - time
            for right_key, time in right
            if right_key == key
        }
        candidates = [
            time
            for time, distance in distances.items()
            if distance >= (0 if inclusive else 1)
        ]
        nearest = min(candidates, key=distances.get, default=None)
        return nearest, None if nearest is None else f"at {nearest}"

    assert collect_sorted_rows(joined) == [
        (*row, *find_match(*row)) for row in sorted(left)
    ]
