from __future__ import annotations

import random
import re
from collections import Counter
from itertools import chain, count

import pytest
from pyspark.sql import functions as F

from tests.support import day, frame, collect_sorted_rows, spark_settings
from wardlens.operators import categories
from wardlens.operators.categories import (
    display_order,
    lump_rare,
    lump_top_n,
    top_k_with_ties,
)
from wardlens.operators.reshape import (
    get_pivot_columns,
    pivot_indicators,
    assign_unique_column_names,
)
from wardlens.operators.series import (
    complete_dates,
    repeat_per_level,
    rolling_mean,
    with_working_day,
)
from wardlens.settings import OTHER_LEVEL
from wardlens.stats.profiling import profile_tables


@pytest.fixture(params=["listed", "joined"])
def levels(request, spark, monkeypatch):
    """Return a DataFrame of category levels, exercising both the literal-list and high-cardinality join paths."""
    if request.param == "joined":
        monkeypatch.setattr(categories, "MAX_LISTED_LEVELS", 0)
    level_counts = Counter({"a": 4, "A": 3, None: 2, "b": 2, OTHER_LEVEL: 1, "c": 1})
    return frame(spark, "level string", [(level,) for level in level_counts.elements()])


def count_levels(df) -> Counter:
    return Counter(level for (level,) in df.collect())


def test_lump_rare_groups_rare_levels_and_preserves_nulls(levels):
    assert count_levels(lump_rare(levels, "level", 3)) == {
        "a": 4,
        "A": 3,
        None: 2,
        OTHER_LEVEL: 4,
    }
    assert count_levels(lump_rare(levels, "level", 99)) == {None: 2, OTHER_LEVEL: 11}


def test_lump_rare_always_groups_nulls_when_keep_missing_is_false(levels):
    assert count_levels(lump_rare(levels, "level", 2, keep_missing=False)) == {
        "a": 4,
        "A": 3,
        "b": 2,
        OTHER_LEVEL: 4,
    }


def test_lump_top_n_keeps_ties_and_ranks_nulls(levels):
    assert count_levels(lump_top_n(levels, "level", 3)) == {
        "a": 4,
        "A": 3,
        None: 2,
        "b": 2,
        OTHER_LEVEL: 2,
    }
    assert count_levels(lump_top_n(levels, "level", 2)) == {
        "a": 4,
        "A": 3,
        OTHER_LEVEL: 6,
    }


def test_top_k_per_group(spark):
    df = frame(spark, "g int, n int", [(1, 9), (1, 5), (1, 5), (1, 4), (2, 1)])
    assert collect_sorted_rows(top_k_with_ties(df, 2, "n", ["g"])) == [
        (1, 5, 2),
        (1, 5, 2),
        (1, 9, 1),
        (2, 1, 1),
    ]


def test_display_order(spark):
    df = frame(spark, "level string", [("a",), (OTHER_LEVEL,), ("Z",), (None,)])
    assert [level for (level,) in df.orderBy(display_order("level")).collect()] == [
        None,
        "Z",
        "a",
        OTHER_LEVEL,
    ]


def test_unique_column_names_match_sequential_reference(spark):
    rng = random.Random(2)
    names = sorted(
        {"".join(rng.choices("aA 2-3é", k=rng.randrange(5))) for _ in range(300)}
    )
    used_names = []
    for name in names:
        base = re.sub("[^A-Za-z0-9]+", "_", f"dtc_{name}").lower().removesuffix("_")
        used_names.append(
            next(
                x
                for x in chain([base], (f"{base}_{k}" for k in count(2)))
                if x not in used_names
            )
        )
    mapping_df = assign_unique_column_names(
        frame(spark, "name string", zip(names)), F.lit("dtc"), "name"
    )
    assert collect_sorted_rows(mapping_df) == [
        (name, x, x[4:].replace("_", " ").capitalize())
        for name, x in zip(names, used_names)
    ]


def test_many_colliding_non_latin_names_get_sequential_suffixes(spark):
    names = [chr(0x20000 + offset) for offset in range(30_000)]
    mapping_df = assign_unique_column_names(
        frame(spark, "name string", zip(names)), F.lit("dtc"), "name"
    )
    expected = ["dtc", *(f"dtc_{rank}" for rank in range(2, len(names) + 1))]
    assert collect_sorted_rows(mapping_df, "name", "column_name") == list(
        zip(names, expected)
    )


def test_pivot_indicators_handles_edge_case_levels(spark):
    df = frame(
        spark,
        "id int, level string",
        [(1, "a.b"), (1, "a.b"), (1, None), (2, "A`B"), (2, "id")],
    )
    wide_df = pivot_indicators(df, ["id"], "level", "x")
    assert wide_df.columns == ["id", "x_a_b", "x_a_b_2", "x_id", "x_na"]
    assert collect_sorted_rows(wide_df) == [(1, 0, 1, 0, 1), (2, 1, 0, 1, 0)]


def test_pivot_is_not_limited_by_pivot_max_values(spark):
    df = frame(spark, "id int, level string", [(1, "a"), (1, "b"), (2, "c")])
    with spark_settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        assert list(get_pivot_columns(df, "level", "x")) == ["x_a", "x_b", "x_c"]
        assert collect_sorted_rows(pivot_indicators(df, ["id"], "level", "x")) == [
            (1, 1, 1, 0),
            (2, 0, 0, 1),
        ]


def test_rolling_mean_uses_centred_row_window(spark):
    df = frame(
        spark,
        "key int, t int, x int",
        [(1, n**3, n * n) for n in range(1, 10)] + [(2, 1, 1)],
    )
    means = collect_sorted_rows(df.withColumn("x", rolling_mean("x", ["key"], "t", 7)))
    assert [mean for *_, mean in means] == [None] * 3 + [20, 29, 40] + [None] * 4
    with pytest.raises(ValueError, match="odd"):
        rolling_mean("x", [], "t", 6)


def test_complete_dates_fills_gaps_within_each_series_range(spark):
    df = frame(
        spark,
        "key int, d date, n int",
        [(1, "2019-12-31", 5), (1, "2020-01-02", 1), (2, "2020-06-01", 2)],
    )
    assert [
        (key, str(d), n)
        for key, d, n in collect_sorted_rows(complete_dates(df, ["key"], "d", ["n"]))
    ] == [
        (1, "2019-12-31", 5),
        (1, "2020-01-01", 0),
        (1, "2020-01-02", 1),
        (2, "2020-06-01", 2),
    ]


def test_repeat_per_level_does_not_add_dates(spark):
    mondays = [day("2020-01-06"), day("2020-01-20")]
    levels_df = frame(spark, "level string", [("a",), (None,)])
    grid_df = repeat_per_level(
        frame(spark, "d date", zip(mondays)), "d", levels_df, step_days=7
    )
    assert collect_sorted_rows(grid_df, "level", "d") == [
        (level, monday) for level in ("a", None) for monday in mondays
    ]


def test_duplicate_holidays_do_not_duplicate_rows(spark):
    dates_df = frame(
        spark, "d date", [("2020-05-07",), ("2020-05-08",), ("2020-05-09",), (None,)]
    )
    holidays_df = frame(spark, "holiday_date date", [("2020-05-08",)] * 2)
    assert [
        flag
        for _, flag in collect_sorted_rows(with_working_day(dates_df, "d", holidays_df))
    ] == [1, 0, 0, 1]


def test_profile_infers_column_kinds(spark):
    schema = "id long, flag int, ones int, few long, many double, text string, d date, yes boolean"
    df = frame(
        spark,
        schema,
        [(n, n % 2, 1, n % 9, n / 2, "" if n else None, None, True) for n in range(10)],
    )
    profile_df = profile_tables({"t": df}, identifiers=["id"])
    assert collect_sorted_rows(
        profile_df, "column_name", "n_missing", "n_distinct", "kind"
    ) == [
        ("d", 10, 1, None),
        ("few", 0, 9, "categorical"),
        ("flag", 0, 2, "dichotomous"),
        ("id", 0, 10, None),
        ("many", 0, 10, "continuous"),
        ("ones", 0, 1, "categorical"),
        ("text", 1, 2, "categorical"),
        ("yes", 0, 1, "dichotomous"),
    ]
