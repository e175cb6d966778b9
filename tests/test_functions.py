from __future__ import annotations

import math
from collections import Counter
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, frame, spark_settings
from wardlens.functions import dates, display, text
from wardlens.functions.arithmetic import (
    rate,
    relative_change,
    sum_if_complete,
    sum_or_zero,
)
from wardlens.functions.columns import get_column_label, with_labels
from wardlens.functions.probability import (
    chi_square_tail,
    exact_rank_sum_tail,
    two_sided_normal_tail,
)


def values(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Pacific/Apia"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    # 01:30 on this date falls in the Europe/London daylight saving gap.
    df = frame(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [("2020-03-29 01:30:00", "2020-03-29 03:00:00.600000")],
    )
    with spark_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = df.select(
            dates.elapsed_time("a", "b", "minute"),
            dates.week_start("a"),
            dates.month_start("a"),
            dates.weekday_name(F.to_date("a")),
            dates.from_epoch_hour(dates.to_epoch_hour("a")),
            display.format_long_date(F.to_date("a")),
        ).first()
    expected = (
        90.01,
        day("2020-03-23"),
        day("2020-03-01"),
        "Sunday",
        at("2020-03-29 01:00"),
        "29 March 2020",
    )
    assert tuple(actual) == expected


def test_age_is_clamped_to_zero_and_preserves_nulls(spark):
    df = frame(
        spark,
        "born date, on date",
        [(dob, "2020-01-01") for dob in ("2016-01-01", "2020-01-02", None)],
    )
    assert values(df, dates.age_in_years("born", "on")) == [4.0, 0.0, None]


def test_cutoff_belongs_to_later_period(spark):
    df = frame(
        spark,
        "t timestamp_ntz",
        [("2020-03-22 23:59:59.999999",), ("2020-03-23",), (None,)],
    )
    period = dates.period_label(
        dates.on_or_after("t", day("2020-03-23")), ("old", "new")
    )
    assert values(df, period) == ["old", "new", None]


def test_contains_any_matches_literal_substrings(spark):
    df = frame(spark, "s string", [("A.B",), ("AXB",), ("a.b",), (None,)])
    assert values(df, text.contains_any("s", ["A.B", "Z"])) == [
        True,
        False,
        False,
        None,
    ]
    assert values(df, text.contains_any("s", [])) == [False, False, False, None]


def test_text_normalisation(spark):
    df = frame(spark, "s string", [("Eye / EAR (µg)",), ("",)])
    assert values(df, text.snake_case("s")) == ["eye_ear_g", ""]
    assert values(df, text.sentence_case("s")) == ["Eye / ear (µg)", ""]
    assert values(df, text.upper_ascii("s")) == ["EYE / EAR (µG)", ""]


def test_rate_is_equal_for_equivalent_fractions_and_null_for_zero_exposure(spark):
    df = frame(spark, "a long, b long", [(1, 3), (7, 21), (1, 0)])
    first, second, undefined = values(df, rate("a", "b", 1000))
    assert first == second and undefined is None
    assert values(df, relative_change("b", "a")) == [-2 / 3, -2 / 3, None]


def test_sums_with_missing_values(spark):
    df = frame(spark, "a long, b long, c long", [(1, 1, None), (2, None, None)])
    assert tuple(df.agg(*map(sum_if_complete, "abc")).first()) == (3, None, None)
    assert tuple(df.agg(*map(sum_or_zero, "abc")).first()) == (3, 1, 0)


def test_number_formatting(spark):
    df = frame(
        spark, "x double", [(0.35,), (1204.45,), (-0.04,), (100.0,), (1 / 3,), (None,)]
    )
    assert values(df, display.format_with_thousands("x", 1)) == [
        "0.4",
        "1,204.5",
        "0.0",
        "100.0",
        "0.3",
        None,
    ]
    assert values(df, display.format_plain_number("x")) == [
        "0.35",
        "1204.45",
        "-0.04",
        "100",
        "0.333333",
        None,
    ]
    assert values(df, display.format_percent("x"))[:2] == ["35%", "120,445%"]
    assert values(df, display.format_count_percent(F.lit(1250), "x"))[-2:] == [
        "1,250 (0.3%)",
        None,
    ]
    assert (
        values(df, display.format_median_iqr("x", F.lit(998), F.lit(1310.25)))[1]
        == "1,204.5 (998.0, 1,310.3)"
    )


def test_column_labels_are_preserved_after_filtering(spark):
    df = with_labels(
        frame(spark, "a int, b int", []), {"a": "First", "absent": "Ignored"}
    ).where("a > 0")
    assert (get_column_label(df, "a"), get_column_label(df, "b")) == ("First", "b")


def test_tail_probabilities_match_closed_forms(spark):
    points = [0.0, 0.3, 1.96, 8.0, 35.0]
    df = frame(spark, "x double", [(x,) for x in [*points, None]])
    expected_normal = [
        pytest.approx(math.erfc(x / math.sqrt(2)), rel=1e-9, abs=0) for x in points
    ]
    assert values(df, two_sided_normal_tail(F.col("x"))) == [*expected_normal, None]
    expected_chi_square = [
        pytest.approx(math.exp(-x / 2), rel=1e-9, abs=0) for x in points
    ]
    assert values(df, chi_square_tail(F.col("x"), F.lit(2))) == [
        *expected_chi_square,
        None,
    ]


def compute_exact_p_values(spark, cases) -> list[float]:
    df = frame(spark, "n1 int, n2 int, u int", cases)
    return values(df, exact_rank_sum_tail(F.col("n1"), F.col("n2"), F.col("u")))


def test_exact_rank_sum_tail_matches_enumeration(spark):
    expected = {}
    for n1, n2 in [(1, 1), (1, 6), (3, 4), (6, 2), (5, 5)]:
        u_counts = Counter(
            sum(ranks) - sum(range(n1)) for ranks in combinations(range(n1 + n2), n1)
        )
        for u in u_counts:
            tail = min(
                sum(n for k, n in u_counts.items() if k <= u),
                sum(n for k, n in u_counts.items() if k >= u),
            )
            expected[n1, n2, u] = min(1, 2 * tail / u_counts.total())
    assert compute_exact_p_values(spark, expected) == pytest.approx(
        list(expected.values()), rel=1e-12
    )


def test_exact_rank_sum_tail_keeps_precision_for_largest_samples(spark):
    @cache
    def count_at_most(m: int, n: int, u: int) -> int:
        if u < 0 or u >= m * n:
            return math.comb(m + n, m) * (u >= 0)
        return count_at_most(m - 1, n, u - n) + count_at_most(m, n - 1, u)

    cases = [(49, 49, u) for u in (0, 300, 1190)]
    expected = [2 * count_at_most(*case) / math.comb(98, 49) for case in cases]
    assert compute_exact_p_values(spark, cases) == pytest.approx(
        expected, rel=1e-12, abs=0
    )
