from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import frame, collect_sorted_rows
from wardlens.functions.columns import with_labels
from wardlens.stats.categorical import chi_square, fisher_exact, independence_test
from wardlens.stats.comparison import compare_periods
from wardlens.stats.continuous import compare_values
from wardlens.stats.counts import count_by_period

LABELS = ("before", "after")


def compare_samples(spark, **samples):
    rows = [
        (name, bool(period), x)
        for name, pair in samples.items()
        for period, xs in enumerate(pair)
        for x in xs
    ]
    counts = count_by_period(
        frame(spark, "name string, later boolean, value double", rows),
        ["name", "value"],
        "later",
    )
    return {row["name"]: row for row in compare_values(counts, ["name"]).collect()}


def create_level_counts_df(spark, **tables):
    rows = [
        (name, f"level {n}", *cells)
        for name, table in tables.items()
        for n, cells in enumerate(table)
    ]
    return frame(spark, "name string, level string, n_before long, n_after long", rows)


def test_rank_sum_on_known_cases(spark):
    comparisons = compare_samples(
        spark,
        tied=([1, 2, 2, 5], [2, 6, 7, 7, 9]),
        untied=([1, 2, 4, None], [3, 5, 6, 7]),
        under_limit=(range(49), [0.5]),
        at_limit=(range(50), [0.5]),
        constant=([3, 3], [3]),
        one_sided=([1, 2, 4, 10], [None]),
    )
    results = {
        name: (row.statistic, row.method, row.p_value)
        for name, row in comparisons.items()
    }
    assert results["tied"] == (2, "normal", approx(0.060569, abs=1e-6))
    assert results["untied"] == (1, "exact", approx(4 / 35))
    assert (results["under_limit"][1], results["at_limit"][1]) == ("exact", "normal")
    assert results["constant"] == results["one_sided"] == (None, None, None)
    assert tuple(comparisons["one_sided"].before) == (4, 4, 0, 1.75, 3, 5.5)
    assert tuple(comparisons["one_sided"].after) == (0, 1, 1, None, None, None)


@pytest.mark.usefixtures("with_and_without_splitting")
def test_quartiles_and_u_statistic_match_reference(spark):
    rng = random.Random(8)
    before, after = (
        [rng.randrange(-50, 150) / 4 for _ in range(size)] for size in (403, 250)
    )
    result = compare_samples(spark, large=(before, after), small=([1], [2]))["large"]
    for sample, summary in ((before, result.before), (after, result.after)):
        assert [summary.p25, summary.median, summary.p75] == approx(
            np.quantile(sample, [0.25, 0.5, 0.75])
        )
    assert result.statistic == sum(
        (x > y) + (x == y) / 2 for x in before for y in after
    )


def test_rank_sum_handles_counts_in_the_trillions(spark):
    n, shift = 10**12, 10**6
    rows = [(1, 0.0, n, n + shift), (1, 1.0, n, n - shift)]
    counts = frame(spark, "key int, value double, n_before long, n_after long", rows)
    # With two distinct values this reduces to a two-proportion test; the proportions are one standard error apart.
    assert compare_values(counts, ["key"]).first().p_value == approx(
        math.erfc(math.sqrt(0.5)), rel=1e-5
    )


def test_chi_square_with_and_without_yates_correction(spark):
    counts = create_level_counts_df(spark, table=[(10, 20), (30, 15)])
    corrected, uncorrected = (
        chi_square(counts, ["name"], yates=yates).first() for yates in (True, False)
    )
    assert (corrected.statistic, corrected.p_value) == approx(
        (6.752232, 0.009363), abs=1e-6
    )
    assert (uncorrected.statistic, uncorrected.p_value) == approx(
        (8.035714, 0.004586), abs=1e-6
    )


def test_independence_test_selects_fisher_or_chi_square(spark):
    counts = create_level_counts_df(
        spark,
        a_sparse=[(3, 1), (1, 3)],
        b_expected_five=[(4, 6), (6, 4)],
        c_sparse_and_long=[(1, 0), (9, 9), (8, 9)],
        d_one_level=[(5, 5)],
        e_one_period=[(5, 0), (6, 0)],
    )
    results = independence_test(counts, ["name"]).orderBy("name").collect()
    expected = [
        ("fisher", True),
        ("chi_square", False),
        ("chi_square", True),
        (None, None),
        (None, None),
    ]
    assert [(row.test, row.low_expected) for row in results] == expected
    assert results[0].p_value == approx(17 / 35)


def compute_fisher_p_values(spark, tables) -> dict:
    result = fisher_exact(
        frame(spark, "a long, b long, c long, d long", tables), F.array(*"abcd")
    )
    return {row[:4]: row.p_value for row in result.collect()}


def test_fisher_matches_exact_arithmetic(spark):
    def compute_expected_p_value(a, b, c, d):
        if 0 in (a + b, c + d, a + c, b + d):
            return None
        weights = [
            math.comb(a + b, k) * math.comb(c + d, a + c - k)
            for k in range(min(a + b, a + c) + 1)
        ]
        tail_weight = sum(n for n in weights if n * 10**7 <= weights[a] * (10**7 + 1))
        return approx(tail_weight / sum(weights), rel=1e-9, abs=1e-300)

    rng = random.Random(6)
    tables = {
        tuple(rng.randrange(limit) for _ in range(4))
        for limit in (3, 8, 40, 900)
        for _ in range(25)
    }
    tables |= {(5, 5, 5, 5), (300, 0, 0, 300), (1, 4000, 0, 9000)}
    assert compute_fisher_p_values(spark, tables) == {
        table: compute_expected_p_value(*table) for table in tables
    }


def test_fisher_handles_counts_in_the_billions(spark):
    n, shift = 10**9, 30_000
    (p_value,) = compute_fisher_p_values(
        spark, [(n + shift, n - shift, n - shift, n + shift)]
    ).values()
    assert p_value == approx(math.erfc((shift - 0.5) / math.sqrt(n / 2)), rel=1e-7)


@pytest.fixture(scope="module")
def patients(spark):
    rows = [
        (
            ward,
            n % 2 == 0,
            n / 2 if ward else n % 9 / 2,
            False,
            None if n < 4 else "x",
            math.nan,
        )
        for ward in ("varied", None)
        for n in range(20)
    ]
    schema = "ward string, later boolean, score double, flag boolean, route string, void double"
    return with_labels(
        frame(spark, schema, [*rows, ("varied", None, 99.0, True, "y", 1.0)]),
        {"score": "Score"},
    )


def test_variable_kinds_are_inferred_per_stratum(patients):
    summary = compare_periods(
        patients, ["ward"], ["score", "flag", "route", "void"], "later", LABELS
    ).collect()
    assert {(row.ward, row.label, row.kind, row.test) for row in summary} == {
        ("varied", "Score", "continuous", "rank_sum"),
        (None, "Score", "categorical", "chi_square"),
        *((ward, "flag", "dichotomous", None) for ward in ("varied", None)),
        *((ward, "route", "categorical", None) for ward in ("varied", None)),
    }
    before_rows = {
        (row.variable, row.level): row
        for row in summary
        if row.ward is None and row.period == "before"
    }
    assert {level for variable, level in before_rows if variable == "score"} == {
        f"{n / 2:g}" for n in range(9)
    }
    assert (before_rows["flag", "true"].n, before_rows["flag", "true"].pct) == (0, 0)
    route = before_rows["route", "x"]
    assert (route.n, route.n_total, route.n_missing, route.pct) == (8, 10, 2, 100)


def test_continuous_kind_override_requires_numeric_column(patients):
    summary = compare_periods(
        patients, ["ward"], ["score"], "later", LABELS, kinds={"score": "continuous"}
    )
    assert collect_sorted_rows(summary.select("kind", "level").distinct()) == [
        ("continuous", None)
    ]
    with pytest.raises(ValueError, match="route"):
        compare_periods(
            patients, [], ["route"], "later", LABELS, kinds={"route": "continuous"}
        )
