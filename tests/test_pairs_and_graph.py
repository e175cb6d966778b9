from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_sorted_rows
from wardlens.activity.workload import find_care_teams
from wardlens.operators import graph, pairs
from wardlens.operators.graph import connected_components
from wardlens.operators.pairs import count_co_occurrences, find_repeated_pairs


def create_basket_df(spark, baskets):
    return frame(
        spark,
        "occasion int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )


def count_cooccurrences(baskets) -> Counter:
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )


def generate_baskets(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    return [rng.sample(range(40), rng.choice([1, 2, 2, 3, 3, 9])) for _ in range(60)]


def test_co_occurrences_include_large_baskets_and_deduplicate_items(spark):
    large_basket = list(range(2 * pairs.ITEMS_PER_TILE + 1))
    baskets = [*generate_baskets(1), large_basket, large_basket, large_basket[1:] * 2]
    actual = count_co_occurrences(
        create_basket_df(spark, baskets), ["occasion"], "item"
    )
    assert {(a, b): n for a, b, n in actual.collect()} == count_cooccurrences(baskets)


@pytest.mark.parametrize(
    "catch_all", [[], [list(range(40))], [list(range(30)), list(range(10, 40))]]
)
def test_find_repeated_pairs(spark, catch_all):
    baskets = generate_baskets(2) + catch_all
    expected = sorted(pair for pair, n in count_cooccurrences(baskets).items() if n > 1)
    assert (
        collect_sorted_rows(
            find_repeated_pairs(create_basket_df(spark, baskets), ["occasion"], "item")
        )
        == expected
    )


@pytest.mark.usefixtures("splitting")
def test_splitting_hot_item_preserves_all_repeated_pairs(spark):
    neighbors = [item for item in range(120) if item != 60]
    baskets = [
        range(100),
        *([60, neighbor] for neighbor in neighbors),
        *([60, neighbor] for neighbor in neighbors[::7]),
    ]
    expected = sorted(pair for pair, n in count_cooccurrences(baskets).items() if n > 1)
    assert (
        collect_sorted_rows(
            find_repeated_pairs(create_basket_df(spark, baskets), ["occasion"], "item")
        )
        == expected
    )


def test_catch_all_basket_is_not_expanded_into_pairs(spark):
    # Enumerating the first basket's five billion pairs would take far longer than this test runs.
    baskets = [range(100_000), [1, 2], [3, 100_001]]
    assert collect_sorted_rows(
        find_repeated_pairs(create_basket_df(spark, baskets), ["occasion"], "item")
    ) == [(1, 2)]


def test_care_teams_with_large_baskets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ITEMS_PER_TILE", 3)
    large_baskets = [
        range(0, 9),
        range(3, 12),
        range(6, 30),
        range(25, 33),
        range(28, 33),
    ]
    baskets = [
        basket for basket in generate_baskets(5) if len(basket) < 9
    ] + large_baskets
    edges = [pair for pair, count in count_cooccurrences(baskets).items() if count > 1]
    teams = {item: {item} for basket in baskets for item in basket}
    for a, b in edges:
        teams.update(dict.fromkeys(teams[a] | teams[b], teams[a] | teams[b]))
    expected = [
        (item, min(teams[item]), len(teams[item]), sum(item in edge for edge in edges))
        for item in sorted(teams)
    ]
    episodes = (
        create_basket_df(spark, baskets)
        .toDF("encounter_key", "consultant_code")
        .withColumn("project_id", F.lit(1))
    )
    assert collect_sorted_rows(find_care_teams(episodes)) == expected


def test_two_catch_all_stays_form_one_team_without_enumerating_pairs(spark):
    # Besides both catch-all stays, each consultant shares a stay with one colleague.
    encounter_keys = F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2))
    episodes = spark.range(50_000).select(
        F.lit(1).alias("project_id"),
        F.explode(encounter_keys).alias("encounter_key"),
        F.col("id").alias("consultant_code"),
    )
    teams = find_care_teams(episodes).groupBy("team", "team_size", "partners").count()
    assert collect_sorted_rows(teams) == [(0, 50_000, 49_999, 50_000)]


@pytest.mark.usefixtures("with_and_without_splitting")
def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(80)] + [
        (7, 7),
        (200, 200),
    ]
    edges += [(350, neighbor) for neighbor in range(300, 400)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            connected_components(frame(spark, "a int, b int", edges), "a", "b")
        )
        == expected
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda edges: calls.append(1) or original_materialize(edges),
    )
    components = connected_components(
        frame(spark, "a int, b int", pairwise(range(250))), "a", "b"
    )
    assert collect_sorted_rows(components) == [(node, 0) for node in range(1, 250)]
    assert len(calls) <= 10
