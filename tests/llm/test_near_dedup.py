from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    with_conflicting_columns,
    replace_words,
    generate_words,
)
from tests.support import frame, collect_sorted_rows, sorted_rows
from wardlens.llm import crowds, linking, near_dedup
from wardlens.llm.documents import drop_duplicate_documents
from wardlens.llm.near_dedup import Similarity, find_near_duplicates
from wardlens.llm.ragged import Ragged
from wardlens.sources.scratch import materialize

RESULT = ["doc_id", "n_shingles", "component_id", "kept"]


def reference_near_dedup(
    texts: list[str | None], similarity: Similarity
) -> list[tuple]:
    shingle_size = similarity.shingle_words
    tokenized = map(plain_words, texts)
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= similarity.min_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def generate_mixed_corpus() -> list[str | None]:
    """Generate near-duplicates around the threshold, a transitive chain, a large cluster, and texts sharing only a passage."""
    rng = random.Random(4)
    texts = list(EDGE_CASE_TEXTS)
    for cluster_id in range(40):
        length = rng.choice([4, 12, 40, 70, 150, 600])
        edit_positions = [
            rng.sample(range(length), round(length * rng.uniform(0, 0.05)))
            for _ in range(4)
        ]
        texts += [
            replace_words(
                generate_text(cluster_id, length), positions, f"{cluster_id}c{copy}"
            )
            for copy, positions in enumerate(edit_positions)
        ]
    texts += [
        " ".join(generate_words("chain", 300)[start : start + 100])
        for start in range(0, 200, 6)
    ]
    texts += [
        replace_words(
            generate_text("crowd", 120), rng.sample(range(120), rng.randint(1, 6))
        )
        for _ in range(200)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(('own', i), rng.randint(3, 50))}"
        for i in range(80)
    ]
    texts += [generate_text("just 85 percent", length) for length in (19, 22)] + [
        generate_text("just 80", length) for length in (8, 9)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "crowd_above"), [(Similarity(3, 85), 0), (Similarity(), 1000)]
)
def test_components_match_all_pairs_reference(
    spark, monkeypatch, similarity, crowd_above
):
    for name, value in {
        "PIVOT_BLOCK": 8,
        "CROSS_BLOCK": 32,
        "CROWD_ABOVE_BLOCKS": crowd_above,
    }.items():
        monkeypatch.setattr(linking, name, value)
    monkeypatch.setattr(crowds, "MAX_OPEN", 40)
    monkeypatch.setattr(crowds, "PAIRS_PER_COPY", 0)
    texts = generate_mixed_corpus()
    components_df = find_near_duplicates(documents(spark, enumerate(texts)), similarity)
    assert collect_sorted_rows(components_df, *RESULT) == reference_near_dedup(
        texts, similarity
    )


@pytest.mark.usefixtures("splitting")
def test_large_near_duplicate_cluster_needs_only_pivot_comparisons(spark, monkeypatch):
    monkeypatch.delattr(linking, "_cross_tiles")
    original = generate_text("crowd", 200)
    texts = [replace_words(original, [i % 200], i) for i in range(1500)] + [
        original
    ] * 1500
    components_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        components_df.groupBy("component_id", "kept").count()
    ) == [(0, False, 2999), (0, True, 1)]


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture the tables of members generated for cross-block comparison."""
    captured_tiles = []
    cross_tiles = linking._cross_tiles

    def spy_cross_tiles(members):
        captured_tiles.append(cross_tiles(members).toArrow())
        return cross_tiles(members)

    monkeypatch.setattr(linking, "_cross_tiles", spy_cross_tiles)
    return captured_tiles


def generate_templated_pages(count: int) -> tuple[list[str], np.ndarray]:
    """Generate 300-word pages with 16 fields of 16 possible values. Two pages link if at least half their fields match."""
    template = generate_words("form", 300)
    values = np.random.default_rng(count).integers(16, size=(count, 16))
    values[-50:, :8] = values[:50, :8]
    page_fields = (
        {10 + 18 * slot: f"field{slot}is{value}" for slot, value in enumerate(row)}
        for row in values
    )
    return [
        " ".join(fields.get(i, word) for i, word in enumerate(template))
        for fields in page_fields
    ], values


def reference_connected_components(num_nodes: int, links) -> list[int]:
    labels = np.arange(num_nodes)
    for left, right in links:
        labels[labels == max(labels[left], labels[right])] = min(
            labels[left], labels[right]
        )
    return labels.tolist()


def test_large_group_just_below_threshold_links_exactly_with_bounded_replication(
    spark, tiles
):
    texts, values = generate_templated_pages(6000)
    links = [
        (left, right)
        for left, row in enumerate(values)
        for right in np.flatnonzero((values == row).sum(1) >= 8)
    ]
    components_df = find_near_duplicates(
        documents(spark, enumerate(texts)), Similarity(3, 85)
    )
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == list(
        enumerate(reference_connected_components(len(texts), links))
    )
    assert sum(map(len, tiles)) <= 9 * len(texts) and all(
        pa.types.is_struct(tile["payload"].type) for tile in tiles
    )


def test_split_output_scales_linearly_with_group_size(spark):
    def count_split_rows(group_size: int) -> int:
        shingle_sets = Similarity(3, 85).sets(
            pa.array(generate_templated_pages(group_size)[0])
        )
        group = pa.table(
            {
                "node": np.arange(group_size),
                "values": shingle_sets.to_lists(),
                "need": 2 * 85 * shingle_sets.lengths,
            }
        )
        group = spark.createDataFrame(group).withColumns(
            {"group": F.lit(0).cast("long"), "is_open": F.lit(True)}
        )
        split_result = crowds.split_large_groups(group, 185)
        assert split_result.indivisible.isEmpty()
        return split_result.parts.count()

    assert count_split_rows(16_000) <= 4.05 * count_split_rows(4000)


def test_repeated_splitting_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(crowds, "MAX_OPEN", 12)
    monkeypatch.setattr(crowds, "PAIRS_PER_COPY", 0)
    monkeypatch.setattr(linking, "CROSS_BLOCK", 2)
    rng = random.Random(7)
    fields = [
        {100 * slot + rng.randrange(9) for slot in range(1, 7)} for _ in range(500)
    ] + [{1, 2, 3}] * 30
    sets = [
        field_values | {-value for value in range(1, 31) if rng.random() > 0.01}
        for field_values in [*fields, set(), {100}]
    ]
    pairs = combinations(enumerate(sets), 2)
    links = [
        (left, right)
        for (left, left_set), (right, right_set) in pairs
        if 100 * len(left_set & right_set) >= 89 * len(left_set | right_set)
    ]

    rows = [
        (0, node, True, sorted(values), 2 * 89 * len(values))
        for node, values in enumerate(sets)
    ]
    schema = "group long, node long, is_open boolean, values array<long>, need long"
    split_result = crowds.split_large_groups(frame(spark, schema, rows), 189)
    parts_df = split_result.parts.unionByName(split_result.indivisible)
    parts_df = materialize(
        parts_df.withColumns(
            {"payload": F.struct("values", "need"), "items": F.size("values")}
        )
    )
    actual_links = collect_sorted_rows(
        linking.find_open_member_links(
            parts_df, crowds.MinOverlapRule(189)
        ).unionByName(split_result.links)
    )
    expected = reference_connected_components(len(sets), links)
    assert (
        reference_connected_components(len(sets), actual_links) == expected
        and 200 < len(set(expected)) < 450
    )
    assert parts_df.select("group").distinct().count() > 100


def test_templated_pages_are_compared_only_with_their_near_duplicates(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(linking, "CROWD_ABOVE_BLOCKS", 0)
    monkeypatch.setattr(crowds, "MAX_OPEN", 100)
    pages = [
        f"{generate_text('template', 100)} {generate_text(seed, 25)}"
        for seed in range(1500)
    ]
    near_duplicates = [f"{page} again" for page in pages[:500]]
    components_df = find_near_duplicates(
        documents(spark, enumerate(pages + near_duplicates))
    )
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 1500) for doc_id in range(2000)
    ]
    assert sum(map(len, tiles)) <= 2 * len(near_duplicates)


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in "abc")
    rows = [
        (None, text_a),
        (3, text_a),
        (3, text_a),
        (4, f"{text_a} more"),
        (4, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(5, None), (5, None), (6, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    components_df = find_near_duplicates(docs)
    expected_once = [(None, 3, False), (4, 3, False), (4, 4, True), (6, 6, True)]
    expected_twice = [(3, 3, True), (None, None, True), (5, 5, True)]
    assert collect_sorted_rows(
        components_df, "doc_id", "component_id", "kept"
    ) == sorted_rows(expected_once + expected_twice * 2)
    deduped_df = drop_duplicate_documents(docs, components_df)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, text_a),
        (4, text_b),
        (5, None),
        (6, ""),
        (None, text_c),
    ]


def test_estimator_counts_shared_values_in_bottom_k_of_union():
    rng, sketch_size = random.Random(5), 16
    sketches = [
        sorted(rng.sample(range(-20, 20), rng.randint(10, 30)))[:sketch_size]
        for _ in range(200)
    ]
    sketch_filter = near_dedup._UnionSketchFilter(
        sketch_size, max_mismatches=8, min_percent=80
    )
    shared_counts = sketch_filter._shared_in_union_sketch(
        Ragged.of_lists(pa.array(sketches)), 0, np.arange(1, 200)
    )
    query = set(sketches[0])
    assert shared_counts.tolist() == [
        len(set(sorted(query | set(candidate))[:sketch_size]) & query & set(candidate))
        for candidate in sketches[1:]
    ]


def test_sketch_filter_tolerates_sampling_noise():
    assert (
        Similarity(3, 85).max_mismatches() == 30
        and Similarity(min_percent=100).max_mismatches() == 0
    )
    with pytest.raises(ValueError, match="too small"):
        Similarity(sketch_size=4)
