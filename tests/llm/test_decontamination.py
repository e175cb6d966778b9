"""Tests for benchmark decontamination. All benchmark items and their corrupted copies are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import frame, collect_sorted_rows, sorted_rows, spark_settings
from wardlens.llm.decontamination import (
    MIN_MATCHING_WORDS,
    PASSAGES_PER_SEED,
    SEED_MASKS,
    SEED_WORDS,
    WINDOW_WORDS,
    BenchmarkIndex,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from wardlens.operators.joins import MAX_BROADCAST_BYTES_SETTING

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_overlap(text: str, item: str) -> tuple[int, int, int] | None:
    doc_words, item_words = text.split(), item.split()
    windows = []
    for offset in range(-len(item_words), len(doc_words)):
        match_positions = [
            pos
            for pos, word in enumerate(item_words, offset)
            if 0 <= pos < len(doc_words) and doc_words[pos] == word
        ]
        windows += [
            [pos for pos in match_positions if start <= pos < start + WINDOW_WORDS]
            for start in match_positions
        ]
    matching_windows = [
        window
        for window in windows
        if len(window) >= min(MIN_MATCHING_WORDS, len(item_words))
    ]
    return (
        (
            min(map(min, matching_windows)),
            max(map(max, matching_windows)),
            max(map(len, matching_windows)),
        )
        if matching_windows
        else None
    )


def test_seed_masks_cover_all_allowed_word_substitutions():
    masks = [[pos for pos, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS]
    shifted_masks = [
        {start + pos for pos in mask}
        for mask in masks
        for start in range(WINDOW_WORDS - mask[-1])
    ]
    assert {len(mask) for mask in masks} == {SEED_WORDS}
    for replaced_positions in combinations(
        range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHING_WORDS
    ):
        assert any(
            shifted_mask.isdisjoint(replaced_positions)
            for shifted_mask in shifted_masks
        )


@pytest.mark.parametrize(
    ("broadcast_bytes", "passages_per_seed"),
    [("32000000", PASSAGES_PER_SEED), ("32000000", 0), ("0", 1)],
)
def test_overlaps_match_brute_force_reference(
    spark, splitting, broadcast_bytes, passages_per_seed
):
    rng = random.Random(3)
    items = [
        generate_text(("item", length), length)
        for length in (1, 3, 5, 6, 9, 12, 14, 16, 25, 40)
    ]
    items += [
        f"{generate_text('task', prefix_length)} {generate_text(('case', i), 12)}"
        for prefix_length in (8, 30)
        for i in range(3)
    ]
    texts = []
    for seed in range(250):
        item = rng.choice(items)
        noisy_words = replace_words(
            item, [pos for pos in range(40) if rng.random() < seed % 5 / 10], seed
        ).split()
        excerpt = noisy_words[rng.choice([0, 0, 2, 9]) :]
        prefix = generate_text(seed, rng.choice([0, 3, 30]))
        suffix = generate_text(-seed - 1, rng.choice([0, 30]))
        texts.append(" ".join([prefix, *excerpt, suffix]))
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := reference_overlap(text, item))
    ]
    docs = documents(spark, enumerate(texts))
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, enumerate(items))
    with spark_settings(spark, {MAX_BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert (
            collect_sorted_rows(
                find_overlaps(docs, benchmark_df, passages_per_seed).drop("text_key")
            )
            == expected
        )
    assert 40 < len({doc_id for doc_id, *_ in expected}) < 220
    assert {row[1] for row in expected} == set(range(len(items)))


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = generate_text("item", 20)
    reformatted_item = item.upper().replace(" ", ",\n“")
    contaminated_rows = [
        (20, f"{EDGE_CASE_TEXTS[-1]} {item}"),
        (21, reformatted_item),
        (21, reformatted_item),
        (None, item),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, "same id"),
        (None, "no id"),
        (22, item[: len(item) // 3]),
    ]
    docs = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    items = [(7, item), (7, item), (8, item), (None, item), (1, None), (2, "")]
    benchmark_df = with_conflicting_columns(frame(spark, BENCHMARK_SCHEMA, items))

    flagged_df = flag_contaminated(docs, benchmark_df).select(
        "doc_id", "contaminated", F.col("overlaps.item_id")
    )
    expected = [(doc_id, True, [None, 7, 8]) for doc_id, _ in contaminated_rows] + [
        (doc_id, False, []) for doc_id, _ in clean_rows
    ]
    assert collect_sorted_rows(flagged_df) == sorted_rows(expected)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sorted_rows(clean_rows)


def test_shared_prompt_matches_once_and_maps_to_all_items(spark):
    prompt = generate_text("task", 60)
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, f"{prompt} {generate_text(item_id, 10)}") for item_id in range(300)],
    )
    docs = documents(spark, [(1, " ".join(prompt.split()[:30]))])
    assert collect_sorted_rows(
        BenchmarkIndex(benchmark_df).find_passages(docs), "first_word", "last_word"
    ) == [(0, 29)]
    assert collect_sorted_rows(
        find_overlaps(docs, benchmark_df), "item_id", "last_word"
    ) == [(item_id, 29) for item_id in range(300)]


def test_common_phrase_does_not_cause_candidate_explosion(spark):
    phrase = generate_text("phrase", 9)
    items = [
        f"{generate_text(('before', item_id), 10)} {phrase} {generate_text(('after', item_id), 10)}"
        for item_id in range(300)
    ]
    clean_rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {phrase} {generate_text(-doc_id, 20)}")
        for doc_id in range(1, 201)
    ]
    docs = documents(spark, [(0, replace_words(items[7], [3, 9, 19, 25])), *clean_rows])
    index = BenchmarkIndex(frame(spark, BENCHMARK_SCHEMA, enumerate(items)))
    assert (
        index.candidates(docs).where("doc_id > 0").count()
        < len(items) * len(clean_rows) / 10
    )
    matches_df = index.find_passages(docs).join(index.members(), "passage_class")
    assert set(collect_sorted_rows(matches_df, "doc_id", "item_id")) == {(0, 7)}


def test_matches_short_items_and_scripts_without_spaces(spark):
    chinese_item = "小明有五个苹果，他给了小红两个，现在他还剩下几个苹果？"
    short_item = "Who wrote the Blue Kettle?"
    contaminated_texts = [
        f"练习{chinese_item}答案",
        chinese_item.replace("五", "六").replace("，", ", "),
        f"Quiz: {short_item} Nobody.",
        short_item,
    ]
    clean_texts = ["小明有五个苹果。", "Who wrote the Red Kettle?"]
    docs = documents(spark, enumerate(contaminated_texts + clean_texts))
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, [(1, chinese_item), (2, short_item)])
    expected = [(0, 1, 2, 25, 16), (1, 1, 0, 23, 16), (2, 2, 1, 5, 5), (3, 2, 0, 4, 5)]
    assert (
        collect_sorted_rows(find_overlaps(docs, benchmark_df).drop("text_key"))
        == expected
    )


def test_overlaps_do_not_cross_document_boundaries(spark):
    item_words = generate_text("item", 20).split()
    docs = frame(
        spark,
        "doc_id long, text string",
        [(1, " ".join(item_words[:10])), (2, " ".join(item_words[10:]))],
    ).coalesce(1)
    assert find_overlaps(
        docs, frame(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    ).isEmpty()


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert flag_contaminated(
        documents(spark, []), frame(spark, BENCHMARK_SCHEMA, rows)
    ).isEmpty()
    assert collect_sorted_rows(
        flag_contaminated(documents(spark, rows), frame(spark, BENCHMARK_SCHEMA, []))
    ) == [(1, False, [])]
