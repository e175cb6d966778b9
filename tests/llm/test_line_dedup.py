from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WHITESPACE,
    documents,
    lower_ascii,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    frame,
    collect_sorted_rows,
    sorted_rows,
    spark_settings,
    task_totals,
)
from wardlens.llm import line_dedup
from wardlens.llm.line_dedup import (
    HashedLines,
    LineIndex,
    LineRule,
    drop_repeated_lines,
)
from wardlens.llm.perfect_hash import PerfectHash, build_levels
from wardlens.sources.scratch import materialize

RESULT = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(rows: list[tuple], rule: LineRule) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(WHITESPACE))

    def should_keep(doc_id: int | None, line: str) -> bool:
        if (
            len(normalize(line)) < rule.min_chars
            or len(doc_ids_by_line[normalize(line)]) < rule.min_documents
        ):
            return True
        return doc_id is not None and doc_id == max(
            other_id
            for other_id in doc_ids_by_line[normalize(line)]
            if other_id is not None
        )

    doc_ids_by_line = defaultdict(list)
    split_docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    for doc_id, lines in split_docs:
        for normalized_line in set(map(normalize, lines)):
            doc_ids_by_line[normalized_line].append(doc_id)
    deduped = [
        (doc_id, lines, [line for line in lines if should_keep(doc_id, line)])
        for doc_id, lines in split_docs
    ]
    return sorted_rows(
        (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        for doc_id, lines, kept_lines in deduped
    )


@pytest.mark.parametrize("size", [0, 1, 2, 777, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(0).integers(0, 2**64, (size, 2), np.uint64)
    keys[100:200, 0] = keys[200:300, 1] = 7
    levels = build_levels(keys)
    assert sorted(PerfectHash(levels).slots(keys)) == list(range(size))
    assert 8 * sum(map(len, levels)) <= 3.5 * size or size < 1000


@pytest.mark.parametrize("rule", [LineRule(), LineRule(min_chars=0, min_documents=260)])
def test_dedup_matches_reference_across_shards_and_blocks(
    spark, splitting, monkeypatch, rule
):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 2500)
    monkeypatch.setattr(line_dedup, "HASH_BLOCK_BYTES", 3000)
    rng = random.Random(6)
    line_pool = [generate_text(seed, rng.randint(1, 5)) for seed in range(400)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 10

    def sample_line() -> str:
        line = rng.choice(line_pool)
        return rng.choice([line, line.upper(), f" \t{line}\x0c\r", f"\u00a0{line}"])

    footer = "A made-up footer that nearly every page has"
    rows = [
        (
            n - 150,
            "\n".join(
                [*(sample_line() for _ in range(rng.randint(0, 8))), footer, footer]
            ),
        )
        for n in range(300)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, footer),
        (5, f"{footer}\n" * 30_000),
        *[(None, "x" * 30), (7, "y" * 30)] * 3,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        cleaned_df = drop_repeated_lines(docs, rule)
        assert collect_sorted_rows(cleaned_df, *RESULT) == reference_line_dedup(
            rows, rule
        )
    assert cleaned_df.columns == [*docs.columns, "n_dropped"]


def test_lines_are_shuffled_in_batches_without_broadcast(spark, tmp_path):
    def build_page(doc_id: int) -> str:
        return "\n".join(
            f"made-up line {line_number} of page {doc_id * (line_number > 0)}"
            for line_number in range(500)
        )

    docs = materialize(
        documents(spark, [(doc_id, build_page(doc_id)) for doc_id in range(100)])
    )
    with task_totals(spark, tmp_path) as metrics:
        cleaned_df = drop_repeated_lines(docs)
        assert collect_sorted_rows(cleaned_df, "n_dropped") == [(0,)] + [(1,)] * 99
    assert metrics[
        "shuffled"
    ] < 100 * 500 / 50 and "Broadcast" not in get_physical_plan(cleaned_df)


def test_index_is_compact_and_does_not_match_unseen_lines(spark):
    common = "\n".join(f"a made-up common line, number {i}" for i in range(300))
    unique = "\n".join(f"a made-up unique line, number {i}" for i in range(20_000))
    index = LineIndex.build(
        HashedLines.of(
            documents(spark, [(1, common), (2, common), (3, common), (4, unique)])
        )
    )
    assert (
        sum(
            len(b"".join([*levels, *arrays]))
            for _, levels, *arrays in index.shards.collect()
        )
        < 6 * 20_300
    )
    unseen = unique.replace("unique", "unseen")
    cleaned_df = index.clean(
        HashedLines.of(
            frame(spark, "doc_id long, text string", [(9, f"{unseen}\n{common}")])
        )
    )
    assert collect_sorted_rows(cleaned_df) == [(9, unseen, 20_300, 300)]


@pytest.mark.parametrize(
    "rows", [[], [(1, "short\n")], [(1, "a made-up line that no shard has seen\n")]]
)
def test_empty_index_drops_no_lines(spark, rows):
    index = LineIndex.build(HashedLines.of(documents(spark, [])))
    assert collect_sorted_rows(
        index.clean(HashedLines.of(documents(spark, rows))), *RESULT
    ) == [(*row, 2, 0) for row in rows]
