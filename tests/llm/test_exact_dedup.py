from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WHITESPACE,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sorted_rows, task_totals
from wardlens.llm.exact_dedup import (
    KEY_BITS,
    HashDirectory,
    drop_exact_duplicates,
    find_exact_duplicates,
)

RESULT = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[re.sub(f"[{WHITESPACE}]", "", text or "")].append(doc_id)
    return sorted_rows(
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = HashDirectory.grow(np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=10)
    assert directory.depth == 3 and directory.slots.tolist() == [0, 3, 2, 2, 1, 1, 1, 1]
    assert HashDirectory.grow(np.array([1] * 8), capacity=10).slots.tolist() == [0]


def test_unsplittable_bucket_spreads_writers_across_overflow_pages():
    directory = HashDirectory.grow(np.array([2, 35]), capacity=10)
    keys = np.array([0, 1 << (KEY_BITS - 1)])
    pages = [directory.locate(keys, writer)[1].tolist() for writer in range(5)]
    assert pages == [[0, 1], [0, 2], [0, 3], [0, 4], [0, 1]]


@pytest.fixture(params=["tasks open the files", "only Spark opens the files"])
def either_storage(request, monkeypatch):
    if request.param == "only Spark opens the files":
        monkeypatch.setattr(
            "wardlens.llm.exact_dedup.tasks_can_open", lambda uri: False
        )


@pytest.mark.usefixtures("either_storage")
def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("either_storage")
@pytest.mark.parametrize(
    ("bucket_bytes", "key_bits"), [(40_000, KEY_BITS), (200_000, 2)]
)
def test_groups_match_reference_with_small_buckets_and_hash_collisions(
    spark, bucket_bytes, key_bits
):
    rng = random.Random(7)
    separators = [" ", "", "\n", " \t", "\u00a0"]
    texts = [
        generate_text(rng.randrange(300), 4).replace(" ", rng.choice(separators))
        for _ in range(900)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS * 2),
        (3, texts[3]),
        (3, "same id"),
        (None, texts[0]),
        *[(None, "no id")] * 2,
    ]
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)), bucket_bytes, key_bits
    )
    assert collect_sorted_rows(result_df, *RESULT) == reference_exact_dedup(rows)


def test_duplicates_are_combined_before_shuffle(spark, tmp_path):
    duplicates_df = spark.range(60_000, numPartitions=3).select(
        F.col("id").alias("doc_id"), F.lit("again").alias("text")
    )
    with task_totals(spark, tmp_path) as metrics:
        result_df = find_exact_duplicates(duplicates_df)
    counts_df = result_df.groupBy("keep_id", "group_size", "kept").count()
    assert collect_sorted_rows(counts_df) == [
        (0, 60_000, False, 59_999),
        (0, 60_000, True, 1),
    ]
    assert metrics["shuffled"] < 100


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (2, "a  b"),
        (2, "c"),
        (3, "A b"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, "a  b"),
        (2, "c"),
        (3, "A b"),
        (4, None),
    ]
