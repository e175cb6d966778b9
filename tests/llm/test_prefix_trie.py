"""Test the prefix trie on synthetic conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import frame, collect_sorted_rows, sorted_rows
from wardlens.llm import jobs, prefix_trie
from wardlens.llm.prefix_trie import build_prefix_trie
from wardlens.llm.sparse_table import SparseTable

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_dialogues(turns: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(rows))
        for conv_id, rows in turns_by_conv.items()
        if conv_id is not None
    }


def group_by_prefix(dialogues: dict[int, tuple]) -> dict[tuple, list[int]]:
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, messages in sorted(dialogues.items()):
        for depth in range(len(messages) + 1):
            conv_ids_by_prefix[messages[:depth]].append(conv_id)
    return conv_ids_by_prefix


def reference_prefix_trie(dialogues: dict[int, tuple]) -> list[tuple]:
    conv_ids_by_prefix = group_by_prefix(dialogues)
    children = defaultdict(list)
    rows = []
    for prefix in filter(None, conv_ids_by_prefix):
        children[prefix[:-1]].append(prefix)

    def visit(prefix: tuple, parent: int | None) -> tuple[int, int]:
        conv_ids = conv_ids_by_prefix[prefix]
        child_stats = [visit(child, conv_ids[0]) for child in children[prefix]]
        leaf_count = sum(leaf_count for leaf_count, _ in child_stats) or 1
        saved_bytes = sum(saved_bytes for _, saved_bytes in child_stats) + (
            len(conv_ids) - 1
        ) * len(prefix[-1][1].encode() if prefix else b"")
        terminal_ids_hash = hashlib.sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if dialogues[conv_id] == prefix
            ).encode()
        )
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                len(conv_ids),
                len(child_stats),
                leaf_count,
                saved_bytes,
                terminal_ids_hash.hexdigest(),
            )
        )
        return leaf_count, saved_bytes

    visit((), None)
    return sorted_rows(rows)


def generate_branching_turns() -> list[tuple]:
    """Generate conversations with many duplicates and shared prefixes, plus two long ones that diverge late."""
    rng = random.Random(13)
    conv_ids = random.Random(0).sample(range(-500, 500), 300)
    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "bot"]),
            rng.choice(["hé", "hé", "hé", "yes", ""]),
        )
        for conv_id in conv_ids[:200]
        for turn in range(rng.randint(1, 7))
    ]
    turns += [
        (conv_id, turn, "user", "hé") for conv_id in conv_ids[200:] for turn in range(2)
    ]
    return turns + [
        (conv_id, turn, "user", str(turn > conv_id - 560))
        for conv_id in (600, 601)
        for turn in range(70)
    ]


@given(st.lists(st.integers(-1, 4), min_size=1, max_size=40), st.integers(-1, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    boundaries = np.arange(len(values) + 1)
    spans = [(start, stop) for stop in boundaries for start in range(stop)]
    assert table.minimum(*np.array(spans).T).tolist() == [
        min(values[start:stop]) for start, stop in spans
    ]
    stop_indices = [
        -1,
        *(i for i, value in enumerate(values) if value < threshold),
        len(values),
    ]
    assert table.extend_right(boundaries, threshold).tolist() == [
        min(i for i in stop_indices if i >= boundary) for boundary in boundaries
    ]
    assert table.extend_left(boundaries, threshold).tolist() == [
        max(i for i in stop_indices if i < boundary) + 1 for boundary in boundaries
    ]


@pytest.mark.parametrize("in_pieces", [False, True])
def test_nodes_match_reference_trie(request, spark, monkeypatch, in_pieces):
    if in_pieces:
        request.getfixturevalue("splitting")
        for name, value in {
            "MIN_BLOCK": 1,
            "CANDIDATES_PER_SEARCH": 5,
            "TURNS_PER_KEY": 6,
        }.items():
            monkeypatch.setattr(prefix_trie, name, value)
    rows = generate_branching_turns()
    empty_conv_ids = [700, -700]
    dialogues = group_dialogues(rows) | dict.fromkeys(empty_conv_ids, ())
    turns_df = frame(spark, TURNS_SCHEMA, rows)
    trie = build_prefix_trie(
        turns_df,
        frame(
            spark,
            "conv_id long",
            [(conv_id,) for conv_id in [*empty_conv_ids, 600, None]],
        ),
    )
    assert collect_sorted_rows(jobs.build_prefix_report(trie)) == reference_prefix_trie(
        dialogues
    )

    ordered_conv_ids = [
        conv_id
        for _, conv_id in collect_sorted_rows(trie.members, "position", "conv_id")
    ]
    nodes = collect_sorted_rows(
        trie.with_last_turns(turns_df),
        "depth",
        "role",
        "text",
        "first_position",
        "n_convs",
    )
    assert sorted_rows(
        (*node, sorted(ordered_conv_ids[start : start + size]))
        for *node, start, size in nodes
    ) == sorted_rows(
        (len(prefix), *(prefix[-1] if prefix else (None, None)), conv_ids)
        for prefix, conv_ids in group_by_prefix(dialogues).items()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, 5, "b", "x"),
        (3, 5, "a", "z"),
        (3, 5, "a", "y"),
        (3, None, None, None),
        (3, 5, "b", "x"),
    ]
    rows += [
        (4, turn, *message)
        for turn, message in enumerate(
            [("", ""), ("a", "y"), ("a", "z"), ("b", "x"), ("b", "x")]
        )
    ]
    rows += [(5, 0, "a", "b:c"), (6, 0, "a:b", "c"), (None, 0, "user", "nobody's")]
    report = collect_sorted_rows(
        jobs.build_prefix_report(
            build_prefix_trie(
                with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows))
            )
        )
    )
    assert report == reference_prefix_trie(group_dialogues(rows))
    assert (3, 5, 3, 2, 0, 1, 1, hashlib.sha256(b"3,4").hexdigest()) in report


def test_job_matches_reference_on_sample_conversations(spark, sample_dir):
    turns = collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "conversations"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert collect_sorted_rows(
        jobs.conversation_prefixes(spark, sample_dir)
    ) == reference_prefix_trie(group_dialogues(turns))
