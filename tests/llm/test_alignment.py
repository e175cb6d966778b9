from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sorted_rows
from wardlens.llm import jobs, pair_counts
from wardlens.llm.alignment import TokenizerPair, align_tokenizers
from wardlens.llm.merges import resolve_tokenizer_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "the",
    "a",
    "'s",
    "é",
    "漢",
    "😀",
    "10",
]
FRAGMENTS += ["<|endoftext|>", "<s>", "<0x41>"]


class ReferenceAligner:
    """Brute-force aligner that encodes full texts with both libraries and maps each byte to its token in each."""

    def __init__(self) -> None:
        self.a = Tokenizer.from_file(
            str(resolve_tokenizer_path(jobs.BYTE_BPE_TOKENIZER))
        )
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(jobs.TOKENIZER_MODEL))
        )

    def piece(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def groups_and_links(
        self, text: str | None
    ) -> tuple[list[tuple[list, list]], list[tuple[int, int]]]:
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        b_ids = self.b.encode(text or "")
        if not text or b"".join(map(self.piece, b_ids)) != f" {text}".encode():
            return [], []
        tokenizations = (a_encoding.ids, list(map(len, a_encoding.tokens))), (
            b_ids,
            [len(self.piece(token_id)) for token_id in b_ids],
        )
        shared_boundaries = sorted(
            set.intersection(
                *(set(accumulate(lengths)) for _, lengths in tokenizations)
            )
        )
        byte_to_token_maps = [
            [pos for pos, length in enumerate(lengths) for _ in range(length)]
            for _, lengths in tokenizations
        ]
        groups = [
            tuple(
                ids[byte_to_token[start] : byte_to_token[stop - 1] + 1]
                for (ids, _), byte_to_token in zip(tokenizations, byte_to_token_maps)
            )
            for start, stop in zip([0, *shared_boundaries], shared_boundaries)
        ]
        return groups, [
            (tokenizations[0][0][a_pos], b_ids[b_pos])
            for a_pos, b_pos in sorted(set(zip(*byte_to_token_maps)))
        ]

    def rows(self, doc_rows: list[tuple]) -> list[tuple]:
        alignments = [
            (doc_id, *self.groups_and_links(text)) for doc_id, text in doc_rows
        ]
        doc_counts = Counter(pair for *_, links in alignments for pair in set(links))
        max_count_by_token = {
            a_id: count for (a_id, _), count in reversed(doc_counts.most_common())
        }
        return sorted_rows(
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                *(len(groups), len(links)),
                sum(doc_counts[pair] == max_count_by_token[pair[0]] for pair in links),
                sum(doc_counts[pair] for pair in links),
                groups,
            )
            for doc_id, groups, links in alignments
        )


@pytest.fixture(scope="module")
def brute_force() -> ReferenceAligner:
    return ReferenceAligner()


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair(jobs.BYTE_BPE_TOKENIZER, jobs.TOKENIZER_MODEL)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
        ),
        max_size=8,
    )
)
def test_groups_and_links_match_reference(pair, brute_force, texts):
    alignment = pair.align(pa.array(texts, pa.string()))
    a_ids, b_ids = alignment.linked_ids()
    for row_index, (text, groups) in enumerate(
        zip(texts, alignment.groups().to_pylist(), strict=True)
    ):
        links = list(zip(a_ids[row_index], b_ids[a_ids.starts[row_index] :]))
        assert (
            [(group["a"], group["b"]) for group in groups],
            links,
        ) == brute_force.groups_and_links(text)


def test_handles_edge_cases_and_tied_counts_across_merge_passes(
    spark, monkeypatch, pair, brute_force
):
    monkeypatch.setattr(pair_counts, "FAN_IN", 3)
    rows = [
        (i + 100, generate_text(i, i, lang))
        for i, lang in enumerate(list(SYLLABLES) * 15)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a ▁ mark"),
        (21, "a mark"),
        *[(None, "twice"), (22, "1999 2000")] * 2,
    ]
    aligned_df = align_tokenizers(
        with_conflicting_columns(documents(spark, rows)), pair, shard_bytes=700
    )
    assert collect_sorted_rows(aligned_df) == brute_force.rows(rows)
    assert (
        collect_sorted_rows(aligned_df.where("doc_id IN (0, 1, 20)").drop("doc_id"))
        == [(0, 0, 0, 0, 0, 0, [])] * 3
    )


def test_job_matches_reference_on_sample_documents(spark, sample_dir, brute_force):
    def hash_groups(groups: list) -> str:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return serialized and hashlib.sha256(serialized.encode()).hexdigest()

    expected = brute_force.rows(
        collect_sorted_rows(
            jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(jobs.token_alignment(spark, sample_dir)) == [
        (*row[:-1], hash_groups(row[-1])) for row in expected
    ]


def test_texts_without_tokens_have_empty_digest(spark, tmp_path):
    documents(spark, [(1, None), (2, "▁")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(jobs.token_alignment(spark, str(tmp_path))) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2)
    ]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="leaves text as it is"):
        TokenizerPair("word_bpe_49k.json", jobs.TOKENIZER_MODEL)
