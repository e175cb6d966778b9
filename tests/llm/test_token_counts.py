from __future__ import annotations

import base64
import random
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sorted_rows
from wardlens.llm import jobs, token_counts
from wardlens.llm.license_templates import load_license_text
from wardlens.llm.merges import resolve_tokenizer_path, without_overlaps
from wardlens.llm.token_counts import count_tokens, load_vocabulary

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "the",
    "in",
    "a",
    "é",
    "漢",
    "😀",
    "<s>",
    "<0x41>",
    "1",
    ".",
    "=",
    "\x00",
]


@pytest.fixture(scope="module")
def model_path() -> Path:
    return resolve_tokenizer_path(jobs.TOKENIZER_MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(jobs.TOKENIZER_MODEL)


@pytest.fixture(scope="module")
def library_count(model_path):
    model = SentencePieceProcessor(model_file=str(model_path))
    return lambda text: len(model.encode(text or ""))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        ),
        max_size=8,
    )
)
def test_token_counts_match_sentencepiece(vocabulary, library_count, texts):
    assert vocabulary.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_token_counts_for_repeated_and_unspaced_text(vocabulary, library_count):
    rng = random.Random(8)
    lengths = [*range(1, 70), 511, 512, 5000]
    texts = [
        f"{fill * length}x" for fill in (" ", "=", "a", "ab") for length in lengths
    ]
    texts += [generate_text(length, length).replace(" ", "") for length in lengths]
    texts += ["".join(rng.choices(FRAGMENTS[3:], k=length)) for length in lengths]
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_token_counts_for_every_piece_in_random_context(
    vocabulary, library_count, model_path
):
    rng = random.Random(1)
    model = SentencePieceProcessor(model_file=str(model_path))
    pieces = list(map(model.id_to_piece, range(len(model))))
    texts = [
        rng.choice(pieces) + piece + rng.choice(pieces).lstrip("▁") for piece in pieces
    ]
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(library_count, texts))


UNSPACED_TEXTS = {
    "letters": "".join(filter(str.isalpha, load_license_text("GPL-3.0").lower())),
    "base64": base64.b64encode(random.Random(2).randbytes(20_000)).decode(),
    "bases": "".join(random.Random(3).choices("ACGT", k=20_000)),
    "han": "".join(map(chr, random.Random(4).choices(range(0x4E00, 0x5E00), k=20_000))),
    "one letter": "z" * 20_001,
    "spaces": " " * 20_001,
}


@pytest.mark.parametrize("kind", UNSPACED_TEXTS)
def test_merge_steps_scale_sublinearly_on_unspaced_text(
    vocabulary, library_count, kind
):
    def count_merge_steps(text: str) -> int:
        with mock.patch.object(
            token_counts, "without_overlaps", wraps=without_overlaps
        ) as spy:
            assert vocabulary.count(pa.array([text])).tolist() == [library_count(text)]
        return spy.call_count

    assert (
        count_merge_steps(UNSPACED_TEXTS[kind] * 10)
        <= count_merge_steps(UNSPACED_TEXTS[kind]) + 20
        < 500
    )


def test_count_tokens_handles_edge_case_rows(spark, vocabulary, library_count):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    counts_df = count_tokens(docs_df, vocabulary)
    assert counts_df.columns == docs_df.columns
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sorted_rows(
        (doc_id, library_count(text)) for doc_id, text in rows
    )


def test_token_counts_job_on_sample_documents(spark, sample_dir, library_count):
    texts = collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in texts
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, sample_dir)) == [
        (*row, row[2] > 4096) for row in counts
    ]


def test_rejects_model_that_collapses_whitespace(model_path, tmp_path):
    # Append a synthetic normalizer protobuf message that sets remove_extra_whitespaces.
    (tmp_path / "other.model").write_bytes(
        model_path.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="leaves text as it is"):
        load_vocabulary("other.model", str(tmp_path))
