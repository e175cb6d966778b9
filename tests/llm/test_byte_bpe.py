from __future__ import annotations

import base64
import hashlib
import random
import struct
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, sorted_rows
from wardlens.llm import jobs
from wardlens.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_texts,
    load_ranks,
)
from wardlens.llm.merges import resolve_tokenizer_path
from wardlens.llm.tasks import split_into_blocks

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "the",
    "a",
    "'s",
    "'LL",
    "é",
    "漢",
    "😀",
    "<|endoftext|>",
    "0",
    "½",
    "=",
]
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_tiktoken_encoder(rank_file: str):
    entries = map(
        bytes.split, resolve_tokenizer_path(rank_file).read_bytes().splitlines()
    )
    return build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return load_ranks(jobs.BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoder(jobs.BYTE_BPE_RANKS)


def assert_round_trip(vocabulary: ByteBpe, reference_encoder, texts: list[str]) -> None:
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(reference_encoder, texts))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        ),
        max_size=8,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, library, texts):
    assert_round_trip(vocabulary, library, texts)


@pytest.mark.parametrize(
    "rank_file", [jobs.BYTE_BPE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def test_round_trips_repeated_characters_unspaced_text_and_every_token_in_context(
    rank_file,
):
    vocabulary = load_ranks(rank_file)
    rng = random.Random(1)
    texts = [
        f"{fill * length}x"
        for fill in (" ", "=", "a", "ab", "0", "\n")
        for length in [*range(1, 70), 5001]
    ]
    texts += [generate_text("unbroken", 5000).replace(" ", "")]
    tokens = [
        token.decode(errors="ignore")
        for token in vocabulary.tokens.drop_null().to_pylist()
    ]
    texts += [
        rng.choice(tokens) + token + rng.choice(tokens).strip() for token in tokens
    ]
    assert_round_trip(vocabulary, load_tiktoken_encoder(rank_file), texts)


def test_unicode_character_classes_match_tiktoken():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    # In this synthetic vocabulary, "a" and "1" merge with any following byte in the same word.
    ranks = BYTE_RANKS | {
        prefix + byte: 256 * i + byte[0]
        for i, prefix in ((1, b"a"), (2, b"1"))
        for byte in BYTE_RANKS
    }
    texts = [
        f"a{character}\n1{character}\n"
        for character in characters
        if ord(character) < 0x40000
    ]
    assert_round_trip(
        ByteBpe.of(ranks), build_tiktoken_encoder(ranks), ["".join(texts)]
    )


def test_round_trips_multiple_blocks_with_different_words(vocabulary, library):
    texts = [
        "",
        *(generate_text(lang, 150_000, lang) for lang in SYLLABLES),
        "",
        generate_text("short", 20),
        "",
    ]
    assert len(list(split_into_blocks(pa.array(texts)))) > 3
    assert_round_trip(vocabulary, library, texts)


def test_token_unreachable_by_merges_only_matches_whole_word():
    ranks = BYTE_RANKS | {b"ab": 256, b"xyz": 300}
    assert_round_trip(
        ByteBpe.of(ranks), build_tiktoken_encoder(ranks), ["xyz", "xyzab", "ab.xyz"]
    )


def test_rejects_invalid_vocabularies_and_split_patterns():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe.of({b"a": 0})
    with pytest.raises(ValueError, match="cannot be replayed"):
        ByteBpe.of(BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="every character"):
        ByteBpe.of(BYTE_RANKS, r"\w+").encode(pa.array(["two words"]))


@pytest.mark.parametrize("shard_bytes", [10, 1 << 23])
def test_round_trips_edge_case_rows(spark, vocabulary, library, shard_bytes):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = decode_ids(encode_texts(docs, vocabulary, shard_bytes), vocabulary)
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert result_df.columns == docs.columns and collect_sorted_rows(
        result_df, "doc_id", "token_ids", "decoded"
    ) == sorted_rows(expected)


def test_decode_handles_partial_characters_and_invalid_ids(spark, vocabulary, library):
    token_id_lists = [library("😀")[:1], [], None, [1, None], [-1], [50_256], [10**6]]
    decoded_df = decode_ids(
        frame(spark, "row int, token_ids array<int>", enumerate(token_id_lists)),
        vocabulary,
    )
    assert collect_sorted_rows(decoded_df, "row", "decoded") == list(
        enumerate(["😀".encode()[:3], b"", *[None] * 5])
    )


def test_job_matches_tiktoken_on_sample_documents(spark, sample_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    result_df = jobs.byte_bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(result_df).count(
        "by_shard("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [build_expected_row(*row) for row in rows]
