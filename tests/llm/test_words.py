from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import plain_words
from wardlens.llm.tasks import split_into_blocks, runs, shards
from wardlens.llm.words import WordHashes

TEXTS = st.lists(st.text("aAbÉé漢 \t\n\x0b\x00\x1c", max_size=60), max_size=6)


def assert_one_to_one(hashes, expected: list[list]) -> None:
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    pairs = set(zip(hashes.values.tolist(), (item for row in expected for item in row)))
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({item for _, item in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_word_and_shingle_hashes_are_one_to_one(texts, size):
    word_hashes = WordHashes.between_whitespace(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    tokenized = [plain_words(text) for text in texts]
    assert_one_to_one(word_hashes.hashes, tokenized)
    shingles = [
        [tuple(row[i : i + size]) for i in range(max(len(row) - size + 1, bool(row)))]
        for row in tokenized
    ]
    assert_one_to_one(word_hashes.shingles(size), shingles)


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    variants += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8, "a", "a\x00"]
    assert len(
        set(WordHashes.between_whitespace(pa.array(variants)).hashes.values.tolist())
    ) == len(variants)


def test_alphanumeric_words_ignore_case_and_punctuation():
    hashes = WordHashes.alphanumeric(
        pa.array(["¿ÉTÉ—“it’s”\u00a02.0。漢字", "été it s 2 0 漢字"])
    ).hashes
    assert len(hashes[0]) == 7 and np.array_equal(hashes[0], hashes[1])


def test_unspaced_scripts_are_tokenized_per_character():
    hashes = WordHashes.alphanumeric(
        pa.array(["ab漢12かな，ไทย𠀀한국어", "ab 漢 12 か な ไ ท ย 𠀀 한국어"])
    ).hashes
    assert len(hashes[0]) == 10 and np.array_equal(hashes[0], hashes[1])


def test_blocks_cover_all_rows_and_split_at_max_bytes():
    blocks = split_into_blocks(pa.array(["aa", "", "bb", "cccccc", "d"]), max_bytes=4)
    assert [(block.start, block.stop) for block in blocks] == [(0, 3), (3, 4), (4, 5)]


def test_shards_coalesce_small_batches_and_split_large_ones():
    texts = [["a" * 100], [], ["b" * 100], ["c" * 100, "d" * 900, "e" * 100]]
    batches = (
        pa.record_batch({"text": pa.array(batch, pa.string())}) for batch in texts
    )
    initials = [
        "".join(text[0] for text in shard["text"].to_pylist())
        for shard in shards(batches, 250)
    ]
    assert initials == ["ab", "c", "d", "e"]


def test_key_runs_are_merged_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3], [4])
    ]
    assert [run["key"].to_pylist() for run in runs(iter(batches), ["key"])] == [
        [1, 1],
        [2, 2, 2],
        [3],
        [4],
    ]
