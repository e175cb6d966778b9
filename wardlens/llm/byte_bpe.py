"""Byte-level BPE (Sennrich et al., 2016; Radford et al., 2019), implemented by replaying merges over a corpus.

Encoding mirrors training. The distinct words in a shard are concatenated into a linked list of symbols, and an
inverted index maps each mergeable token pair to its positions. Merges are applied in rank order, each vectorised
over all its positions, and only the adjacent pairs are reindexed. The cost scales with the number of merges,
regardless of word length.

A word's tokens do not depend on its shard, so each task encodes its own shards without a shuffle.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.merges import (
    find_last_merge,
    resolve_tokenizer_path,
    without_overlaps,
)
from wardlens.llm.ragged import Ragged, lengths_to_offsets
from wardlens.llm.tasks import SHARD_BYTES, split_into_blocks, split_by_size, map_shards

# Pre-tokenization pattern that GPT-2 and derived vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letter and number ranges added after Unicode 16. The regex package recognises them, but tiktoken does not.
_NEWER_CODE_POINTS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA "
    "18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F"
)
_NEWER_CHARACTER = "[" + regex.sub(r"(\w+) ?", r"\\x{\1}", _NEWER_CODE_POINTS) + "]"
_PLACEHOLDER_SYMBOL = "\ufffd"

_NONE = -1
# Build the initial index in batches, since looking pairs up takes several times more memory than storing them.
_PAIRS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary in which each token id is also the rank of the merge that produces it.

    ``pairs`` holds the sorted key ``left * width + right`` of each merge, and ``merged`` holds the resulting token id.
    Both end with a "no merge" sentinel. The id ``width - 1`` is the end-of-word marker.
    """

    tokens: pa.LargeBinaryArray
    pattern: str
    byte_ids: np.ndarray
    width: int
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Build a vocabulary. Every byte must be a token, and merges must rank after their parts, as in training."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        width, merges = max(ranks.values()) + 2, []
        for token, rank in ranks.items():
            if parts := find_last_merge(token, ranks):
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(
                        f"{token!r} ranks before one of its parts, so the merges cannot be replayed"
                    )
                merges.append((ranks[parts[0]] * width + ranks[parts[1]], rank))
        pairs, merged = np.array([*sorted(merges), (width * width, _NONE)]).T.copy()
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(map(id_to_token.get, range(width)), pa.large_binary())
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, pattern, byte_ids, width, pairs, merged.astype(np.int32))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null.

        Merges are replayed once for all texts. Splitting the texts and assembling their ids takes far more memory,
        so those steps run one block at a time.
        """
        words, word_offsets = zip(
            *(
                self._split(texts[rows])
                for rows in [*split_into_blocks(texts)] or [slice(0)]
            )
        )
        blocks = pa.chunked_array(words).unify_dictionaries().chunks
        word_tokens = _MergeState(self, self._spelled(blocks[0].dictionary)).run()
        ids = (
            word_tokens.take(block.indices.to_numpy()).joined(offsets)
            for block, offsets in zip(blocks, word_offsets)
        )
        return pa.concat_arrays([block.to_lists() for block in ids])

    def decode(self, id_lists: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each id list to bytes. Returns null if the list is null or has a null or out-of-vocabulary id."""
        unknown_id = self.width - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = self.tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        is_valid = np.array(id_lists.is_valid())
        is_valid[Ragged(ids, offsets).rows_at(np.flatnonzero(tokens.is_null()))] = False
        return pc.if_else(
            is_valid,
            Ragged.of_bytes(tokens.fill_null(b"")).joined(offsets).to_binaries(),
            None,
        )

    def merge_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or -1 if the pair has no merge."""
        pair_keys = left_ids.astype(np.int64) * self.width + right_ids
        indices = self.pairs.searchsorted(pair_keys)
        indices[self.pairs[indices] != pair_keys] = _NONE
        return self.merged[indices]

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts, returning the dictionary-encoded words and the offset of each text's first word."""
        find_words = regex.compile(self.pattern).findall
        word_counts = []

        def get_word_lengths(text: pa.Scalar) -> map:
            words = find_words(text.as_py())
            word_counts.append(len(words))
            return map(len, words)

        masked = pc.replace_substring_regex(
            texts, _NEWER_CHARACTER, _PLACEHOLDER_SYMBOL
        )
        word_starts = lengths_to_offsets(
            np.fromiter(chain.from_iterable(map(get_word_lengths, masked)), np.int32)
        )
        data = Ragged.of_bytes(texts).values
        character_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        if word_starts[-1] != len(character_starts) - 1:
            raise ValueError("The split pattern must match every character")
        words = Ragged(data, character_starts[word_starts]).to_binaries()
        return words.dictionary_encode(), lengths_to_offsets(
            np.array(word_counts, np.int64)
        )

    def _spelled(self, words: pa.LargeBinaryArray) -> Ragged:
        """Return each word's initial symbols: a single token id if it is in the vocabulary, otherwise its byte ids."""
        whole_word_ids = pc.index_in(words, self.tokens)
        word_bytes = Ragged.of_bytes(
            pc.if_else(whole_word_ids.is_valid(), pa.scalar(b"?", words.type), words)
        )
        symbols = self.byte_ids[word_bytes.values]
        symbols[word_bytes.starts[np.asarray(whole_word_ids.is_valid())]] = (
            whole_word_ids.drop_null().to_numpy()
        )
        return Ragged(symbols, word_bytes.offsets)


class _MergeState:
    """Words stored as one circular doubly linked list of symbols, with an inverted index of mergeable pairs."""

    def __init__(self, vocabulary: ByteBpe, words: Ragged) -> None:
        self._vocabulary = vocabulary
        self._word_end = vocabulary.width - 1
        self._symbols = np.insert(words.values, words.offsets[1:], self._word_end)
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._before = np.roll(positions, 1)
        self._after = np.roll(positions, -1)
        # The index uses lazy deletion: an entry is valid only while it matches this array.
        self._merge_at = np.full(len(positions), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for start in range(0, len(positions), _PAIRS_PER_STEP):
            self._enter_pairs(positions[start : start + _PAIRS_PER_STEP])

    def run(self) -> Ragged:
        """Apply all merges in rank order and return the token ids of each word."""
        while self._due:
            self._apply(heapq.heappop(self._due))
        symbols = self._symbols[self._symbols != _NONE]
        is_end = symbols == self._word_end
        return Ragged(symbols, np.append(0, np.flatnonzero(is_end) + 1)).where(~is_end)

    def _apply(self, merge_id: int) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        left_pos = np.concatenate(self._index.pop(merge_id))
        left_pos = left_pos[self._merge_at[left_pos] == merge_id]
        if not len(left_pos):
            return
        if symbols[left_pos[0]] == symbols[next_pos[left_pos[0]]]:
            left_pos.sort()
            left_pos = without_overlaps(left_pos, next_pos[left_pos])
        right_pos = next_pos[left_pos]
        symbols[left_pos], symbols[right_pos], self._merge_at[right_pos] = (
            merge_id,
            _NONE,
            _NONE,
        )
        next_pos[left_pos], prev_pos[next_pos[right_pos]] = (
            next_pos[right_pos],
            left_pos,
        )
        neighbours = prev_pos[left_pos]
        self._enter_pairs(
            np.concatenate([neighbours[symbols[neighbours] != merge_id], left_pos])
        )

    def _enter_pairs(self, left_pos: np.ndarray) -> None:
        merge_ids = self._vocabulary.merge_of(
            self._symbols[left_pos], self._symbols[self._after[left_pos]]
        )
        self._merge_at[left_pos] = merge_ids
        order = merge_ids.argsort()[np.count_nonzero(merge_ids == _NONE) :]
        if not len(order):
            return
        left_pos = left_pos[order]
        merge_ids = merge_ids[order]
        run_starts = [
            0,
            *(np.flatnonzero(merge_ids[1:] != merge_ids[:-1]) + 1).tolist(),
        ]
        for merge_id, (start, stop) in zip(
            merge_ids[run_starts].tolist(), pairwise([*run_starts, len(left_pos)])
        ):
            if merge_id not in self._index:
                heapq.heappush(self._due, merge_id)
            self._index.setdefault(merge_id, []).append(left_pos[start:stop])


def load_ranks(
    rank_file: str, tokenizer_dir: str | None = None, pattern: str = SPLIT_PATTERN
) -> ByteBpe:
    """Load a ``.tiktoken`` file. Relative paths resolve against ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    entries = map(
        bytes.split,
        resolve_tokenizer_path(rank_file, tokenizer_dir).read_bytes().splitlines(),
    )
    return ByteBpe.of(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)},
        pattern,
    )


def encode_texts(
    documents: DataFrame, vocabulary: ByteBpe, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column that exactly matches ``tiktoken`` without special tokens.

    Null or empty text produces no ids, and long text is not truncated. A task needs memory of up to about 60 times
    ``shard_bytes`` or the longest text, whichever is larger. Rows are encoded independently, including duplicates and
    rows with nulls in other columns. Identical pairs merge left to right. An existing ``token_ids`` column is
    overwritten, and empty input produces empty output.
    """
    return documents.withColumn(
        "token_ids", map_shards(vocabulary.encode, "array<int>", "text", shard_bytes)
    )


def decode_ids(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, overwriting any column of that name.

    The output is binary because an id sequence can end mid-character; cast it to a string when it does not. An empty
    array decodes to empty bytes. A null array, or one with a null or unknown id, decodes to null. Empty input produces
    empty output.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy() * np.int64(
            id_lists.type.value_type.byte_width
        )
        return pa.concat_arrays(
            [
                vocabulary.decode(id_lists[rows]).cast(pa.binary())
                for rows in split_by_size(sizes)
            ]
        )

    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))
