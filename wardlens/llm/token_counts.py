"""Count SentencePiece BPE tokens using merges vectorized across many sequences.

No piece spans a word and the space that follows it, so texts are split into pre-tokens at those boundaries. The
distinct pre-tokens of a block are stored in one ragged array. Each iteration merges the occurrences of every
sequence's lowest-ranked pair. Sequences with no mergeable pair are finished, and their remaining symbols are the tokens.

A sequence is also split between any two symbols that are never adjacent within a piece, since no merge can cross that
boundary. Text without spaces, such as Chinese or base64, therefore also reduces quickly to short sequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wardlens.llm.merges import (
    SPACE_MARK,
    find_last_merge,
    resolve_tokenizer_path,
    without_overlaps,
)
from wardlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from wardlens.llm.tasks import map_texts

_NO_RANK = 1 << 30
# Sentinel pair IDs marking the end of a sequence and a pair that must be looked up again.
_CUT, _STALE = -1, -2

# Probe inputs that expose differences in normalization rules or whitespace handling.
_PROBE_TEXTS = [
    "  two  spaces ",
    "tab\tand\nline",
    "ﬁ Ａ ½   \U000e0041",
    *(" " * n + "a " for n in range(300)),
]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model stored as lookup arrays, each ending in a "not found" sentinel.

    ``pairs`` indexes ``left * width + right`` for every two pieces that are adjacent within another piece. Mergeable
    pairs have a rank. A pair is ``simultaneous`` if its result merges only at later ranks, so merging one occurrence
    cannot interfere with the next. A run of spaces produces one token per ``space_period`` spaces.
    """

    code_points: np.ndarray
    symbols: np.ndarray
    width: int
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    simultaneous: np.ndarray
    space_period: int

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        pre_tokens, offsets = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        sequences, fallback_bytes = self._characters(encoded.dictionary)
        counts = (
            self._surviving(
                sequences, self._cuts_in_spaces(encoded.dictionary, sequences)
            )
            + fallback_bytes
        )
        return Ragged(counts[encoded.indices.to_numpy()], offsets).sums()

    def _characters(self, words: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each word's character symbols and its extra token count from byte fallback on unknown characters."""
        text = Ragged.of_bytes(words).values.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        indices = np.searchsorted(self.code_points, code_points)
        symbols = self.symbols[
            np.where(self.code_points[indices] == code_points, indices, -1)
        ]
        extra_tokens = (symbols == self.symbols[-1]) * sum(
            code_points >= limit for limit in (0x80, 0x800, 0x10000)
        )
        return Ragged(symbols, offsets), Ragged(extra_tokens, offsets).sums()

    def _cuts_in_spaces(self, words: pa.Array, sequences: Ragged) -> np.ndarray:
        """Return token boundaries within leading spaces, leaving at least one full period attached to the word."""
        n_spaces = (
            sequences.lengths - pc.utf8_length(pc.ascii_ltrim(words, " ")).to_numpy()
        )
        n_splits = np.maximum(n_spaces // self.space_period - 1, 0)
        return np.repeat(
            sequences.starts, n_splits
        ) + self.space_period * concat_ranges(np.ones_like(n_splits), n_splits)

    def _surviving(self, sequences: Ragged, split_points: np.ndarray) -> np.ndarray:
        symbols = sequences.values.copy()
        counts = sequences.lengths
        sequence_ids = np.repeat(np.arange(len(sequences), dtype=np.int32), counts)
        pair_ids = np.full(len(symbols), _STALE, np.int32)
        pair_ids[np.append(split_points, sequences.offsets[1:]) - 1] = _CUT

        while len(symbols):
            stale = np.flatnonzero(pair_ids == _STALE)
            pair_ids[stale] = self.pairs.get_indexer(
                symbols[stale].astype(np.int64) * self.width + symbols[stale + 1]
            )
            offsets = np.append(0, np.flatnonzero(pair_ids == _CUT) + 1)
            ranks = self.ranks[pair_ids]
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < _NO_RANK

            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            sequential_idx = np.flatnonzero(~self.simultaneous[pair_ids[merge_idx]])
            is_deferred = (
                np.diff(
                    np.searchsorted(offsets, merge_idx[sequential_idx], side="right"),
                    prepend=0,
                )
                == 0
            )
            merge_idx = np.delete(merge_idx, sequential_idx[is_deferred])
            merge_idx = without_overlaps(merge_idx, merge_idx + 1)

            np.subtract.at(counts, sequence_ids[merge_idx], 1)
            symbols[merge_idx], is_active[merge_idx + 1] = (
                self.merged[pair_ids[merge_idx]],
                False,
            )
            pair_ids[merge_idx] = np.where(
                pair_ids[merge_idx + 1] == _CUT, _CUT, _STALE
            )
            pair_ids[merge_idx - 1] = np.where(
                pair_ids[merge_idx - 1] == _CUT, _CUT, _STALE
            )
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            pair_ids = pair_ids[active_idx]
            sequence_ids = sequence_ids[active_idx]
        return counts


def load_vocabulary(model_file: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load a ``.model`` file, resolving relative paths against ``tokenizer_dir`` (default ``$TOKENIZER_DIR``).

    It must be a BPE model that uses byte fallback, applies no normalization and adds a leading space. Other models
    are rejected. The ``sentencepiece`` package is needed only for loading, not in the tasks.
    """
    path = resolve_tokenizer_path(model_file, tokenizer_dir)
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    ids = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in normal_ids
    }
    _, score_ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in ids.values()], return_inverse=True
    )
    piece_ranks = dict(zip(ids, score_ranks.tolist()))

    unknown_id, width = len(model), len(model) + 1
    characters = sorted(
        (ord(piece), piece_id) for piece, piece_id in ids.items() if len(piece) == 1
    )
    code_points, symbols = np.array(
        [*characters, (0x110000, unknown_id)], np.int32
    ).T.copy()
    space_period = len(
        model.encode(" " * 4 * max(map(len, ids)) + "a", out_type=str)[0]
    )
    vocabulary = Vocabulary(
        code_points,
        symbols,
        width,
        *_build_pair_table(ids, piece_ranks, width),
        space_period,
    )

    probes = [*_PROBE_TEXTS, *ids]
    if vocabulary.count(pa.array(probes)).tolist() != [
        len(tokens) for tokens in model.encode(probes, num_threads=1)
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that leaves text as it is"
        )
    return vocabulary


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column that exactly matches the ``sentencepiece`` token count of each text.

    No BOS or EOS token is added, and special token names are treated as plain text. Rank ties are broken by merging
    the leftmost pair first. Null or empty texts have 0 tokens. Long texts are not truncated; a task needs up to about
    80 times the text size in memory. Rows are counted independently with no shuffle, including duplicates and rows
    with nulls in other columns. An existing ``n_tokens`` column is overwritten, and empty input gives empty output.
    """
    return documents.withColumn(
        "n_tokens",
        map_texts(lambda texts: pa.array(vocabulary.count(texts)), "long", "text"),
    )


def _build_pair_table(
    ids: Mapping[str, int], piece_ranks: Mapping[str, int], width: int
) -> tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]:
    pairs = pd.Index(
        sorted(
            {
                left * width + right
                for piece in ids
                for left, right in _iter_adjacent_pairs(piece, ids)
            }
        )
    )
    last_merges = ((piece, find_last_merge(piece, piece_ranks)) for piece in ids)
    merges = [
        (*map(ids.get, parts), ids[piece], piece_ranks[piece])
        for piece, parts in last_merges
        if parts
    ]
    left_ids, right_ids, result_ids, merge_ranks = np.array(
        [merge for merge in merges if None not in merge]
    ).T

    first_use_rank = np.full(width, _NO_RANK)
    for parts in (left_ids, right_ids):
        np.minimum.at(first_use_rank, parts, merge_ranks)
    ranks = np.full(len(pairs) + 1, _NO_RANK, np.int32)
    merged = np.zeros(len(pairs) + 1, np.int32)
    pair_ids = pairs.get_indexer(left_ids * width + right_ids)
    ranks[pair_ids], merged[pair_ids] = merge_ranks, result_ids
    return (
        pairs,
        ranks,
        merged,
        ~np.isin(ranks, merge_ranks[first_use_rank[result_ids] <= merge_ranks]),
    )


def _iter_adjacent_pairs(
    piece: str, ids: Mapping[str, int]
) -> Iterator[tuple[int, int]]:
    for split in range(1, len(piece)):
        left_ids = [
            ids[part] for start in range(split) if (part := piece[start:split]) in ids
        ]
        right_ids = [
            ids[part]
            for stop in range(split, len(piece))
            if (part := piece[split : stop + 1]) in ids
        ]
        yield from ((left, right) for left in left_ids for right in right_ids)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading spaces, and return the words and per-text offsets.

    A space is prepended to each non-empty text.
    """
    text_bytes = Ragged.of_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    has_text = text_bytes.lengths > 0
    data = np.insert(text_bytes.values, text_bytes.starts[has_text], ord(" "))
    offsets = lengths_to_offsets(text_bytes.lengths + has_text)
    is_start = data == ord(" ")
    is_start[1:] &= ~is_start[:-1]
    is_start[offsets[:-1][has_text]] = True
    starts = np.flatnonzero(is_start)
    return Ragged(data, np.append(starts, len(data))).to_strings(), np.searchsorted(
        starts, offsets
    )
