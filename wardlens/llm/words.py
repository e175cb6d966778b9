"""Tokenize batches of texts into words, and compute 64-bit hashes of words and shingles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Inclusive code point ranges for Latin-1 symbols and for general, CJK and full-width punctuation.
PUNCTUATION = [
    (0x0080, 0x00BF),
    (0x2000, 0x207F),
    (0x3000, 0x303F),
    (0xFF00, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
]
# Scripts written without spaces between words: Thai to Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPTS = [
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in the first chunk."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        num_extra_chunks = (lengths[long_spans] - 1) // 8
        chunk_indices = concat_ranges(np.ones_like(num_extra_chunks), num_extra_chunks)
        chunk_starts = (
            np.repeat(starts[long_spans], num_extra_chunks) + 8 * chunk_indices
        )
        chunks = (
            uint64_view[chunk_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(ends[long_spans], num_extra_chunks) - chunk_starts, 8
                )
            ]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(chunks) + chunk_indices.view(np.uint64)),
            lengths_to_offsets(num_extra_chunks)[:-1],
        )
    return hashes


def _find_character_spans(
    data: np.ndarray, code_point_ranges: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte offsets and lengths of characters in the given non-ASCII ranges. UTF-8 preserves code point order."""
    bounds = [
        chr(code).encode().ljust(4, b"\0")
        for first, last in code_point_ranges
        for code in (first, last + 1)
    ]
    uint32_view = np.ndarray(
        len(data), ">u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    starts = np.flatnonzero(data >= bounds[0][0])
    starts = starts[
        np.searchsorted(
            list(map(int.from_bytes, bounds)), uint32_view[starts], side="right"
        )
        % 2
        == 1
    ]
    return starts, 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)


@dataclass(frozen=True)
class WordHashes:
    """The ordered word hashes of each text in a batch."""

    hashes: Ragged

    @classmethod
    def between_whitespace(cls, texts: pa.Array) -> WordHashes:
        """Tokenize on ASCII whitespace, with A-Z lower-cased."""
        text = Ragged.of_bytes(pc.ascii_lower(texts))
        return cls._where(
            text, (text.values != ord(" ")) & (text.values - np.uint8(ord("\t")) >= 5)
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> WordHashes:
        """Tokenize into words, ignoring case, whitespace and punctuation.

        Words are delimited by non-alphanumeric ASCII characters and by ``PUNCTUATION``. In the
        ``UNSPACED_SCRIPTS`` every character is a separate word.
        """
        text = Ragged.of_bytes(pc.utf8_lower(texts))
        data = text.values
        word_mask = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        word_mask[concat_ranges(*_find_character_spans(data, PUNCTUATION))] = False
        starts, lengths = _find_character_spans(data, UNSPACED_SCRIPTS)
        return cls._where(text, word_mask, starts, starts + lengths)

    @classmethod
    def _where(
        cls, text: Ragged, word_mask: np.ndarray, *boundaries: np.ndarray
    ) -> WordHashes:
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[np.concatenate([text.offsets, *boundaries])] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(
            Ragged(
                _hash_spans(text.values, starts, ends),
                np.searchsorted(starts, text.offsets),
            )
        )

    def shingles(self, size: int) -> Ragged:
        """Hash every shingle of ``size`` words, in order. A shorter text yields one shingle, unless it has no words."""
        padded = self.hashes.padded(size - 1)
        word_counts = self.hashes.lengths
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        return Ragged(
            mix64(
                hash_shingles(padded.values, range(size))[
                    concat_ranges(padded.starts, shingle_counts)
                ]
            ),
            lengths_to_offsets(shingle_counts),
        )


def hash_shingles(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position, combine the word hashes at the given ascending ``offsets`` from it into one hash."""
    count = max(len(word_hashes) - offsets[-1], 0)
    hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        hashes += word_hashes[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
    return hashes
