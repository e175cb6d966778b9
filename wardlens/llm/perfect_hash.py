"""Minimal perfect hashing of 128-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level is a bit array with two bits per remaining key. A key that hashes to a position without a collision sets
that bit, and colliding keys move to the next level. A key's slot is its rank, the number of set bits before its own.
This maps n keys to slots 0 to n - 1 using about 3.3 bits per key, without storing the keys themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wardlens.llm.ragged import lengths_to_offsets
from wardlens.llm.words import mix64

_WORD_BITS = 64


def _hash_positions(
    keys: np.ndarray, level: int, sizes: np.ndarray | np.uint64
) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % sizes).view(
        np.int64
    )


def build_levels(keys: np.ndarray) -> list[bytes]:
    """Build the bit array levels for one shard from distinct keys, given as rows of two unsigned 64-bit halves."""
    levels = []
    while len(keys):
        size = -(-2 * len(keys) // _WORD_BITS) * _WORD_BITS
        positions = _hash_positions(keys, len(levels), np.uint64(size))
        has_single_key = np.bincount(positions, minlength=size) == 1
        levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
        keys = keys[~has_single_key[positions]]
    return levels


class PerfectHash:
    """Minimal perfect hash function for one shard, with vectorized key lookup."""

    def __init__(self, levels: Sequence[bytes]) -> None:
        self._sizes = np.array([8 * len(level) for level in levels], np.uint64)
        self._words = np.frombuffer(b"".join(levels), "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self._sizes), self._sizes)
        ):
            word, bit = np.divmod(
                start + _hash_positions(keys[pending], level, size), _WORD_BITS
            )
            mask = np.uint64(1) << bit.view(np.uint64)
            is_set = self._words[word] & mask != 0
            slots[pending[is_set]] = (
                self._set_before[word] + np.bitwise_count(self._words[word] & mask - 1)
            )[is_set]
            pending = pending[~is_set]
        return slots
