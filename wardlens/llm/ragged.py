"""Ragged arrays: variable-length sequences stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Ragged:
        """Create a zero-copy view of the bytes of a string or binary array, which must not contain nulls."""
        binary = strings.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Ragged:
        """Create a ragged array from an Arrow list array, treating null lists as empty."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``values`` to the index of the sequence that contains it."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values of each sequence with a boolean mask."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the sequences at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> Ragged:
        """Concatenate each group of consecutive sequences.

        ``group_offsets`` holds the index of each group's first sequence, followed by the total sequence count.
        """
        return Ragged(self.values, self.offsets[group_offsets])

    def heads(self, max_length: int) -> Ragged:
        """Truncate each sequence to its first ``max_length`` values."""
        lengths = np.minimum(self.lengths, max_length)
        return Ragged(
            self.values[concat_ranges(self.starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def padded(self, pad_width: int | np.ndarray) -> Ragged:
        """Right-pad each sequence with zeros so that a sliding window cannot cross into the next one."""
        offsets = lengths_to_offsets(self.lengths + pad_width)
        values = np.zeros(offsets[-1], self.values.dtype)
        values[concat_ranges(offsets[:-1], self.lengths)] = self.values
        return Ragged(values, offsets)

    def as_sets(self) -> Ragged:
        """Sort and deduplicate each sequence."""
        values = self.values.copy()
        for start, end in zip(self.starts.tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values), bool)
        is_first_occurrence[1:] = values[1:] != values[:-1]
        is_first_occurrence[self.starts[self.lengths > 0]] = True
        return Ragged(values, self.offsets).where(is_first_occurrence)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binaries(self) -> pa.LargeBinaryArray:
        """Convert byte sequences to an Arrow binary array without copying."""
        return self.to_strings().view(pa.large_binary())

    def to_strings(self) -> pa.LargeStringArray:
        """Convert UTF-8 byte sequences to an Arrow string array without copying."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.values)
        )
