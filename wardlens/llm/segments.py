"""Run bidirectional RNN inference over full texts in batches of segments.

A recurrence is sequential, but a trained network's dependence on earlier state decays quickly. The texts are
therefore concatenated and split into segments that run in parallel, each initialized with an estimate of its
neighbour's final hidden state. Segments with a wrong estimate are rerun from the corrected state until the states
match at every boundary. The result equals a single pass over each text, regardless of segment size; the rate of
decay affects only the run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from wardlens.llm.gru import PAD, ByteGru
from wardlens.llm.ragged import Ragged, concat_ranges

SEGMENT_BYTES = 2048
# Absolute tolerance for rounding error when comparing hidden states, whose values lie between -1 and 1.
TOLERANCE = 1e-5

_BATCH_SIZE = 256
_WARMUP_BYTES = 128
# After this many passes, a segment waits for its neighbour's state to converge instead of rerunning speculatively.
_EAGER_PASSES = 3


def pooled_probabilities(
    network: ByteGru, texts: Ragged, segment_bytes: int = SEGMENT_BYTES
) -> np.ndarray:
    """Return probabilities mean-pooled over all positions, with shape (texts, labels). Texts must be non-empty."""
    stream = np.insert(texts.values.astype(np.int16), texts.offsets[1:], PAD)
    segment_size = min(segment_bytes, len(stream))
    segments = np.pad(
        stream, (0, -len(stream) % segment_size), constant_values=PAD
    ).reshape(-1, segment_size)

    # A span is the part of one text that falls within one segment.
    text_starts = texts.starts + np.arange(len(texts))
    segment_offsets = np.arange(len(segments) + 1) * segment_size
    span_starts = np.union1d(text_starts, segment_offsets[:-1])
    spans = Ragged(
        span_starts % segment_size, np.searchsorted(span_starts, segment_offsets)
    )
    span_sums = np.zeros((len(span_starts), len(network.bias)))
    for segment_ids, position_probs in _run_passes(network, segments):
        position_probs *= (segments[segment_ids].T != PAD)[:, None]
        batch_spans = spans.take(segment_ids)
        boundaries = batch_spans.values + np.repeat(
            np.arange(len(segment_ids)) * segment_size, batch_spans.lengths
        )
        label_probs = position_probs.transpose(1, 2, 0).reshape(len(network.bias), -1)
        span_sums[concat_ranges(spans.starts[segment_ids], batch_spans.lengths)] = (
            np.add.reduceat(label_probs, boundaries, axis=1).T
        )
    text_sums = np.add.reduceat(span_sums, np.searchsorted(span_starts, text_starts))
    return text_sums / text_sums.sum(axis=1, keepdims=True)


def _run_passes(
    network: ByteGru, segments: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield segment IDs and their probabilities until convergence. Only the last result for a segment is final."""
    estimates = (
        network.state_after_last(_WARMUP_BYTES, segments[segment_ids].T)
        for segment_ids in _split_into_batches(np.arange(len(segments)))
    )
    output_states = np.concatenate(list(estimates), axis=1)
    input_states = _shift_states(output_states)
    is_stale = np.ones(output_states.shape[:2], bool)
    for n_passes in count(1):
        for segment_ids in _split_into_batches(np.flatnonzero(is_stale.any(axis=0))):
            position_probs, state = network.resume(
                segments[segment_ids].T, input_states.take(segment_ids, axis=1)
            )
            output_states[:, segment_ids] = np.where(
                is_stale[:, segment_ids, None], state, output_states[:, segment_ids]
            )
            yield segment_ids, position_probs
        new_input_states = _shift_states(output_states)
        is_stale = np.abs(new_input_states - input_states).max(axis=2) > TOLERANCE
        if n_passes >= _EAGER_PASSES:
            is_stale &= ~_shift_states(is_stale)
        if not is_stale.any():
            return
        input_states[is_stale] = new_input_states[is_stale]


def _shift_states(states: np.ndarray) -> np.ndarray:
    """Shift states to the next segment in each direction, filling that direction's first segment with zeros."""
    shifted = np.zeros_like(states)
    shifted[0, 1:], shifted[1, :-1] = states[0, :-1], states[1, 1:]
    return shifted


def _split_into_batches(segment_ids: np.ndarray) -> list[np.ndarray]:
    return np.array_split(segment_ids, -(-len(segment_ids) // _BATCH_SIZE))
