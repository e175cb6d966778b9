"""A bidirectional GRU for byte-level sequence labeling (Cho et al., 2014).

Batches are time-major, with shape (steps, batch). ``PAD`` resets the hidden state, so it serves both as padding and
as a separator between sequences packed into one column. Both directions are computed in the same array operations,
so arrays have a direction axis of size 2 before the batch axis.

The gates use hard sigmoids (Courbariaux et al., 2015) and the candidate uses softsign (Glorot and Bengio, 2010).
These need only basic arithmetic, whereas the logistic function and tanh would dominate the cost of each step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

PAD = 256

# Gates are capped below 1, and training bounds the spectral norm of the recurrent weights. Old context therefore
# decays (Miller and Hardt, 2019), so the network can track language switches and process chunks of a text in parallel.
MAX_GATE = 0.875
MAX_GAIN = 0.5

_SYMBOLS = PAD + 1
_RESET, _UPDATE, _CANDIDATE = range(3)
_PADS = [PAD, _SYMBOLS + PAD]
# A pre-activation this low saturates a gate at exactly 0.
_CLOSED_GATE_LOGIT = -1e4


@dataclass(frozen=True)
class ByteGru:
    """Byte-level GRU. ``inputs`` is (gates, directions * symbols, units); ``recurrent`` is (gates, directions, units, units)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        units: int,
        labels: int,
        random: np.random.Generator,
        dtype: type = np.float32,
    ) -> ByteGru:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(dtype)

        inputs = sample_normal(0.3, 3, 2 * _SYMBOLS, units)
        scale = 0.5 / units**0.5
        inputs[:_CANDIDATE] *= 0.5
        inputs[_RESET] += 0.5
        inputs[_UPDATE] += 0.75
        inputs[:_CANDIDATE, _PADS], inputs[_CANDIDATE, _PADS] = _CLOSED_GATE_LOGIT, 0
        return cls(
            inputs,
            sample_normal(scale, 3, 2, units, units),
            sample_normal(scale, 2, labels, units),
            sample_normal(0, labels, 1),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def clear_state(self, batch_size: int) -> np.ndarray:
        """Return a zero hidden state of shape (directions, batch, units)."""
        return np.zeros((2, batch_size, self.inputs.shape[-1]), self.inputs.dtype)

    def probabilities(
        self, symbols: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return probabilities of shape (steps, labels, batch), saving activations to ``tape`` for the backward pass."""
        return self.resume(symbols, self.clear_state(symbols.shape[1]), tape)[0]

    def resume(
        self, symbols: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run both directions from the given hidden state and return the ``probabilities`` and the final state."""
        scores, state = self._advance(_input_row_indices(symbols, symbols), state, tape)
        logits = scores[:, 0] + scores[::-1, 1] + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        exp_logits = np.exp(logits, out=logits)
        return (
            np.divide(
                exp_logits, exp_logits.sum(axis=1, keepdims=True), out=exp_logits
            ),
            state,
        )

    def state_after_last(self, steps: int, symbols: np.ndarray) -> np.ndarray:
        """Return each direction's final hidden state after processing only the last ``steps`` symbols in its order."""
        return self._advance(
            _input_row_indices(symbols[-steps:], symbols[:steps]),
            self.clear_state(symbols.shape[1]),
            None,
        )[1]

    def _advance(
        self, input_indices: np.ndarray, state: np.ndarray, tape: list | None
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.empty(
            (len(input_indices), 2, len(self.bias), input_indices.shape[-1]),
            state.dtype,
        )
        for step, step_indices in enumerate(input_indices):
            gates = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            sigmoid_gates.clip(0, MAX_GATE, out=sigmoid_gates)
            reset, update, candidate = gates
            candidate += reset * hidden_proj[_CANDIDATE]
            candidate /= np.abs(candidate) + 1
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            np.matmul(self.outputs, state.swapaxes(1, 2), out=scores[step])
            if tape is not None:
                tape.append((prev_state, gates, hidden_proj[_CANDIDATE], state))
        return scores, state

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy over all positions using backpropagation through time.

        ``labels`` has one label per batch column. The input weights for ``PAD`` are frozen and get no gradient.
        """
        tape: list = []
        is_byte = (symbols != PAD)[:, None]
        d_logits = self.probabilities(symbols, tape)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= is_byte / is_byte.sum()
        d_scores = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_gates = np.empty((len(tape), *tape[0][1].shape), d_logits.dtype)
        d_state = np.zeros_like(tape[0][0])
        for step in reversed(range(len(tape))):
            prev_state, (reset, update, candidate), hidden_proj, state = tape[step]
            d_outputs += d_scores[step] @ state
            d_state += d_scores[step].swapaxes(1, 2) @ self.outputs
            d_candidate = d_state * (1 - update) * np.square(1 - np.abs(candidate))
            d_gates[step, _RESET] = (
                d_candidate * hidden_proj * _hard_sigmoid_grad(reset)
            )
            d_gates[step, _UPDATE] = (
                d_state * (prev_state - candidate) * _hard_sigmoid_grad(update)
            )
            d_gates[step, _CANDIDATE] = d_candidate
            d_hidden_proj = d_gates[step].copy()
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        input_indices = _input_row_indices(symbols, symbols).ravel()
        d_gates_flat = d_gates.transpose(1, 4, 0, 2, 3).reshape(-1, len(input_indices))
        d_inputs = np.array(
            [np.bincount(input_indices, row, 2 * _SYMBOLS) for row in d_gates_flat]
        )
        d_inputs = d_inputs.reshape(3, -1, 2 * _SYMBOLS).swapaxes(1, 2)
        d_inputs[:, _PADS] = 0
        return [d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]]

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float,
    ) -> None:
        """Train in place with Adam (Kingma and Ba, 2015), gradient clipping and linear learning rate decay to 0."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            gradients = self.gradients(*next_batch())
            clip_divisor = max(
                np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)), 1.0
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient / clip_divisor - first_moment)
                second_moment += 0.01 * (
                    np.square(gradient / clip_divisor) - second_moment
                )
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            spectral_norms = np.linalg.norm(
                self.recurrent, 2, axis=(2, 3), keepdims=True
            )
            np.divide(
                self.recurrent,
                np.maximum(spectral_norms / MAX_GAIN, 1),
                out=self.recurrent,
            )


def _hard_sigmoid_grad(gate: np.ndarray) -> np.ndarray:
    """Return the derivative of the hard sigmoid, given its output."""
    return (gate > 0) & (gate < MAX_GATE)


def _input_row_indices(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Map each direction's symbols to row indices into ``inputs``, with shape (steps, directions, batch)."""
    return np.stack([forward, backward[::-1] + _SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def build_padded_batch(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a padded (steps, batch) matrix from byte ranges, which must all be non-empty."""
    steps = np.arange(lengths.max())[:, None]
    return np.where(
        steps < lengths, data.take(starts + steps, mode="clip"), np.intp(PAD)
    )
