"""A bidirectional GRU (Cho et al., 2014) for per-byte classification, implemented in NumPy.

The input is a matrix of byte values with one window per column, padded with ``PAD``. Padding has zero input
weights and the recurrence has no bias, so a zero state passes through padding unchanged: a window's labels
do not depend on the amount of trailing padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

PAD = 256
DIRECTIONS = (slice(None), slice(None, None, -1))


class StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class ByteGRU:
    """GRU weights, indexed by direction on the first axis.

    The second axis of ``inputs`` and ``recurrent`` selects the update gate, reset gate or candidate state.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        input_weights = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size))
        input_weights[:, 0] += 1.5
        input_weights[:, :, PAD] = 0
        recurrent_weights = rng.normal(
            0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        )
        output_weights = rng.normal(0, 0.1, (2, n_labels, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (input_weights, recurrent_weights, output_weights)
            )
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (position, label, window). Padded positions are zero."""
        return self._labelled(
            windows, [self._steps(windows, direction) for direction in range(2)]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate the mean per-byte cross-entropy loss through time, given one label per window."""
        steps = [list(self._steps(windows, direction)) for direction in range(2)]
        valid_mask = windows != PAD
        d_logits = self._labelled(windows, steps)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= int(valid_mask.sum())

        d_inputs, d_recurrent, d_outputs = (
            np.zeros_like(weights) for weights in self.weights
        )
        for direction, order in enumerate(DIRECTIONS):
            d_state, d_embeddings = 0, []
            for step, d_step_logits in zip(
                reversed(steps[direction]), d_logits[order][::-1]
            ):
                d_outputs[direction] += d_step_logits @ step.state
                d_state = d_state + d_step_logits.T @ self.outputs[direction]
                update_gate, reset_gate = step.gates
                d_candidate = d_state * (1 - update_gate) * (1 - step.proposal**2)
                d_preactivations = np.stack(
                    [
                        d_state * (step.before - step.proposal),
                        d_candidate * step.recalled,
                        d_candidate,
                    ]
                )
                d_preactivations[:2] *= step.gates * (1 - step.gates)
                d_embeddings.append(d_preactivations.copy())
                d_preactivations[2] *= reset_gate
                d_recurrent[direction] += step.before.T @ d_preactivations
                d_state = d_state * update_gate + (
                    d_preactivations @ self.recurrent[direction].mT
                ).sum(axis=0)
            d_inputs[direction] = _sum_gradients_by_byte(
                windows[order][::-1], np.stack(d_embeddings, axis=1)
            )
        return d_inputs, d_recurrent, d_outputs

    def _steps(self, windows: np.ndarray, direction: int) -> Iterator[StepCache]:
        input_weights = self.inputs[direction]
        recurrent_weights = self.recurrent[direction]
        state = np.zeros(
            (windows.shape[1], input_weights.shape[-1]), input_weights.dtype
        )
        for byte_values in windows[DIRECTIONS[direction]]:
            input_proj = input_weights.take(byte_values, axis=1)
            recurrent_proj = state @ recurrent_weights
            gates, candidate = input_proj[:2], input_proj[2]
            gates += recurrent_proj[:2]
            _sigmoid_in_place(gates)
            candidate += gates[1] * recurrent_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + gates[0] * (state - candidate)
            yield StepCache(prev_state, gates, recurrent_proj[2], candidate, state)

    def _labelled(self, windows: np.ndarray, steps: list) -> np.ndarray:
        logits = np.zeros(
            (len(windows), self.outputs.shape[1], windows.shape[1]), self.outputs.dtype
        )
        for direction, order in enumerate(DIRECTIONS):
            for step_logits, step in zip(logits[order], steps[direction]):
                step_logits += self.outputs[direction] @ step.state.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * (
            (windows != PAD)[:, None] / exp_logits.sum(axis=1, keepdims=True)
        )


def train(
    model: ByteGRU,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train the model in place with Adam (Kingma and Ba, 2015), decaying the learning rate to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.weights] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, n_steps + 1), batches):
        step_size = (
            learning_rate
            * min(1, 2 - 2 * step / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            model.weights,
            model.gradients(windows, labels),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _sum_gradients_by_byte(windows: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Scatter-add gradients indexed by (gate, position, window, unit) into an array indexed by (gate, byte, unit)."""
    hidden_size = gradients.shape[-1]
    flat_indices = (
        windows.astype(np.intp)[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    sums = np.stack(
        [
            np.bincount(flat_indices, gate.ravel(), (PAD + 1) * hidden_size)
            for gate in gradients
        ]
    ).reshape(3, -1, hidden_size)
    sums[:, PAD] = 0
    return sums
