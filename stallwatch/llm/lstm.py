"""A bidirectional LSTM layer in NumPy for batches of variable-length sequences.

The first axis of each weight and state array is the direction. Gates are concatenated in the order
input, forget, output, candidate.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from stallwatch.llm.batches import pack_by_timestep
from stallwatch.llm.training import sigmoid


def init_lstm_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialise small random weights, with the forget gate bias set to 1."""
    return {
        "to_gates": rng.normal(0, input_size**-0.5, (2, input_size, 4 * hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
        ),
        "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)),
    }


class LstmPass:
    """A forward pass over sequences of the given ``lengths``, concatenated in ``inputs``.

    Attributes:
        outputs: The concatenated forward and backward hidden states for each sequence element.
    """

    def __init__(
        self, weights: Mapping[str, np.ndarray], inputs: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._weights = weights
        self._order, step_offsets = pack_by_timestep(lengths)
        self._steps = list(pairwise(step_offsets.tolist()))
        self._inputs = inputs[self._order]
        hidden_size = weights["recurrent"].shape[1]
        preactivations = self._inputs @ weights["to_gates"] + weights["gate_bias"]
        self._gates = preactivations.reshape(2, len(inputs), 4, hidden_size)
        self._cells, self._states = np.empty(
            (2, 2, len(inputs), hidden_size), inputs.dtype
        )

        cell = hidden = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
        for start, stop in self._steps:
            gates = self._gates[:, start:stop]
            gates += (hidden[:, : stop - start] @ weights["recurrent"]).reshape(
                gates.shape
            )
            gates[:, :, :3], gates[:, :, 3] = sigmoid(gates[:, :, :3]), np.tanh(
                gates[:, :, 3]
            )
            input_gate, forget_gate, output_gate, candidate = gates.transpose(
                2, 0, 1, 3
            )
            self._cells[:, start:stop] = cell = (
                forget_gate * cell[:, : stop - start] + input_gate * candidate
            )
            self._states[:, start:stop] = hidden = output_gate * np.tanh(cell)
        self.outputs = np.hstack(self._in_item_order(self._states))

    def backward(
        self, grad_outputs: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Backpropagate ``grad_outputs`` through time and return the input and weight gradients."""
        grad_hidden = np.stack(
            [
                grad[order]
                for grad, order in zip(np.hsplit(grad_outputs, 2), self._order)
            ]
        )
        grad_cell = np.zeros_like(grad_hidden)
        grad_gates = np.empty_like(self._gates)
        input_gate, forget_gate, output_gate, candidate = self._gates.transpose(
            2, 0, 1, 3
        )
        cell_tanh = np.tanh(self._cells)
        cell_derivatives = output_gate * (1 - cell_tanh**2)
        gate_derivatives = np.stack(
            [
                candidate * input_gate * (1 - input_gate),
                self._one_step_earlier(self._cells) * forget_gate * (1 - forget_gate),
                cell_tanh * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        grad_preactivations = grad_gates.reshape(2, grad_gates.shape[1], -1)
        recurrent_transposed = self._weights["recurrent"].mT
        for timestep, (start, stop) in reversed(list(enumerate(self._steps))):
            current = np.s_[:, start:stop]
            grad_cell[current] += grad_hidden[current] * cell_derivatives[current]
            grad_gates[current] = (
                gate_derivatives[current] * grad_cell[current][:, :, None]
            )
            grad_gates[current][:, :, 2] = (
                gate_derivatives[current][:, :, 2] * grad_hidden[current]
            )
            if timestep:
                previous_start = self._steps[timestep - 1][0]
                previous = np.s_[:, previous_start : previous_start + stop - start]
                grad_cell[previous] += grad_cell[current] * forget_gate[current]
                grad_hidden[previous] += (
                    grad_preactivations[current] @ recurrent_transposed
                )

        grad_weights = {
            "to_gates": self._inputs.mT @ grad_preactivations,
            "recurrent": self._one_step_earlier(self._states).mT @ grad_preactivations,
            "gate_bias": grad_preactivations.sum(axis=1, keepdims=True),
        }
        return (
            self._in_item_order(grad_preactivations @ self._weights["to_gates"].mT).sum(
                axis=0
            ),
            grad_weights,
        )

    def _in_item_order(self, values: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(values)
        unpacked[[[0], [1]], self._order] = values
        return unpacked

    def _one_step_earlier(self, values: np.ndarray) -> np.ndarray:
        shifted = np.zeros_like(values)
        for (previous_start, _), (start, stop) in pairwise(self._steps):
            shifted[:, start:stop] = values[
                :, previous_start : previous_start + stop - start
            ]
        return shifted
