"""A small long short-term memory network: its prediction and its gradient, inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickflow.models.descent import sigmoid


@dataclass(frozen=True)
class Network:
    """The network's shape. Its parameters are one flat vector, so that they can be averaged.

    Sequences are arrays of steps by examples by inputs.
    """

    inputs: int
    cells: int

    def initial(self, seed: int) -> np.ndarray:
        """Random parameters to start from."""
        fan_in = self.inputs + self.cells + 1
        size = fan_in * 4 * self.cells + self.cells + 1
        return np.random.default_rng(seed).normal(0, fan_in**-0.5, size)

    def predict(self, parameters: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each example."""
        return self._forward(parameters, sequences)[0]

    def gradient(
        self, parameters: np.ndarray, sequences: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """The gradient of the mean log loss, by back-propagation through time."""
        gate_weights, readout = self._unpack(parameters)
        chance, output, steps = self._forward(parameters, sequences)
        error = (chance - labels) / len(labels)

        d_gates = np.zeros_like(gate_weights)
        d_output = np.outer(error, readout[:-1])
        d_memory = 0.0
        for seen, memory_before, take, keep, show, news, squashed in reversed(steps):
            d_memory = d_memory + d_output * show * (1 - squashed * squashed)
            d_sums = np.hstack(
                [
                    d_memory * news * take * (1 - take),
                    d_memory * memory_before * keep * (1 - keep),
                    d_output * squashed * show * (1 - show),
                    d_memory * take * (1 - news * news),
                ]
            )
            d_gates += seen.T @ d_sums
            d_output = d_sums @ gate_weights[self.inputs : -1].T
            d_memory = d_memory * keep
        return np.concatenate([d_gates.ravel(), error @ output, [error.sum()]])

    def _unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gate_weights, readout = np.split(parameters, [-self.cells - 1])
        return gate_weights.reshape(-1, 4 * self.cells), readout

    def _forward(self, parameters: np.ndarray, sequences: np.ndarray) -> tuple:
        gate_weights, readout = self._unpack(parameters)
        output = memory = np.zeros((sequences.shape[1], self.cells), parameters.dtype)
        ones = np.ones_like(output[:, :1])
        steps = []
        for step in sequences:
            seen = np.hstack([step, output, ones])
            sums = (
                (seen @ gate_weights).reshape(-1, 4, self.cells).swapaxes(0, 1).copy()
            )
            (take, keep, show), news = sigmoid(sums[:3]), np.tanh(sums[3])
            memory_before = memory
            memory = keep * memory + take * news
            squashed = np.tanh(memory)
            output = show * squashed
            steps.append((seen, memory_before, take, keep, show, news, squashed))
        return sigmoid(output @ readout[:-1] + readout[-1]), output, steps
