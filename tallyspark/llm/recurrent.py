"""A gated recurrent layer in numpy, forward and backward, and the optimiser that trains it."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run(inputs: np.ndarray, weights: np.ndarray, state: np.ndarray, keep=None, trace: list | None = None):
    """States after each step, for inputs (steps, rows, 3 * size) already projected to the gates.

    ``keep`` (steps, rows) is 0 where a row starts anew. ``trace`` collects what ``back`` needs.
    """
    size = state.shape[1]
    states = np.empty((*inputs.shape[:2], size), inputs.dtype)
    for t, x in enumerate(inputs):
        if keep is not None:
            state = state * keep[t][:, None]
        recurrent = state @ weights
        gates = sigmoid(x[:, : 2 * size] + recurrent[:, : 2 * size])
        reset, update = gates[:, :size], gates[:, size:]
        fresh = np.tanh(x[:, 2 * size :] + reset * recurrent[:, 2 * size :])
        if trace is not None:
            trace.append((state, reset, update, fresh, recurrent[:, 2 * size :]))
        state = fresh + update * (state - fresh)
        states[t] = state
    return states


def back(slopes: np.ndarray, weights: np.ndarray, trace: list, keep=None) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and the weights from those of the states."""
    d_inputs = np.empty((*slopes.shape[:2], weights.shape[1]), slopes.dtype)
    d_weights, later = np.zeros_like(weights), 0
    for t in range(len(slopes) - 1, -1, -1):
        state, reset, update, fresh, candidate = trace[t]
        slope = slopes[t] + later
        d_fresh = slope * (1 - update) * (1 - fresh**2)
        d_reset = d_fresh * candidate * reset * (1 - reset)
        d_update = slope * (state - fresh) * update * (1 - update)
        d_recurrent = np.hstack([d_reset, d_update, d_fresh * reset])
        d_inputs[t] = np.hstack([d_reset, d_update, d_fresh])
        d_weights += state.T @ d_recurrent
        later = slope * update + d_recurrent @ weights.T
        if keep is not None:
            later = later * keep[t][:, None]
    return d_inputs, d_weights


class Adam:
    """Updates parameters in place; gradients are clipped to a norm of 1."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in parameters.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        norm = np.sqrt(sum(float((g**2).sum()) for g in gradients.values()))
        for name, gradient in gradients.items():
            first, second = self.moments[name]
            gradient = gradient / max(1.0, norm)
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
            self.parameters[name] -= (scale * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
