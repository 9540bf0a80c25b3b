"""Bidirectional gated recurrent layers in numpy, trained by backpropagation through time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x *= np.float32(0.5)
    x += np.float32(0.5)
    return x


@dataclass
class Trace:
    """What the backward pass needs of each step."""

    update: list[np.ndarray]
    reset: list[np.ndarray]
    candidate: list[np.ndarray]
    carried: list[np.ndarray]


def run_gru(inputs, weights: np.ndarray, steps: int, trace: Trace | None = None) -> list[np.ndarray]:
    """States (units, batch) of a gated recurrent layer after each step.

    inputs(t) gives the projected inputs of step t, (3 * units, batch): those of the update
    gate, the reset gate and the candidate. weights (3 * units, units) are the recurrent
    ones. Units come first so that each gate is one contiguous block."""
    units = weights.shape[1]
    states, state = [], None
    for t in range(steps):
        x = inputs(t)
        if state is None:
            state = np.zeros((units, x.shape[1]), np.float32)
        own = weights @ state
        gates = _sigmoid(x[: 2 * units] + own[: 2 * units])
        update, reset = gates[:units], gates[units:]
        candidate = own[2 * units :] * reset
        candidate += x[2 * units :]
        np.tanh(candidate, out=candidate)
        if trace:
            trace.update.append(update)
            trace.reset.append(reset)
            trace.candidate.append(candidate)
            trace.carried.append(own[2 * units :])
        state = (state - candidate) * update + candidate
        states.append(state)
    return states


def gru_gradients(states: list[np.ndarray], trace: Trace, weights: np.ndarray,
                  above: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of the projected inputs of each step and of the recurrent weights, from
    the gradients `above` of the states."""
    units = weights.shape[1]
    projected: list[np.ndarray] = [None] * len(states)
    total, later = np.zeros_like(weights), np.zeros_like(states[0])
    for t in range(len(states) - 1, -1, -1):
        before = states[t - 1] if t else np.zeros_like(states[0])
        update, reset, candidate = trace.update[t], trace.reset[t], trace.candidate[t]
        later = later + above[t]
        inner = later * (1 - update) * (1 - candidate**2)
        own = np.concatenate([later * (before - candidate) * update * (1 - update),
                              inner * trace.carried[t] * reset * (1 - reset), inner * reset])
        projected[t] = own.copy()
        projected[t][2 * units :] = inner
        total += own @ before.T
        later = later * update + weights.T @ own
    return projected, total


class Adam:
    """Adam updates of a dict of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        size = np.sqrt(sum(float((g**2).sum()) for g in gradients.values()))
        for k, g in gradients.items():
            g = g * np.float32(min(1.0, 5.0 / (size + 1e-9)))
            self.mean[k] += np.float32(0.1) * (g - self.mean[k])
            self.square[k] += np.float32(0.01) * (g * g - self.square[k])
            rate = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.weights[k] -= np.float32(rate) * self.mean[k] / (np.sqrt(self.square[k]) + np.float32(1e-7))
