"""A linear-chain conditional random field over hashed features, in numpy.

Many sequences are handled at once: they lie behind each other, and a flag marks
where each begins. The chain is cut into equal stretches whose transition
products are taken side by side, so the Python loop runs over a stretch and not
over the longest sequence.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

import numpy as np


def _steps(emission: np.ndarray, begins: np.ndarray, transition: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The matrix that leads from the states of each token's predecessor to its own.

    At the start of a sequence all rows are equal, so nothing passes from the one before.
    """
    emission = np.exp(emission - emission.max(axis=1, keepdims=True))
    steps = np.exp(transition)[None] * emission[:, None, :]
    steps[begins] = (np.exp(start) * emission[begins])[:, None, :]
    return steps


def _sweep(steps: np.ndarray, join: Callable) -> np.ndarray:
    """Scores of each token's states given all steps up to it; ``join`` is np.sum or np.max."""
    n, states = len(steps), steps.shape[1]
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(states), (rows * width - n, states, states))])
    # Stretches side by side in the last axis, which numpy runs through fastest.
    padded = np.ascontiguousarray(padded.reshape(rows, width, states, states).transpose(1, 2, 3, 0))
    whole = np.repeat(np.eye(states)[:, :, None], rows, axis=2)
    for step in padded:
        whole = join(whole[:, :, None] * step[None], axis=1)
        whole /= whole.max(axis=(0, 1))
    entry = np.empty((states, rows))
    at = np.ones(states) / states
    for r in range(rows):
        entry[:, r] = at
        at = join(at[:, None] * whole[:, :, r], axis=0)
        at /= at.max()
    out = np.empty((width, states, rows))
    for k, step in enumerate(padded):
        entry = join(entry[:, None] * step, axis=0)
        entry /= entry.max(axis=0)
        out[k] = entry
    return out.transpose(2, 0, 1).reshape(-1, states)[:n]


@dataclass
class ChainModel:
    """Weights of each feature and state, between neighbouring states, and of first states."""

    features: np.ndarray
    transition: np.ndarray
    start: np.ndarray

    def _both_ways(self, features: np.ndarray, begins: np.ndarray, join: Callable) -> tuple:
        emission = self.features[features[:, 0]].copy()
        for k in range(1, features.shape[1]):
            emission += self.features[features[:, k]]
        steps = _steps(emission, begins, self.transition, self.start)
        forward = _sweep(steps, join)
        # Backwards, each token is reached through the step of its successor.
        after = np.concatenate([steps[1:], np.ones((1, *steps.shape[1:]))])
        backward = _sweep(after[::-1].transpose(0, 2, 1), join)[::-1]
        return steps, forward, backward

    def marginals(self, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """How likely each state is for each token, by the forward-backward algorithm."""
        if not len(features):
            return np.zeros((0, len(self.start)))
        _, forward, backward = self._both_ways(features, begins, np.sum)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def decode(self, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The states of the best path (Viterbi), taken from the best scores before and after each token."""
        if not len(features):
            return np.zeros(0, dtype=np.int64)
        _, forward, backward = self._both_ways(features, begins, np.max)
        return (forward * backward).argmax(axis=1)


def fit(features: np.ndarray, begins: np.ndarray, states: np.ndarray, n_features: int, n_states: int,
        rounds: int = 20, rate: float = 0.5, decay: float = 1e-3, forbidden: np.ndarray | None = None) -> ChainModel:
    """Fit the likelihood of the labelled ``states`` by adaptive gradient steps.

    ``features`` holds feature numbers, a row per token. ``forbidden`` marks pairs
    of neighbouring states that never occur.
    """
    model = ChainModel(np.zeros((n_features, n_states)), np.zeros((n_states, n_states)), np.zeros(n_states))
    if forbidden is not None:
        model.transition[forbidden] = -30.0
    if not len(features):
        return model
    inner = np.flatnonzero(~begins)
    firsts = np.flatnonzero(begins)
    true = np.eye(n_states)[states]
    seen = [np.full_like(x, 1e-6) for x in (model.features, model.transition, model.start)]
    for _ in range(rounds):
        steps, forward, backward = model._both_ways(features, begins, np.sum)
        both = forward * backward
        error = true - both / both.sum(axis=1, keepdims=True)
        emitted = np.stack([sum(np.bincount(features[:, k], error[:, s], n_features)
                                for k in range(features.shape[1])) for s in range(n_states)], axis=1)
        pairs = forward[inner - 1][:, :, None] * steps[inner] * backward[inner][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        counted = np.bincount(states[inner - 1] * n_states + states[inner], minlength=n_states**2)
        moved = counted.reshape(n_states, n_states) - pairs.sum(axis=0)
        if forbidden is not None:
            moved[forbidden] = 0
        gradients = (emitted - decay * len(features) / n_features * model.features, moved, error[firsts].sum(axis=0))
        for weights, gradient, squares in zip((model.features, model.transition, model.start), gradients, seen):
            squares += gradient**2
            weights += rate * gradient / np.sqrt(squares)
    return model
