"""Linear-chain conditional random field with two labels, over many short sequences at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def padded(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of consecutive values, one row per sequence, filled up with zeros; `ends` starts with 0."""
    lengths = np.diff(ends)
    out = np.zeros((len(lengths), int(lengths.max(initial=1))) + values.shape[1:])
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


@dataclass
class ChainModel:
    """Weights of the features for label 1, and scores of the four label pairs."""

    weights: np.ndarray
    pairs: np.ndarray

    def _passes(self, features: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marginals of label 1, expected counts of label pairs, and the mask of real positions."""
        lengths = np.diff(ends)
        one = padded(1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30))), ends)
        emitted = np.stack([1 - one, one], axis=-1)
        move = np.exp(self.pairs - self.pairs.max())
        steps = emitted.shape[1]
        ahead, behind = np.empty_like(emitted), np.ones_like(emitted)
        ahead[:, 0] = emitted[:, 0]
        for t in range(1, steps):
            now = (ahead[:, t - 1] @ move) * emitted[:, t]
            ahead[:, t] = now / (now[:, :1] + now[:, 1:])
        for t in range(steps - 2, -1, -1):
            now = (emitted[:, t + 1] * behind[:, t + 1]) @ move.T
            behind[:, t] = np.where((t + 1 < lengths)[:, None], now / (now[:, :1] + now[:, 1:]), 1.0)
        real = np.arange(steps) < lengths[:, None]
        both = ahead * behind
        marginal = both[..., 1] / both.sum(axis=-1)
        joint = ahead[:, :-1, :, None] * move * (emitted * behind)[:, 1:, None, :]
        joint = (joint / joint.sum(axis=(2, 3), keepdims=True))[real[:, 1:]]
        return marginal, joint.sum(axis=0), real

    def marginals(self, features: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of label 1 at each position. Sequences of similar length are worked through together."""
        lengths, out = np.diff(ends), np.zeros(len(features))
        order = np.argsort(lengths, kind="stable")
        for group in np.array_split(order, np.flatnonzero(np.diff(np.frexp(lengths[order].astype(float))[1])) + 1):
            if len(group) and lengths[group[-1]]:
                at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in group])
                marginal, _, real = self._passes(features[at], np.concatenate([[0], np.cumsum(lengths[group])]))
                out[at] = marginal[real]
        return out


def fit_chain(features: np.ndarray, labels: np.ndarray, ends: np.ndarray, rounds: int = 100, penalty: float = 1e-3,
              rate: float = 0.1, longest: int = 24) -> ChainModel:
    """Maximise the penalised likelihood of the labels by Adam steps over all sequences.

    Longer sequences are cut into pieces of `longest` positions for fitting.
    """
    ends = np.unique(np.concatenate([ends, *(np.arange(a, b, longest) for a, b in zip(ends[:-1], ends[1:], strict=True))]))
    model = ChainModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    inner = np.ones(len(labels), bool)
    inner[ends[:-1][ends[:-1] < len(labels)]] = False
    later = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[later - 1].astype(int), labels[later].astype(int)), 1)
    first = second = np.zeros(features.shape[1] + 4)
    for turn in range(1, rounds + 1):
        marginal, joint, real = model._passes(features, ends)
        slope = np.concatenate([features.T @ (labels - marginal[real]), (seen - joint).ravel()]) / max(1, len(labels))
        slope -= penalty * np.concatenate([model.weights, model.pairs.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        step = rate * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-9)
        model.weights = model.weights + step[:-4]
        model.pairs = model.pairs + step[-4:].reshape(2, 2)
    return model


def fit_scale(values: np.ndarray, labels: np.ndarray, rounds: int = 60) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns a value into the probability of label 1."""
    inputs, weights = np.stack([values, np.ones(len(values))], axis=1), np.zeros(2)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.05 * np.eye(2)
        weights += np.linalg.solve(bend, inputs.T @ (labels - chance) - 0.05 * weights)
    return float(weights[0]), float(weights[1])


def scaled(values: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scale[0] * values + scale[1], -30, 30)))
