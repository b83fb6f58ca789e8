"""Linear-chain conditional random field over tokens with categorical features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chains from the longest to the shortest, and how many of them have a token at each step."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class ChainModel:
    """``weights[feature value, tag]`` and ``moves[tag, next tag]``; values are numbered over all features."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, tokens: np.ndarray) -> np.ndarray:
        """The score of each tag for each token, without its neighbours' tags."""
        total = np.zeros((len(tokens), self.weights.shape[1]))
        for values in tokens.T:
            total += self.weights[values]
        return total

    def decode(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest tags (Viterbi) of chains that lie one after another in ``tokens``, one row of values each.

        Where tag 0 leads by more than any moves could make up for, it is part
        of the best path; only the stretches between such tokens are searched.
        """
        scores, tags = self.scores(tokens), np.zeros(len(tokens), np.int8)
        gains = (self.moves - self.moves[:, :1]).max(axis=0).clip(0) + (self.moves - self.moves[:1]).max(axis=1).clip(0)
        unsure = np.flatnonzero((scores[:, :1] - scores <= gains)[:, 1:].any(axis=1))
        if len(unsure) == 0:
            return tags
        chain = np.repeat(np.arange(len(lengths)), lengths)
        first = np.append(True, (np.diff(unsure) > 1) | (np.diff(chain[unsure]) > 0))
        last = np.append(first[1:], True)
        bounded = np.append(chain, -1)
        scores = scores[unsure]
        scores[first] += self.moves[0] * (bounded[unsure[first] - 1] == chain[unsure[first]])[:, None]
        scores[last] += self.moves[:, 0] * (bounded[unsure[last] + 1] == chain[unsure[last]])[:, None]
        tags[unsure] = self._best_paths(scores, np.diff(np.flatnonzero(first), append=len(unsure)))
        return tags

    def _best_paths(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        order, active = _steps(lengths)
        first = (np.cumsum(lengths) - lengths)[order]
        back = np.zeros(scores.shape, np.int8)
        best = scores[first]
        for step, count in enumerate(active[1:].tolist(), 1):
            ways = best[:count, :, None] + self.moves
            back[first[:count] + step] = ways.argmax(axis=1)
            best[:count] = ways.max(axis=1) + scores[first[:count] + step]
        tags = np.zeros(len(scores), np.int8)
        now = best.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            count = active[step]
            place = first[:count] + step
            tags[place] = now[:count]
            now[:count] = back[place, now[:count]] if step else now[:count]
        return tags


def train(tokens: np.ndarray, lengths: np.ndarray, tags: np.ndarray, values: int, kinds: int, steps: int = 120, rate: float = 0.2, decay: float = 1e-3) -> ChainModel:
    """Fit a model to tagged chains by the gradient of their log-likelihood (forward-backward, Adam)."""
    model = ChainModel(np.zeros((values, kinds)), np.zeros((kinds, kinds)))
    if len(lengths) == 0:
        return model
    order, active = _steps(lengths)
    first = (np.cumsum(lengths) - lengths)[order]
    linked = np.ones(len(tokens), bool)
    linked[np.cumsum(lengths) - lengths] = False
    later = np.flatnonzero(linked)
    seen_moves = np.zeros((kinds, kinds))
    np.add.at(seen_moves, (tags[later - 1], tags[later]), 1)
    memory = [(np.zeros_like(x), np.zeros_like(x)) for x in (model.weights, model.moves)]
    for turn in range(1, steps + 1):
        scores = model.scores(tokens)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for step, count in enumerate(active[1:].tolist(), 1):
            place = first[:count] + step
            ahead[place] += _log_sum(ahead[place - 1][:, :, None] + model.moves, 1)
        for step in range(len(active) - 1, 0, -1):
            place = first[: active[step]] + step
            behind[place - 1] = _log_sum(model.moves + (scores[place] + behind[place])[:, None, :], 2)
        total = _log_sum(ahead + behind, 1)[:, None]
        slope = -np.exp(ahead + behind - total)
        slope[np.arange(len(tags)), tags] += 1
        pairs = np.exp(ahead[later - 1][:, :, None] + model.moves + (scores[later] + behind[later])[:, None, :] - total[later][:, :, None])
        by_value = np.zeros_like(model.weights)
        for feature in tokens.T:
            np.add.at(by_value, feature, slope)
        for x, gradient, (mean, square) in zip((model.weights, model.moves), (by_value, seen_moves - pairs.sum(axis=0)), memory, strict=True):
            gradient = gradient / len(lengths) - decay * x
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            x += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return model
