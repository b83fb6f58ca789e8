"""A bidirectional gated recurrent network over bytes, in numpy.

One network reads a window of bytes from the left, one from the right; both
states at a place give the chances of each class there.  Windows of equal
length are read side by side: a state is a matrix of cells x windows, so each
step is a few operations on long rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Values of a byte.
CODES = 256


def _read(inputs: np.ndarray, recurrent: np.ndarray, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The states after each step: ``codes`` is steps x windows, the result steps x cells x windows.

    The three parts of ``inputs`` and ``recurrent`` decide what to keep, what to
    reset, and the new state.  ``trace`` takes what the way back needs.
    """
    cells = recurrent.shape[1]
    states = np.empty((codes.shape[0], cells, codes.shape[1]), inputs.dtype)
    state = np.zeros(states.shape[1:], inputs.dtype)
    for step, now in enumerate(codes):
        given, past = np.take(inputs, now, axis=1), recurrent @ state
        gates = given[: 2 * cells]
        gates += past[: 2 * cells]
        gates *= 0.5  # the logistic function by the faster tanh
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        keep, reset, fresh = gates[:cells], gates[cells:], given[2 * cells :]
        fresh += reset * past[2 * cells :]
        np.tanh(fresh, out=fresh)
        if trace is not None:
            trace.append((state, keep, reset, fresh, past[2 * cells :]))
        following = np.subtract(state, fresh, out=states[step])
        following *= keep
        following += fresh
        state = following
    return states


def _back(recurrent: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss by what each step was given, and by ``recurrent``, from those by the states."""
    steps, cells, windows = slopes.shape
    given = np.empty((steps, 3 * cells, windows), slopes.dtype)
    weights = np.zeros_like(recurrent)
    later = np.zeros_like(slopes[0])
    for step in range(steps - 1, -1, -1):
        state, keep, reset, fresh, past = trace[step]
        slope = slopes[step] + later
        candidate = slope * (1 - keep) * (1 - fresh * fresh)
        own = given[step]
        own[:cells] = slope * (state - fresh) * keep * (1 - keep)
        own[cells : 2 * cells] = candidate * past * reset * (1 - reset)
        own[2 * cells :] = candidate
        through = np.concatenate([own[: 2 * cells], candidate * reset])
        weights += through @ state.T
        later = slope * keep + recurrent.T @ through
    return given, weights


@dataclass
class ByteLabeller:
    """Weights of both directions (``inputs``: 3 cells x codes, ``recurrent``: 3 cells x cells) and of the ``output``."""

    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    constant: np.ndarray

    @classmethod
    def fresh(cls, cells: int, classes: int, seed: int = 1, kind: type = np.float32) -> ByteLabeller:
        """A network with random weights."""
        random = np.random.default_rng(seed)
        return cls(
            [random.normal(0, 0.3, (3 * cells, CODES)).astype(kind) for _ in range(2)],
            [random.normal(0, cells**-0.5, (3 * cells, cells)).astype(kind) for _ in range(2)],
            random.normal(0, cells**-0.5, (classes, 2 * cells)).astype(kind),
            np.zeros((classes, 1), kind),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, self.output, self.constant]

    def _chances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cells = self.recurrent[0].shape[1]
        margins = self.output[:, :cells] @ left
        margins += self.output[:, cells:] @ right[::-1]
        margins += self.constant
        margins -= margins.max(axis=1, keepdims=True)
        np.exp(margins, out=margins)
        margins /= margins.sum(axis=1, keepdims=True)
        return margins

    def label(self, codes: np.ndarray) -> np.ndarray:
        """The chance of each class at each place: ``codes`` is steps x windows, the result steps x classes x windows."""
        left = _read(self.inputs[0], self.recurrent[0], codes)
        return self._chances(left, _read(self.inputs[1], self.recurrent[1], codes[::-1]))

    def slopes(self, codes: np.ndarray, counted: np.ndarray, classes: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean log loss over the places that are ``counted`` (steps x windows), and its slopes by all weights.

        ``classes`` holds the right class of each window.
        """
        traces: list[list] = [[], []]
        left = _read(self.inputs[0], self.recurrent[0], codes, traces[0])
        right = _read(self.inputs[1], self.recurrent[1], codes[::-1], traces[1])
        chances = self._chances(left, right)
        windows = np.arange(codes.shape[1])
        share = (counted / counted.sum()).astype(chances.dtype)
        loss = -float((np.log(chances[:, classes, windows] + 1e-12) * share).sum())
        chances[:, classes, windows] -= 1
        chances *= share[:, None, :]
        cells = left.shape[1]
        output = np.concatenate([np.tensordot(chances, states, ([0, 2], [0, 2])) for states in (left, right[::-1])], axis=1)
        inputs, recurrent = [], []
        for k, order in enumerate((1, -1)):
            given, own = _back(self.recurrent[k], traces[k], (self.output[:, k * cells : (k + 1) * cells].T @ chances)[::order])
            each = codes[::order].ravel()
            hot = np.zeros((len(each), CODES), given.dtype)
            hot[np.arange(len(each)), each] = 1
            inputs.append(given.transpose(1, 0, 2).reshape(3 * cells, -1) @ hot)
            recurrent.append(own)
        return loss, [*inputs, *recurrent, output, chances.sum(axis=(0, 2))[:, None]]

    def train(self, windows: np.ndarray, lengths: np.ndarray, classes: np.ndarray, steps: int, batch: int = 128, rate: float = 0.01, seed: int = 2) -> None:
        """Learn from ``windows`` (windows x places, of which the first ``lengths`` count) by backpropagation through time."""
        random = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            codes = windows[chosen].T
            _, slopes = self.slopes(codes, np.arange(len(codes))[:, None] < lengths[chosen], classes[chosen])
            norm = float(np.sqrt(sum((s * s).sum() for s in slopes)))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))  # even at first, then down to nothing
            for w, m, v, slope in zip(self.weights, mean, square, slopes, strict=True):
                slope = slope * min(1.0, 1 / (norm + 1e-12))
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
