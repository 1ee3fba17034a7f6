"""A small sequence tagger in numpy: a bidirectional LSTM over characters, with CRF transitions."""

from __future__ import annotations

import numpy as np

HIDDEN = 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(x: np.ndarray, p: dict, d: int) -> tuple[np.ndarray, list]:
    """States of one direction over character classes ``x`` (steps, rows)."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    states, kept = np.empty((*x.shape, HIDDEN)), [None] * len(x)
    given = p[f"in{d}"][x] + p[f"bias{d}"]
    for t in range(len(x)) if d == 0 else reversed(range(len(x))):
        gates = given[t] + h @ p[f"back{d}"]
        opened, new = _sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
        i, f, o = np.split(opened, 3, 1)
        before, c = c, f * c + i * new
        squashed = np.tanh(c)
        kept[t] = (h, before, i, f, o, new, squashed)
        states[t] = h = o * squashed
    return states, kept


def _lstm_slopes(x: np.ndarray, p: dict, d: int, kept: list, slope: np.ndarray, out: dict) -> None:
    dh = dc = np.zeros((x.shape[1], HIDDEN))
    gates = np.empty((*x.shape, 4 * HIDDEN))
    out[f"back{d}"] = np.zeros_like(p[f"back{d}"])
    for t in reversed(range(len(x))) if d == 0 else range(len(x)):
        h, before, i, f, o, new, squashed = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        gates[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                   dc * i * (1 - new ** 2)], 1)
        out[f"back{d}"] += h.T @ gates[t]
        dh, dc = gates[t] @ p[f"back{d}"].T, dc * f
    out[f"bias{d}"] = gates.sum((0, 1))
    out[f"in{d}"] = np.zeros_like(p[f"in{d}"])
    np.add.at(out[f"in{d}"], x.reshape(-1), gates.reshape(-1, 4 * HIDDEN))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _paths(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log sums over all tag paths: up to each step, after it, and in total."""
    ahead, after = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, len(scores)):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in reversed(range(len(scores) - 1)):
        after[t] = _log_sum(moves + (scores[t + 1] + after[t + 1])[:, None, :], 2)
    return ahead, after, _log_sum(ahead[-1], 1)


class Tagger:
    def __init__(self, classes: int, tags: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.p = {"moves": np.zeros((tags, tags)), "out": draw.normal(0, 0.3, (2 * HIDDEN, tags)), "bias": np.zeros(tags)}
        for d in (0, 1):
            self.p |= {f"in{d}": draw.normal(0, 0.5, (classes, 4 * HIDDEN)),
                       f"back{d}": draw.normal(0, 0.3, (HIDDEN, 4 * HIDDEN)), f"bias{d}": np.zeros(4 * HIDDEN)}

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        runs = [_lstm(x, self.p, d) for d in (0, 1)]
        states = np.concatenate([r[0] for r in runs], 2)
        return states @ self.p["out"] + self.p["bias"], states, [r[1] for r in runs]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """(steps, rows, tags): how likely each tag is at each place, over all paths."""
        scores = self._scores(x)[0]
        ahead, after, total = _paths(scores, self.p["moves"])
        return np.exp(ahead + after - total[:, None])

    def _slopes(self, x: np.ndarray, tags: np.ndarray) -> dict:
        scores, states, kept = self._scores(x)
        moves, out = self.p["moves"], {}
        ahead, after, total = _paths(scores, moves)
        wrong = np.exp(ahead + after - total[:, None])
        np.put_along_axis(wrong, tags[:, :, None], np.take_along_axis(wrong, tags[:, :, None], 2) - 1, 2)
        pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + after[1:])[:, :, None, :] - total[:, None, None]
        out["moves"] = np.exp(pairs).sum((0, 1))
        np.subtract.at(out["moves"], (tags[:-1].reshape(-1), tags[1:].reshape(-1)), 1)
        out["out"] = np.einsum("tbh,tbk->hk", states, wrong)
        out["bias"] = wrong.sum((0, 1))
        slope = wrong @ self.p["out"].T
        for d in (0, 1):
            _lstm_slopes(x, self.p, d, kept[d], slope[:, :, d * HIDDEN:(d + 1) * HIDDEN], out)
        return {k: v / x.shape[1] for k, v in out.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, turns: int, rows: int = 48, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Adam on random batches of labelled windows (steps, rows)."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for turn in range(1, turns + 1):
            some = draw.integers(0, x.shape[1], rows)
            step = rate * min(1.0, 2 * (1 - turn / (turns + 1)))
            for k, g in self._slopes(x[:, some], tags[:, some]).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] = self.p[k] - step * (mean[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-6)
        return self
