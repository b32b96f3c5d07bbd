"""A bidirectional LSTM that labels every item of a sequence, in NumPy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _backwards(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence of a padded batch (time, sequence, value) in reverse order, padding kept last."""
    step = np.arange(len(x))[:, None]
    at = np.where(step < lengths, lengths - 1 - step, step)
    return x[at, np.arange(x.shape[1])]


class SequenceLabeller:
    """Two LSTM layers, one per direction, and a logistic output on both states."""

    def __init__(self, inputs: int, hidden: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        scale = (inputs + hidden) ** -0.5
        self.hidden = hidden
        self.weights = {f"{d}{k}": (rng.normal(0, scale, shape) if k != "b" else np.zeros(shape)).astype(np.float32)
                        for d in "fb" for k, shape in (("x", (inputs, 4 * hidden)), ("h", (hidden, 4 * hidden)), ("b", (4 * hidden,)))}
        for d in "fb":
            self.weights[f"{d}b"][hidden:2 * hidden] = 1  # remember at first
        self.weights |= {"out": rng.normal(0, 0.1, 2 * hidden).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _layer(self, d: str, x: np.ndarray):
        """States of one direction; the gates are input, forget, output and candidate."""
        w, n = self.weights, self.hidden
        time, size = x.shape[:2]
        drive = x @ w[f"{d}x"] + w[f"{d}b"]
        h = np.zeros((time + 1, size, n), np.float32)
        c = np.zeros((time + 1, size, n), np.float32)
        gates = np.empty((time, size, 4 * n), np.float32)
        for t in range(time):
            z = drive[t] + h[t] @ w[f"{d}h"]
            gates[t, :, :3 * n] = _sigmoid(z[:, :3 * n])
            gates[t, :, 3 * n:] = np.tanh(z[:, 3 * n:])
            i, f, o, g = np.split(gates[t], 4, axis=1)
            c[t + 1] = f * c[t] + i * g
            h[t + 1] = o * np.tanh(c[t + 1])
        return h, c, gates

    def _layer_gradient(self, d: str, x: np.ndarray, states, dh: np.ndarray) -> dict[str, np.ndarray]:
        h, c, gates = states
        w, n = self.weights[f"{d}h"], self.hidden
        dz = np.empty_like(gates)
        carry_h, carry_c = np.zeros_like(h[0]), np.zeros_like(h[0])
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g = np.split(gates[t], 4, axis=1)
            squashed = np.tanh(c[t + 1])
            total = dh[t] + carry_h
            dc = carry_c + total * o * (1 - squashed ** 2)
            dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c[t] * f * (1 - f), total * squashed * o * (1 - o),
                                    dc * i * (1 - g ** 2)], axis=1)
            carry_h, carry_c = dz[t] @ w.T, dc * f
        flat = dz.reshape(-1, 4 * n)
        return {f"{d}x": x.reshape(-1, x.shape[2]).T @ flat, f"{d}h": h[:-1].reshape(-1, n).T @ flat, f"{d}b": flat.sum(0)}

    def _run(self, x: np.ndarray, lengths: np.ndarray):
        forward = self._layer("f", x)
        reverse = self._layer("b", _backwards(x, lengths))
        both = np.concatenate([forward[0][1:], _backwards(reverse[0][1:], lengths)], axis=2)
        return forward, reverse, both, _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def predict(self, sequences: list[np.ndarray], cells: int = 20_000) -> list[np.ndarray]:
        """Probability of label 1 for every item; sequences of like length share a padded batch of
        about ``cells`` items."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        while order:
            size = max(1, cells // len(sequences[order[-1]]))
            part, order = order[-size:], order[:-size]
            x, lengths = _padded([sequences[i] for i in part])
            scores = self._run(x, lengths)[3]
            for k, i in enumerate(part):
                out[i] = scores[:lengths[k], k]
        return out

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, batch: int = 32,
            rate: float = 0.01, seed: int = 4) -> None:
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        by_length = np.argsort([len(s) for s in sequences], kind="stable")
        groups = [by_length[a:a + batch] for a in range(0, len(by_length), batch)]
        for _ in range(epochs):
            for g in rng.permutation(len(groups)):
                x, lengths = _padded([sequences[i] for i in groups[g]])
                y, _ = _padded([labels[i][:, None] for i in groups[g]])
                inside = np.arange(len(x))[:, None] < lengths
                forward, reverse, both, p = self._run(x, lengths)
                error = (p - y[:, :, 0]) * inside / inside.sum()
                dboth = error[:, :, None] * self.weights["out"]
                grads = {"out": np.einsum("ts,tsh->h", error, both), "bias": error.sum(keepdims=True)[0]}
                grads |= self._layer_gradient("f", x, forward, dboth[:, :, :self.hidden])
                grads |= self._layer_gradient("b", _backwards(x, lengths), reverse, _backwards(dboth[:, :, self.hidden:], lengths))
                step += 1
                for k, v in grads.items():
                    v = np.clip(v, -1, 1)
                    mean[k] += 0.1 * (v - mean[k])
                    square[k] += 0.01 * (v * v - square[k])
                    scale = rate * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
                    self.weights[k] -= (scale * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((lengths.max(), len(sequences), sequences[0].shape[1]), np.float32)
    for i, s in enumerate(sequences):
        out[:len(s), i] = s
    return out, lengths
