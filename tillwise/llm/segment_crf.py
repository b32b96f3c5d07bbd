"""A semi-Markov conditional random field over short token sequences, in NumPy.

A sequence is cut into segments. Tokens outside any entity are segments of one token; an entity
has up to ``longest`` tokens. Each segment has features of its own, as a whole, and a score per
label; dynamic programming over all cuts finds the best one, or the sum over all for learning.
"""

from __future__ import annotations

import numpy as np


class SegmentCrf:
    """Label 0 is "outside". ``spans`` arrays have the features of the segment that begins at a token and
    has 1, 2, ... tokens: (tokens, longest, features)."""

    def __init__(self, features: int, labels: int, longest: int):
        self.weights = np.zeros((features, labels))
        self.longest = longest

    def _scores(self, spans: np.ndarray) -> np.ndarray:
        n = len(spans)
        scores = spans @ self.weights
        scores[:, 1:, 0] = -np.inf
        scores[np.arange(n)[:, None] + np.arange(1, self.longest + 1) > n] = -np.inf
        return scores

    def best(self, spans: np.ndarray) -> list[tuple[int, int, int]]:
        """(first token, token after the last, label) of the entities of the best cut."""
        scores = self._scores(spans)
        labels, top = scores.argmax(2), scores.max(2)
        n = len(spans)
        total, length = np.full(n + 1, -np.inf), np.zeros(n + 1, int)
        total[0] = 0
        for end in range(1, n + 1):
            sizes = np.arange(1, min(self.longest, end) + 1)
            ways = total[end - sizes] + top[end - sizes, sizes - 1]
            length[end] = sizes[ways.argmax()]
            total[end] = ways.max()
        found, end = [], n
        while end:
            begin = end - length[end]
            if label := int(labels[begin, length[end] - 1]):
                found.append((int(begin), int(end), label))
            end = begin
        return found[::-1]

    def _expected(self, spans: np.ndarray) -> np.ndarray:
        """Probability of each segment and label over all cuts."""
        scores = self._scores(spans)
        n = len(spans)
        merged = np.logaddexp.reduce(scores, axis=2)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        for end in range(1, n + 1):
            sizes = np.arange(1, min(self.longest, end) + 1)
            ahead[end] = np.logaddexp.reduce(ahead[end - sizes] + merged[end - sizes, sizes - 1])
        for begin in range(n - 1, -1, -1):
            sizes = np.arange(1, min(self.longest, n - begin) + 1)
            behind[begin] = np.logaddexp.reduce(behind[begin + sizes] + merged[begin, sizes - 1])
        after = np.minimum(np.arange(n)[:, None] + np.arange(1, self.longest + 1), n)
        return np.exp(ahead[:n, None, None] + scores + behind[after][:, :, None] - ahead[n])

    def fit(self, sequences: list[np.ndarray], entities: list[list[tuple[int, int, int]]], epochs: int = 8,
            rate: float = 0.3, decay: float = 1e-4, seed: int = 1) -> None:
        """Raises the likelihood of the given cuts by stochastic gradient steps (scaled per weight)."""
        rng = np.random.default_rng(seed)
        square = np.full_like(self.weights, 1e-6)
        for _ in range(epochs):
            for i in rng.permutation(len(sequences)):
                spans = sequences[i]
                wanted = -self._expected(spans)
                inside = np.zeros(len(spans), bool)
                for begin, end, label in entities[i]:
                    wanted[begin, end - begin - 1, label] += 1
                    inside[begin:end] = True
                wanted[~inside, 0, 0] += 1
                step = np.tensordot(spans, wanted, ([0, 1], [0, 1])) - decay * self.weights
                square += step ** 2
                self.weights += rate * step / np.sqrt(square)
