"""Vectorised word and word-sequence hashes over whole Arrow string columns.

Words are the runs of non-white-space characters (white space is the space and
the control characters tab to carriage return). A column's texts lie end to end
in one buffer, so NumPy finds and hashes the words of a whole batch at once.
A sequence's hash is a polynomial in its words' hashes, so the hash of any span
comes from two prefix sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


class _Powers:
    """base ** 0, base ** 1, ... modulo 2 ** 64, extended when a longer batch comes.
    Only the base travels with a pickled copy."""

    def __init__(self, base: int):
        self.base = base
        self.known = np.ones(1, np.uint64)

    def __reduce__(self):
        return type(self), (self.base,)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            self.known = np.full(max(n, 1 << 20), self.base, np.uint64)
            self.known[0] = 1
            np.multiply.accumulate(self.known, out=self.known)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 1 << 64))


class SpanHasher:
    """Hashes of any span of a sequence of 64-bit codes, from one pass over it."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * _UP.upto(n), out=self._prefix[1:])
        self._shift = _DOWN.upto(n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._prefix[end] - self._prefix[start]) * self._shift[start]
        return mix(raw + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``data``; ``codes`` are 64-bit hashes;
    the words of text i are ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words inside one text, and how many each text has."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        skipped = np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        return np.arange(counts.sum()) + skipped, counts


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins (one more entry at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Finds and hashes the words of every text; ``fold_case`` reads A-Z as a-z.
    Null texts have no words."""
    return find_words(*raw_bytes(texts), _FOLDED_CODES if fold_case else _BYTE_CODES)


def find_words(data: np.ndarray, at: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> Words:
    """The words of texts given as bytes end to end, each beginning at its place in ``at``."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[:-1] & (edge[:-1] | ~np.concatenate([[False], inside[:-2]])))
    end = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
    hashes = SpanHasher(codes[data])(start, end) if len(start) else np.zeros(0, np.uint64)
    return Words(data, start, end, hashes, np.searchsorted(start, at))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that no slice holds more than ``max_bytes`` of text, or else one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, done + max_bytes, "right")))
            yield batch.slice(at, upto - at)
            at = upto
