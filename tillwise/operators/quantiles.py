"""Exact order statistics computed without gathering a column into one task.

Spark's exact ``percentile`` merges every distinct value of a global group in a
single task, which does not survive a high-cardinality column at scale. Here the
value at a rank is found by narrowing. Doubles sort like the integers that their
bits make, once those of negative numbers are turned over. Each pass cuts the range of integers
that holds the rank into up to 2,048 equal bins, counts the values of each, and goes on with the smallest and largest
one of the bin that the rank falls into. Two or three passes mostly do, and six always, whatever the
values and however many are equal. No value but those two leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BIN_BITS = 11
_TOP = np.uint64(1 << 63)


def _sortable(values: np.ndarray) -> np.ndarray:
    """Integers in the order of the doubles; zeros are equal, and every NaN is the largest value."""
    values = np.where(np.isnan(values), np.nan, values + 0.0)
    bits = values.view(np.uint64)
    return np.where(bits & _TOP, ~bits, bits | _TOP)


def _double(key: int) -> float:
    """The double that a sortable integer stands for."""
    key = np.array([key], np.uint64)
    return float(np.where(key & _TOP, key ^ _TOP, ~key).view(np.float64)[0])


def _linear_ranks(p: float, n: int) -> list[int]:
    pos = p * (n - 1)
    return sorted({math.floor(pos), math.ceil(pos)})


def _averaged_ranks(p: float, n: int) -> list[int]:
    j = n * p
    if abs(j - round(j)) < 1e-9:
        j = int(round(j))
        return sorted({max(j - 1, 0), min(j, n - 1)})
    return [min(math.ceil(j) - 1, n - 1)]


def _rank_value(values: dict[int, float], p: float, n: int, method: str) -> float:
    if method == "linear":
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return values[lo] + (pos - lo) * (values[hi] - values[lo])
    j = n * p
    if abs(j - round(j)) < 1e-9:
        j = int(round(j))
        a, b = max(j - 1, 0), min(j, n - 1)
        return (values[a] + values[b]) / 2.0
    return values[min(math.ceil(j) - 1, n - 1)]


def _binned(data: DataFrame, ranges: dict[str, list[tuple[int, int]]]) -> dict[tuple[str, tuple[int, int]], list[tuple[int, int, int]]]:
    """For each range of a column: its bins that hold values, in order, as smallest value, largest value and count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = 1 << _BIN_BITS
        totals = {(c, r): (np.full(shape, 2**64 - 1, np.uint64), np.zeros(shape, np.uint64), np.zeros(shape, np.int64))
                  for c, of in ranges.items() for r in of}
        for batch in batches:
            for c, of in ranges.items():
                keys = np.sort(_sortable(batch.column(c).drop_null().to_numpy()))
                for low, high in of:
                    inside = keys[np.searchsorted(keys, np.uint64(low)):np.searchsorted(keys, np.uint64(high), "right")]
                    bins = (inside - np.uint64(low)) >> np.uint64(max((high - low).bit_length() - _BIN_BITS, 0))
                    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(2**64 - 1)) != 0)
                    last, at = np.append(first[1:], len(inside)) if len(first) else first, bins[first].astype(np.int64)
                    smallest, largest, n = totals[c, (low, high)]
                    smallest[at] = np.minimum(smallest[at], inside[first])
                    largest[at] = np.maximum(largest[at], inside[last - 1])
                    n[at] += last - first
        # Unsigned integers travel as signed ones with their top bit turned over, which keeps their order.
        rows = [(c, i, b, int((smallest[b] ^ _TOP).view(np.int64)), int((largest[b] ^ _TOP).view(np.int64)), int(n[b]))
                for c, of in ranges.items() for i, r in enumerate(of) for smallest, largest, n in [totals[c, r]]
                for b in np.flatnonzero(n).tolist()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["name", "range", "bin", "low", "high", "n"])

    found: dict[tuple[str, tuple[int, int]], list[tuple[int, int, int]]] = {}
    for r in data.mapInArrow(count, "name string, range long, bin long, low long, high long, n long").groupBy("name", "range", "bin").agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).collect():
        found.setdefault((r["name"], ranges[r["name"]][r["range"]]), []).append((r["low"] + 2**63, r["high"] + 2**63, r["n"]))
    return {key: sorted(bins) for key, bins in found.items()}


def values_at_ranks(df: DataFrame, ranks: dict[str, list[int] | Callable[[int], Iterable[int]]]
                    ) -> tuple[dict[str, dict], dict[str, dict[int, float]]]:
    """Exact values at 0-based ascending ranks of numeric columns (nulls ignored).

    ``ranks`` maps a column to the ranks wanted, or to a function that returns them for a number of values; a
    negative rank means ``n + rank``. Returns per-column ``count``, ``min``
    and ``max`` and the values found. The work grows with the number of ranks, so ask for a few.
    """
    cols = list(ranks)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if not df.is_cached:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = data.agg(*[e for c in cols for e in (
            F.count(c).alias(f"n_{c}"), F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))]).first()
        stats = {c: {"count": row[f"n_{c}"], "min": row[f"min_{c}"], "max": row[f"max_{c}"]} for c in cols}
        # Per column and rank: the range that holds it, and its rank among the values of that range.
        state = {}
        for c in cols:
            n = stats[c]["count"]
            if n:
                whole = tuple(_sortable(np.array([stats[c]["min"], stats[c]["max"]])).tolist())
                for r in ranks[c](n) if callable(ranks[c]) else ranks[c]:
                    state[c, r % n] = whole, r % n
        while open_ := {key: of for key, of in state.items() if of[0][0] < of[0][1]}:
            ranges: dict[str, list] = {}
            for (c, _), (of, _) in open_.items():
                if of not in ranges.setdefault(c, []):
                    ranges[c].append(of)
            bins = _binned(data, ranges)
            for (c, rank), (of, left) in open_.items():
                for low, high, n in bins[c, of]:
                    if left < n:
                        state[c, rank] = (low, high), left
                        break
                    left -= n
        found: dict[str, dict[int, float]] = {c: {} for c in cols}
        for (c, rank), ((low, _), _) in state.items():
            found[c][rank] = _double(low)
        return stats, found
    finally:
        if not df.is_cached:
            data.unpersist()


def quantiles(df: DataFrame, cols: list[str], probs: list[float], method: str = "linear") -> dict[str, dict]:
    """Exact quantiles of numeric columns over their non-null values.

    ``method='linear'`` interpolates at position ``p * (n - 1)`` of the sorted
    values; ``method='averaged'`` takes ``x_ceil(np)``, or the mean of ``x_np``
    and ``x_(np+1)`` when ``np`` is whole. Returns per column ``count``, ``min``,
    ``max`` and ``q`` (probability -> value, or None when there are no values).
    """
    if method not in ("linear", "averaged"):
        raise ValueError(f"unknown quantile method {method!r}")
    rule = _linear_ranks if method == "linear" else _averaged_ranks
    stats, found = values_at_ranks(df, {c: lambda n: {r for p in probs for r in rule(p, n)} for c in cols})
    out = {}
    for c in cols:
        n = stats[c]["count"]
        q = {p: (_rank_value(found[c], p, n, method) if n else None) for p in probs}
        out[c] = {**stats[c], "q": q}
    return out
