"""Finds benchmark items inside documents by q-gram counting and banded alignment.

A passage that holds an item with few edits shares many q-grams with it, and all of them lie
close to one diagonal (place in the document less place in the item). Hits are counted in
overlapping diagonal bands. Bands with fewer hits than the edit budget leaves possible are
dropped without a look at the text; the others are aligned inside their band. Items too short for
that are looked up word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.hashing import raw_bytes, slices

# The longest q-grams of which an item of 24 letters or more always keeps one at one edit in ten letters.
Q = 7
INDEX_BYTES = 4 << 20
_HITS = 1 << 22
_CELLS = 1 << 18
_FILTER_BITS = 22
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def _folded(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits only, in lower case (ASCII and Latin-1), with each one's place in ``data``
    and where each text begins."""
    place = np.flatnonzero(_LETTERS[data])
    upto = np.searchsorted(place, at)
    out = _FOLDED[data[place]]
    accented = np.flatnonzero((out[1:] >= 0x80) & (out[1:] <= 0x9E) & (out[1:] != 0x97) & (out[:-1] == 0xC3)) + 1
    out[accented] += 32
    return out, place, upto


def _worded(letters: np.ndarray, place: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter as a number that also tells whether a word begins with it, and whether one does."""
    begins = np.ones(len(letters), bool)
    begins[1:] = np.diff(place) > 1
    begins[upto[upto < len(letters)]] = True
    # Neither byte is ever zero, so runs of these numbers compare as byte strings.
    return letters.astype("<u2") + np.where(begins, 512, 256).astype("<u2"), begins


def _grams(data: np.ndarray) -> np.ndarray:
    """Every run of ``Q`` bytes, read as one integer."""
    n = max(len(data) - Q + 1, 0)
    padded = np.append(data, np.zeros(8 - Q, np.uint8))
    return np.ndarray((n,), "<u8", padded, 0, (1,)) & np.uint64((1 << 8 * Q) - 1) if n else np.zeros(0, np.uint64)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def banded_distances(items: list[np.ndarray], texts: list[np.ndarray], lows: list[int], width: int, budget: int) -> np.ndarray:
    """For each item and its text: the fewest edits that turn the item into a part of the text while the diagonal stays within
    ``width`` of its ``low``, and where that part starts and stops. Those that need more than ``budget`` edits get ``budget + 1``.

    All pairs advance together, letter by letter, and leave once they are over the budget.
    """
    found = np.full((len(items), 3), budget + 1, np.int64)
    length, lanes = np.array([len(x) for x in items]), np.arange(width)
    letters = np.zeros((len(items), length.max(initial=0)), np.int16)
    padded = np.full((len(items), letters.shape[1] + width), -1, np.int16)
    for k, (item, text, low) in enumerate(zip(items, texts, lows, strict=True)):
        letters[k, :len(item)] = item
        a, b = max(low, 0), min(low + len(item) + width, len(text))
        if b > a:
            padded[k, a - low:b - low] = text[a:b]
    live = np.arange(len(items))
    cost, start = np.zeros((len(items), width), np.int64), np.tile(lanes, (len(items), 1))
    for p in range(letters.shape[1]):
        # From the same diagonal by match or exchange, from the next by leaving out a letter of the item.
        level = cost + (padded[:, p:p + width] != letters[:, p:p + 1])
        fewer = cost[:, 1:] + 1 < level[:, :-1]
        level[:, :-1] = np.where(fewer, cost[:, 1:] + 1, level[:, :-1])
        start[:, :-1] = np.where(fewer, start[:, 1:], start[:, :-1])
        # Along the text by extra letters: a running minimum over the diagonals before.
        level -= lanes
        lowest = np.minimum.accumulate(level, axis=1)
        source = np.maximum.accumulate(np.where(level == lowest, lanes, 0), axis=1)
        cost, start = lowest + lanes, np.take_along_axis(start, source, 1)
        least, whole = cost.min(axis=1), length[live] == p + 1
        ended = np.flatnonzero(whole & (least <= budget))
        end = cost[ended].argmin(axis=1)
        found[live[ended]] = np.column_stack([least[ended], start[ended, end], p + 1 + end])
        stay = ~whole & (least <= budget)
        if not stay.all():
            live, cost, start, letters, padded = live[stay], cost[stay], start[stay], letters[stay], padded[stay]
            if not len(live):
                break
    found[:, 1:] += np.array(lows, np.int64).reshape(-1, 1)
    return found


class ItemIndex:
    """The q-grams of a bounded set of items, with each item's edit budget."""

    def __init__(self, ids: list[int], texts: list[str], edit_rate: float, min_letters: int):
        data, at = raw_bytes(pa.array(texts, pa.string()))
        letters, place, upto = _folded(data, at)
        items = [(i, letters[a:b]) for i, a, b in zip(ids, upto[:-1], upto[1:], strict=True) if b - a >= max(min_letters, Q)]
        self.ids = [i for i, _ in items]
        # Shorter items by length: their sorted words and their places in ``ids``, after all others.
        worded, _ = _worded(letters, place, upto)
        short: dict[int, list[tuple[bytes, int]]] = {}
        for i, a, b in zip(ids, upto[:-1].tolist(), upto[1:].tolist(), strict=True):
            if 0 < b - a < max(min_letters, Q):
                short.setdefault(b - a, []).append((worded[a:b].tobytes(), len(self.ids)))
                self.ids.append(i)
        self.short = {n: (np.array([w for w, _ in sorted(x)], f"S{2 * n}"), np.array([i for _, i in sorted(x)]))
                      for n, x in short.items()}
        self.items = [x for _, x in items]
        self.length = np.array([len(x) for x in self.items], np.int64)
        # With more edits than this an item need not share a single q-gram.
        self.budget = np.minimum((self.length * edit_rate).astype(np.int64), (self.length - Q) // Q)
        self.needed = self.length - Q + 1 - self.budget * Q
        grams = [_grams(x) for x in self.items]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.grams)] = True

    def bands(self, letters: np.ndarray, upto: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, item, lowest diagonal) of each band with enough shared q-grams, for some texts at a time: as many as
        share about ``_HITS`` q-grams with the items, or a single one."""
        grams = _grams(letters)
        at = np.flatnonzero(self.filter[_slot(grams)])
        first, last = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        text = np.searchsorted(upto, at, "right") - 1
        inside = (last > first) & (at + Q <= upto[text + 1])
        at, first, n, text = at[inside], first[inside], (last - first)[inside], text[inside]
        before = np.append(0, np.cumsum(n))[np.searchsorted(text, text)]
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(before // _HITS)) + 1):
            yield self._count(at[part] - upto[text[part]], first[part], n[part], text[part])

    def _count(self, at: np.ndarray, first: np.ndarray, n: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        at, text, item = np.repeat(at, n), np.repeat(text, n), self.item[entry]
        half = self.budget[item] + 1
        # Diagonals count from the item's length before the text, so they are never negative.
        band = (at - self.place[entry] + self.length[item]) // half
        wide = int(band.max(initial=0)) + 2
        pair = (text * len(self.items) + item) * wide + band
        codes, count = np.unique(np.concatenate([pair, pair + 1]), return_counts=True)
        pair, band = codes // wide, codes % wide - 1
        item = pair % max(len(self.items), 1)
        enough = count >= self.needed[item]
        pair, band, item = pair[enough], band[enough], item[enough]
        return pair // max(len(self.items), 1), item, band * (self.budget[item] + 1) - self.length[item]

    def matches(self, letters: np.ndarray, upto: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start, stop, edits) in letters; of overlapping finds of an item, the closest."""
        for texts, items, lows in self.bands(letters, upto):
            budgets = self.budget[items]
            aligned = np.repeat(budgets + 1, 3).reshape(-1, 3)
            for budget in np.unique(budgets).tolist():
                alike = np.flatnonzero(budgets == budget)
                # Items of like length share a part, and a part's arrays stay small.
                alike = alike[np.argsort(self.length[items[alike]], kind="stable")]
                width = 4 * budget + 3
                for part in np.split(alike, range(max(1, _CELLS // width), len(alike), max(1, _CELLS // width))):
                    # Half an item needs no more edits than all of it. Items often open alike, so their second halves tell them apart sooner.
                    for halves in (1, 0):
                        skipped = self.length[items[part]] // 2 * halves
                        aligned[part] = banded_distances(
                            [self.items[i][k:] for i, k in zip(items[part], skipped, strict=True)], [letters[upto[t]:upto[t + 1]] for t in texts[part]],
                            (lows[part] - budget + skipped).tolist(), width, budget)
                        part = part[aligned[part, 0] <= budget]
                        if not len(part):
                            break
            best: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
            for k in np.flatnonzero(aligned[:, 0] <= budgets).tolist():
                edits, start, stop = aligned[k].tolist()
                found = best.setdefault((int(texts[k]), int(items[k])), [])
                if found and start < found[-1][1]:
                    if edits < found[-1][2]:
                        found[-1] = (start, stop, edits)
                else:
                    found.append((start, stop, edits))
            for (text, item), found in best.items():
                for start, stop, edits in found:
                    yield text, item, start, stop, edits

    def exact(self, letters: np.ndarray, place: np.ndarray, upto: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Like ``matches``, for the short items: whole words without an edit."""
        if not self.short or not len(letters):
            return
        worded, begins = _worded(letters, place, upto)
        first = np.flatnonzero(begins)
        of = np.searchsorted(upto, first, "right") - 1
        ends = np.append(begins, True)
        for length, (words, items) in self.short.items():
            fits = first + length <= upto[of + 1]
            at, text = first[fits], of[fits]
            whole = ends[at + length]
            at, text = at[whole], text[whole]
            if not len(at):
                continue
            runs = np.ndarray((len(letters) - length + 1,), f"S{2 * length}", worded, 0, (2,))[at]
            low, high = np.searchsorted(words, runs, "left"), np.searchsorted(words, runs, "right")
            stops: dict[tuple[int, int], int] = {}
            for k in np.flatnonzero(high > low).tolist():
                start = int(at[k] - upto[text[k]])
                for item in items[low[k]:high[k]].tolist():
                    if start >= stops.get((int(text[k]), item), 0):
                        stops[int(text[k]), item] = start + length
                        yield int(text[k]), item, start, start + length, 0


def _search(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = raw_bytes(batch.column("text"))
            letters, place, upto = _folded(data, at)
            rows = []
            for text, item, start, stop, edits in chain(index.matches(letters, upto), index.exact(letters, place, upto)):
                low, high = place[upto[text] + max(start, 0)], place[min(upto[text] + stop, upto[text + 1]) - 1] + 1
                # Code points: bytes that do not continue one.
                before = int(np.count_nonzero(data[at[text]:low] & 0xC0 != 0x80))
                rows.append((text, index.ids[item], before,
                             before + int(np.count_nonzero(data[low:high] & 0xC0 != 0x80)), edits))
            texts, items, starts, stops, edits_ = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(texts, pa.int64())), "item_id": pa.array(items, pa.int64()),
                "start": pa.array(starts, pa.int64()), "stop": pa.array(stops, pa.int64()), "edits": pa.array(edits_, pa.int64())})
    return run


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1,
                       min_letters: int = 24) -> DataFrame:
    """Places where a document holds a benchmark item with at most ``edit_rate`` edits per letter.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the benchmark; other columns are
    ignored. Only letters and digits count; case, white space and punctuation make no difference.
    Items of fewer than ``min_letters`` of them match only whole words without an edit, and items
    without any match nothing; null texts hold nothing. Returns ``doc_id``, ``item_id``, ``start`` and ``stop`` (code points) and ``edits``, one
    row for each place.

    The benchmark is searched in blocks of about ``INDEX_BYTES``, each in one pass over all
    documents, so that a task's index stays small however many items there are.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()
        index = ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], edit_rate, min_letters)
        found.append(documents.select("doc_id", "text").mapInArrow(
            _search(index), "doc_id long, item_id long, start long, stop long, edits long"))
    return reduce(DataFrame.union, found)
