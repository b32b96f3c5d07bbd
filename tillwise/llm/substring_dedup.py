"""Removal of long word passages that an earlier document already holds.

All windows of ``window`` words are edges of a De Bruijn graph over the corpus. Neighbouring
windows that share the same smallest short run of words (their anchor) form a path, and only
paths are shuffled. Where all texts continue alike around an anchor, the path does not branch
and one row settles all its windows. Where they differ, the windows of each distinct path are
compared one by one. Source coordinates carry the result back to every place a path occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.hashing import SpanHasher, slices, words_of
from tillwise.llm.tables import kept, parted

WINDOW = 50
ANCHOR = 12


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value of each run of ``width`` values."""
    place = np.arange(len(values))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        later = values[step:] < values[:-step]
        place = np.where(later, place[step:], place[:-step])
        values = np.where(later, values[step:], values[:-step])
        reach += step
    return place


def _paths(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            start, counts = words.windows(window)
            if not len(start):
                continue
            spans = SpanHasher(words.codes)
            at = np.arange(len(words.codes) - anchor + 1)
            short = spans(at, at + anchor)
            place = _smallest(short, window - anchor + 1)[start]
            doc = np.repeat(np.arange(len(counts)), counts)
            begin = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])]))
            n = np.diff(np.append(begin, len(start)))
            first = start[begin]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc[begin])),
                "at": pa.array(first - words.first[doc[begin]], pa.int32()), "n": pa.array(n, pa.int32()),
                "anchor": pa.array(short[place[begin]].view(np.int64)),
                "path": pa.array(spans(first, first + n + window - 1).view(np.int64))})
    return run


def _windows(window: int):
    """Hashes of the single windows of the paths listed in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            lists = batch.column("wanted")
            wanted = lists.flatten()
            doc = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            n = wanted.field("n").to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = (words.first[doc] + wanted.field("at").to_numpy())[row] + step
            yield pa.record_batch({
                "anchor": wanted.field("anchor").take(pa.array(row)), "path": wanted.field("path").take(pa.array(row)),
                "step": pa.array(step, pa.int32()), "doc_id": batch.column("doc_id").take(pa.array(doc[row])),
                "window": pa.array(SpanHasher(words.codes)(start, start + window).view(np.int64))})
    return run


def covered_spans(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, start, stop) in words: spans whose every window of ``window`` words also starts in a
    document with a smaller ``doc_id``. Spans of a document may overlap."""
    text = documents.select("doc_id", "text")
    paths = kept(text.mapInArrow(_paths(window, anchor), "doc_id long, at int, n int, anchor long, path long"), "paths")
    distinct = kept(paths.groupBy("anchor", "path").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"), F.first("n").alias("n")),
        "distinct-paths")
    branching = distinct.groupBy("anchor").agg(
        F.min("path").alias("a"), F.max("path").alias("b"), F.min("first.doc_id").alias("source"),
        F.max("last").alias("last")).where("a <> b AND source < last")
    wanted = distinct.join(branching, "anchor", "left_semi").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.at", "n", "anchor", "path")).alias("wanted"))
    windows = kept(text.join(wanted, "doc_id").mapInArrow(
        _windows(window), "anchor long, path long, step int, doc_id long, window long"), "windows")
    earlier = windows.groupBy("anchor", "window").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    partly = windows.join(earlier, ["anchor", "window"]).where("source < doc_id").groupBy("anchor", "path").agg(
        F.collect_set("step").alias("steps"))
    known = distinct.join(partly, ["anchor", "path"], "left").where("first.doc_id < last OR steps IS NOT NULL").select(
        "anchor", "path", F.col("first.doc_id").alias("source"), "steps")
    found = paths.join(known, ["anchor", "path"])
    whole = found.where("doc_id > source").select("doc_id", F.col("at").alias("start"),
                                                  (F.col("at") + F.col("n") + window - 1).alias("stop"))
    single = found.where("doc_id = source AND steps IS NOT NULL").select("doc_id", "at", F.explode("steps").alias("step"))
    return whole.union(single.select("doc_id", F.col("at") + F.col("step"), F.col("at") + F.col("step") + window))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        n_words, removed, texts = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            n_words.append(len(words))
            if spans.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, spans.values.field("start").to_numpy(), 1)
                np.add.at(change, spans.values.field("stop").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string())})


def without_repeated_passages(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Removes each word covered by ``window`` consecutive words that also stand in a document with
    a smaller ``doc_id``; all comparisons are made on the texts as given.

    Takes unique ``doc_id`` and ``text``; other columns are ignored. Returns a row for every document:
    ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the words that stay, joined by one space) and
    its ``kept_sha256``. A null text has no words. Words are compared unchanged, letter case included.
    """
    spans = kept(covered_spans(documents, window, anchor).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")), "covered")
    cut, whole = parted(documents.select("doc_id", "text"), ["doc_id"], spans.select("doc_id"))
    no_spans = F.lit(None).cast(spans.schema["spans"].dataType)
    return cut.join(spans, "doc_id", "left").unionByName(whole.withColumn("spans", no_spans)).mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")
