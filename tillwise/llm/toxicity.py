"""Toxicity scores from boosted trees over a few dense features of each text.

A lexicon of words and word beginnings that mark toxic texts is learnt from labelled documents.
Features are how densely and how near to the second person its entries stand, and the rates of
capitals, punctuation and obfuscated spelling. Gradient-boosted trees score them, and isotonic
regression on documents that the trees have not seen turns the score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.hashing import SpanHasher, find_words, raw_bytes, slices
from tillwise.llm.tables import kept

TRAINING_ROWS = 10_000
LEXICON_SIZE = 2_000
STEM_BYTES = (4, 6)
# Address in the second person: English, German, French, Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch euer "
                 "tu te toi ton ta tes vous votre vos usted ustedes tus vosotros").split()

_CLASS = np.zeros(256, np.uint8)  # 1 lower-case letter, 2 capital, 3 digit, 4 stress mark, 5 other mark, 0 space
_CLASS[33:127] = 5
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[33, 63]] = 4
# Digits that stand for letters in disguised words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
for _digit, _letter in zip("013457", "oieast", strict=True):
    _PLAIN[ord(_digit)] = ord(_letter)


def _plain_words(data: np.ndarray, at: np.ndarray, kinds: np.ndarray):
    """Words without marks, in lower case, disguise undone; hashes of each one and of its beginnings."""
    keep = (kinds != 4) & (kinds != 5)
    letters = _PLAIN[data[keep]]
    upto = np.concatenate([[0], np.cumsum(keep)])[at]
    words = find_words(letters, upto)
    spans = SpanHasher(letters.astype(np.uint64) + np.uint64(1))
    whole = spans(words.start, words.end)
    stems = [spans(words.start, np.minimum(words.start + n, words.end)) ^ np.uint64(n) for n in STEM_BYTES]
    return words.first, [whole, *stems]


def _hashes(words: list[str]) -> np.ndarray:
    data, at = raw_bytes(pa.array(words))
    return np.sort(_plain_words(data, at, _CLASS[data])[1][0])


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents, and toxic ones, in which each word or beginning occurs."""
    for batch in slices(batches, "text"):
        data, at = raw_bytes(batch.column("text"))
        first, codes = _plain_words(data, at, _CLASS[data])
        toxic = batch.column("toxic").to_numpy()
        every, weight = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i in range(len(toxic)):
            found = np.unique(np.concatenate([c[first[i]:first[i + 1]] for c in codes]))
            every.append(found)
            weight.append(np.full(len(found), toxic[i]))
        entries, where = np.unique(np.concatenate(every), return_inverse=True)
        yield pa.record_batch({
            "entry": pa.array(entries.view(np.int64)), "docs": pa.array(np.bincount(where, minlength=len(entries)), pa.int64()),
            "toxic": pa.array(np.bincount(where, np.concatenate(weight), len(entries)).astype(np.int64))})


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the entries that mark toxic texts, sorted, and their log odds.

    An entry counts when its share of toxic documents is above the usual one by a likelihood ratio
    that chance hardly gives; at most ``size`` entries with the highest ratios stay.
    """
    total, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return np.zeros(0, np.uint64), np.zeros(0)
    rate = bad / total
    t, d = F.col("toxic"), F.col("docs")
    ratio = 2 * (t * F.log(t / (d * rate)) + F.when(t < d, (d - t) * F.log((d - t) / (d * (1 - rate)))).otherwise(0))
    odds = F.log((t + 0.5) / (bad + 1)) - F.log((d - t + 0.5) / (total - bad + 1))
    rows = labelled.mapInArrow(_count_entries, "entry long, docs long, toxic long").groupBy("entry").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).where((t > 0) & (t > 2 * d * rate)).select(
            "entry", ratio.alias("ratio"), odds.alias("odds")).where("ratio > 24").orderBy(
                F.desc("ratio"), "entry").limit(size).collect()
    codes = np.array([r["entry"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], np.array([r["odds"] for r in rows])[order]


def _features(lexicon: np.ndarray, odds: np.ndarray):
    persons = _hashes(SECOND_PERSON)

    def listed(codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(entries):
            return np.zeros(len(codes), bool), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(entries, codes), len(entries) - 1)
        return entries[at] == codes, at

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = raw_bytes(batch.column("text"))
            kinds = _CLASS[data]
            first, codes = _plain_words(data, at, kinds)

            def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0.0], np.cumsum(flags, dtype=float)])[bounds])

            weight = np.zeros(len(codes[0]))
            for c in codes:
                hit, entry = listed(c, lexicon)
                weight[hit] = np.maximum(weight[hit], odds[entry[hit]])
            hits = np.flatnonzero(weight > 0)
            address = np.flatnonzero(listed(codes[0], persons)[0])
            near = np.zeros(len(weight), bool)
            if len(hits) and len(address):
                after = np.searchsorted(address, hits)
                gap = np.minimum(np.abs(address[np.minimum(after, len(address) - 1)] - hits),
                                 np.abs(address[np.maximum(after - 1, 0)] - hits))
                near[hits[gap <= 5]] = True
            letter = (kinds == 1) | (kinds == 2)
            hidden = np.zeros(len(kinds), bool)
            if len(kinds) > 2:
                hidden[1:-1] = (kinds[1:-1] >= 3) & letter[:-2] & letter[2:] & (data[1:-1] != 39) & (data[1:-1] != 45)
            words, letters = np.maximum(np.diff(first), 1), np.maximum(per_text(letter, at), 1)
            found = per_text(weight > 0, first)
            table = np.stack([
                found / words, np.log1p(found), per_text(weight, first) / words, per_text(near, first) / np.maximum(found, 1),
                per_text(kinds == 2, at) / letters, per_text(kinds == 4, at) / words, per_text(kinds == 5, at) / words,
                per_text(hidden, at) / words, np.log1p(np.diff(first))], axis=1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "features": pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32()),
                                                     pa.array(table.ravel()))})
    return run


def held_out(doc_id: Column) -> Column:
    """Rows never learnt from: a fifth, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                   seed: int = 5) -> DataFrame:
    """The probability that each document is labelled toxic.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``toxic`` (0 or 1) of the labels; other columns are
    ignored. Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document; null texts
    count as empty. The model is fitted on about ``training_rows`` labelled documents at most, chosen
    by a hash of the id and never held out; every document is scored. Where the labels do not hold
    both kinds, each score is the labels' mean, or 0 without labels.
    """
    source = documents.select("doc_id", "text")
    usable = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    labelled = kept(source.join(usable.where(draw < min(1.0, training_rows / max(usable.count(), 1))), "doc_id"), "training")
    lexicon, odds = learn_lexicon(labelled)
    features = _features(lexicon, odds)
    kind = "doc_id long, features array<double>"
    table = labelled.select("doc_id", "toxic").join(labelled.select("doc_id", "text").mapInArrow(features, kind), "doc_id").select(
        "doc_id", F.col("toxic").cast("double").alias("toxic"), array_to_vector("features").alias("features"))
    table = kept(table.withColumn("later", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(4)) == 0), "features")
    both = table.groupBy("later").agg(F.min("toxic").alias("low"), F.max("toxic").alias("high")).where("low < high").count()
    every = source.mapInArrow(features, kind)
    if both < 2:
        mean = table.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        scored = every.withColumn("score", F.lit(mean))
    else:
        trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=15, stepSize=0.3, minInstancesPerNode=5, seed=seed).fit(
            table.where("NOT later").coalesce(4))
        raw = vector_to_array("probability")[1]
        held = trees.transform(table.where("later")).select("toxic", raw.alias("raw"))
        steps = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="level").fit(held)
        scored = steps.transform(trees.transform(every.withColumn("features", array_to_vector("features"))).select(
            "doc_id", raw.alias("raw")))
        # The calibrated steps are flat; a small part of the raw score keeps the order within one.
        scored = scored.withColumn("score", 0.999 * F.col("level") + 0.001 * F.col("raw"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
