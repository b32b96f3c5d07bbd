"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingle space gives two signature values, the smallest and the
largest image of a document's shingles, so a signature costs half the hash evaluations of
plain min-hashing. Documents that agree in a band of values share a bucket. Every bucket is
searched completely on full shingle sets, in blocks of bounded size, and gives back only
links that connect documents not yet connected there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import components
from tillwise.llm.hashing import SpanHasher, Words, mix, slices, words_of
from tillwise.llm.tables import kept, key_groups

BAND_ROWS = 4
BANDS = 30
BLOCK_SHINGLES = 400_000
_SLOTS = 1 << 23


def _sets(words: Words, shingle: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text with fewer words is one shingle."""
    spans = SpanHasher(words.codes)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        start = np.arange(a, max(a + 1, b - shingle + 1) if b > a else a)
        yield np.unique(spans(start, np.minimum(start + shingle, b)))


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest and largest image of the set under each multiplier, in blocks of bounded size."""
    low = np.full(len(factors), np.iinfo(np.uint64).max)
    high = np.zeros(len(factors), np.uint64)
    for at in range(0, len(shingles), 4096):
        images = factors[:, None] * shingles[at:at + 4096]
        low, high = np.minimum(low, images.min(1)), np.maximum(high, images.max(1))
    return np.concatenate([low, high])


def _sign(shingle: int, band_rows: int, bands: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = band_rows * bands
        factors = np.random.default_rng(seed).integers(0, 1 << 63, (values + 1) // 2, np.uint64) * np.uint64(2) + np.uint64(1)
        weights = np.random.default_rng(seed + 1).integers(0, 1 << 63, band_rows, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in slices(batches, "text"):
            sizes, marks, keys = [], [], []
            for found in _sets(words_of(batch.column("text"), fold_case=True), shingle):
                sizes.append(len(found))
                if len(found):
                    signature = _signature(found, factors)[:values].reshape(bands, band_rows)
                    keys.append(mix((mix(signature) * weights).sum(1)).view(np.int64))
                    marks.append((int(np.bitwise_xor.reduce(mix(found)).view(np.int64)),
                                  int(found.sum().view(np.int64))))
                else:
                    keys.append(None)
                    marks.append((0, 0))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "mark_a": pa.array([m[0] for m in marks], pa.int64()),
                "mark_b": pa.array([m[1] for m in marks], pa.int64()),
                "bands": pa.array(keys, pa.list_(pa.int64()))})
    return run


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS))


def _slots_of(ids: DataFrame) -> np.ndarray:
    """Which of a fixed number of slots hold one of the ids: a map of one megabyte, however many there
    are. The fuller it gets the more other documents pass it, which a later join takes out."""
    rows = ids.select(_slot().alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits")).toArrow()
    words = np.zeros(_SLOTS // 64, np.int64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return np.unpackbits(words.view(np.uint8), bitorder="little")


def _shingle_bytes(shingle: int, slots: np.ndarray):
    packed = np.packbits(slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        for batch in slices(batches, "text"):
            batch = batch.filter(pa.array(wanted[batch.column("slot").to_numpy()]))
            found = [x.tobytes() for x in _sets(words_of(batch.column("text"), fold_case=True), shingle)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": pa.array(found, pa.binary())})
    return run


def _linked(percent: int):
    """Links that join a block's documents into its components, each confirmed on full sets."""
    def spanning(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
        sizes = np.array([len(x) for x in sets])
        if len(ids) == 2:
            both = len(np.intersect1d(*sets, assume_unique=True))
            return [(ids[0], ids[1])] if 100 * both >= percent * (sizes.sum() - both) else []
        names, where = np.unique(np.concatenate(sets), return_inverse=True)
        at = np.concatenate([[0], np.cumsum(sizes)])
        label, links = np.arange(len(ids)), []
        mine = np.zeros(len(names) + 1, np.int32)
        for i in range(len(ids) - 1):
            # Only documents of other components, later in the block and of a fitting size can add a link.
            rest = np.flatnonzero((label != label[i]) & (np.arange(len(ids)) > i)
                                  & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
            if not len(rest):
                continue
            mine[where[at[i]:at[i + 1]]] = 1
            begin = np.cumsum(sizes[rest]) - sizes[rest]
            taken = np.repeat(at[rest] - begin, sizes[rest]) + np.arange(sizes[rest].sum())
            both = np.add.reduceat(mine[where[taken]], begin)
            mine[where[at[i]:at[i + 1]]] = 0
            for j in rest[100 * both >= percent * (sizes[rest] + sizes[i] - both)]:
                if label[j] != label[i]:
                    links.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = [], []
        for group in key_groups(batches, "block"):
            ids = group.column("doc_id").to_numpy()
            if len(ids) > 1:
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
                for a, b in spanning(ids, sets):
                    one.append(a)
                    two.append(b)
            if len(one) > 10_000:
                yield pa.record_batch({"one": pa.array(one, pa.int64()), "two": pa.array(two, pa.int64())})
                one, two = [], []
        yield pa.record_batch({"one": pa.array(one, pa.int64()), "two": pa.array(two, pa.int64())})
    return run


def _blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Deals each bucket's members into parts of bounded size and pairs the parts up, so that any
    two members meet in a block while no block outgrows two parts."""
    parts = F.ceil(F.col("volume") / block_shingles).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda other: F.struct(F.least(part, other).alias("a"), F.greatest(part, other).alias("b")))
    return members.select("doc_id", "bucket", F.explode(pairs).alias("pair")).select(
        "doc_id", F.xxhash64("bucket", "pair.a", "pair.b").alias("block"))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80,
                    band_rows: int = BAND_ROWS, bands: int = BANDS, seed: int = 7,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Groups documents whose sets of ``shingle``-word shingles have a similarity (shared over all
    shingles) of at least ``percent`` hundredths, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for every document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``
    (whether it is that one). Letters A-Z count as a-z. A text with fewer words than a shingle is
    one shingle; a text that is null or has no words has none and stays alone.

    Two documents of similarity s miss each other in all bands with probability
    (1 - s ** band_rows) ** bands, 1.3e-7 at s = 0.8 for the defaults. Documents with equal sets are
    one candidate. Buckets with the same members are searched once.
    """
    source = documents.select("doc_id", "text")
    signed = kept(source.mapInArrow(
        _sign(shingle, band_rows, bands, seed),
        "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>"), "signatures")
    same = ["n_shingles", "mark_a", "mark_b"]
    classes = kept(signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first")).select(*same, "first.*"), "classes")
    banded = classes.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("band", "key").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("volume"), F.min("doc_id").alias("lowest"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("size > 1")
    distinct = buckets.groupBy("size", "volume", "lowest", "members").agg(
        F.min(F.struct("band", "key")).alias("at")).select(
            "at.*", "volume", F.xxhash64("at.band", "at.key").alias("bucket"))
    members = kept(_blocks(banded.join(distinct, ["band", "key"]), block_shingles), "candidates")
    sets = source.withColumn("slot", _slot()).mapInArrow(
        _shingle_bytes(shingle, _slots_of(members)), "doc_id long, shingles binary")
    links = (members.join(sets, "doc_id").repartition("block").sortWithinPartitions("block", "doc_id")
             .mapInArrow(_linked(percent), "one long, two long"))
    grouped = classes.select(*same, F.col("doc_id").alias("node")).join(components(links), "node", "left")
    root = grouped.select(*same, F.coalesce("component", "node").alias("root"))
    found = signed.drop("bands").join(root, same, "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))
