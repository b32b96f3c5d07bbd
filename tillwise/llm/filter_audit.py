"""How quality filters interact: what each removes, alone and after the others, in every order.

Each document gets a mask with a bit for each filter that it fails. Everything else follows from how many
documents of a part have which mask, so the orders cost nothing more.

Whether a text came before is found with text tries. Texts are dealt out by their beginnings, which are as long
as needed to keep each range of texts small. A task inserts the texts of a range into a compressed trie whose
terminals hold the smallest id seen. Copies met in one piece of the input are settled there first, so that of a
very frequent text only one row per piece has to travel with its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.hashing import find_words, raw_bytes, slices

FILTERS = "ABCDE"  # too short, repetitive, many capitals, markup signs, a copy
_FIRST_CHARS = 8

_CAPITAL, _SIGN, _BEGINS = np.zeros(256, np.int64), np.zeros(256, np.int64), np.ones(256, np.int64)
_CAPITAL[65:91] = 1
_SIGN[list(b"#$%&*|")] = 1
_BEGINS[0x80:0xC0] = 0  # bytes that continue a character


class TextTrie:
    """A compressed trie of whole texts. A node is [the characters leading to it, its children, its terminal]."""

    def __init__(self):
        self.root: list = ["", {}, None]

    def terminal(self, text: str) -> list:
        """The list kept at the end of a text; it is empty when the text is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                at = len(text)
            elif text.startswith(child[0], at):
                at += len(child[0])
            else:
                shared = _shared(child[0], text, at)
                upper = node[1][text[at]] = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                child, at = upper, at + shared
            node = child
        if node[2] is None:
            node[2] = []
        return node[2]

    def terminals(self) -> Iterator[list]:
        """The lists of all texts."""
        nodes = [self.root]
        while nodes:
            _, children, terminal = nodes.pop()
            nodes.extend(children.values())
            if terminal is not None:
                yield terminal


def _shared(label: str, text: str, at: int) -> int:
    """How many characters ``label`` and ``text[at:]`` have in common."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def failed_filters(texts: pa.Array) -> np.ndarray:
    """A mask per text: 1 under 200 words, 2 less than half of the words distinct, 4 over 2 percent capitals A-Z,
    8 one of the signs ``#$%&*|``. Null counts as empty."""
    data, at = raw_bytes(texts)
    words = find_words(data, at)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((words.codes, text))
    codes, owner = words.codes[order], text[order]
    new = np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))[:len(codes)]
    distinct = np.bincount(owner[new], minlength=len(count))

    def number(table: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(table[data]))[at])

    return ((count < 200) * 1 + (100 * distinct < 50 * count) * 2
            + (100 * number(_CAPITAL) > 2 * number(_BEGINS)) * 4 + (number(_SIGN) > 0) * 8)


def _first_of_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets the bit of copies whose first one lies in the same few megabytes; these lose their text."""
    for batch in slices(batches, "text", 32 << 20):
        texts, ids = batch.column("text").fill_null("").to_pylist(), batch.column("doc_id").to_pylist()
        trie = TextTrie()
        found = [trie.terminal(text) for text in texts]
        for terminal, i in zip(found, ids, strict=True):
            terminal[:] = [min((i, *terminal))]
        copy = np.array([i > t[0] for t, i in zip(found, ids, strict=True)], bool)
        masks = np.concatenate([failed_filters(part.column("text")) for part in slices(iter([batch]), "text")])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array((masks + 16 * copy).astype(np.int32)), batch.column("range"),
             pa.array([None if c else t for c, t in zip(copy.tolist(), texts, strict=True)], pa.string())],
            names=["doc_id", "source", "mask", "range", "text"])


def _first_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The masks of rows that come range by range, with the bit of copies set. Only the first rows of each text wait for
    the end of their range."""
    trie, last = TextTrie(), None
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("mask", pa.int32())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    for batch in batches:
        done = []
        for i, source, mask, of, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if text is None:
                done.append((i, source, mask))
                continue
            if of != last:
                done += [row for first in trie.terminals() for row in first]
                trie, last = TextTrie(), of
            first = trie.terminal(text)
            if first and i > first[0][0]:
                done.append((i, source, mask | 16))
                continue
            if first and i < first[0][0]:
                done += [(*row[:2], row[2] | 16) for row in first]
                first.clear()
            first.append((i, source, mask))
        if done:
            yield table(done)
    if rest := [row for first in trie.terminals() for row in first]:
        yield table(rest)


def with_text_ranges(documents: DataFrame, pieces: int) -> DataFrame:
    """Adds ``range``: texts with the same value begin alike. A range of more than one in ``pieces`` of all characters is split by
    a beginning eight times as long, until it is small enough or its texts are shorter than that."""
    def beginning(chars: int) -> Column:
        return F.xxhash64(F.substring(F.coalesce("text", F.lit("")), 1, chars))

    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    limit = documents.agg(F.sum(size)).first()[0] or 0
    chars, rest, split = _FIRST_CHARS, documents, []
    while True:
        # There are fewer crowded ranges than pieces, whatever the size of the table, so their numbers fit into the plan.
        crowded = [r["range"] for r in rest.groupBy(beginning(chars).alias("range")).agg(F.sum(size).alias("chars"), F.max(size).alias("longest")).where(
            (F.col("chars") * pieces > limit) & (F.col("longest") > chars + 1)).select("range").collect()]
        if not crowded:
            break
        inside = beginning(chars).isin(crowded)
        split.append((~inside, beginning(chars)))
        rest, chars = rest.where(inside), chars * 8
    found = beginning(chars)
    for small, begins in reversed(split):
        found = F.when(small, begins).otherwise(found)
    return documents.withColumn("range", found)


def filter_masks(documents: DataFrame) -> DataFrame:
    """(doc_id, source, mask): the filters that each document fails, as bits in the order of ``FILTERS``.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored. A text counts as a copy if a document with a smaller id
    has the same one, whatever else that document fails. Null texts count as empty ones. Rows that repeat an id are
    documents of their own, and not copies of each other.
    """
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = with_text_ranges(documents.select(F.col("doc_id").cast("long"), "source", "text"), 8 * tasks)
    local = ranged.mapInArrow(_first_of_slice, "doc_id long, source string, mask int, range long, text string")
    # Rows that are settled need no certain task; they go where their id leads.
    dealt = local.repartition(tasks, F.when(F.col("text").isNull(), F.xxhash64("doc_id")).otherwise(F.col("range")))
    return dealt.sortWithinPartitions("range").mapInArrow(_first_of_range, "doc_id long, source string, mask int")


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each order of the filters removes, per source: 600 rows for each ``part`` (null: empty string).

    ``filter_order`` and ``step`` (from 1) name a filter in its place. Document counts: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, removed before), ``unique_fails`` (fail only its filter), ``good_lost`` and ``toxic_lost``
    (removed by it, with ``quality`` or ``toxic`` 1 in ``labels``), ``shapley`` (removed by its filter, over all orders).
    Documents without a label count as neither. An empty table gives no rows. See ``filter_masks`` for the filters.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    masks = filter_masks(documents)
    marked = masks.join(marks, masks["doc_id"] == marks["labelled"], "left")
    counts = marked.groupBy(F.coalesce("source", F.lit("")).alias("part"), "mask").agg(
        F.count("*").alias("all"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))

    # Documents that pass all filters of a set, for each of the 32 sets.
    sets = range(1 << len(FILTERS))
    passing = counts.groupBy("part").agg(*(
        F.array(*(F.sum(F.when(F.col("mask").bitwiseAND(F.lit(s)) == 0, F.col(c)).otherwise(0)) for s in sets)).alias(c)
        for c in ("all", "good", "toxic")))
    # Every order and step: the filter, the filters before it, and all orders' sets before that filter with their number.
    steps = [("".join(order), n + 1, 1 << FILTERS.index(order[n]), sum(1 << FILTERS.index(f) for f in order[:n]))
             for order in permutations(FILTERS) for n in range(len(FILTERS))]
    places = F.explode(F.array(*(F.struct(F.lit(o).alias("filter_order"), F.lit(n).alias("step"), F.lit(bit).alias("bit"), F.lit(before).alias("before"))
                                 for o, n, bit, before in steps)))

    def passed(column: str, of: Column) -> Column:
        return F.get(column, of)

    bit, before = F.col("bit"), F.col("before")
    full, none = F.lit(len(sets) - 1), F.lit(0)
    after = before + bit
    removed = passed("all", before) - passed("all", after)
    weights = {s: sum(b == s and f == 1 for _, _, f, b in steps) for s in sets if not s & 1}
    by_size = {bin(s).count("1"): n for s, n in weights.items()}
    shapley = sum((F.when(F.lit(s).bitwiseAND(bit) == 0, (passed("all", F.lit(s)) - passed("all", F.lit(s) + bit)) * by_size.get(bin(s).count("1"), 0))
                   .otherwise(0) for s in sets), F.lit(0))
    return passing.select("*", places.alias("place")).select("part", "all", "good", "toxic", "place.*").select(
        "part", "filter_order", "step", passed("all", after).alias("kept"), removed.alias("removed"),
        (passed("all", none) - passed("all", bit) - removed).alias("redundant"),
        (passed("all", full - bit) - passed("all", full)).alias("unique_fails"),
        (passed("good", before) - passed("good", after)).alias("good_lost"),
        (passed("toxic", before) - passed("toxic", after)).alias("toxic_lost"), shapley.alias("shapley"))
