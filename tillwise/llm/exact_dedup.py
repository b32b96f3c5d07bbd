"""Exact duplicate documents, with very frequent texts settled apart from the shuffle.

Misra-Gries counters in each task name every digest that may hold a large part of all rows.
Their winners are computed exactly and broadcast, so their rows are resolved where they are
read. All other digests have few rows each and meet in an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import kept

COUNTERS = 1000
WHITE_SPACE = " \t\n\x0b\f\r"


def frequent_values(frame: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` + 1 values of a binary column, among them each that fills more than
    2 / (``counters`` + 1) of all rows.

    A task's counters miss a value at most rows / (counters + 1) times, and so do their sums.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts, rows = pa.array([], pa.binary()), np.zeros(0, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            seen = batch.column(0).value_counts()
            both = pa.table({"value": pa.concat_arrays([values, seen.field(0)]),
                             "n": np.concatenate([counts, seen.field(1).to_numpy()])})
            both = both.group_by("value").aggregate([("n", "sum")])
            values = pa.concat_arrays(both.column("value").chunks)
            counts = both.column("n_sum").to_numpy()
            if len(counts) > counters:
                counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
                values, counts = values.filter(pa.array(counts > 0)), counts[counts > 0]
        yield pa.record_batch({"value": values, "n": pa.array(counts, pa.int64())})

    counted = kept(frame.select(column).mapInArrow(count, "value binary, n long"), "counters")
    rows = frame.count()
    return counted.groupBy("value").agg(F.sum("n").alias("n")).where(
        F.col("n") * (counters + 1) > rows).select(F.col("value").alias(column))


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Groups documents whose texts are equal but for white space, and picks one of each group: the
    longest original text, then the smallest ``doc_id``.

    Takes ``doc_id`` and ``text`` (null counts as empty); other columns are ignored. Returns a row
    for every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    digests = kept(documents.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("size"),
                                    F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")), "digests")
    winner = [F.min(F.struct((-F.col("size")).alias("size"), "doc_id")).getField("doc_id").alias("keep_id"),
              F.count("*").alias("group_size")]
    frequent = kept(frequent_values(digests, "digest", counters), "frequent")
    hot = F.broadcast(digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*winner))
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti")
    found = digests.join(hot, "digest").unionByName(rest.join(rest.groupBy("digest").agg(*winner), "digest"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
