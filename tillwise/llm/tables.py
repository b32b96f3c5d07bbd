"""Intermediate tables in the shared work folder, and Arrow helpers for tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import kept as kept


SLOTS = 1 << 26


def parted(frame: DataFrame, key: list[str | Column], listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``frame`` whose key may be in ``listed`` (whose columns are the key), and rows whose key is
    surely not. Only the first part needs a shuffle to be joined.

    The keys are hashed into a fixed number of slots, and the slots in use are broadcast as bits of
    at most ``SLOTS / 64`` small rows. The more keys there are, the more other rows the first part holds.
    """
    def word(slot: Column) -> Column:
        return F.shiftright(slot, 6)

    def bit(slot: Column) -> Column:
        return slot.bitwiseAND(F.lit(63)).cast("int")

    slot = F.pmod(F.xxhash64(*listed.columns), F.lit(SLOTS))
    used = F.broadcast(listed.groupBy(word(slot).alias("_used")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(slot))).alias("_bits")))
    marked = frame.withColumn("_slot", F.pmod(F.xxhash64(*key), F.lit(SLOTS)))
    listed_slot = (word(F.col("_slot")) == F.col("_used")) & (F.getbit("_bits", bit(F.col("_slot"))) == 1)
    return (marked.join(used, listed_slot, "left_semi").drop("_slot"),
            marked.join(used, listed_slot, "left_anti").drop("_slot"))


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key of a partition that is sorted by it, one table at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_pylist()
        begin = 0
        for i, value in enumerate(values):
            if value != last:
                if i > begin:
                    held.append(batch.slice(begin, i - begin))
                if held:
                    yield pa.Table.from_batches(held)
                held, begin, last = [], i, value
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)
