"""Operators on what customers buy together and bring back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.session import kept

_PART_ITEMS = 500
_TASK_ITEMS = 300_000
_PART_PURCHASES = 16_000_000
_BLOCK_PAIRS = 3_000_000


def latest_before(events: DataFrame, past: DataFrame, key: list[str], time: str, order: str, value: str) -> DataFrame:
    """Adds to each event the latest row of ``past`` with the same ``key`` that is not later: an as-of join.

    Both tables have the key, ``time`` and ``order``, which settles equal times (the largest wins). ``past`` also has ``value``. The result has the
    columns of ``events`` and a struct ``latest`` of ``time``, ``order`` and ``value``, null without such a row. Null keys and times match nothing.

    Rows meet within one day of one key, so a key that holds much of the table is worked on by many tasks. From earlier
    days, only each day's latest row takes part.
    """
    last = F.struct(*(F.col(c).alias(c) for c in (time, order, value)))
    known = F.forall(F.array(*(F.col(c).isNotNull() for c in (*key, time))), lambda x: x)
    asked, rest = events.where(known), events.where(~known)
    shown = past.where(known).join(asked.select(*key).distinct(), key, "left_semi").select(*key, last.alias("seen"))
    kind, day = shown.schema["seen"].dataType, F.to_date("at")

    # Within a day: every event with the latest of the rows up to it.
    both = asked.select(*key, F.col(time).alias("at"), F.struct(*events.columns).alias("event")).unionByName(
        shown.select(*key, F.col(f"seen.{time}").alias("at"), "seen"), allowMissingColumns=True)
    upto = Window.partitionBy(*key, day).orderBy("at", F.col("event").isNotNull(), f"seen.{order}").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    near = both.withColumn("near", F.last("seen", ignorenulls=True).over(upto)).where(F.col("event").isNotNull()).withColumn("day", day)
    # Across days: the latest row of each day, carried on to the days after it.
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    far = both.groupBy(*key, day.alias("day")).agg(F.max("seen").alias("seen")).withColumn("far", F.max("seen").over(before)).drop("seen")
    found = near.join(far, [*key, "day"], "left").select("event.*", F.coalesce("near", "far").alias("latest"))
    return found.unionByName(rest.withColumn("latest", F.lit(None).cast(kind)))


def bought_together(items: DataFrame, basket: str, item: str) -> DataFrame:
    """(item, partner, together): in how many baskets two different items meet, from either one's side.

    ``items`` has each item of a basket once. Large baskets are cut into parts of about 500 items, each of which meets the whole
    basket in a task of its own. Pairs are counted within a task before they are shuffled. A task gets about 300,000 items however large
    the table is, as the pairs it counts fill far more memory than the items do. Numbers as items take less room than text.
    """
    tasks = items.count() // _TASK_ITEMS + 1
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(basket)) / _PART_ITEMS).cast("int")
    sized = items.select(F.col(basket).alias("basket"), F.col(item).alias("item"), parts.alias("parts"))
    one = sized.select("basket", "item", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("part"))
    other = sized.select("basket", F.col("item").alias("partner"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    if tasks > 1:
        one, other = (side.repartition(tasks, "basket", "part") for side in (one, other))
    counts = one.join(other, ["basket", "part"]).where("item < partner").groupBy("item", "partner").agg(F.count(F.lit(1)).alias("together"))
    sides = F.explode(F.array(F.struct("item", "partner"), F.struct(F.col("partner").alias("item"), F.col("item").alias("partner"))))
    return counts.select(sides.alias("pair"), "together").select("pair.*", "together")


def _best_in_block(customer: str, item: str, n: int):
    """Adds up the pair counts of one part of the customers over one block of partners, and keeps each customer's best ``n``."""
    def best(bought: pa.Table, pairs: pa.Table) -> pa.Table:
        partners, items = pc.unique(pairs["partner"]), pc.unique(pairs["item"])
        partners = partners.take(pc.sort_indices(partners))

        def places(values: pa.Array | pa.ChunkedArray, among: pa.Array) -> np.ndarray:
            return np.asarray(pc.fill_null(pc.index_in(values, among), -1))

        # The pairs as a sparse matrix: those of items[i] lie from first[i] to first[i + 1].
        row = places(pairs["item"], items)
        order = np.argsort(row, kind="stable")
        column, together = places(pairs["partner"], partners)[order], pairs["together"].to_numpy()[order].astype(float)
        first = np.searchsorted(row[order], np.arange(len(items) + 1))

        own = bought["own"].combine_chunks()
        starts = own.offsets.to_numpy() - own.offsets[0].as_py()
        sold, had = places(own.flatten(), items), places(own.flatten(), partners)
        smaller_first = np.arange(len(partners))[::-1]
        customers, chosen, sums = [], [], []
        for who, (start, stop) in enumerate(zip(starts, starts[1:], strict=False)):
            spans = [slice(first[i], first[i + 1]) for i in sold[start:stop] if i >= 0]
            if not spans:
                continue
            total = np.bincount(np.concatenate([column[x] for x in spans]), np.concatenate([together[x] for x in spans]), len(partners)).astype(np.int64)
            total[had[start:stop][had[start:stop] >= 0]] = 0
            keys = (total * len(partners) + smaller_first)[total > 0]
            keys = np.partition(keys, len(keys) - n)[-n:] if len(keys) > n else keys
            customers.append(np.full(len(keys), who))
            chosen.append(len(partners) - 1 - keys % len(partners))
            sums.append(keys // len(partners))
        none = [np.zeros(0, np.int64)]
        return pa.table({customer: bought[customer].take(pa.array(np.concatenate(none + customers))),
                         item: partners.take(pa.array(np.concatenate(none + chosen))), "together": np.concatenate(none + sums)})
    return best


def offers(bought: DataFrame, pairs: DataFrame, customer: str, item: str, n: int) -> DataFrame:
    """(customer, rank, item, together): the ``n`` items that share most baskets with what a customer has bought, without those bought.

    ``bought`` has each item of a customer once, ``pairs`` is what ``bought_together`` returns. An item's counts with everything the
    customer has bought are added up; equal sums go to the smaller item. Customers without such items have no row.

    Every part of the customers meets every block of the pairs in a task of its own. Parts and blocks have about the same size
    however large the tables are, and only each customer's best items leave a task. A customer's items travel as one row, and parts and
    blocks are as large as a task can hold, since each is copied once for every one of the other side. Numbers as items take less room than text.
    """
    pairs = kept(pairs, "pairs")
    parts, blocks = bought.count() // _PART_PURCHASES + 1, pairs.count() // _BLOCK_PAIRS + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one_of(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    owned = bought.groupBy(customer).agg(F.sort_array(F.collect_list(item)).alias("own"))
    left = owned.select(customer, "own", one_of(customer, parts).alias("part"), every(blocks).alias("block")).groupBy("part", "block")
    right = pairs.select("item", "partner", "together", every(parts).alias("part"), one_of("partner", blocks).alias("block")).groupBy("part", "block")
    columns = StructType([bought.schema[customer], bought.schema[item], StructField("together", LongType())])
    found = left.cogroup(right).applyInArrow(_best_in_block(customer, item, n), columns)
    best = Window.partitionBy(customer).orderBy(F.desc("together"), item)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(customer, "rank", item, "together")
