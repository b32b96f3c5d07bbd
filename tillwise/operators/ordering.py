"""Positions and running totals in a global order, without a single-partition window.

Rows are range-partitioned on the order key and checkpointed, so partition i
holds keys no greater than partition i + 1 and the layout is fixed. Each
partition's totals (one small row per partition) give the offsets added to a
window that runs inside each partition only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: list[Column], sums: list[str],
                   partitions: int | None = None, position: str = "position") -> DataFrame:
    """Adds ``position`` (1-based rank in ``order``) and ``cum_<c>`` running sums of ``sums``.

    Rows with equal keys receive consecutive positions in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = {r["_part"]: r for r in ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in sums]).collect()}
    n_parts = max(totals) + 1 if totals else 1
    offsets = {"_n": [0] * n_parts, **{c: [0] * n_parts for c in sums}}
    running = {"_n": 0, **{c: 0 for c in sums}}
    for p in range(n_parts):
        for key in offsets:
            offsets[key][p] = running[key]
            if p in totals:
                running[key] += totals[p][key] or 0

    def offset(key: str) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in offsets[key]]), F.col("_part") + 1)

    within = Window.partitionBy("_part").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [(F.row_number().over(within) + offset("_n")).cast("long").alias(position)]
    cols += [(F.coalesce(F.sum(c).over(upto), F.lit(0)) + offset(c)).alias(f"cum_{c}")
             for c in sums]
    return ranged.select("*", *cols).drop("_part")


def with_neighbours(df: DataFrame, position: str, cols: list[str]) -> DataFrame:
    """Adds ``prev_<c>`` and ``next_<c>`` from the rows at position - 1 and + 1
    (two equi-joins on a unique key)."""
    prev = df.select((F.col(position) + 1).alias(position),
                     *[F.col(c).alias(f"prev_{c}") for c in cols])
    nxt = df.select((F.col(position) - 1).alias(position),
                    *[F.col(c).alias(f"next_{c}") for c in cols])
    return df.join(prev, position, "left").join(nxt, position, "left")
