"""Connected components of a link table that no single task needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import kept


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hangs neighbours of each node on the smallest id around it: the larger neighbours if
    ``both_ways``, else the node itself and its smaller ones."""
    if both_ways:
        links = links.union(links.select("low", "high")).toDF("high", "low")
    around = links.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    joined = links.join(around, "high")
    if both_ways:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("root").alias("low")).union(
            around.select("high", F.col("root").alias("low")))
    return moved.where("high <> low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest id reachable over ``links`` (two integer columns), for
    every node that has a link to another one.

    Alternates two steps that hang neighbours on ever smaller ids until each node hangs
    directly on its component's smallest one. The rounds grow with the logarithm of a
    component's size. Each round is one aggregate and one join per step on a written table,
    so a node with very many links is pre-aggregated and its join can be split.
    """
    one, two = links.columns[:2]
    links = links.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
    links = kept(links.where("high <> low").distinct(), "links")
    before = None
    while True:
        links = kept(_star(_star(links, both_ways=True), both_ways=False), "links")
        # In a finished forest of stars nothing moves: the links, seen as a set, stay the same.
        now = tuple(links.agg(F.count("high"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if now == before:
            return links.toDF("node", "component")
        before = now
