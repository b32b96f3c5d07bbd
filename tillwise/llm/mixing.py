"""Mixing sources to target weights in equal blocks of words, with Spark's own functions only.

Each source's target is its weighted part of the mixture, limited by how often its documents may
repeat. Sainte-Lague apportionment turns the targets into whole numbers of blocks, first per
source, then per shard of a source. A shard's documents lie end to end in a seeded order and are
cut into blocks; the shard's quota takes blocks from the front, going round as often as needed.
Where one shard holds a whole source, the last block is cut so that the source meets its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import kept
from tillwise.operators.ordering import running_totals

BLOCK_WORDS = 100
SHARD_WORDS = 20_000_000


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. The mixture holds ``share``
    times all words. No target exceeds ``repeats`` times its source; what is cut off goes to the
    others by weight. The result is min(limit, level * weight) with one level for all sources:
    with sources ordered by limit over weight, the full ones come first, and the level follows
    from the running totals of limits and weights.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    weighted = running_totals(sizes, [F.col("source").asc_nulls_last()], []).withColumn(
        "turn", F.col("position") - 1).select(
            "source", "source_size", turn.cast("long").alias("weight"),
            (F.col("source_size") * repeats).alias("limit"))
    ratio = F.col("limit") / F.col("weight")
    ordered = running_totals(weighted, [ratio, F.col("source").asc_nulls_last()], ["limit", "weight"])
    wanted = ordered.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    level = ((F.col("words") * share - (F.col("cum_limit") - F.col("limit")))
             / (F.col("weights") - (F.col("cum_weight") - F.col("weight"))))
    # ``wanted`` is one row, so this join adds two columns.
    levels = ordered.join(F.broadcast(wanted)).withColumn("level", level).where(F.col("level") <= ratio)
    chosen = levels.agg(F.min_by("level", "position").alias("level"))
    return weighted.join(F.broadcast(chosen)).select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def apportion(claims: DataFrame, within: list[str], key: list[Column]) -> DataFrame:
    """Shares ``seats`` out by the Sainte-Lague method: adds the whole number ``quota``.

    ``claims`` has a real ``ideal`` number of seats per row; within each value of the columns
    ``within`` these add up to about ``seats``. Rounding each claim is the method's result for
    some near total. The seats still missing go to the highest next quotients and those too many
    leave the lowest; a row can move by no more than its part of them and one, so about three
    quotients a row are compared whatever the number of seats. ``key`` settles equal quotients.
    """
    group = Window.partitionBy(*within)
    rounded = F.floor(F.col("ideal") + 0.5).cast("long")
    base = claims.withColumn("base", rounded).withColumn("missing", F.col("seats") - F.sum("base").over(group)).withColumn(
        "moves", F.ceil(F.col("ideal") * (F.abs("missing") + F.count("*").over(group))
                        / F.greatest(F.sum("ideal").over(group), F.lit(1e-9))).cast("long") + 1)
    steps = F.sequence(F.lit(0).cast("long"), F.least("moves", F.abs("missing")) - 1)
    more = F.col("missing") > 0
    divisor = F.when(more, 2 * (F.col("base") + F.col("step")) + 1).otherwise(2 * (F.col("base") - F.col("step")) - 1)
    offers = base.where("missing <> 0").withColumn("step", F.explode(steps)).where(
        more | (F.col("step") < F.col("base"))).withColumn("quotient", F.col("ideal") / divisor)
    order = Window.partitionBy(*within).orderBy(
        F.when(more, -F.col("quotient")).otherwise(F.col("quotient")), *key, "step")
    names = claims.columns
    moved = offers.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= F.abs("missing")).withColumn("change", F.signum("missing").cast("long"))
    every = base.select(*names, F.col("base").alias("part")).unionByName(
        moved.select(*names, F.col("change").alias("part")))
    return every.groupBy(*names).agg(F.sum("part").alias("quota"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 11) -> DataFrame:
    """How many words of each document a mixture of weighted sources takes.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns a row for every
    row: ``doc_id``, ``size`` (its words; null has none), ``source_size``, ``target`` (its source's,
    see ``source_targets``) and ``taken``, at most ``repeats`` times its size. A document may be
    taken whole several times and once in part, from its beginning. Equal input gives equal output.
    """
    sized = kept(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = kept(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")).select(
            "source", "source_size"), weights, share, repeats), "targets")
    blocks = sources.select("source", "source_size", "target", (F.col("target") / block_words).alias("ideal"))
    total = blocks.agg(F.round(F.coalesce(F.sum("ideal"), F.lit(0))).cast("long").alias("seats"))
    quotas = kept(apportion(blocks.join(F.broadcast(total)).withColumn("all", F.lit(0)), ["all"],
                            [F.col("source").asc_nulls_last()]), "quotas").select(
        F.col("source").alias("name"), "source_size", "target",
        F.greatest("quota", F.ceil(F.col("target") / block_words)).alias("quota"))

    # A shard holds about shard_words words; a third of the corpus in one source is many shards.
    shards = F.ceil((F.col("source_size") + 1) / shard_words)
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards).cast("long")
    dealt = kept(sized.join(quotas, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", shard), "dealt")
    parts = dealt.groupBy("name", "shard", "quota", "source_size", "target").agg(F.sum("size").alias("shard_size"))
    claims = parts.where("source_size > 0").select(
        "name", "shard", "shard_size", "source_size", "target", F.col("quota").alias("seats"),
        (F.col("quota") * F.col("shard_size") / F.col("source_size")).alias("ideal"))
    taken = apportion(claims, ["name"], [F.col("shard")]).select(
        F.col("name").alias("of"), F.col("shard").alias("part"), "shard_size",
        F.least(F.col("quota") * block_words, F.col("shard_size") * repeats,
                F.when(F.col("shard_size") == F.col("source_size"), F.ceil("target"))).alias("words"))
    ordered = Window.partitionBy("name", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("upto", F.sum("size").over(ordered)).join(
        taken, F.col("name").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")), "left")
    rounds = F.floor(F.col("words") / F.col("shard_size"))
    front = F.col("words") - rounds * F.col("shard_size")
    part = F.greatest(F.least(front - (F.col("upto") - F.col("size")), F.col("size")), F.lit(0))
    return placed.select("doc_id", "size", "source_size", "target",
                         F.when(F.col("shard_size") > 0, rounds * F.col("size") + part).otherwise(0).cast("long").alias("taken"))


def mixture(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself: a row for each time a document is taken, with its columns, ``pass``
    (from 1) and, where the last pass takes only the beginning, a text cut after that many words.
    Documents without words or that the mixture leaves out have no row. ``doc_id`` is unique."""
    amounts = mix_sources(documents, **settings).where("taken > 0").select(
        F.col("doc_id").alias("taken_id"), "size", "taken")
    passes = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    amounts = amounts.withColumn("pass", passes).withColumn("words", F.col("taken") - (F.col("pass") - 1) * F.col("size"))
    joined = documents.join(amounts, documents["doc_id"] == amounts["taken_id"])
    word = r"[^\x20\x09-\x0D]+"
    cut = F.array_join(F.slice(F.regexp_extract_all(documents["text"], F.lit(f"({word})")), F.lit(1),
                               amounts["words"].cast("int")), " ")
    text = F.when(amounts["words"] >= amounts["size"], documents["text"]).otherwise(cut)
    return joined.select(*[text.alias("text") if c == "text" else documents[c] for c in documents.columns if c != "pass"],
                         amounts["pass"])
