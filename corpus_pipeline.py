"""Turns raw documents into a training corpus.

Toxic documents go, repeated lines are removed, one document of each group of near-duplicates
stays, documents that hold benchmark items go, and the sources are mixed to their target
weights. ``run(spark, data_dir)`` applies all stages to the ``documents`` table. Each stage takes
what the one before it kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import benchmark_passages
from tillwise.llm.line_dedup import without_repeated_lines
from tillwise.llm.mixing import mixture
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.tables import kept
from tillwise.llm.toxicity import score_toxicity
from tillwise.plans.common import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scores = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.where("predicted = 1"), "doc_id", "left_anti").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that came before in the corpus; their lengths follow the new text."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that agrees in five-word shingles to 80 percent or more."""
    return docs.join(near_duplicates(docs).where("kept"), "doc_id", "left_semi").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed corpus: a row for each pass over a document, the last one possibly cut."""
    return mixture(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made of the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
