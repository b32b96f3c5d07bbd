"""The text operations as jobs over a folder of Parquet tables: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import benchmark_passages
from tillwise.llm.exact_dedup import exact_duplicates
from tillwise.llm.filter_audit import filter_interactions
from tillwise.llm.hard_negatives import hard_negatives, usable_vectors
from tillwise.llm.line_dedup import without_repeated_lines
from tillwise.llm.main_text import main_texts
from tillwise.llm.mixing import mix_sources
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.personal_data import find_personal_data
from tillwise.llm.piece_tokens import decode_texts, encode_texts, read_model
from tillwise.llm.substring_dedup import without_repeated_passages
from tillwise.llm.toxicity import score_toxicity
from tillwise.plans.common import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 80 percent or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, percent=80)


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier line equals or nearly equals."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of sources weighing 5, 2 and 1 takes of each document."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)


def passage_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of each document without passages of 50 words that an earlier one holds."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"), window=50).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of each document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learnt from the labelled ones."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each to keep."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    return main_texts(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where a document holds a benchmark item, whole or with few edits."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text that they decode to.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), model).select("doc_id", "piece_ids")
    return decode_texts(encoded, model).select(
        "doc_id", (F.length("piece_ids") / 4).cast("long").alias("n_tokens"), F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. One label in seven is moved on by one, so that anchors also meet
    rows that lie close to them under another label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(usable_vectors(vectors), "vec_id % 50 = 0")


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
