"""CSV export ingestion and the first-available loader."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.common import read_table, table_path
from tillwise.session import new_work_dir
from tillwise.sources import exports as X
from tillwise.sources.order_lines import LINE_COLUMNS, lines


def ingest_exports(files: DataFrame | str, out_dir: str) -> dict[str, str]:
    """Parses export files and writes three tables under ``out_dir``: typed lines,
    quarantined broken lines and the per-file report. Returns their locations.

    ``files`` is a table of files, or the location of ``.csv`` files of any size. The
    parsed lines are cached once and feed both line outputs.
    """
    text = isinstance(files, str)
    spark = SparkSession.active()
    parsed = (X.parse_text_files(spark, files) if text else X.parse_files(files)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = {"lines": f"{out_dir}/lines", "quarantine": f"{out_dir}/quarantine",
               "files": f"{out_dir}/files"}
        X.typed_export_lines(parsed).write.mode("overwrite").parquet(out["lines"])
        X.quarantined_lines(parsed).write.mode("overwrite").parquet(out["quarantine"])
        (X.text_file_report(spark, files) if text else X.file_report(files)).write.mode("overwrite").parquet(out["files"])
        return out
    finally:
        parsed.unpersist()


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines of every well-formed line of the raw CSV exports, written as a
    table beside the quarantined lines and the per-file report."""
    files = read_table(spark, data_dir, "export_files")
    out = ingest_exports(files, new_work_dir(spark, "export_ingest"))
    return spark.read.parquet(out["lines"])


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: encoding, trimmed header and data, loaded and quarantined line counts."""
    return X.file_report(read_table(spark, data_dir, "export_files"))


def save_untyped(parsed: DataFrame, out_path: str) -> DataFrame:
    """Writes the well-formed lines of files with unknown columns as one typed table; returns each column's type.

    ``parsed`` comes from ``parse_exports``. The result has ``column_name``, ``data_type`` and ``non_null``.
    """
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = X.column_types(parsed).orderBy("column_name").collect()
        X.untyped_lines(parsed, {r["column_name"]: r["data_type"] for r in found}).write.parquet(out_path)
        return parsed.sparkSession.createDataFrame(found, "column_name string, data_type string, non_null long")
    finally:
        parsed.unpersist()


def load_untyped_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all CSV exports into one table without knowing their columns: each gets the narrowest type that
    holds all its values. Reports every column's type, its values and the number of files that have it."""
    files = read_table(spark, data_dir, "export_files")
    types = save_untyped(X.parse_files(files), new_work_dir(spark, "untyped_exports"))
    headers = X.file_report(files).where("header <> array('')").select(F.explode(F.array_distinct("header")).alias("column_name"))
    return headers.groupBy("column_name").agg(F.count(F.lit(1)).alias("files")).join(types, "column_name", "left").select(
        "column_name", F.coalesce("data_type", F.lit("string")).alias("data_type"), F.coalesce("non_null", F.lit(0)).alias("non_null"), "files")


class NoSourceFound(FileNotFoundError):
    """None of the candidate locations exists."""


def _is_missing(err: AnalysisException) -> bool:
    condition = err.getCondition() if hasattr(err, "getCondition") else None
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def load_first_available(spark: SparkSession, candidates: list[str]) -> DataFrame:
    """Invoice lines from the first existing location of ``candidates``.

    A location holds either a lines table shaped like the invoice-line feed or
    CSV exports (a table shaped like the export files, or raw ``.csv`` files).
    Later candidates are never read; a location that exists but cannot be read
    raises; when none exists the error names every candidate.
    """
    for loc in candidates:
        try:
            # Reading resolves the listing now, so a missing path raises here.
            df = None if X.is_text_location(loc) else spark.read.parquet(loc)
            parsed = X.parse_text_files(spark, loc) if df is None else None
        except AnalysisException as err:
            if _is_missing(err):
                continue
            raise
        if df is None or {"content", "path"} <= set(df.columns):
            typed = X.typed_export_lines(X.parse_files(df) if parsed is None else parsed)
            return typed.select(
                F.lit(None).cast("long").alias("line_id"), "invoice", "stock_code",
                "description", "category", "quantity", "invoice_ts", "price", "customer_id",
                "country", "discount", "shipping_cost",
                F.lit(None).cast("timestamp_ntz").alias("exported_at"),
                (F.col("quantity") * F.col("price")).alias("revenue"))
        return lines(df).select(*LINE_COLUMNS)
    raise NoSourceFound("no invoice-line source exists; tried: " + ", ".join(candidates))


def read_first_available(spark: SparkSession, data_dir: str,
                         candidates: list[str] | None = None) -> DataFrame:
    """Invoice lines from the first existing of: a staged lines table, the invoice-line
    feed, the raw CSV exports (in that order, unless ``candidates`` is given)."""
    cands = candidates or [table_path(data_dir, "order_lines_staged"),
                           table_path(data_dir, "order_lines"),
                           table_path(data_dir, "export_files")]
    return load_first_available(spark, cands)
