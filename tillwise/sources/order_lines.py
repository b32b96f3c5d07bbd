"""The invoice-line feed.

The export delivers some batches twice; rows sharing a ``line_id`` are
identical in every column. Every report therefore works on each ``line_id``
once. Deduplication is one hash shuffle on ``line_id`` (a key with no skew);
row filters and column selection are applied *before* it, which is exact
because copies are identical, so the shuffle carries only what the report
needs and Parquet receives the pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_invoice_time

# Typed line columns in output order.
LINE_COLUMNS = [
    "line_id", "invoice", "stock_code", "description", "category", "quantity",
    "invoice_ts", "price", "customer_id", "country", "discount", "shipping_cost",
    "exported_at", "revenue",
]

# A task that deduplicates lines gets about this many at most.
_TASK_LINES = 1_000_000

# Says in the metadata of ``line_id`` that a table holds each line once.
_ONCE = "each_line_once"

# Raw columns that typed columns derive from.
_SOURCES = {
    "invoice_ts": ["invoice_date"],
    "revenue": ["quantity", "price"],
}


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed as delivered (Parquet)."""
    return spark.read.parquet(path)


def held_once(raw: DataFrame) -> bool:
    """Whether the frame comes from a table of ``save_lines_once``."""
    return _ONCE in raw.schema["line_id"].metadata


def save_lines_once(raw: DataFrame, path: str) -> None:
    """Saves typed lines without repeated deliveries, for jobs that make many reports of them. In place of the raw feed, these
    then need no shuffle to find copies and parse no times.

    Copies of a line share its invoice, so whole invoices are kept together. Totals per invoice or customer
    are then small before they leave a task.
    """
    tasks = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), raw.count() // _TASK_LINES + 1)
    typed_lines(raw.repartition(tasks, "invoice").distinct()).withMetadata("line_id", {_ONCE: True}).write.parquet(path)


def dedup_lines(raw: DataFrame, rows: int = 0) -> DataFrame:
    """Each ``line_id`` once.

    Rows sharing a ``line_id`` are identical in every column, so a ``distinct``
    over the projected columns (``line_id`` included) removes exactly the
    repeated deliveries. Rows are first hash-partitioned on ``line_id``: copies
    are rare, so a map-side partial deduplication would only cost, and the
    distinct then runs inside the partitions of that single shuffle (its
    grouping keys include ``line_id``, so no second exchange is planned).

    A task holds all its lines in memory. ``rows``, the most rows that ``raw`` can have,
    gives large tables more tasks, so that none needs more memory than in small ones.
    """
    if held_once(raw):
        return raw
    if rows <= _TASK_LINES:
        return raw.repartition("line_id").distinct()
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(max(usual, rows // _TASK_LINES + 1), "line_id").distinct()


def _typed_column(name: str) -> Column:
    if name == "invoice_ts":
        return parse_invoice_time("invoice_date").alias("invoice_ts")
    if name == "revenue":
        return (F.col("quantity") * F.col("price")).alias("revenue")
    return F.col(name)


def typed_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed projection of raw rows (no deduplication): invoice time parsed, revenue added, unless the rows have them."""
    cols = columns or LINE_COLUMNS
    return raw.select(*[F.col(c) if c in raw.columns else _typed_column(c) for c in cols])


def lines(raw: DataFrame, where: Column | None = None,
          columns: list[str] | None = None) -> DataFrame:
    """Typed lines, each ``line_id`` once.

    ``where`` is a predicate on raw columns, applied before the deduplicating
    shuffle; ``columns`` picks typed columns so the scan reads only their sources.
    """
    cols = columns or LINE_COLUMNS
    needed: list[str] = ["line_id"]
    for c in cols:
        for src in [c] if c in raw.columns else _SOURCES.get(c, [c]):
            if src not in needed:
                needed.append(src)
    df = raw if where is None else raw.filter(where)
    # Without a filter or columns, Parquet files give their number of rows from their footers.
    return typed_lines(dedup_lines(df.select(*needed), 0 if held_once(raw) else raw.count()), cols)


def is_sale() -> Column:
    """Analysis-page sales: known customer, positive quantity and price."""
    return (F.col("customer_id").isNotNull() & (F.col("quantity") > 0)
            & (F.col("price") > 0))


def is_batch_sale() -> Column:
    """Batch-report sales: quantity not negative (a missing quantity counts as a return)."""
    return F.col("quantity") >= 0


def sales(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Known-customer lines with positive quantity and price, each ``line_id`` once."""
    return lines(raw, is_sale(), columns)


def batch_sales(raw: DataFrame, columns: list[str] | None = None,
                known_customer: bool = False) -> DataFrame:
    """Batch-report sales (quantity >= 0), optionally only known customers."""
    cond = is_batch_sale()
    if known_customer:
        cond = cond & F.col("customer_id").isNotNull()
    return lines(raw, cond, columns)
