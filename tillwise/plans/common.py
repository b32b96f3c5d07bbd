"""Shared pieces of the query plans: table locations and the reference-SQL preamble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice-line feed (each delivered copy of a line still present)."""
    return read_table(spark, data_dir, "order_lines")


# Reference SQL (DuckDB dialect) over a view named order_lines: each line once,
# the invoice time parsed from its three layouts, revenue added. Query-specific
# SQL in the plan modules starts with this preamble.
LINES_SQL_PREAMBLE = r"""
WITH raw AS (SELECT DISTINCT * FROM order_lines),
lines AS (
  SELECT line_id, invoice, stock_code, description, category, quantity,
    CASE
      WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(replace(invoice_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(invoice_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
        THEN try_strptime(invoice_date, '%d/%m/%Y %H:%M')
    END AS invoice_ts,
    price, customer_id, country, discount, shipping_cost, exported_at,
    quantity * price AS revenue
  FROM raw),
sales AS (
  SELECT * FROM lines WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0),
batch_sales AS (
  SELECT * FROM lines WHERE quantity >= 0)
"""
