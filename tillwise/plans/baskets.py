"""Jobs on what is bought together and brought back: returned goods, products that sell together, and offers made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import elapsed_days
from tillwise.operators.baskets import bought_together, latest_before, offers
from tillwise.operators.ordering import running_totals
from tillwise.plans.common import LINES_SQL_PREAMBLE, raw_lines
from tillwise.session import kept
from tillwise.sources.order_lines import is_sale, lines, sales

# Codes of lines that charge for something other than a product.
CHARGES = ["POST", "DOT", "M", "ADJUST", "BANK CHARGES"]


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each returned line with the customer's latest earlier sale of the same product and the days in between,
    null where there is no such sale."""
    raw = raw_lines(spark, data_dir)
    columns = ["line_id", "customer_id", "stock_code", "quantity", "invoice_ts"]
    returned = latest_before(lines(raw, F.col("quantity") < 0, columns), sales(raw, columns),
                             ["customer_id", "stock_code"], "invoice_ts", "line_id", "quantity")
    return returned.select(
        "line_id", "customer_id", "stock_code", (-F.col("quantity")).alias("returned"), F.col("latest.line_id").alias("sale_line_id"),
        F.col("latest.quantity").alias("sold"), elapsed_days("latest.invoice_ts", "invoice_ts").alias("days_kept"))


MATCH_RETURNS_TO_SALES_SQL = LINES_SQL_PREAMBLE + """
, matched AS (
  SELECT r.line_id, arg_max(s, (s.invoice_ts, s.line_id)) AS s
  FROM lines r JOIN sales s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND s.invoice_ts <= r.invoice_ts
  WHERE r.quantity < 0 GROUP BY r.line_id)
SELECT r.line_id, r.customer_id, r.stock_code, -r.quantity AS returned, m.s.line_id AS sale_line_id, m.s.quantity AS sold,
  CAST(floor(epoch(r.invoice_ts - m.s.invoice_ts) / 86400) AS BIGINT) AS days_kept
FROM lines r LEFT JOIN matched m USING (line_id) WHERE r.quantity < 0
"""


def _numbered_products(items: DataFrame) -> DataFrame:
    """(stock_code, product): the products numbered in the order of their codes. Pairs of numbers are much smaller than pairs of codes."""
    codes = running_totals(items.select("stock_code").distinct(), [F.col("stock_code")], [], position="product")
    return kept(codes.select("stock_code", F.col("product").cast("int")), "products")


def _sold(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The different values of ``columns`` among sales. Lines delivered twice add none, so they need not meet by their ids before."""
    return kept(raw_lines(spark, data_dir).where(is_sale()).select(*columns).distinct(), "sold")


def cross_sell_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each product, the ``n`` products that share most invoices with it, with confidence and lift."""
    items = _sold(spark, data_dir, ["invoice", "stock_code"])
    products = _numbered_products(items)
    held = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices")).join(products, "stock_code")
    every = items.agg(F.count_distinct("invoice")).scalar()
    best = Window.partitionBy("item").orderBy(F.desc("together"), "partner")
    pairs = bought_together(items.join(products, "stock_code").select("invoice", "product"), "invoice", "product")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    confidence = F.col("together") / F.col("invoices")
    partners = held.select(F.col("product").alias("partner"), F.col("stock_code").alias("partner_code"), F.col("invoices").alias("partner_invoices"))
    return (top.join(held.withColumnRenamed("product", "item"), "item").join(partners, "partner")
            .select("stock_code", "rank", F.col("partner_code").alias("partner"), "together", confidence.alias("confidence"),
                    (confidence / (F.col("partner_invoices") / every)).alias("lift")))


CROSS_SELL_PRODUCTS_SQL = LINES_SQL_PREAMBLE + """
, items AS (SELECT DISTINCT invoice, stock_code FROM sales),
held AS (SELECT stock_code, count(*) AS invoices FROM items GROUP BY stock_code),
pairs AS (SELECT a.stock_code, b.stock_code AS partner, count(*) AS together
          FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY together DESC, partner) AS rank FROM pairs)
SELECT r.stock_code, CAST(r.rank AS INT) AS rank, r.partner, r.together, r.together / h.invoices AS confidence,
  r.together / h.invoices / (p.invoices / (SELECT count(DISTINCT invoice) FROM items)) AS lift
FROM ranked r JOIN held h ON r.stock_code = h.stock_code JOIN held p ON r.partner = p.stock_code WHERE r.rank <= 5
"""


def customer_offers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each customer, the ``n`` products new to them that all customers most often buy together with theirs."""
    items = _sold(spark, data_dir, ["customer_id", "invoice", "stock_code"]).where(~F.col("stock_code").isin(CHARGES))
    products = _numbered_products(items)
    items = items.join(products, "stock_code")
    # Both are counted before they are used.
    baskets = kept(items.select("invoice", "product").distinct(), "baskets")
    bought = kept(items.select("customer_id", "product").distinct(), "bought")
    chosen = offers(bought, bought_together(baskets, "invoice", "product"), "customer_id", "product", n)
    return chosen.join(products, "product").select("customer_id", "rank", "stock_code", "together")


CUSTOMER_OFFERS_SQL = LINES_SQL_PREAMBLE + """
, goods AS (SELECT * FROM sales WHERE stock_code NOT IN ('POST', 'DOT', 'M', 'ADJUST', 'BANK CHARGES')),
items AS (SELECT DISTINCT invoice, stock_code FROM goods),
bought AS (SELECT DISTINCT customer_id, stock_code FROM goods),
pairs AS (SELECT a.stock_code, b.stock_code AS partner, count(*) AS n
          FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL),
scored AS (SELECT b.customer_id, p.partner AS stock_code, CAST(sum(p.n) AS BIGINT) AS together
           FROM bought b JOIN pairs p USING (stock_code) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY together DESC, stock_code) AS rank
           FROM scored ANTI JOIN bought USING (customer_id, stock_code))
SELECT customer_id, CAST(rank AS INT) AS rank, stock_code, together FROM ranked WHERE rank <= 5
"""
