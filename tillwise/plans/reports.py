"""Sales report jobs: KPIs, revenue by country, month and product, rankings and map views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_key
from tillwise.operators import reports as R
from tillwise.operators.reports import top_k
from tillwise.plans.common import LINES_SQL_PREAMBLE, raw_lines, read_table
from tillwise.sources.order_lines import batch_sales, lines, sales

_REGION_SQL = """CASE
    WHEN country IN ('United Kingdom', 'EIRE') THEN 'UK and Ireland'
    WHEN country IN ('Germany', 'France', 'Spain', 'Netherlands', 'Belgium', 'Switzerland',
      'Portugal', 'Norway', 'Italy', 'Finland', 'Sweden', 'Austria', 'Denmark', 'Poland',
      'Greece', 'Czech Republic') THEN 'Europe'
    WHEN country IN ('USA', 'Canada') THEN 'North America'
    ELSE 'Other markets' END"""


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, unweighted mean unit price and largest quantity of sales."""
    df = sales(raw_lines(spark, data_dir), columns=["quantity", "price", "revenue"])
    return df.agg(F.sum("revenue").alias("total_revenue"), F.avg("price").alias("avg_price"),
                  F.max("quantity").alias("max_quantity"))


SALES_KPIS_SQL = LINES_SQL_PREAMBLE + """
SELECT sum(revenue) AS total_revenue, avg(price) AS avg_price, max(quantity) AS max_quantity
FROM sales
"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue sum, mean and line count per country, largest first."""
    df = sales(raw_lines(spark, data_dir), columns=["country", "revenue"])
    return R.revenue_by(df, "country").orderBy(F.col("total_revenue").desc(), "country")


REVENUE_BY_COUNTRY_SQL = LINES_SQL_PREAMBLE + """
SELECT country, sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue, count(*) AS lines
FROM sales WHERE country IS NOT NULL GROUP BY country ORDER BY total_revenue DESC, country
"""


def country_metrics_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with most sales revenue, with totals, means and distinct customers."""
    df = sales(raw_lines(spark, data_dir),
               columns=["country", "quantity", "customer_id", "revenue"])
    ranked = top_k(R.country_metrics(df), 10,
                   [F.col("total_revenue").desc(), F.col("country").asc()])
    return ranked.select("rank", "country", "total_revenue", "avg_revenue", "total_quantity",
                         "avg_quantity", "customers")


COUNTRY_METRICS_TOP10_SQL = LINES_SQL_PREAMBLE + """
SELECT CAST(row_number() OVER (ORDER BY sum(revenue) DESC, country) AS INTEGER) AS rank,
  country, sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(quantity) AS avg_quantity,
  count(DISTINCT customer_id) AS customers
FROM sales WHERE country IS NOT NULL GROUP BY country
ORDER BY total_revenue DESC, country LIMIT 10
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales revenue per calendar month of the invoice; undated sales left out."""
    df = sales(raw_lines(spark, data_dir), columns=["invoice_ts", "revenue"])
    return (df.where(F.col("invoice_ts").isNotNull())
            .groupBy(month_key("invoice_ts").alias("month"))
            .agg(F.sum("revenue").alias("total_revenue")).orderBy("month"))


MONTHLY_REVENUE_SQL = LINES_SQL_PREAMBLE + """
SELECT strftime(invoice_ts, '%Y-%m') AS month, sum(revenue) AS total_revenue
FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def _country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = batch_sales(raw_lines(spark, data_dir),
                     columns=["country", "invoice", "customer_id", "revenue"],
                     known_customer=True)
    return R.country_summary(df)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and region of known-customer batch sales: lines, orders, customers,
    total and mean revenue and revenue per customer, by total revenue."""
    return _country_summary(spark, data_dir).orderBy(F.col("total_revenue").desc_nulls_last(),
                                                      F.col("country").asc_nulls_last())


COUNTRY_SUMMARY_SQL = LINES_SQL_PREAMBLE + f"""
, keyed AS (SELECT rtrim(country) AS country, invoice, customer_id, revenue
            FROM batch_sales WHERE customer_id IS NOT NULL)
SELECT country, {_REGION_SQL} AS region, count(*) AS lines,
  count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers,
  sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue,
  sum(revenue) / count(DISTINCT customer_id) AS revenue_per_customer
FROM keyed GROUP BY country ORDER BY total_revenue DESC NULLS LAST, country NULLS LAST
"""


def top_country_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The batch report's printed country table: the ``n`` rows of the country summary with the most revenue."""
    return _country_summary(spark, data_dir).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_first()).limit(n).select(
        "country", "region", "orders", "customers", "total_revenue", "revenue_per_customer")


TOP_COUNTRY_REPORT_SQL = f"""
SELECT country, region, orders, customers, total_revenue, revenue_per_customer FROM ({COUNTRY_SUMMARY_SQL})
ORDER BY total_revenue DESC NULLS LAST, country NULLS FIRST LIMIT 10
"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and product name of batch sales, anonymous ones included."""
    df = batch_sales(raw_lines(spark, data_dir),
                     columns=["category", "description", "quantity", "price", "revenue"])
    return R.product_summary(df).orderBy(F.col("total_revenue").desc_nulls_last(),
                                         F.col("category").asc_nulls_first(), "description")


PRODUCT_SUMMARY_SQL = LINES_SQL_PREAMBLE + """
SELECT category,
  CASE WHEN description IS NULL OR trim(description) = '' THEN 'Unknown'
       ELSE rtrim(description) END AS description,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(revenue) AS total_revenue, avg(price) AS avg_price
FROM batch_sales GROUP BY 1, 2
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST, description
"""


def product_summary_top25(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The first ``n`` rows of the product summary in its order: the batch report's saved
    best-sellers table (a top-k, never a full sort)."""
    df = batch_sales(raw_lines(spark, data_dir),
                     columns=["category", "description", "quantity", "price", "revenue"])
    return top_k(R.product_summary(df), n,
                 [F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first(),
                  F.col("description").asc()]).select(
        "rank", "category", "description", "total_quantity", "total_revenue", "avg_price")


PRODUCT_SUMMARY_TOP25_SQL = LINES_SQL_PREAMBLE + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST,
         description) AS INTEGER) AS rank, *
FROM (
  SELECT category,
    CASE WHEN description IS NULL OR trim(description) = '' THEN 'Unknown'
         ELSE rtrim(description) END AS description,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(revenue) AS total_revenue, avg(price) AS avg_price
  FROM batch_sales GROUP BY 1, 2)
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST, description LIMIT 25
"""


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country summary rows rolled up to regions."""
    return R.region_report(_country_summary(spark, data_dir))


def _region_report_sql() -> str:
    """Preamble with the country summary as a CTE named ``summary``."""
    return LINES_SQL_PREAMBLE + f"""
, keyed AS (SELECT rtrim(country) AS country, invoice, customer_id, revenue
            FROM batch_sales WHERE customer_id IS NOT NULL),
summary AS (
  SELECT country, {_REGION_SQL} AS region, count(DISTINCT invoice) AS orders,
    count(DISTINCT customer_id) AS customers, sum(revenue) AS total_revenue,
    sum(revenue) / count(DISTINCT customer_id) AS revenue_per_customer
  FROM keyed GROUP BY country)
"""


REGION_REPORT_SQL = _region_report_sql() + """
SELECT region, CAST(sum(orders) AS BIGINT) AS orders_sum, CAST(sum(customers) AS BIGINT) AS customers_sum,
  sum(total_revenue) AS total_revenue, avg(revenue_per_customer) AS mean_revenue_per_customer
FROM summary GROUP BY region
"""


def top_market_bars(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Revenue bars of the ``n`` leading countries of the country summary, merged by region."""
    top = top_k(_country_summary(spark, data_dir), n,
                [F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_last()],
                None)
    return (top.groupBy("region").agg(F.sum("total_revenue").alias("total_revenue"),
                                      F.count(F.lit(1)).alias("countries")))


TOP_MARKET_BARS_SQL = _region_report_sql() + """
, top AS (SELECT * FROM summary ORDER BY total_revenue DESC NULLS LAST, country NULLS LAST LIMIT 12)
SELECT region, sum(total_revenue) AS total_revenue, count(*) AS countries FROM top GROUP BY region
"""


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch sale with its country's revenue and revenue per customer."""
    raw = raw_lines(spark, data_dir)
    sale_lines = batch_sales(raw, columns=["line_id", "country", "revenue"])
    out = R.enrich_with_country(sale_lines, _country_summary(spark, data_dir))
    return out.select("line_id", "country", "revenue", "country_revenue", "revenue_per_customer")


SALES_ENRICHED_SQL = _region_report_sql() + """
SELECT b.line_id, b.country, b.revenue, s.total_revenue AS country_revenue, s.revenue_per_customer
FROM batch_sales b LEFT JOIN summary s ON rtrim(b.country) IS NOT DISTINCT FROM s.country
"""


def _territory_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sales(raw_lines(spark, data_dir), columns=["country", "revenue"])
    return R.territory_revenue(df, read_table(spark, data_dir, "territories"))


def territory_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales revenue per map territory; territories without sales keep a null total."""
    return _territory_revenue(spark, data_dir)


_TERRITORY_SQL = LINES_SQL_PREAMBLE + """
, mapped AS (
  SELECT CASE country WHEN 'EIRE' THEN 'Ireland' WHEN 'Channel Islands' THEN 'United Kingdom'
      WHEN 'USA' THEN 'United States of America' WHEN 'Czech Republic' THEN 'Czechia'
      WHEN 'RSA' THEN 'South Africa' WHEN 'European Community' THEN 'France'
      ELSE country END AS t_name, revenue
  FROM sales),
rev AS (SELECT t_name, sum(revenue) AS total_revenue FROM mapped WHERE t_name IS NOT NULL
        GROUP BY t_name)
SELECT t.name, t.iso_a3, rev.total_revenue
FROM territories t LEFT JOIN rev ON t.name = rev.t_name
"""

TERRITORY_REVENUE_SQL = _TERRITORY_SQL


def europe_territory_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory revenue for the European map view (longitude -25..45, latitude 34..72)."""
    territories = read_table(spark, data_dir, "territories").where(R.in_bbox(-25, 45, 34, 72))
    df = sales(raw_lines(spark, data_dir), columns=["country", "revenue"])
    return R.territory_revenue(df, territories)


EUROPE_TERRITORY_REVENUE_SQL = _TERRITORY_SQL + """
WHERE t.max_lon >= -25 AND t.min_lon <= 45 AND t.max_lat >= 34 AND t.min_lat <= 72
"""


def _ranked_by(df: DataFrame, key: str, value: str, n: int) -> DataFrame:
    return top_k(df, n, [F.col(value).desc(), F.col(key).asc()]).select("rank", key, value)


def top_products_by_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` product names with most sales revenue (null names left out)."""
    df = sales(raw_lines(spark, data_dir), columns=["description", "revenue"])
    agg = (df.where(F.col("description").isNotNull()).groupBy("description")
           .agg(F.sum("revenue").alias("total_revenue")))
    return _ranked_by(agg, "description", "total_revenue", n)


TOP_PRODUCTS_BY_REVENUE_SQL = LINES_SQL_PREAMBLE + """
SELECT CAST(row_number() OVER (ORDER BY sum(revenue) DESC, description) AS INTEGER) AS rank,
  description, sum(revenue) AS total_revenue
FROM sales WHERE description IS NOT NULL GROUP BY description
ORDER BY total_revenue DESC, description LIMIT 10
"""


def top_countries_by_avg_line(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest mean revenue per sales line."""
    df = sales(raw_lines(spark, data_dir), columns=["country", "revenue"])
    return _ranked_by(R.revenue_by(df, "country"), "country", "avg_revenue", n)


TOP_COUNTRIES_BY_AVG_LINE_SQL = LINES_SQL_PREAMBLE + """
SELECT CAST(row_number() OVER (ORDER BY avg(revenue) DESC, country) AS INTEGER) AS rank,
  country, avg(revenue) AS avg_revenue
FROM sales WHERE country IS NOT NULL GROUP BY country
ORDER BY avg_revenue DESC, country LIMIT 10
"""


def top5_country_share(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each top-``n`` country's percentage of the ``n`` countries' combined revenue."""
    df = sales(raw_lines(spark, data_dir), columns=["country", "revenue"])
    top = top_k(R.revenue_by(df, "country"), n,
                [F.col("total_revenue").desc(), F.col("country").asc()], None)
    # The window spans the n rows left after the limit.
    share = 100.0 * F.col("total_revenue") / F.sum("total_revenue").over(Window.partitionBy())
    return top.select("country", "total_revenue", share.alias("share_pct"))


TOP5_COUNTRY_SHARE_SQL = LINES_SQL_PREAMBLE + """
, top AS (SELECT country, sum(revenue) AS total_revenue FROM sales WHERE country IS NOT NULL
          GROUP BY country ORDER BY total_revenue DESC, country LIMIT 5)
SELECT country, total_revenue, 100.0 * total_revenue / sum(total_revenue) OVER () AS share_pct
FROM top
"""


def top3_markets(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` countries with most sales revenue, names as given."""
    df = sales(raw_lines(spark, data_dir), columns=["country", "revenue"])
    return _ranked_by(R.revenue_by(df, "country"), "country", "total_revenue", n)


TOP3_MARKETS_SQL = LINES_SQL_PREAMBLE + """
SELECT CAST(row_number() OVER (ORDER BY sum(revenue) DESC, country) AS INTEGER) AS rank,
  country, sum(revenue) AS total_revenue
FROM sales WHERE country IS NOT NULL GROUP BY country
ORDER BY total_revenue DESC, country LIMIT 3
"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product code: units sold, units returned and the return rate."""
    df = lines(raw_lines(spark, data_dir), F.col("quantity").isNotNull(),
               columns=["stock_code", "quantity"])
    q = F.col("quantity")
    agg = df.groupBy("stock_code").agg(
        F.sum(F.when(q > 0, q).otherwise(0)).alias("sold"),
        F.sum(F.when(q < 0, -q).otherwise(0)).alias("returned"))
    return agg.withColumn("return_rate",
                          F.when(F.col("sold") != 0, F.col("returned") / F.col("sold")))


PRODUCT_RETURN_RATES_SQL = LINES_SQL_PREAMBLE + """
SELECT stock_code,
  CAST(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS sold,
  CAST(sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS returned,
  CASE WHEN sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) <> 0
    THEN sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END)
         / sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) END AS return_rate
FROM lines WHERE quantity IS NOT NULL GROUP BY stock_code
"""


def country_value_counts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent countries among known-customer lines, with line counts."""
    known = lines(raw_lines(spark, data_dir), F.col("customer_id").isNotNull(),
                  columns=["line_id", "country"])
    counts = (known.where(F.col("country").isNotNull()).groupBy("country")
              .agg(F.count(F.lit(1)).alias("line_count")))
    return _ranked_by(counts, "country", "line_count", n)


COUNTRY_VALUE_COUNTS_SQL = LINES_SQL_PREAMBLE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank,
  country, count(*) AS line_count
FROM lines WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY country
ORDER BY line_count DESC, country LIMIT 10
"""


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str,
                                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country over sales.

    Distinct counting ignores repeated deliveries, so the raw feed is read
    without deduplication: one partial-aggregated shuffle of sketches only.
    With ``rsd = 0.01`` the estimate is within 5% with overwhelming probability.
    """
    cond = (F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("price") > 0)
            & F.col("country").isNotNull())
    return (raw_lines(spark, data_dir).where(cond).groupBy("country")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))
