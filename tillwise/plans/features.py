"""Feature jobs: encodings, scaled measures, RFM, retention and invoice features, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import features as FE
from tillwise.operators.cleaning import with_midpoint
from tillwise.plans.common import LINES_SQL_PREAMBLE, raw_lines
from tillwise.plans.lines import top_country_keys
from tillwise.sources.order_lines import batch_sales, is_sale, lines, sales, typed_lines

MEASURES = ["quantity", "price", "revenue"]


def _top_country_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    known = lines(raw_lines(spark, data_dir), F.col("customer_id").isNotNull(),
                  columns=["line_id", "country"])
    return known.join(F.broadcast(top_country_keys(known)), "country", "left_semi")


def country_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based codes of the top-ten countries' names in code-point order."""
    return FE.label_codes(_top_country_lines(spark, data_dir), "country")


COUNTRY_LABEL_CODES_SQL = LINES_SQL_PREAMBLE + """
, top AS (SELECT country FROM lines WHERE customer_id IS NOT NULL AND country IS NOT NULL
          GROUP BY country ORDER BY count(*) DESC, country LIMIT 10)
SELECT country, CAST(row_number() OVER (ORDER BY country COLLATE "binary") - 1 AS INTEGER) AS code FROM top
"""


def country_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot country indicators (all categories kept) for the top-ten-country lines."""
    top_lines = _top_country_lines(spark, data_dir)
    codes = FE.label_codes(top_lines, "country")
    return FE.one_hot(top_lines, "country", codes).select("line_id", "country", "one_hot")


def standardized_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of quantity, price and revenue over known-customer lines."""
    df = lines(raw_lines(spark, data_dir), F.col("customer_id").isNotNull(),
               columns=["line_id"] + MEASURES)
    return FE.standardize(df, MEASURES, ddof=0).select(
        "line_id", "quantity_z", "price_z", "revenue_z")


STANDARDIZED_MEASURES_SQL = LINES_SQL_PREAMBLE + """
, known AS (SELECT * FROM lines WHERE customer_id IS NOT NULL),
s AS (SELECT avg(quantity) AS mq, stddev_pop(quantity) AS sq, avg(price) AS mp,
        stddev_pop(price) AS sp, avg(revenue) AS mr, stddev_pop(revenue) AS sr FROM known)
SELECT line_id,
  CASE WHEN quantity IS NULL THEN NULL WHEN sq = 0 THEN 0.0 ELSE (quantity - mq) / sq END AS quantity_z,
  CASE WHEN price IS NULL THEN NULL WHEN sp = 0 THEN 0.0 ELSE (price - mp) / sp END AS price_z,
  CASE WHEN revenue IS NULL THEN NULL WHEN sr = 0 THEN 0.0 ELSE (revenue - mr) / sr END AS revenue_z
FROM known, s
"""


def minmax_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled quantity, price and revenue over known-customer lines."""
    df = lines(raw_lines(spark, data_dir), F.col("customer_id").isNotNull(),
               columns=["line_id"] + MEASURES)
    return FE.minmax_scale(df, MEASURES).select("line_id", "quantity_s", "price_s", "revenue_s")


MINMAX_MEASURES_SQL = LINES_SQL_PREAMBLE + """
, known AS (SELECT * FROM lines WHERE customer_id IS NOT NULL),
s AS (SELECT min(quantity) AS lq, max(quantity) AS hq, min(price) AS lp, max(price) AS hp,
        min(revenue) AS lr, max(revenue) AS hr FROM known)
SELECT line_id,
  CASE WHEN quantity IS NULL THEN NULL WHEN hq = lq THEN 0.0 ELSE (quantity - lq) / (hq - lq) END AS quantity_s,
  CASE WHEN price IS NULL THEN NULL WHEN hp = lp THEN 0.0 ELSE (price - lp) / (hp - lp) END AS price_s,
  CASE WHEN revenue IS NULL THEN NULL WHEN hr = lr THEN 0.0 ELSE (revenue - lr) / (hr - lr) END AS revenue_s
FROM known, s
"""


def customer_rfm_frame(raw: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer over sales.

    The snapshot (latest sale + 1 day) is read from the sales rows before
    deduplication, which cannot change a maximum.
    """
    return FE.rfm(sales(raw, columns=["line_id", "customer_id", "invoice", "invoice_ts",
                                      "revenue"]),
                  bounds=typed_lines(raw.where(is_sale()), ["invoice_ts"]))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency to the day after the last sale, distinct invoices and revenue per customer."""
    return customer_rfm_frame(raw_lines(spark, data_dir))


CUSTOMER_RFM_SQL = LINES_SQL_PREAMBLE + """
, snap AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS snapshot FROM sales)
SELECT customer_id,
  date_sub('day', max(invoice_ts), snapshot) AS recency,
  count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
FROM sales, snap GROUP BY customer_id, snapshot
"""


def batch_rfm_frame(raw: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    df = batch_sales(raw, columns=["line_id", "customer_id", "invoice", "invoice_ts", "revenue"],
                     known_customer=True)
    return FE.calendar_rfm(df, as_of)


def batch_rfm(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Recency in calendar days to ``as_of``, distinct invoices and revenue per customer
    of known-customer batch sales."""
    return batch_rfm_frame(raw_lines(spark, data_dir), as_of)


BATCH_RFM_SQL = LINES_SQL_PREAMBLE + """
SELECT customer_id,
  CAST(DATE '2026-01-01' - CAST(max(invoice_ts) AS DATE) AS BIGINT) AS recency,
  count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
FROM batch_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def batch_rfm_standardized_frame(raw: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    cols = ["recency", "frequency", "monetary"]
    z = FE.standardize(batch_rfm_frame(raw, as_of), cols, ddof=1)
    return z.select("customer_id", *[F.col(f"{c}_z").alias(c) for c in cols])


def batch_rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch customer RFM as z-scores with the sample standard deviation."""
    return batch_rfm_standardized_frame(raw_lines(spark, data_dir))


BATCH_RFM_STANDARDIZED_SQL = BATCH_RFM_SQL.replace("SELECT customer_id,", ", rfm AS (SELECT customer_id,", 1).rstrip() + """)
, s AS (SELECT avg(recency) AS mr, stddev_samp(recency) AS sr, avg(frequency) AS mf,
        stddev_samp(frequency) AS sf, avg(monetary) AS mm, stddev_samp(monetary) AS sm FROM rfm)
SELECT customer_id,
  CASE WHEN recency IS NULL THEN NULL WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS recency,
  CASE WHEN frequency IS NULL THEN NULL WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS frequency,
  CASE WHEN monetary IS NULL THEN NULL WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS monetary
FROM rfm, s
"""


def sales_halves(raw: DataFrame) -> DataFrame:
    """Dated sales with their half (1 or 2) of the sales period and the midpoint.

    The period's bounds come from the sales rows before deduplication: repeated
    deliveries change neither the first nor the last invoice time.
    """
    df = sales(raw, columns=["line_id", "customer_id", "invoice", "invoice_ts", "quantity",
                             "revenue", "country"])
    bounds = typed_lines(raw.where(is_sale()), ["invoice_ts"])
    return with_midpoint(df.where(F.col("invoice_ts").isNotNull()), bounds=bounds)


def retention_features_frame(raw: DataFrame) -> DataFrame:
    return FE.retention_features(sales_halves(raw))


def retention_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-half customer: recency, orders, totals and means, main country, code and
    whether they bought again in the second half."""
    return retention_features_frame(raw_lines(spark, data_dir))


RETENTION_FEATURES_SQL = LINES_SQL_PREAMBLE + """
, dated AS (SELECT * FROM sales WHERE invoice_ts IS NOT NULL),
span AS (SELECT min(invoice_ts) + (max(invoice_ts) - min(invoice_ts)) / 2 AS midpoint FROM dated),
h AS (SELECT d.*, CASE WHEN invoice_ts <= midpoint THEN 1 ELSE 2 END AS half, midpoint
      FROM dated d, span),
first AS (SELECT * FROM h WHERE half = 1),
cc AS (SELECT customer_id, country, count(*) AS n FROM first WHERE country IS NOT NULL
       GROUP BY customer_id, country),
modes AS (SELECT customer_id, arg_min(country, (-n, country)) AS country FROM cc GROUP BY customer_id),
agg AS (
  SELECT customer_id,
    date_sub('day', max(invoice_ts), any_value(midpoint)) AS recency,
    count(DISTINCT invoice) AS frequency, sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(quantity) AS avg_quantity
  FROM first GROUP BY customer_id),
feats AS (
  SELECT a.*, coalesce(m.country, 'Unknown') AS country,
    CAST(CASE WHEN a.customer_id IN (SELECT customer_id FROM h WHERE half = 2) THEN 1 ELSE 0 END
         AS INTEGER) AS returned
  FROM agg a LEFT JOIN modes m USING (customer_id)),
codes AS (SELECT country, CAST(row_number() OVER (ORDER BY country COLLATE "binary") - 1 AS INTEGER) AS country_code
          FROM (SELECT DISTINCT country FROM feats))
SELECT f.customer_id, f.recency, f.frequency, f.total_revenue, f.avg_revenue, f.total_quantity,
  f.avg_quantity, f.country, c.country_code, f.returned
FROM feats f JOIN codes c USING (country)
"""


def retention_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-half customers, those who came back and those who did not."""
    f = retention_features(spark, data_dir)
    return f.agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("returned") == 1).alias("returned"),
                 F.count_if(F.col("returned") == 0).alias("not_returned"))


RETENTION_CLASS_BALANCE_SQL = RETENTION_FEATURES_SQL.rstrip().rsplit("SELECT f.customer_id", 1)[0] + """
SELECT count(*) AS customers, count(*) FILTER (WHERE returned = 1) AS returned,
  count(*) FILTER (WHERE returned = 0) AS not_returned FROM feats
"""


def invoice_features_frame(raw: DataFrame) -> DataFrame:
    df = sales(raw, columns=["line_id", "invoice", "stock_code", "quantity", "price", "revenue",
                             "customer_id", "country", "invoice_ts", "exported_at"])
    return FE.invoice_features(df)


def invoice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales invoice: totals, first customer, country and time in delivery order,
    calendar parts, country code and log revenue."""
    return invoice_features_frame(raw_lines(spark, data_dir))


INVOICE_FEATURES_SQL = LINES_SQL_PREAMBLE + """
, inv AS (
  SELECT invoice, CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(price) AS avg_price,
    sum(revenue) AS total_revenue, count(DISTINCT stock_code) AS unique_products,
    arg_min(customer_id, (exported_at, line_id)) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
    arg_min(country, (exported_at, line_id)) FILTER (WHERE country IS NOT NULL) AS country,
    arg_min(invoice_ts, (exported_at, line_id)) FILTER (WHERE invoice_ts IS NOT NULL) AS invoice_ts
  FROM sales GROUP BY invoice),
codes AS (SELECT country, CAST(row_number() OVER (ORDER BY country COLLATE "binary") - 1 AS INTEGER) AS country_code
          FROM (SELECT DISTINCT country FROM inv WHERE country IS NOT NULL))
SELECT invoice, total_quantity, avg_price, total_revenue, unique_products, customer_id,
  inv.country, invoice_ts, CAST(isodow(invoice_ts) - 1 AS INTEGER) AS weekday,
  CAST(hour(invoice_ts) AS INTEGER) AS hour, CAST(month(invoice_ts) AS INTEGER) AS month,
  country_code, ln(1 + total_revenue) AS log_revenue
FROM inv LEFT JOIN codes ON inv.country = codes.country
"""


def customer_split_frame(raw: DataFrame, seed: int = 10) -> DataFrame:
    feats = retention_features_frame(raw)
    return FE.exact_split(feats, "customer_id", 0.2, seed)


def customer_train_test_split(spark: SparkSession, data_dir: str, seed: int = 10) -> DataFrame:
    """Retention customers split at random into exactly ceil(0.2 n) test and the rest train."""
    return customer_split_frame(raw_lines(spark, data_dir), seed).select("customer_id", "split")


def country_expansion_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country with sales: revenue, customers, orders, mean order value, and how many
    first-half customers it has and what share of them came back."""
    raw = raw_lines(spark, data_dir)
    df = sales(raw, columns=["line_id", "country", "customer_id", "invoice", "revenue"])
    per = (df.where(F.col("country").isNotNull()).groupBy("country")
           .agg(F.sum("revenue").alias("total_revenue"),
                F.count_distinct("customer_id").alias("customers"),
                F.count_distinct("invoice").alias("orders"))
           .withColumn("avg_order_value", F.col("total_revenue") / F.col("orders")))
    ret = (retention_features_frame(raw).groupBy("country")
           .agg(F.count(F.lit(1)).alias("first_half_customers"),
                F.avg("returned").alias("retention_rate")))
    return (per.join(ret, "country", "left")
            .select("country", "total_revenue", "customers", "orders", "avg_order_value",
                    F.coalesce("first_half_customers", F.lit(0)).alias("first_half_customers"),
                    "retention_rate")
            .orderBy(F.col("total_revenue").desc(), "country"))


COUNTRY_EXPANSION_SCORECARD_SQL = (
    RETENTION_FEATURES_SQL.rstrip().rsplit("SELECT f.customer_id", 1)[0] + """
, per AS (SELECT country, sum(revenue) AS total_revenue, count(DISTINCT customer_id) AS customers,
            count(DISTINCT invoice) AS orders FROM sales WHERE country IS NOT NULL GROUP BY country),
ret AS (SELECT country, count(*) AS first_half_customers, avg(returned) AS retention_rate
        FROM feats GROUP BY country)
SELECT per.country, total_revenue, customers, orders, total_revenue / orders AS avg_order_value,
  coalesce(first_half_customers, 0) AS first_half_customers, retention_rate
FROM per LEFT JOIN ret ON per.country = ret.country
ORDER BY total_revenue DESC, per.country
""")
