"""Line-level jobs: loading, selecting, labelling, routing and auditing invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.labels import (
    canonical_country,
    high_value_flag,
    positive_score,
    quantity_band,
    region_of,
    revenue_band,
    transaction_type,
)
from tillwise.operators.cleaning import route, with_midpoint
from tillwise.operators.reports import top_k
from tillwise.plans.common import LINES_SQL_PREAMBLE, raw_lines
from tillwise.session import new_work_dir
from tillwise.sources.order_lines import LINE_COLUMNS, is_sale, lines, sales, typed_lines


def write_typed_lines(typed: DataFrame, path: str) -> None:
    """Writes typed lines as Parquet, clustered by line id so later key lookups prune row groups."""
    (typed.sortWithinPartitions("line_id").write.mode("overwrite").parquet(path))


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines, each ``line_id`` once, written as a table every report can start from."""
    path = new_work_dir(spark, "typed_lines")
    write_typed_lines(lines(raw_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


LOAD_ORDER_LINES_SQL = LINES_SQL_PREAMBLE + "SELECT * FROM lines"


def valid_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales every analysis page starts from: known customer, positive quantity and price."""
    return sales(raw_lines(spark, data_dir))


VALID_SALES_LINES_SQL = LINES_SQL_PREAMBLE + "SELECT * FROM sales"


def first_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines in delivery order (exported_at, then line_id).

    They lie within the ``n`` earliest export times, so only lines of those are deduplicated.
    """
    raw = raw_lines(spark, data_dir)
    last = (raw.select("exported_at").distinct().orderBy("exported_at").limit(n)
            .agg(F.max("exported_at")).scalar())
    early = F.col("exported_at").isNull() | (F.col("exported_at") <= last)
    ranked = top_k(lines(raw, early), n,
                   [F.col("exported_at").asc(), F.col("line_id").asc()])
    return ranked.select("rank", *LINE_COLUMNS)


FIRST_LINES_SQL = LINES_SQL_PREAMBLE + """
SELECT CAST(row_number() OVER (ORDER BY exported_at, line_id) AS INTEGER) AS rank, *
FROM lines ORDER BY exported_at, line_id LIMIT 10
"""


def line_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and quantity band of every line."""
    df = lines(raw_lines(spark, data_dir), columns=["line_id", "quantity", "revenue"])
    return df.select("line_id", revenue_band("revenue").alias("revenue_band"),
                     quantity_band("quantity").alias("quantity_band"))


LINE_BANDS_SQL = LINES_SQL_PREAMBLE + """
SELECT line_id,
  CASE WHEN revenue < 0 THEN 'return' WHEN revenue < 50 THEN 'small'
       WHEN revenue < 150 THEN 'medium' WHEN revenue >= 150 THEN 'large' END AS revenue_band,
  CASE WHEN quantity < 0 THEN 'return' WHEN quantity <= 5 THEN 'low'
       WHEN quantity <= 20 THEN 'normal' WHEN quantity >= 21 THEN 'high' END AS quantity_band
FROM lines
"""


def derive_batch_lines(typed: DataFrame) -> DataFrame:
    """The batch report's cleaned line table: calendar parts (weekday Sunday = 1),
    gross and net revenue, region, filled description and the line flags."""
    desc = F.when(F.col("description").isNull() | (F.trim("description") == ""),
                  F.lit("Unknown")).otherwise(F.col("description"))
    net = F.col("quantity") * F.col("price") * (1 - F.col("discount")) + F.col("shipping_cost")
    return typed.select(
        "line_id",
        F.month("invoice_ts").alias("month"), F.year("invoice_ts").alias("year"),
        F.dayofweek("invoice_ts").alias("weekday"),
        "revenue", net.alias("net_revenue"), region_of(F.rtrim("country")).alias("region"),
        desc.alias("description"),
        F.col("customer_id").isNull().cast("int").alias("customer_missing"),
        transaction_type("quantity").alias("transaction_type"),
        high_value_flag("revenue").alias("high_value"),
        positive_score("quantity", "price", "revenue").alias("score"))


def batch_line_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived line fields of the batch report, one row per line."""
    return derive_batch_lines(lines(raw_lines(spark, data_dir)))


def route_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales, returns and known-customer subsets, saved in one pass over the lines.

    Each subset is a partition (``subset=sales`` and so on) of the table in ``out_dir``, which
    must not exist yet (default: a new folder under the shared work folder).
    """
    df = lines(raw_lines(spark, data_dir), columns=["line_id", "quantity", "customer_id"])
    tagged = route(df, {
        "sales": F.col("quantity") >= 0,
        "returns": F.col("quantity").isNull() | (F.col("quantity") < 0),
        "known": F.col("customer_id").isNotNull(),
    })
    path = out_dir or new_work_dir(spark, "routed_lines")
    tagged.select("subset", "line_id").write.partitionBy("subset").parquet(path)
    return spark.read.schema("line_id long, subset string").parquet(path).select("subset", "line_id")


ROUTE_LINES_SQL = LINES_SQL_PREAMBLE + """
SELECT 'sales' AS subset, line_id FROM lines WHERE quantity >= 0
UNION ALL SELECT 'returns', line_id FROM lines WHERE quantity IS NULL OR quantity < 0
UNION ALL SELECT 'known', line_id FROM lines WHERE customer_id IS NOT NULL
"""


def clean_lines(typed: DataFrame) -> DataFrame:
    """Missing description becomes 'Unknown'; lines without a customer are dropped."""
    return (typed.withColumn("description", F.coalesce("description", F.lit("Unknown")))
            .where(F.col("customer_id").isNotNull()))


def clean_lines_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saves the cleaned lines; line counts before and after, and how many descriptions were filled.

    The table goes to ``out_dir``, which must not exist yet (default: a new folder under the
    shared work folder).
    """
    raw = raw_lines(spark, data_dir)
    path = out_dir or new_work_dir(spark, "clean_lines")
    clean_lines(lines(raw)).write.parquet(path)
    after = spark.read.parquet(path).count()
    return (lines(raw, columns=["line_id", "description"])
            .agg(F.count(F.lit(1)).alias("rows_before"),
                 F.count_if(F.col("description").isNull()).alias("descriptions_filled"))
            .select("rows_before", F.lit(after).cast("long").alias("rows_after"),
                    (F.col("rows_before") - after).alias("rows_removed"), "descriptions_filled"))


CLEAN_LINES_AUDIT_SQL = LINES_SQL_PREAMBLE + """
SELECT count(*) AS rows_before, count(customer_id) AS rows_after,
  count(*) - count(customer_id) AS rows_removed,
  count(*) FILTER (WHERE description IS NULL) AS descriptions_filled
FROM lines
"""


def midpoint_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with a date, split at the midpoint of their time span into halves 1 and 2."""
    raw = raw_lines(spark, data_dir)
    df = sales(raw, columns=["line_id", "invoice_ts"])
    bounds = typed_lines(raw.where(is_sale()), ["invoice_ts"])
    return (with_midpoint(df, bounds=bounds).where(F.col("half").isNotNull())
            .select("line_id", "invoice_ts", "midpoint", F.col("half").cast("int")))


MIDPOINT_SPLIT_SQL = LINES_SQL_PREAMBLE + """
, span AS (SELECT min(invoice_ts) + (max(invoice_ts) - min(invoice_ts)) / 2 AS midpoint FROM sales)
SELECT line_id, invoice_ts, midpoint,
  CAST(CASE WHEN invoice_ts <= midpoint THEN 1 ELSE 2 END AS INTEGER) AS half
FROM sales, span WHERE invoice_ts IS NOT NULL
"""


def country_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory name of each distinct country text among sales.

    Distinct values do not depend on repeated deliveries, so no deduplication
    is needed: the distinct itself is the only shuffle.
    """
    df = (raw_lines(spark, data_dir).where(is_sale() & F.col("country").isNotNull())
          .select("country").distinct())
    return df.select("country", canonical_country("country").alias("canonical"))


COUNTRY_NAME_MAPPING_SQL = LINES_SQL_PREAMBLE + """
SELECT DISTINCT country,
  CASE country WHEN 'EIRE' THEN 'Ireland' WHEN 'Channel Islands' THEN 'United Kingdom'
    WHEN 'USA' THEN 'United States of America' WHEN 'Czech Republic' THEN 'Czechia'
    WHEN 'RSA' THEN 'South Africa' WHEN 'European Community' THEN 'France'
    ELSE country END AS canonical
FROM sales WHERE country IS NOT NULL
"""


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export day: lines exported, lines more than a day late, undated lines, largest lag."""
    df = lines(raw_lines(spark, data_dir), columns=["line_id", "invoice_ts", "exported_at"])
    # Zone-less difference, exact whatever the session time zone.
    lag_seconds = F.timestamp_diff("MICROSECOND", F.col("invoice_ts"), F.col("exported_at")) / 1e6
    return (df.groupBy(F.to_date("exported_at").alias("export_day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(lag_seconds > 86400).alias("late"),
                 F.count_if(F.col("invoice_ts").isNull()).alias("undated"),
                 (F.max(lag_seconds) / 3600.0).alias("max_lag_hours")))


LATE_LINE_REPORT_SQL = LINES_SQL_PREAMBLE + """
SELECT CAST(exported_at AS DATE) AS export_day, count(*) AS lines,
  count(*) FILTER (WHERE epoch(exported_at) - epoch(invoice_ts) > 86400) AS late,
  count(*) FILTER (WHERE invoice_ts IS NULL) AS undated,
  max(epoch(exported_at) - epoch(invoice_ts)) / 3600.0 AS max_lag_hours
FROM lines GROUP BY 1
"""


def top_country_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Known-customer lines from the ``n`` countries with most such lines (semi join)."""
    known = lines(raw_lines(spark, data_dir), F.col("customer_id").isNotNull(),
                  columns=["line_id", "country"])
    top = top_country_keys(known, n)
    return known.join(F.broadcast(top), "country", "left_semi").select("line_id", "country")


def top_country_keys(known: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null countries (at most ``n`` rows, safe to broadcast)."""
    counts = (known.where(F.col("country").isNotNull()).groupBy("country")
              .agg(F.count(F.lit(1)).alias("line_count")))
    return top_k(counts, n, [F.col("line_count").desc(), F.col("country").asc()], None)


TOP_COUNTRY_LINES_SQL = LINES_SQL_PREAMBLE + """
, known AS (SELECT * FROM lines WHERE customer_id IS NOT NULL),
top AS (SELECT country FROM known WHERE country IS NOT NULL GROUP BY country
        ORDER BY count(*) DESC, country LIMIT 10)
SELECT line_id, country FROM known WHERE country IN (SELECT country FROM top)
"""

