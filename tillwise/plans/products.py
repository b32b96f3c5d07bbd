"""Jobs on the range of products: the catalogue and the demand to plan stock for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.common import LINES_SQL_PREAMBLE, raw_lines
from tillwise.session import work_root
from tillwise.sources.order_lines import lines
from tillwise.sources.saved_tables import save_tables, saved_table

HISTORY_MONTHS = 12


def product_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One agreed name and category per product code, the number of spellings in use, and when it was first and last sold.

    The most frequent spelling wins, outer spaces aside; of equally frequent ones the smaller. Saves the catalogue in
    ``out_dir`` (default: ``product_catalogue`` under the shared work folder) in place of the one before, and returns it.
    """
    when_sold = F.when(F.col("quantity") > 0, F.col("invoice_ts"))
    written = lines(raw_lines(spark, data_dir), columns=["line_id", "stock_code", "description", "category", "quantity", "invoice_ts"]).groupBy(
        "stock_code", "description", "category").agg(
            F.count(F.lit(1)).alias("n"), F.min(when_sold).alias("first_sold"), F.max(when_sold).alias("last_sold"))
    name = F.trim("description")
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("name", F.when(name != "", name)), ("spelling", F.when(name != "", F.col("description"))), ("category", F.col("category")))))
    # Texts are counted one by one before they meet at their product, so a product of very many lines is no load on one task.
    counted = written.select("*", F.inline(kinds)).groupBy("stock_code", "kind", "value").agg(
        F.sum("n").alias("n"), F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"))

    def of(kind: str, value: Column) -> Column:
        return F.when((F.col("kind") == kind) & F.col("value").isNotNull(), value)

    def leading(kind: str) -> Column:
        return F.min(of(kind, F.struct((-F.col("n")).alias("order"), "value")))["value"]

    catalogue = counted.groupBy("stock_code").agg(
        F.coalesce(leading("name"), F.lit("Unknown")).alias("name"), leading("category").alias("category"),
        F.count(of("spelling", F.lit(1))).alias("spellings"), F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"))
    out = out_dir or f"{work_root(spark)}/product_catalogue"
    save_tables(spark, out, {"products": catalogue})
    return saved_table(spark, out, "products")


PRODUCT_CATALOGUE_SQL = LINES_SQL_PREAMBLE + """
, names AS (SELECT stock_code, trim(description, ' ') AS name, count(*) AS n FROM lines WHERE trim(description, ' ') <> '' GROUP BY ALL),
categories AS (SELECT stock_code, category, count(*) AS n FROM lines WHERE category IS NOT NULL GROUP BY ALL),
named AS (SELECT stock_code, name FROM names QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, name) = 1),
sorted AS (SELECT stock_code, category FROM categories QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, category) = 1)
SELECT l.stock_code, coalesce(any_value(n.name), 'Unknown') AS name, any_value(s.category) AS category,
  count(DISTINCT l.description) FILTER (trim(l.description, ' ') <> '') AS spellings,
  min(invoice_ts) FILTER (quantity > 0) AS first_sold, max(invoice_ts) FILTER (quantity > 0) AS last_sold
FROM lines l LEFT JOIN named n USING (stock_code) LEFT JOIN sorted s USING (stock_code) GROUP BY l.stock_code
"""


def forecast_product_demand(spark: SparkSession, data_dir: str, h: int = 3) -> DataFrame:
    """Units of each product in the next ``h`` months, beside what the same forecast would have said of the last ``h``.

    The forecast is the median of the product's units in the twelve months before (all, if fewer), months without a sale
    included: one large order does not move it. Forecasts of past months use earlier months only.
    """
    number = F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1
    units = lines(raw_lines(spark, data_dir), F.col("quantity") > 0, ["line_id", "stock_code", "quantity", "invoice_ts"]).where(
        "invoice_ts IS NOT NULL").groupBy("stock_code", number.alias("month")).agg(F.sum("quantity").alias("units")).checkpoint()
    first, last = units.agg(F.coalesce(F.min("month"), F.lit(0)), F.coalesce(F.max("month"), F.lit(0))).first()

    def sold(month: Column) -> Column:
        return F.coalesce(F.try_element_at("by_month", month), F.lit(0).cast("long"))

    def median_before(month: int) -> Column:
        past = range(max(first, month - HISTORY_MONTHS), month)
        if not past:
            return F.lit(0.0)
        ordered = F.sort_array(F.array(*(sold(F.lit(m)) for m in past)))
        return (ordered[(len(past) - 1) // 2] + ordered[len(past) // 2]) / 2

    def row(month: int) -> Column:
        recent = month <= last
        return F.struct(F.lit(f"{month // 12:04d}-{month % 12 + 1:02d}").alias("month"),
                        F.col("before_recent" if recent else "before_next").alias("forecast"),
                        (sold(F.lit(month)) if recent else F.lit(None).cast("long")).alias("actual"))

    # A product has one entry for each month, however many lines it has.
    products = units.groupBy("stock_code").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("by_month"))
    return products.select("*", median_before(last - h + 1).alias("before_recent"), median_before(last + 1).alias("before_next")).select(
        "stock_code", F.inline(F.array(*(row(m) for m in range(last - h + 1, last + h + 1)))))


FORECAST_PRODUCT_DEMAND_SQL = LINES_SQL_PREAMBLE + """
, units AS (SELECT stock_code, date_trunc('month', invoice_ts) AS month, sum(quantity) AS units
            FROM lines WHERE quantity > 0 AND invoice_ts IS NOT NULL GROUP BY ALL),
span AS (SELECT min(month) AS first, max(month) AS last FROM units),
grid AS (SELECT stock_code, month, coalesce(units, 0) AS units
         FROM (SELECT * FROM (SELECT DISTINCT stock_code FROM units),
                             (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month FROM span))
         LEFT JOIN units USING (stock_code, month)),
asked AS (SELECT last + to_months(CAST(k AS INT)) AS month, last + to_months(CASE WHEN k <= 0 THEN -2 ELSE 1 END) AS upto, k <= 0 AS recent
          FROM span, range(-2, 4) r(k))
SELECT g.stock_code, strftime(a.month, '%Y-%m') AS month,
  coalesce(median(g.units) FILTER (g.month < a.upto AND g.month >= a.upto - INTERVAL 12 MONTH), 0) AS forecast,
  CASE WHEN a.recent THEN CAST(coalesce(sum(g.units) FILTER (g.month = a.month), 0) AS BIGINT) END AS actual
FROM grid g, asked a GROUP BY g.stock_code, a.month, a.upto, a.recent
"""
