"""Jobs on keeping customers: how long they stay, and whom to write to with which offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_key
from tillwise.plans.baskets import customer_offers
from tillwise.plans.common import LINES_SQL_PREAMBLE, raw_lines
from tillwise.plans.retention import next_period_return_scores
from tillwise.session import work_root
from tillwise.sources.order_lines import sales
from tillwise.sources.saved_tables import save_tables, saved_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase: how many of them buy in each later month, and for how much."""
    number = F.year("invoice_ts") * 12 + F.month("invoice_ts")
    dated = sales(raw_lines(spark, data_dir), ["line_id", "customer_id", "invoice_ts", "revenue"]).where("invoice_ts IS NOT NULL")
    # A customer's lines shrink to one row a month before they meet.
    monthly = dated.groupBy("customer_id", month_key("invoice_ts").alias("month"), number.alias("number")).agg(F.sum("revenue").alias("revenue"))
    first = F.min(F.struct("number", "month")).over(Window.partitionBy("customer_id"))
    by_cohort = monthly.withColumn("first", first).groupBy(
        F.col("first.month").alias("cohort"), (F.col("number") - F.col("first.number")).alias("months_since")).agg(
            F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    customers = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return by_cohort.withColumn("customers", customers).select(
        "cohort", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "revenue")


COHORT_RETENTION_SQL = LINES_SQL_PREAMBLE + """
, dated AS (SELECT customer_id, date_trunc('month', invoice_ts) AS month, revenue FROM sales WHERE invoice_ts IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, any_value(customers) AS customers,
  count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / any_value(customers) AS retention, sum(revenue) AS revenue
FROM dated JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohorts.cohort, month
"""


def retention_campaign(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers of the second half of the sales period with their chance of coming back, the revenue at stake and products to offer them.

    Saves the list in ``out_dir`` (default: ``retention_campaign`` under the shared work folder) in place of the one before, and returns it.
    """
    scores = next_period_return_scores(spark, data_dir).select("customer_id", "probability", F.col("total_revenue").alias("revenue"))
    offered = customer_offers(spark, data_dir).groupBy("customer_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "stock_code"))), lambda offer: offer["stock_code"]).alias("offers"))
    campaign = scores.join(offered, "customer_id", "left").select(
        "customer_id", "probability", (F.col("probability") <= 0.5).alias("at_risk"), "revenue",
        ((1 - F.col("probability")) * F.col("revenue")).alias("revenue_at_risk"),
        F.coalesce("offers", F.array().cast("array<string>")).alias("offers"))
    out = out_dir or f"{work_root(spark)}/retention_campaign"
    save_tables(spark, out, {"customers": campaign})
    return saved_table(spark, out, "customers")
