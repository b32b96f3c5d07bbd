"""Sales reports: grouped aggregates, top-k rankings and dimension joins.

All aggregates run as partial (map-side) plus final aggregation, so a dominant
key such as the home country costs one partial row per task, not a hot shuffle
partition. Rankings use ``orderBy(...).limit(n)`` (a top-k per task, merged)
and number the at most n surviving rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.labels import canonical_country, region_of


def top_k(df: DataFrame, n: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """First ``n`` rows by ``order`` (a top-k, never a full sort), optionally numbered from 1."""
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    # The window covers at most n rows that survived the limit.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def revenue_by(df: DataFrame, key: str = "country") -> DataFrame:
    """Revenue sum, mean and line count per non-null key."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("revenue").alias("total_revenue"), F.avg("revenue").alias("avg_revenue"),
                 F.count(F.lit(1)).alias("lines")))


def country_metrics(df: DataFrame) -> DataFrame:
    """Revenue and quantity sums and means and distinct customers per country."""
    return (df.where(F.col("country").isNotNull()).groupBy("country")
            .agg(F.sum("revenue").alias("total_revenue"), F.avg("revenue").alias("avg_revenue"),
                 F.sum("quantity").alias("total_quantity"), F.avg("quantity").alias("avg_quantity"),
                 F.count_distinct("customer_id").alias("customers")))


def country_summary(df: DataFrame) -> DataFrame:
    """Per country (trailing spaces removed, null kept as a group) and region: lines,
    distinct orders and customers, total and mean revenue, revenue per customer."""
    keyed = df.select(F.rtrim("country").alias("country"), "invoice", "customer_id", "revenue")
    return (keyed.groupBy("country")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("invoice").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("revenue").alias("total_revenue"),
                 F.avg("revenue").alias("avg_revenue"))
            .select("country", region_of("country").alias("region"), "lines", "orders",
                    "customers", "total_revenue", "avg_revenue",
                    F.try_divide("total_revenue", "customers").alias("revenue_per_customer")))


def product_summary(df: DataFrame) -> DataFrame:
    """Per (category, description): quantity and revenue sums and mean price.

    A null or blank description is 'Unknown'; trailing spaces are ignored.
    """
    desc = F.when(F.col("description").isNull() | (F.trim("description") == ""),
                  F.lit("Unknown")).otherwise(F.rtrim("description"))
    return (df.select("category", desc.alias("description"), "quantity", "revenue", "price")
            .groupBy("category", "description")
            .agg(F.sum("quantity").alias("total_quantity"),
                 F.sum("revenue").alias("total_revenue"), F.avg("price").alias("avg_price")))


def region_report(summary: DataFrame) -> DataFrame:
    """Country summary rolled up to regions (a customer in two countries counts twice)."""
    return (summary.groupBy("region")
            .agg(F.sum("orders").alias("orders_sum"), F.sum("customers").alias("customers_sum"),
                 F.sum("total_revenue").alias("total_revenue"),
                 F.avg("revenue_per_customer").alias("mean_revenue_per_customer")))


def enrich_with_country(sales: DataFrame, summary: DataFrame) -> DataFrame:
    """Adds country revenue and revenue per customer to every sale (left join).

    Countries match after trailing spaces are removed; a null country matches the
    null-country summary row. The summary has one row per country, so the join
    never multiplies rows; AQE broadcasts it when its runtime size is small.
    """
    right = summary.select(F.col("country").alias("s_country"),
                           F.col("total_revenue").alias("country_revenue"),
                           "revenue_per_customer")
    left = sales.withColumn("_key", F.rtrim("country"))
    return (left.join(right, left["_key"].eqNullSafe(right["s_country"]), "left")
            .drop("_key", "s_country"))


def territory_revenue(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Revenue per map territory; territories without sales keep a null total.

    Sales are summed per mapped name before the join, so two shop names that map
    to one territory add up instead of duplicating it.
    """
    rev = (sales.select(canonical_country("country").alias("t_name"), "revenue")
           .where(F.col("t_name").isNotNull())
           .groupBy("t_name").agg(F.sum("revenue").alias("total_revenue")))
    return (territories.join(rev, territories["name"] == rev["t_name"], "left")
            .select("name", "iso_a3", "total_revenue"))


def in_bbox(min_lon: float, max_lon: float, min_lat: float, max_lat: float) -> Column:
    """Territories whose outline box meets the given view box (edges included)."""
    return ((F.col("max_lon") >= min_lon) & (F.col("min_lon") <= max_lon)
            & (F.col("max_lat") >= min_lat) & (F.col("min_lat") <= max_lat))
