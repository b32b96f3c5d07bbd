"""Feature engineering: customer and invoice aggregates, encodings, scaling and splits.

Scalars that every row needs (a snapshot time, a mean, a standard deviation)
are scalar subqueries: computed once, inlined into the row-level stage, never
a cross join. Code tables hold one row per distinct label.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import calendar_days, elapsed_days
from tillwise.operators.quantiles import values_at_ranks

_HASH_BITS = (1 << 52) - 1  # hashes fit a double exactly, so rank selection is exact


def first_non_null(c: str, order: list[str]) -> Column:
    """First non-null value of ``c`` in the order of ``order`` columns (an aggregate)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order])))


def label_codes(df: DataFrame, col: str, code: str = "code") -> DataFrame:
    """0-based code of each distinct non-null value in code-point order.

    The window runs over the distinct values only (one row per label).
    """
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct()
    return distinct.withColumn(
        code, (F.row_number().over(Window.orderBy(F.col(col).cast("binary"))) - 1).cast("int"))


def lookup(df: DataFrame, table: DataFrame, key: str, value: str) -> DataFrame:
    """Adds ``value`` from a key-unique ``table`` by ``key`` (null when absent)."""
    df = df.drop(value)
    return df.join(table.select(key, value), key, "left").select(*df.columns, value)


def with_label_code(df: DataFrame, col: str, code: str) -> DataFrame:
    """Adds the code of ``col`` among the frame's own sorted distinct values.

    The frame is checkpointed first, so the rows and their code table come from
    one computation instead of two.
    """
    df = df.checkpoint(eager=True)
    return lookup(df, label_codes(df, col, code), col, code)


def one_hot(df: DataFrame, col: str, codes: DataFrame, code: str = "code",
            out: str = "one_hot") -> DataFrame:
    """Boolean indicator array per row, one entry per code in code order, none dropped."""
    size = codes.count()  # one row per label
    joined = lookup(df, codes, col, code)
    return joined.withColumn(
        out, F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: i == F.col(code))
    ).drop(code)


def standardize(df: DataFrame, cols: list[str], ddof: int = 0, suffix: str = "_z") -> DataFrame:
    """Z-scores over non-null values; population (ddof 0) or sample (ddof 1) deviation.

    A constant column gives 0; null stays null.
    """
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    # One scalar subquery carrying every statistic: the input is aggregated once.
    stats = df.agg(F.struct(*[e for c in cols for e in (
        F.avg(c).alias(f"m_{c}"), std(c).alias(f"s_{c}"))]).alias("st")).scalar()
    out = df
    for c in cols:
        m = stats.getField(f"m_{c}")
        s = stats.getField(f"s_{c}")
        z = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            s.isNull() | (s == 0), F.lit(0.0)).otherwise((F.col(c) - m) / s)
        out = out.withColumn(f"{c}{suffix}", z)
    return out


def minmax_params(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column (a fitted scaler; a handful of numbers)."""
    row = df.agg(*[e for c in cols for e in (F.min(c).alias(f"lo_{c}"),
                                             F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def minmax_apply(df: DataFrame, params: dict[str, tuple[float, float]],
                 suffix: str = "") -> DataFrame:
    """``(x - min) / (max - min)`` with fitted bounds, unclipped; a constant column gives 0."""
    out = df
    for c, (lo, hi) in params.items():
        if lo is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(f"{c}{suffix}", scaled.cast("double"))
    return out


def minmax_scale(df: DataFrame, cols: list[str], suffix: str = "_s") -> DataFrame:
    """Min-max scaling with bounds taken as scalar subqueries of the same frame."""
    stats = df.agg(F.struct(*[e for c in cols for e in (
        F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).alias("st")).scalar()
    out = df
    for c in cols:
        lo = stats.getField(f"lo_{c}")
        hi = stats.getField(f"hi_{c}")
        scaled = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
        out = out.withColumn(f"{c}{suffix}", scaled.cast("double"))
    return out


def rfm(sales: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Recency (whole days from a customer's last sale to the day after the last sale
    overall), frequency (distinct invoices) and monetary value per customer.

    ``bounds`` may give a cheaper frame with the same ``invoice_ts`` values for the
    snapshot (a scalar subquery)."""
    src = sales if bounds is None else bounds
    snapshot = src.agg(F.max("invoice_ts") + F.expr("INTERVAL 1 DAY")).scalar()
    per = (sales.groupBy("customer_id")
           .agg(F.max("invoice_ts").alias("last_ts"),
                F.count_distinct("invoice").alias("frequency"),
                F.sum("revenue").alias("monetary")))
    return per.select("customer_id", elapsed_days("last_ts", snapshot).alias("recency"),
                      "frequency", "monetary")


def calendar_rfm(sales: DataFrame, as_of: str) -> DataFrame:
    """Recency in calendar days from the last sale's date to ``as_of``, distinct invoices
    and the sum of non-null revenue per customer."""
    per = (sales.groupBy("customer_id")
           .agg(F.max("invoice_ts").alias("last_ts"),
                F.count_distinct("invoice").alias("frequency"),
                F.sum("revenue").alias("monetary")))
    return per.select("customer_id",
                      calendar_days("last_ts", F.lit(as_of).cast("date")).cast("bigint")
                      .alias("recency"), "frequency", "monetary")


def retention_features(halves: DataFrame) -> DataFrame:
    """Per customer with a first-half sale: recency to the midpoint, orders, revenue and
    quantity totals and means, main country, country code and whether they came back.

    ``halves`` holds sales with ``half`` (1 or 2) and ``midpoint``. One grouped
    aggregate computes everything with conditional expressions.
    """
    first = F.col("half") == 1
    per = (halves.groupBy("customer_id")
           .agg(F.count_if(first).alias("_first_lines"),
                F.max(F.when(first, F.col("invoice_ts"))).alias("_last_ts"),
                F.first("midpoint").alias("_midpoint"),
                F.count_distinct(F.when(first, F.col("invoice"))).alias("frequency"),
                F.sum(F.when(first, F.col("revenue"))).alias("total_revenue"),
                F.avg(F.when(first, F.col("revenue"))).alias("avg_revenue"),
                F.sum(F.when(first, F.col("quantity"))).alias("total_quantity"),
                F.avg(F.when(first, F.col("quantity"))).alias("avg_quantity"),
                F.mode(F.when(first, F.col("country")), deterministic=True).alias("_mode"),
                F.max((F.col("half") == 2).cast("int")).alias("returned")))
    feats = (per.where(F.col("_first_lines") > 0)
             .select("customer_id",
                     elapsed_days("_last_ts", "_midpoint").alias("recency"),
                     "frequency", "total_revenue", "avg_revenue", "total_quantity",
                     "avg_quantity", F.coalesce("_mode", F.lit("Unknown")).alias("country"),
                     F.col("returned").cast("int").alias("returned")))
    return with_label_code(feats, "country", "country_code").select(
        "customer_id", "recency", "frequency", "total_revenue", "avg_revenue",
        "total_quantity", "avg_quantity", "country", "country_code", "returned")


def invoice_features(sales: DataFrame) -> DataFrame:
    """Per invoice: quantity, mean price, revenue, distinct products, first customer,
    country and time in delivery order, calendar parts (Monday = 0), country code and
    ``ln(1 + revenue)``."""
    order = ["exported_at", "line_id"]
    per = (sales.groupBy("invoice")
           .agg(F.sum("quantity").alias("total_quantity"), F.avg("price").alias("avg_price"),
                F.sum("revenue").alias("total_revenue"),
                F.count_distinct("stock_code").alias("unique_products"),
                first_non_null("customer_id", order).alias("customer_id"),
                first_non_null("country", order).alias("country"),
                first_non_null("invoice_ts", order).alias("invoice_ts")))
    per = per.select("*", F.weekday("invoice_ts").alias("weekday"),
                     F.hour("invoice_ts").alias("hour"), F.month("invoice_ts").alias("month"),
                     F.log1p("total_revenue").alias("log_revenue"))
    return with_label_code(per, "country", "country_code").select(
        "invoice", "total_quantity", "avg_price", "total_revenue", "unique_products",
        "customer_id", "country", "invoice_ts", F.col("weekday").cast("int"),
        F.col("hour").cast("int"), F.col("month").cast("int"), "country_code", "log_revenue")


def exact_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 0,
                out: str = "split") -> DataFrame:
    """Random split with exactly ``ceil(test_fraction * n)`` test rows, repeatable.

    Rows are ordered by a seeded hash of ``key`` (ties by key); the first
    ``ceil(test_fraction * n)`` are 'test'. The threshold is found by exact rank
    selection, so membership does not depend on partitioning and no global
    window or sort is needed. ``key`` must be unique.
    """
    # Checkpointed: the selection passes below all read one materialised copy.
    hashed = (df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))
                            .bitwiseAND(F.lit(_HASH_BITS))).checkpoint(eager=True))
    n = hashed.count()
    k = math.ceil(test_fraction * n)
    if k == 0:
        return hashed.withColumn(out, F.lit("train")).drop("_h")
    _, found = values_at_ranks(hashed, {"_h": [k - 1]})
    v = int(found["_h"][k - 1])
    below = hashed.where(F.col("_h") < v).count()
    ties = sorted(r[0] for r in hashed.where(F.col("_h") == v).select(key).collect())
    chosen = ties[: k - below]
    is_test = (F.col("_h") < v) | ((F.col("_h") == v) & F.col(key).isin(chosen))
    return hashed.withColumn(out, F.when(is_test, "test").otherwise("train")).drop("_h")
