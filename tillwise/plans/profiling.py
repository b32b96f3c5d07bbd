"""Data-quality and distribution jobs over the invoice lines."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import profiling as P
from tillwise.operators.cleaning import audit_frame, iqr_filter
from tillwise.operators.quantiles import quantiles
from tillwise.plans.common import LINES_SQL_PREAMBLE, raw_lines
from tillwise.plans.lines import clean_lines
from tillwise.sources.order_lines import (
    LINE_COLUMNS,
    batch_sales,
    dedup_lines,
    held_once,
    lines,
    sales,
    typed_lines,
)

MEASURES = ["quantity", "price", "revenue"]
BATCH_MEASURES = ["quantity", "price", "revenue", "discount", "shipping_cost"]


@contextmanager
def persisted(df: DataFrame):
    """Keeps a frame that several passes read cached (spilling to disk) for the block."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, columns and distinct customers, products and countries of the raw feed.

    Every figure is a distinct count, which repeated deliveries cannot change,
    so the raw feed is aggregated directly without a separate deduplication.
    """
    raw = raw_lines(spark, data_dir)
    count_lines = F.count if held_once(raw) else F.count_distinct
    return raw.agg(count_lines("line_id").alias("lines"),
                   F.lit(len(LINE_COLUMNS)).alias("columns"),
                   F.count_distinct("customer_id").alias("customers"),
                   F.count_distinct("stock_code").alias("products"),
                   F.count_distinct("country").alias("countries"))


DATASET_OVERVIEW_SQL = LINES_SQL_PREAMBLE + """
SELECT count(*) AS lines, CAST(14 AS INTEGER) AS columns,
  count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS products,
  count(DISTINCT country) AS countries
FROM lines
"""


def null_pattern(raw: DataFrame) -> DataFrame:
    """Typed lines, each once, with every text emptied: enough to count nulls, and the
    deduplicating shuffle carries no text."""
    typed = typed_lines(raw, LINE_COLUMNS)
    return dedup_lines(typed.select(*[
        F.when(F.col(c).isNotNull(), F.lit("")).alias(c) if kind == "string" else F.col(c)
        for c, kind in typed.dtypes]), raw.count())


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and numeric flag of each loaded line column."""
    return P.schema_profile(null_pattern(raw_lines(spark, data_dir)))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the numeric line measures."""
    cols = ["quantity", "price", "revenue", "discount", "shipping_cost", "customer_id"]
    df = lines(raw_lines(spark, data_dir),
               columns=["line_id", "quantity", "price", "revenue", "discount", "shipping_cost",
                        "customer_id"])
    with persisted(df) as cached:
        return P.describe(cached, cols)


def _describe_sql(source: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(f"""SELECT '{c}' AS measure, count({c}) AS count, avg({c}) AS mean,
  stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {source}""")
    return LINES_SQL_PREAMBLE + "\nUNION ALL\n".join(parts)


DESCRIBE_MEASURES_SQL = _describe_sql(
    "lines", ["quantity", "price", "revenue", "discount", "shipping_cost", "customer_id"])


def describe_invoice_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean (whole seconds), first, quartiles and last of all lines' invoice times."""
    since = F.expr("cast(cast(invoice_ts - timestamp_ntz'1970-01-01' as interval second) as decimal(20, 6))")
    times = lines(raw_lines(spark, data_dir), columns=["line_id", "invoice_ts"]).select(
        (since * 1_000_000).cast("long").alias("micros")).checkpoint(eager=True)
    found = quantiles(times, ["micros"], [0.25, 0.5, 0.75])["micros"]
    total = times.agg(F.sum(F.col("micros").cast("decimal(20, 0)"))).first()[0]

    def time(micros: float | None) -> datetime | None:
        return None if micros is None else datetime(1970, 1, 1) + timedelta(microseconds=int(micros))

    mean = None if total is None else int(total) // found["count"] // 1_000_000 * 1_000_000
    return spark.createDataFrame(
        [(found["count"], time(mean), time(found["min"]), *[time(found["q"][p]) for p in (0.25, 0.5, 0.75)],
          time(found["max"]))],
        "count bigint, mean timestamp_ntz, min timestamp_ntz, p25 timestamp_ntz, p50 timestamp_ntz, "
        "p75 timestamp_ntz, max timestamp_ntz")


DESCRIBE_INVOICE_TIMES_SQL = LINES_SQL_PREAMBLE + """
SELECT count(invoice_ts) AS count,
  make_timestamp(CAST(floor(sum(epoch_us(invoice_ts)) / count(invoice_ts) / 1000000) AS BIGINT) * 1000000) AS mean,
  min(invoice_ts) AS min, quantile_cont(invoice_ts, 0.25) AS p25, quantile_cont(invoice_ts, 0.5) AS p50,
  quantile_cont(invoice_ts, 0.75) AS p75, max(invoice_ts) AS max FROM lines"""


def batch_means_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five measures of batch sales with averaged-percentile quartiles."""
    df = batch_sales(raw_lines(spark, data_dir), columns=["line_id"] + BATCH_MEASURES)
    with persisted(df) as cached:
        return P.averaged_summary(cached, BATCH_MEASURES)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column before cleaning and after (customer required, description filled)."""
    raw = raw_lines(spark, data_dir)
    if held_once(raw):  # reading such a table twice is cheaper than caching it
        typed = null_pattern(raw)
        return P.missing_report({"raw": typed, "cleaned": clean_lines(typed)})
    with persisted(null_pattern(raw)) as cached:
        return P.missing_report({"raw": cached, "cleaned": clean_lines(cached)})


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of quantity, price and revenue before and after the IQR filter."""
    raw = raw_lines(spark, data_dir)
    known = lines(raw, F.col("customer_id").isNotNull(), columns=["line_id"] + MEASURES)
    rows = []
    with persisted(known) as cached:
        for rec in P.box_stats(cached, MEASURES):
            rows.append({"stage": "before", **rec})
    kept, _ = iqr_filter(sales(raw, columns=["line_id"] + MEASURES), ["quantity", "price"])
    with persisted(kept) as cached:
        for rec in P.box_stats(cached, MEASURES):
            rows.append({"stage": "after", **rec})
    cols = ["stage", "measure", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
    return spark.createDataFrame(
        [tuple(r[c] for c in cols) for r in rows],
        "stage string, measure string, q1 double, median double, q3 double, "
        "whisker_low double, whisker_high double, outliers bigint")


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales left after removing quantity outliers, then price outliers (1.5 IQR fences)."""
    df = sales(raw_lines(spark, data_dir), columns=["line_id", "quantity", "price", "revenue"])
    kept, _ = iqr_filter(df, ["quantity", "price"])
    return kept


def iqr_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and lines removed by each IQR filter pass."""
    df = sales(raw_lines(spark, data_dir), columns=["line_id", "quantity", "price", "revenue"])
    _, audit = iqr_filter(df, ["quantity", "price"])
    return audit_frame(spark, audit)


IQR_OUTLIER_FILTER_SQL = LINES_SQL_PREAMBLE + """
, f1 AS (SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3 FROM sales),
p1 AS (SELECT s.* FROM sales s, f1
       WHERE s.quantity BETWEEN f1.q1 - 1.5 * (f1.q3 - f1.q1) AND f1.q3 + 1.5 * (f1.q3 - f1.q1)),
f2 AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM p1)
SELECT line_id, quantity, price, revenue FROM p1, f2
WHERE p1.price BETWEEN f2.q1 - 1.5 * (f2.q3 - f2.q1) AND f2.q3 + 1.5 * (f2.q3 - f2.q1)
"""


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of sales quantity, price and revenue, and a 50-bin price histogram."""
    df = sales(raw_lines(spark, data_dir), columns=["line_id"] + MEASURES).checkpoint(eager=True)
    return P.histograms(df, {"quantity": ("quantity", 30), "price": ("price", 30),
                             "revenue": ("revenue", 30), "price_50": ("price", 50)})


def revenue_normal_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample std of batch-sale revenue: the fitted normal curve."""
    df = batch_sales(raw_lines(spark, data_dir), columns=["line_id", "revenue"])
    return (df.where(F.col("revenue").isNotNull())
            .agg(F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("mean"),
                 F.stddev_samp("revenue").alias("std")))


REVENUE_NORMAL_OVERLAY_SQL = LINES_SQL_PREAMBLE + """
SELECT count(*) AS n, avg(revenue) AS mean, stddev_samp(revenue) AS std
FROM batch_sales WHERE revenue IS NOT NULL
"""


def revenue_histogram_with_curve(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of batch-sale revenue in percent, with the height of the fitted normal curve at each bin's midpoint."""
    revenue = batch_sales(raw_lines(spark, data_dir), columns=["line_id", "revenue"]).where(F.col("revenue").isNotNull())
    with persisted(revenue) as cached:
        n, mean, std = cached.agg(F.count(F.lit(1)), F.avg("revenue"), F.stddev_samp("revenue")).first()
        found = P.histograms(cached, {"revenue": ("revenue", bins)}).checkpoint()  # a row per bin
    width, middle = F.col("high") - F.col("low"), (F.col("low") + F.col("high")) / 2
    curve = 100 * width * F.exp(-F.pow((middle - F.lit(mean)) / F.lit(std), 2) / 2) / (F.lit(std) * math.sqrt(2 * math.pi)) if std else F.lit(None)
    return found.select("bin", "low", "high", "count", (100 * F.col("count") / F.lit(n)).alias("percent"), curve.cast("double").alias("curve"))


REVENUE_HISTOGRAM_WITH_CURVE_SQL = LINES_SQL_PREAMBLE + """
, vals AS (SELECT revenue FROM batch_sales WHERE revenue IS NOT NULL),
s AS (SELECT count(*) AS n, avg(revenue) AS mean, stddev_samp(revenue) AS std, min(revenue) AS lo, max(revenue) AS hi FROM vals),
e AS (SELECT n, mean, std, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM s),
bins AS (SELECT e.*, b AS bin, lo + (b - 1) * ((hi - lo) / 30) AS low, CASE WHEN b = 30 THEN hi ELSE lo + b * ((hi - lo) / 30) END AS high
         FROM e, range(1, 31) t(b) WHERE n > 0),
counts AS (SELECT b.bin, count(v.revenue) AS count FROM bins b
           LEFT JOIN vals v ON v.revenue >= b.low AND (v.revenue < b.high OR b.bin = 30) GROUP BY b.bin)
SELECT CAST(bin AS INT) AS bin, low, high, count, 100 * count / n AS percent,
  CASE WHEN std > 0 THEN 100 * (high - low) * exp(-pow(((low + high) / 2 - mean) / std, 2) / 2) / (std * sqrt(2 * pi())) END AS curve
FROM bins JOIN counts USING (bin)
"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of sales quantity, price and revenue."""
    df = sales(raw_lines(spark, data_dir), columns=["line_id"] + MEASURES)
    return P.correlation_frame(spark, P.correlations(df, MEASURES), with_tests=False)


def correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson r, pair counts and two-sided p-values of five batch-sale measures."""
    df = batch_sales(raw_lines(spark, data_dir), columns=["line_id"] + BATCH_MEASURES)
    return P.correlation_frame(spark, P.correlations(df, BATCH_MEASURES, unit_diagonal=True),
                               with_tests=True)


def approx_measure_quantiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of sales quantity, price and revenue.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most ``n / accuracy`` (0.0001 n by default), inside the 0.001 n promised.
    """
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    df = sales(raw_lines(spark, data_dir), columns=["line_id"] + MEASURES)
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                    for c in MEASURES])
    longf = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.arrays_zip(
            F.array(*[F.lit(p) for p in probs]).alias("p"), F.col(c).alias("value")).alias("pv"))
        for c in MEASURES])).alias("m"))
    return (longf.select("m.measure", F.explode("m.pv").alias("pv"))
            .select("measure", F.col("pv.p").alias("p"), F.col("pv.value").alias("value")))


def _missing_sql() -> str:
    cleaned = ", ".join("coalesce(description, 'Unknown') AS description" if c == "description"
                        else c for c in LINE_COLUMNS)
    parts = []
    for stage, source in (("raw", "lines"), ("cleaned", "cleaned")):
        for c in LINE_COLUMNS:
            parts.append(f"SELECT '{stage}' AS stage, '{c}' AS column_name, "
                         f"count(*) - count({c}) AS nulls, "
                         f"100.0 * (count(*) - count({c})) / count(*) AS percent FROM {source}")
    return (LINES_SQL_PREAMBLE + f", cleaned AS (SELECT {cleaned} FROM lines "
            "WHERE customer_id IS NOT NULL)\n" + "\nUNION ALL\n".join(parts))


MISSING_VALUE_REPORT_SQL = _missing_sql()


def _correlation_sql(cols: list[str]) -> str:
    parts = []
    for x in cols:
        for y in cols:
            r = (f"CASE WHEN var_pop({x}) > 0 THEN 1.0 END" if x == y
                 else f"CASE WHEN var_pop({x}) > 0 AND var_pop({y}) > 0 THEN corr({y}, {x}) END")
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r FROM sales")
    return LINES_SQL_PREAMBLE + "\nUNION ALL\n".join(parts)


MEASURE_CORRELATIONS_SQL = _correlation_sql(MEASURES)

IQR_OUTLIER_AUDIT_SQL = LINES_SQL_PREAMBLE + """
, f1 AS (SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3,
           count(*) AS n FROM sales),
p1 AS (SELECT s.* FROM sales s, f1
       WHERE s.quantity BETWEEN f1.q1 - 1.5 * (f1.q3 - f1.q1) AND f1.q3 + 1.5 * (f1.q3 - f1.q1)),
f2 AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3,
         count(*) AS n FROM p1),
p2 AS (SELECT p1.* FROM p1, f2
       WHERE p1.price BETWEEN f2.q1 - 1.5 * (f2.q3 - f2.q1) AND f2.q3 + 1.5 * (f2.q3 - f2.q1))
SELECT 'quantity' AS measure, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
  q3 + 1.5 * (q3 - q1) AS upper, n AS rows_before, n - (SELECT count(*) FROM p1) AS removed
FROM f1
UNION ALL
SELECT 'price', q1, q3, q3 - q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), n,
  n - (SELECT count(*) FROM p2) FROM f2
"""

MEASURE_HISTOGRAMS_SQL = LINES_SQL_PREAMBLE + """
, vals AS (
  SELECT 'quantity' AS series, CAST(quantity AS DOUBLE) AS v, 30 AS bins FROM sales
  UNION ALL SELECT 'price', price, 30 FROM sales
  UNION ALL SELECT 'revenue', revenue, 30 FROM sales
  UNION ALL SELECT 'price_50', price, 50 FROM sales),
rng AS (
  SELECT series, any_value(bins) AS bins,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals WHERE v IS NOT NULL GROUP BY series),
grid AS (
  SELECT series, CAST(b AS INTEGER) AS bin, bins, lo + (b - 1) * ((hi - lo) / bins) AS low,
    CASE WHEN b = bins THEN hi ELSE lo + b * ((hi - lo) / bins) END AS high
  FROM rng, LATERAL (SELECT unnest(range(1, bins + 1)) AS b))
SELECT g.series, g.bin, g.low, g.high, count(v.v) AS count
FROM grid g LEFT JOIN vals v ON v.series = g.series AND v.v >= g.low
  AND (v.v < g.high OR (g.bin = g.bins AND v.v = g.high))
GROUP BY g.series, g.bin, g.low, g.high
"""


def _box_sql() -> str:
    def block(stage: str, source: str) -> str:
        parts = []
        for c in MEASURES:
            parts.append(f"""SELECT '{stage}' AS stage, '{c}' AS measure, q1, median, q3,
  (SELECT CAST(min({c}) AS DOUBLE) FROM {source}
   WHERE {c} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT CAST(max({c}) AS DOUBLE) FROM {source}
   WHERE {c} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
  (SELECT count(*) FROM {source} WHERE {c} IS NOT NULL
   AND NOT ({c} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
        quantile_cont({c}, 0.75) AS q3 FROM {source})""")
        return "\nUNION ALL\n".join(parts)
    filtered = IQR_OUTLIER_FILTER_SQL.split("SELECT line_id, quantity, price, revenue FROM p1, f2")[0]
    return (filtered + """, kept AS (SELECT p1.* FROM p1, f2
  WHERE p1.price BETWEEN f2.q1 - 1.5 * (f2.q3 - f2.q1) AND f2.q3 + 1.5 * (f2.q3 - f2.q1)),
known AS (SELECT * FROM lines WHERE customer_id IS NOT NULL)
""" + block("before", "known") + "\nUNION ALL\n" + block("after", "kept"))


BOX_PLOT_STATS_SQL = _box_sql()


def _averaged_sql() -> str:
    parts = []
    for c in BATCH_MEASURES:
        vals = f"list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))"

        def q(p: float, vals=vals) -> str:
            # x_ceil(np), or the mean of x_np and x_(np+1) when np is whole (1-based lists).
            return (f"CASE WHEN floor(count({c}) * {p}) = count({c}) * {p} "
                    f"THEN (CAST({vals}[CAST(count({c}) * {p} AS BIGINT)] AS DOUBLE) "
                    f"+ CAST({vals}[least(CAST(count({c}) * {p} AS BIGINT) + 1, count({c}))] "
                    f"AS DOUBLE)) / 2 "
                    f"ELSE CAST({vals}[CAST(ceil(count({c}) * {p}) AS BIGINT)] AS DOUBLE) END")
        parts.append(f"""SELECT '{c}' AS measure, count({c}) AS n, avg({c}) AS mean,
  {q(0.5)} AS median, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
  {q(0.25)} AS p25, {q(0.75)} AS p75, CAST(max({c}) AS DOUBLE) AS max FROM batch_sales""")
    return LINES_SQL_PREAMBLE + "\nUNION ALL\n".join(parts)


BATCH_MEANS_REPORT_SQL = _averaged_sql()
