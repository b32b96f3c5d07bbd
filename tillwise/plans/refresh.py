"""Jobs that bring whole sets of tables up to date: the analysis pages' tables and the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_key
from tillwise.operators.reports import territory_revenue
from tillwise.plans import profiling, regression, reports, retention, segmentation
from tillwise.plans.common import LINES_SQL_PREAMBLE, raw_lines, read_table, table_path
from tillwise.session import new_work_dir, work_root
from tillwise.sources import exports
from tillwise.sources.order_lines import LINE_COLUMNS, is_sale, lines, sales, save_lines_once
from tillwise.sources.saved_tables import save_tables, saved_names, saved_table


def analysis_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saves the tables behind all analysis pages in ``out_dir`` (default: ``analysis`` under the shared work folder) and counts their rows.

    The tables replace those of the run before at once. Each model is fitted once: the centres are those of the saved
    segments, the accuracy is that of the saved scores, and both order-value tables describe one regression.
    Repeated deliveries are removed once, for all tables.
    """
    out = out_dir or f"{work_root(spark)}/analysis"
    feed = new_work_dir(spark, "feed")
    save_lines_once(raw_lines(spark, data_dir), table_path(feed, "order_lines"))
    segments = segmentation.segments(spark, feed).checkpoint()
    scores = retention.scores_frame(raw_lines(spark, feed)).checkpoint()
    split, _, fit = regression.order_value_fit(spark, feed)
    save_tables(spark, out, {
        "dataset_overview": profiling.dataset_overview(spark, feed),
        "missing_value_report": profiling.missing_value_report(spark, feed),
        "iqr_outlier_audit": profiling.iqr_outlier_audit(spark, feed),
        "sales_kpis": reports.sales_kpis(spark, feed),
        "revenue_by_country": reports.revenue_by_country(spark, feed),
        "monthly_revenue": reports.monthly_revenue(spark, feed),
        "top_products_by_revenue": reports.top_products_by_revenue(spark, feed),
        "territory_revenue": territory_revenue(sales(raw_lines(spark, feed), ["country", "revenue"]), read_table(spark, data_dir, "territories")),
        "rfm_kmeans_segments": segments,
        "rfm_cluster_centres": segmentation.segment_centres(segments),
        "retention_model_scores": scores,
        "retention_accuracy_f1": retention.accuracy_f1(scores.where("split = 'test'")),
        "order_value_ols_coefficients": regression.coefficient_table(spark, fit),
        "order_value_test_metrics": regression.prediction_errors(split, fit)})
    counts = [saved_table(spark, out, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name in saved_names(spark, out)]
    every = counts[0]
    for count in counts[1:]:
        every = every.union(count)
    return every


def save_history(spark: SparkSession, lines_by_source: dict[str, DataFrame], folder: str) -> DataFrame:
    """Brings a history table up to date, separated by source and month, and returns it.

    The months that the given lines belong to are replaced whole, and all others stay. Saving the same lines again thus leaves the same history.
    All frames have the same columns, with ``invoice_ts`` among them.
    """
    history = None
    for source, frame in lines_by_source.items():
        named = frame.select("*", F.lit(source).alias("source"), month_key("invoice_ts").alias("month"))
        history = named if history is None else history.unionByName(named)
    # A month's lines go to as many tasks as they need by their measured size, and so into few files.
    history.hint("rebalance", "source", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source", "month").parquet(folder)
    return spark.read.schema(history.schema).parquet(folder)


def build_sales_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Joins the line feed and the CSV exports in one history table, and reports the lines and sales revenue of each month and source.

    Writes the history to ``lines`` and the exports' broken lines to ``quarantine`` in ``out_dir`` (default: ``sales_history`` under the shared
    work folder). No line is left out for resembling another.
    """
    out = out_dir or f"{work_root(spark)}/sales_history"
    parsed = exports.parse_files(read_table(spark, data_dir, "export_files"))
    exported = exports.typed_export_lines(parsed).withColumn("revenue", F.col("quantity") * F.col("price"))
    exports.quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    columns = [*LINE_COLUMNS, "path", "line_no"]

    def shaped(frame: DataFrame, like: DataFrame) -> DataFrame:
        kinds = {f.name: f.dataType for f in [*like.schema, *frame.schema]}
        return frame.select(*(F.col(c) if c in frame.columns else F.lit(None).cast(kinds[c]).alias(c) for c in columns))

    feed = lines(raw_lines(spark, data_dir))
    history = save_history(spark, {"feed": shaped(feed, exported), "export": shaped(exported, feed)}, f"{out}/lines")
    return history.groupBy("month", "source").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.when(is_sale(), F.col("revenue"))), F.lit(0.0)).alias("sales_revenue"))


# The feed's part of the report; the exports are files and have no SQL.
FEED_HISTORY_SQL = LINES_SQL_PREAMBLE + """
SELECT strftime(invoice_ts, '%Y-%m') AS month, 'feed' AS source, count(*) AS lines,
  coalesce(sum(revenue) FILTER (customer_id IS NOT NULL AND quantity > 0 AND price > 0), 0) AS sales_revenue
FROM lines GROUP BY ALL
"""
