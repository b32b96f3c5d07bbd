"""Structured Streaming jobs over arriving invoice-line files.

The feed lands as Parquet files in a folder. ``start_ingest`` appends each line once to a table,
however often and however late it is delivered; the other jobs stream that table, so they need
no memory of the lines they have seen. Every job keeps its progress in a checkpoint folder and
resumes from the last committed batch. Every sink is idempotent: a batch replayed after a
failure writes the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.dates import elapsed_days, month_key
from tillwise.sources.order_lines import LINE_COLUMNS, is_sale, typed_lines

# Lines of one month go to files of about this size.
_FILE_LINES = 1_000_000

RAW_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("shipping_cost", T.DoubleType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw invoice lines arriving as Parquet files in ``landing_dir``."""
    return (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def ingested_stream(spark: SparkSession, table_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Typed lines, each once, as ``start_ingest`` appends them to ``table_dir``."""
    schema = typed_lines(spark.createDataFrame([], RAW_SCHEMA), LINE_COLUMNS).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(table_dir).select(*LINE_COLUMNS))


def _run(writer, trigger: str) -> StreamingQuery:
    if trigger == "available_now":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def start_ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                 trigger: str = "available_now") -> StreamingQuery:
    """Appends typed lines to a Parquet table partitioned by export month, each line once.

    Each micro-batch keeps only lines absent from the table. A repeated delivery carries its
    original's export time, so the batch meets the line ids of just the months and the span of
    export times in it; a replayed batch appends nothing new. Lines are shuffled once, by month
    and part of the month: copies meet there, and each part is written as one file.
    """
    typed = typed_lines(stream, LINE_COLUMNS).withColumn(
        "export_month", F.date_format("exported_at", "yyyy-MM"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spans = batch.groupBy("export_month").agg(
            F.min("exported_at").alias("first"), F.max("exported_at").alias("last"), F.count(F.lit(1)).alias("lines")).collect()
        if not spans:
            return
        exported = F.col("exported_at").between(min(s["first"] for s in spans), max(s["last"] for s in spans))
        parts = max(s["lines"] for s in spans) // _FILE_LINES + 1
        # Copies share their invoice too. Lines of an invoice are much alike and take less room in the shuffle when they stay together.
        part = F.pmod(F.xxhash64("invoice"), F.lit(parts)).alias("part")
        arrived = batch.select("export_month", part, "line_id", F.struct(*[c for c in LINE_COLUMNS if c not in ("line_id", "revenue")]).alias("line"))
        try:
            existing = (spark.read.parquet(table_dir)
                        .where(F.col("export_month").isin([s["export_month"] for s in spans]) & exported)
                        .select("export_month", part, "line_id"))
            arrived = arrived.unionByName(existing, allowMissingColumns=True)
        except Exception as err:  # the table does not exist before the first batch
            if "PATH_NOT_FOUND" not in str(err):
                raise
        fresh = (arrived.repartition("export_month", "part").groupBy("export_month", "part", "line_id")
                 .agg(F.first("line").alias("line"), F.count_if(F.col("line").isNull()).alias("stored")).where("stored = 0"))
        (typed_lines(fresh.select("line_id", "line.*", "export_month"), [*LINE_COLUMNS, "export_month"])
         .sortWithinPartitions("export_month", "exported_at")
         .write.mode("append").partitionBy("export_month").parquet(table_dir))

    writer = (typed.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


def _overwrite_sink(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)
    return write


def start_monthly_revenue(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                          trigger: str = "available_now") -> StreamingQuery:
    """Keeps sales revenue per invoice month current; a late line updates its own month.

    ``lines`` is an ``ingested_stream``. Months form a small key set, so the aggregate runs in
    complete mode and each batch rewrites the whole (small) result table.
    """
    agg = (lines.where(is_sale() & F.col("invoice_ts").isNotNull())
           .groupBy(month_key("invoice_ts").alias("month"))
           .agg(F.sum("revenue").alias("total_revenue")))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


def start_country_revenue(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                          trigger: str = "available_now") -> StreamingQuery:
    """Keeps revenue, mean and line count per country of an ``ingested_stream`` current
    (complete mode)."""
    agg = (lines.where(is_sale() & F.col("country").isNotNull()).groupBy("country")
           .agg(F.sum("revenue").alias("total_revenue"), F.avg("revenue").alias("avg_revenue"),
                F.count(F.lit(1)).alias("lines")))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


def invoice_state_writer(state_dir: str):
    """The micro-batch function of ``start_customer_rfm``: stores what one batch of sales lines
    (customer_id, invoice, invoice_ts, revenue) adds to each customer's invoices. Calling it
    again with the same batch id replaces the same folder with the same rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("customer_id", "invoice")
         .agg(F.max("invoice_ts").alias("last_ts"), F.sum("revenue").alias("revenue"))
         .write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}"))
    return write


def start_customer_rfm(lines: DataFrame, state_dir: str, checkpoint_dir: str,
                       trigger: str = "available_now") -> StreamingQuery:
    """Keeps latest sale time and revenue per customer and invoice of an ``ingested_stream``.

    A batch only writes its own totals, so it costs what it brings, not what is stored, and
    an invoice may go on at any later time: ``customer_rfm_view`` adds up its parts.
    """
    sales = lines.where(is_sale()).select("customer_id", "invoice", "invoice_ts", "revenue")
    writer = (sales.writeStream.foreachBatch(invoice_state_writer(state_dir))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger)


def customer_rfm_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Recency (whole days to the latest sale overall + 1 day), frequency and monetary
    value per customer from the streamed state."""
    state = spark.read.parquet(state_dir)
    snapshot = state.agg(F.max("last_ts") + F.expr("INTERVAL 1 DAY")).scalar()
    invoices = state.groupBy("customer_id", "invoice").agg(
        F.max("last_ts").alias("last_ts"), F.sum("revenue").alias("revenue"))
    return (invoices.groupBy("customer_id")
            .agg(F.max("last_ts").alias("last_ts"), F.count("invoice").alias("frequency"),
                 F.sum("revenue").alias("monetary"))
            .select("customer_id", elapsed_days("last_ts", snapshot).alias("recency"),
                    "frequency", "monetary"))
