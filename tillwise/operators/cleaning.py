"""Cleaning operators: outlier fences, period split, routing and the cleaning audit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.quantiles import quantiles


def iqr_filter(df: DataFrame, cols: list[str], k: float = 1.5
               ) -> tuple[DataFrame, list[dict]]:
    """Remove outliers column by column with ``[Q1 - k*IQR, Q3 + k*IQR]`` fences.

    Passes run in the order of ``cols``; each pass takes its quartiles (linear
    interpolation) on the rows that survived the previous passes. Returns the
    surviving rows and one audit record per pass. Fences are literals in the
    plan, so lineage stays flat however many passes run.
    """
    # Only the measures themselves are held, and only while the fences are being found.
    narrow = df.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        within, audit, rows_before = F.lit(True), [], narrow.count()
        for c in cols:
            q = quantiles(narrow.where(within), [c], [0.25, 0.75])[c]["q"]
            q1, q3 = q[0.25], q[0.75]
            if q1 is None:
                lower = upper = iqr = None
                within = F.lit(False)
            else:
                iqr = q3 - q1
                lower, upper = q1 - k * iqr, q3 + k * iqr
                within = within & F.col(c).between(lower, upper)
            rows_after = narrow.where(within).count()
            audit.append({"measure": c, "q1": q1, "q3": q3, "iqr": iqr, "lower": lower, "upper": upper,
                          "rows_before": rows_before, "removed": rows_before - rows_after})
            rows_before = rows_after
        return df.where(within), audit
    finally:
        narrow.unpersist()


def audit_frame(spark: SparkSession, audit: list[dict]) -> DataFrame:
    schema = ("measure string, q1 double, q3 double, iqr double, lower double, upper double, "
              "rows_before bigint, removed bigint")
    return spark.createDataFrame([tuple(a[k] for k in (
        "measure", "q1", "q3", "iqr", "lower", "upper", "rows_before", "removed")) for a in audit],
        schema)


def with_midpoint(df: DataFrame, ts: str = "invoice_ts",
                  bounds: DataFrame | None = None) -> DataFrame:
    """Adds ``midpoint = min + (max - min) / 2`` over non-null ``ts`` and ``half`` (1 or 2).

    The midpoint is a scalar subquery, evaluated once and inlined; rows with a
    null ``ts`` get a null half. ``bounds`` may name a cheaper frame with the
    same ``ts`` values (for example the rows before deduplication, since copies
    change neither the minimum nor the maximum).
    """
    src = df if bounds is None else bounds
    span = src.agg((F.min(ts) + (F.max(ts) - F.min(ts)) / 2).alias("midpoint"))
    mid = span.scalar()
    return (df.withColumn("midpoint", mid)
            .withColumn("half", F.when(F.col(ts) <= F.col("midpoint"), 1)
                        .when(F.col(ts) > F.col("midpoint"), 2)))


def route(df: DataFrame, routes: dict[str, Column], name: str = "subset") -> DataFrame:
    """Tags each row with every route whose predicate holds, in one pass.

    A row matching several routes appears once per route; the single scan feeds
    every output, which can then be written partitioned by ``name``.
    """
    tags = F.array(*[F.when(pred, F.lit(label)) for label, pred in routes.items()])
    return (df.withColumn(name, F.explode(tags)).where(F.col(name).isNotNull()))


def fill_missing(df: DataFrame, values: dict[str, object], blank_too: bool = False) -> DataFrame:
    """Replaces nulls (and, if ``blank_too``, text of only spaces) with the given values."""
    out = df
    for c, v in values.items():
        cond = F.col(c).isNull()
        if blank_too:
            cond = cond | (F.trim(F.col(c)) == "")
        out = out.withColumn(c, F.when(cond, F.lit(v)).otherwise(F.col(c)))
    return out
