"""Data-quality profiling and distribution summaries.

Every operator is one or a few distributed aggregates; only their small results
(a row per column, per bin or per pair) are assembled into the output frame.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.stats import t_two_sided_p
from tillwise.operators.quantiles import quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _float(v):
    return None if v is None else float(v)


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, non-null count and whether it is numeric."""
    spark = df.sparkSession
    fields = df.schema.fields
    row = df.agg(*[F.count(F.col(f.name)).alias(f.name) for f in fields]).first()
    rows = [(f.name, f.dataType.simpleString(), row[f.name], isinstance(f.dataType, _NUMERIC))
            for f in fields]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, non_null bigint, numeric boolean")


def missing_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Null count and percent of rows per column, for each named stage."""
    out = []
    spark = None
    for stage, df in frames.items():
        spark = df.sparkSession
        cols = df.columns
        row = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        rows = row["__rows"]
        for c in cols:
            out.append((stage, c, row[c], (100.0 * row[c] / rows) if rows else None))
    return spark.createDataFrame(out, "stage string, column_name string, nulls bigint, percent double")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max of each column."""
    spark = df.sparkSession
    moments = df.agg(*[e for c in cols for e in (
        F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}"))]).first()
    q = quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        s = q[c]
        n = s["count"]
        rows.append((c, n, moments[f"mean_{c}"], moments[f"std_{c}"] if n >= 2 else None,
                     s["min"], s["q"][0.25], s["q"][0.5], s["q"][0.75], s["max"]))
    return spark.createDataFrame(rows, "measure string, count bigint, mean double, std double, "
                                       "min double, p25 double, p50 double, p75 double, max double")


def averaged_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """N, mean, median, sample std, min, P25, P75 and max with averaged-percentile quartiles."""
    spark = df.sparkSession
    moments = df.agg(*[e for c in cols for e in (
        F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}"))]).first()
    q = quantiles(df, cols, [0.25, 0.5, 0.75], method="averaged")
    rows = []
    for c in cols:
        s = q[c]
        rows.append((c, s["count"], moments[f"mean_{c}"], s["q"][0.5], moments[f"std_{c}"],
                     s["min"], s["q"][0.25], s["q"][0.75], s["max"]))
    return spark.createDataFrame(rows, "measure string, n bigint, mean double, median double, "
                                       "std double, min double, p25 double, p75 double, max double")


def box_stats(df: DataFrame, cols: list[str], k: float = 1.5) -> list[dict]:
    """Quartiles, whiskers (furthest values inside the fences) and outlier counts."""
    q = quantiles(df, cols, [0.25, 0.5, 0.75])
    exprs = []
    fences = {}
    for c in cols:
        q1, q3 = q[c]["q"][0.25], q[c]["q"][0.75]
        if q1 is None:
            continue
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        fences[c] = (lo, hi)
        inside = F.col(c).between(lo, hi)
        exprs += [F.min(F.when(inside, F.col(c))).alias(f"wl_{c}"),
                  F.max(F.when(inside, F.col(c))).alias(f"wh_{c}"),
                  F.count_if(F.col(c).isNotNull() & ~inside).alias(f"o_{c}")]
    row = df.agg(*exprs).first() if exprs else None
    out = []
    for c in cols:
        s = q[c]["q"]
        if c in fences:
            out.append({"measure": c, "q1": s[0.25], "median": s[0.5], "q3": s[0.75],
                        "whisker_low": _float(row[f"wl_{c}"]),
                        "whisker_high": _float(row[f"wh_{c}"]), "outliers": row[f"o_{c}"]})
        else:
            out.append({"measure": c, "q1": None, "median": None, "q3": None,
                        "whisker_low": None, "whisker_high": None, "outliers": 0})
    return out


def _bin_expr(x, lo: float, hi: float, bins: int):
    """1-based equal-width bin of ``x`` over [lo, hi]; edges are lo + i*width, the last
    bin closed. The floor estimate is corrected against the edges themselves so bin
    membership follows the edge values exactly."""
    width = (hi - lo) / bins
    est = F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))).cast("int")
    est = F.least(F.greatest(est, F.lit(0)), F.lit(bins - 1))

    def edge(i):
        return F.when(i >= bins, F.lit(hi)).otherwise(F.lit(lo) + i.cast("double") * F.lit(width))
    est = F.when(x < edge(est), est - 1).otherwise(est)
    est = F.when((x >= edge(est + 1)) & (est != bins - 1), est + 1).otherwise(est)
    return est + 1


def histograms(df: DataFrame, series: dict[str, tuple[str, int]]) -> DataFrame:
    """Equal-width histograms over each series' [min, max], empty bins included.

    ``series`` maps a series name to (column, bins). A constant series uses
    [v - 0.5, v + 0.5]. Each bin holds [low, high); the last also its upper edge.
    """
    spark = df.sparkSession
    cols = sorted({c for c, _ in series.values()})
    rng = df.agg(*[e for c in cols for e in (F.min(c).alias(f"min_{c}"),
                                             F.max(c).alias(f"max_{c}"))]).first()
    bounds = {}
    picks = []
    for name, (c, bins) in series.items():
        lo, hi = rng[f"min_{c}"], rng[f"max_{c}"]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        bounds[name] = (lo, hi, bins)
        picks.append(F.when(F.col(c).isNotNull(), F.struct(
            F.lit(name).alias("series"), _bin_expr(F.col(c), lo, hi, bins).alias("bin"))))
    schema = "series string, lo double, hi double, bins int"
    every = spark.createDataFrame([(name, *b) for name, b in bounds.items()], schema).select(
        "*", F.explode(F.sequence(F.lit(1), "bins")).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    bins = every.select(
        "series", "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("low"),
        F.when(F.col("bin") == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("high"))
    if not picks:
        return bins.withColumn("count", F.lit(0).cast("long"))
    counts = (df.select(F.explode(F.array(*picks)).alias("b")).where(F.col("b").isNotNull())
              .groupBy("b.series", "b.bin").count())
    return bins.join(counts, ["series", "bin"], "left").select(
        "series", "bin", "low", "high", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def auto_bins(n: int, lo: float, hi: float, iqr: float) -> int:
    """Bin count from the smaller of the Sturges and Freedman-Diaconis widths."""
    rng = hi - lo
    if n == 0 or rng <= 0:
        return 1
    sturges = rng / (math.log2(n) + 1.0)
    width = sturges
    if iqr and iqr > 0:
        width = min(sturges, 2.0 * iqr / n ** (1.0 / 3.0))
    return max(1, math.ceil(rng / width))


def kde(df: DataFrame, series: dict[str, str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid with Scott's bandwidth.

    Each task adds up the kernels of its values and emits one row per grid point.
    """
    spark = df.sparkSession
    stats = df.agg(*[e for name, c in series.items() for e in (
        F.count(c).alias(f"n_{name}"), F.min(c).alias(f"lo_{name}"), F.max(c).alias(f"hi_{name}"),
        F.stddev_samp(c).alias(f"s_{name}"))]).first()
    grids = {}
    for name, c in series.items():
        n, lo, hi, s = (stats[f"{x}_{name}"] for x in ("n", "lo", "hi", "s"))
        if n and s:
            grids[name] = (c, np.array([lo + (hi - lo) * i / (points - 1) for i in range(points)]),
                           n, s * n ** (-0.2))

    def partial(batches):
        sums = {name: np.zeros(points) for name in grids}
        for batch in batches:
            for name, (c, grid, _, h) in grids.items():
                values = batch[c].dropna().to_numpy(dtype=float)
                for at in range(0, len(values), 4096):
                    z = (grid[:, None] - values[None, at:at + 4096]) / h
                    sums[name] += np.exp(-z * z / 2).sum(axis=1)
        for name, total in sums.items():
            yield pd.DataFrame({"series": name, "i": np.arange(points), "k": total})

    sums = {}
    if grids:
        columns = sorted({c for c, *_ in grids.values()})
        sums = {(r["series"], r["i"]): r["k"] for r in (
            df.select(*columns).mapInPandas(partial, "series string, i int, k double")
            .groupBy("series", "i").agg(F.sum("k").alias("k")).collect())}
    out = [(name, i + 1, float(x), sums[name, i] / (n * h * math.sqrt(2 * math.pi)))
           for name, (_, grid, n, h) in grids.items() for i, x in enumerate(grid)]
    return spark.createDataFrame(out, "series string, point int, x double, density double")



def correlations(df: DataFrame, cols: list[str], unit_diagonal: bool = False) -> list[dict]:
    """Pearson r and pair counts over pairwise-complete rows, for every ordered pair.

    r uses ``regr_sxy / sqrt(regr_sxx * regr_syy)``, which is null (not an error)
    for a constant series. The diagonal is 1, or null for a constant series unless
    ``unit_diagonal``.
    """
    exprs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            exprs += [F.regr_count(F.col(y), F.col(x)).alias(f"n_{x}_{y}"),
                      F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                                   F.sqrt(F.regr_sxx(F.col(y), F.col(x))
                                          * F.regr_syy(F.col(y), F.col(x)))).alias(f"r_{x}_{y}"),
                      F.regr_sxx(F.col(y), F.col(x)).alias(f"sx_{x}_{y}"),
                      F.regr_syy(F.col(y), F.col(x)).alias(f"sy_{x}_{y}")]
    row = df.agg(*exprs).first()
    out = []
    for x in cols:
        for y in cols:
            a, b = (x, y) if cols.index(x) <= cols.index(y) else (y, x)
            n = row[f"n_{a}_{b}"]
            r = row[f"r_{a}_{b}"]
            if x == y:
                r = 1.0 if unit_diagonal or (row[f"sx_{a}_{b}"] or 0) > 0 else None
            elif r is not None and (math.isnan(r) or math.isinf(r)):
                r = None
            out.append({"x": x, "y": y, "n": n, "r": r})
    return out


def correlation_frame(spark: SparkSession, pairs: list[dict], with_tests: bool) -> DataFrame:
    if not with_tests:
        return spark.createDataFrame([(p["x"], p["y"], p["r"]) for p in pairs],
                                     "x string, y string, r double")
    rows = []
    for p in pairs:
        n, r = p["n"], p["r"]
        pv = None
        if p["x"] != p["y"] and r is not None and n is not None and n > 2:
            if abs(r) >= 1.0:
                pv = 0.0
            else:
                pv = t_two_sided_p(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
        rows.append((p["x"], p["y"], n, r, pv))
    return spark.createDataFrame(rows, "x string, y string, n bigint, r double, p_value double")
