"""Hand-computed cases that separate a right answer from a nearly right one."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillwise.functions import (
    calendar_days,
    elapsed_days,
    parse_invoice_time,
    quantity_band,
    region_of,
    revenue_band,
    transaction_type,
)
from tillwise.functions.stats import (
    bias_corrected_excess_kurtosis,
    bias_corrected_skew,
    t_quantile,
    t_two_sided_p,
)
from tillwise.operators import features as FE
from tillwise.operators import profiling as P
from tillwise.operators import reports as R
from tillwise.operators.classification import roc_auc, roc_points
from tillwise.operators.cleaning import iqr_filter
from tillwise.operators.quantiles import quantiles
from tillwise.operators.regression import dagostino_k2, kurtosis_score, skewness_score


def test_invoice_time_layouts_and_junk(spark):
    rows = [("2024-03-05 10:11:12",), ("05/03/2024 10:11",), ("2024-03-05T10:11:12",),
            ("31/02/2024 10:00",), ("N/A",), ("#VALUE!",), ("",), (None,),
            ("2024-3-5 10:11:12",), ("2024-03-05 24:00:00",), ("2024-03-05 10:11:12 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_invoice_time("s")).collect()]
    assert got[:3] == [dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 3, 5, 10, 11),
                       dt.datetime(2024, 3, 5, 10, 11, 12)]
    assert got[3:] == [None] * 8


def test_bands_and_transaction_type(spark):
    df = spark.createDataFrame([(-0.01, -1), (0.0, 0), (49.99, 5), (50.0, 6), (150.0, 20),
                                (None, 21), (10.0, None)], "r double, q long")
    out = df.select(revenue_band("r"), quantity_band("q"), transaction_type("q")).collect()
    assert [r[0] for r in out] == ["return", "small", "small", "medium", "large", None, "small"]
    assert [r[1] for r in out] == ["return", "low", "low", "normal", "normal", "high", None]
    assert [r[2] for r in out] == ["Return", "Sale", "Sale", "Sale", "Sale", "Sale", "Return"]


def test_region_lookup(spark):
    df = spark.createDataFrame([("EIRE",), ("Czech Republic",), ("USA",), ("Channel Islands",),
                                (None,)], "c string")
    assert [r[0] for r in df.select(region_of("c")).collect()] == [
        "UK and Ireland", "Europe", "North America", "Other markets", "Other markets"]


def test_weekday_conventions_and_day_counts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 0), dt.datetime(2024, 1, 9, 1, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(F.weekday("a"), F.dayofweek("a"), elapsed_days("a", "b"),
                    calendar_days("a", "b")).first()
    assert tuple(row) == (6, 1, 1, 2)


def test_mode_ties_to_smallest_and_first_non_null(spark):
    df = spark.createDataFrame([(1, "b", None, 1), (1, "a", 5, 2), (1, "c", 7, 3), (1, "b", 8, 4),
                                (1, "a", 9, 5), (1, "c", 1, 6)], "g int, c string, v int, o int")
    row = df.groupBy("g").agg(F.mode("c", deterministic=True),
                              FE.first_non_null("v", ["o"])).first()
    assert row[1] == "a" and row[2] == 5




def test_linear_and_averaged_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 8, 16, 32, 64, 128)], "x double")
    assert quantiles(df, ["x"], [0.25])["x"]["q"][0.25] == 3.5
    assert quantiles(df, ["x"], [0.25], method="averaged")["x"]["q"][0.25] == 3.0


def test_iqr_passes_are_sequential(spark):
    df = spark.createDataFrame(
        [(i, q, float(p)) for i, (q, p) in enumerate(zip([1, 1, 1, 1, 1, 1, 100, 100],
                                                  [1, 1, 1, 1, 1, 5, 50, 50]))],
        "id long, quantity long, price double")
    kept, audit = iqr_filter(df, ["quantity", "price"])
    assert kept.count() == 5
    assert [a["removed"] for a in audit] == [2, 1]


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "x double")
    h = P.histograms(df, {"x": ("x", 5)}).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 0, 0, 1]
    const = P.histograms(spark.createDataFrame([(3.0,), (3.0,)], "x double"), {"x": ("x", 2)})
    assert [(r["low"], r["high"], r["count"]) for r in const.orderBy("bin").collect()] == [
        (2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_standardize_population_and_sample(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, c double")
    pop = [r[0] for r in FE.standardize(df, ["x", "c"], ddof=0).select("x_z").collect()]
    samp = [r[0] for r in FE.standardize(df, ["x"], ddof=1).select("x_z").collect()]
    const = [r[0] for r in FE.standardize(df, ["c"], ddof=0).select("c_z").collect()]
    assert sorted(pop) == [-1.0, 1.0]
    assert sorted(round(v, 6) for v in samp) == [-0.707107, 0.707107]
    assert const == [0.0, 0.0]


def test_minmax_fit_then_apply(spark):
    train = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "x double, c double")
    params = FE.minmax_params(train, ["x", "c"])
    test = spark.createDataFrame([(5.0, 2.0)], "x double, c double")
    row = FE.minmax_apply(test, params).first()
    assert row["x"] == 2.0 and row["c"] == 0.0


def test_territory_revenue_sums_aliases(spark):
    sales = spark.createDataFrame([("United Kingdom", 10.0), ("Channel Islands", 5.0)],
                                  "country string, revenue double")
    world = spark.createDataFrame([("United Kingdom", "GBR"), ("Ireland", "IRL")],
                                  "name string, iso_a3 string")
    out = {r["name"]: r["total_revenue"] for r in R.territory_revenue(sales, world).collect()}
    assert out == {"United Kingdom": 15.0, "Ireland": None}


def test_auc_counts_ties_half_and_roc_starts_at_origin(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert roc_auc(df, "y", "s") == 0.875
    pts = roc_points(df, "y", "s").orderBy("point").collect()
    assert (pts[0]["fpr"], pts[0]["tpr"], math.isinf(pts[0]["threshold"])) == (0.0, 0.0, True)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)


def test_roc_drops_collinear_points(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.2)], "y int, s double")
    pts = [(r["fpr"], r["tpr"]) for r in roc_points(df, "y", "s").orderBy("point").collect()]
    assert pts == [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0)]


def test_residual_shape_corrections():
    import numpy as np
    x = np.array([1, 2, 4, 8, 16, 32, 64], dtype=float)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    n = len(x)
    assert round(bias_corrected_skew(n, m3 / m2 ** 1.5), 6) == 1.662066
    assert round(bias_corrected_excess_kurtosis(n, m4 / m2 ** 2 - 3), 6) == 2.4622


def test_omnibus_scores():
    # A symmetric sample scores zero. For samples of 50, tables give 0.533 and 0.787 as the upper
    # 5 and 1 percent points of the skewness.
    assert skewness_score(50, 0.0) == 0.0
    assert skewness_score(50, 0.5) == -skewness_score(50, -0.5)
    assert skewness_score(50, 0.533) == pytest.approx(1.645, abs=0.01)
    assert skewness_score(50, 0.787) == pytest.approx(2.326, abs=0.01)
    # For samples of 1,000, 2.76 and 3.26 are the lower and upper 5 percent points of the kurtosis.
    assert kurtosis_score(1000, 2.76) == pytest.approx(-1.645, abs=0.07)
    assert kurtosis_score(1000, 3.26) == pytest.approx(1.645, abs=0.07)
    assert dagostino_k2(50, 0.0, 3.0) == kurtosis_score(50, 3.0) ** 2


def test_t_distribution_helpers():
    assert t_two_sided_p(0.0, 10) == pytest.approx(1.0)
    assert t_two_sided_p(2.228138851986274, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138851986274, abs=1e-9)
