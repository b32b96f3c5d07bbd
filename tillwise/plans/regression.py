"""Regression jobs: log invoice value on invoice features (held-out test), and the batch
report's line-revenue regression with ANOVA and variance inflation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.stats import chi2_2df_upper_p, f_upper_p
from tillwise.operators import regression as RG
from tillwise.operators.features import exact_split
from tillwise.operators.profiling import auto_bins, histograms, kde
from tillwise.operators.quantiles import quantiles
from tillwise.plans.common import raw_lines
from tillwise.plans.features import invoice_features_frame
from tillwise.session import new_work_dir
from tillwise.sources.order_lines import batch_sales

ORDER_VALUE_X = ["total_quantity", "avg_price", "unique_products", "weekday", "hour", "month",
                 "country_code"]
BATCH_X = ["quantity", "price", "discount", "shipping_cost"]


def invoice_split(raw: DataFrame, seed: int = 63, out_dir: str | None = None) -> DataFrame:
    """Invoice features with a repeatable split: exactly ceil(0.2 n) invoices to test.

    Saved as a table in ``out_dir`` (default: a new folder under the shared work folder), which
    the fit, the residual passes and the predictions all read.
    """
    path = out_dir or new_work_dir(raw.sparkSession, "invoice_split")
    exact_split(invoice_features_frame(raw), "invoice", 0.2, seed).write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def order_value_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    split = invoice_split(raw_lines(spark, data_dir), out_dir=out_dir)
    train = split.where(F.col("split") == "train")
    return split, train, RG.fit_ols(train, "log_revenue", ORDER_VALUE_X)


def order_value_ols_coefficients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """OLS coefficients of log invoice value on seven invoice features (training invoices).
    Saves the invoices with their split in ``out_dir``."""
    return coefficient_table(spark, order_value_fit(spark, data_dir, out_dir)[2])


def coefficient_table(spark: SparkSession, fit) -> DataFrame:
    """The coefficients of an order-value fit with their errors, tests and intervals."""
    return spark.createDataFrame(
        RG.coefficient_rows(fit, ["const"] + ORDER_VALUE_X),
        "term string, estimate double, std_error double, t_value double, p_value double, "
        "ci_low double, ci_high double, significant boolean")


def order_value_ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared, F test, information criteria, Durbin-Watson and residual shape."""
    _, train, fit = order_value_fit(spark, data_dir)
    n, p = fit.n, fit.p
    f = (fit.r2 / p) / ((1 - fit.r2) / fit.df_resid)
    ll = -n / 2.0 * (math.log(2 * math.pi * fit.sse / n) + 1)
    sh = RG.shape(RG.residual_moments(train, fit))
    dw = RG.durbin_watson(train, fit, ["invoice_ts", "invoice"])
    row = (fit.r2, fit.adj_r2, f, f_upper_p(f, p, fit.df_resid), n, p, ll,
           -2 * ll + 2 * (p + 1), -2 * ll + (p + 1) * math.log(n), dw, sh["skew"], sh["excess"])
    return spark.createDataFrame(
        [row], "r2 double, adj_r2 double, f_stat double, f_pvalue double, nobs bigint, "
               "df_model int, log_likelihood double, aic double, bic double, "
               "durbin_watson double, skewness double, kurtosis double")


def order_value_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Omnibus and Jarque-Bera normality tests of the residuals and the condition number."""
    _, train, fit = order_value_fit(spark, data_dir)
    mom = RG.residual_moments(train, fit)
    sh = RG.shape(mom)
    n = mom["n"]
    k2 = RG.dagostino_k2(n, sh["g1"], sh["kurt"])
    jb = n / 6.0 * (sh["g1"] ** 2 + (sh["kurt"] - 3) ** 2 / 4.0)
    return spark.createDataFrame(
        [(k2, chi2_2df_upper_p(k2), jb, math.exp(-jb / 2.0), RG.condition_number(fit))],
        "omnibus double, omnibus_p double, jarque_bera double, jb_p double, "
        "condition_number double")


def _predictions(split: DataFrame, fit) -> DataFrame:
    test = split.where(F.col("split") == "test")
    return test.select("invoice", F.col("log_revenue").alias("actual"),
                       fit.prediction().alias("predicted"))


def order_value_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual log invoice value for held-out invoices."""
    split, _, fit = order_value_fit(spark, data_dir)
    return _predictions(split, fit)


def order_value_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R-squared of the held-out predictions in log space."""
    split, _, fit = order_value_fit(spark, data_dir)
    return prediction_errors(split, fit)


def prediction_errors(split: DataFrame, fit) -> DataFrame:
    """Errors of an order-value fit on the test invoices of its split."""
    pred = _predictions(split, fit)
    err = F.col("actual") - F.col("predicted")
    mean_actual = pred.agg(F.avg("actual")).scalar()
    agg = pred.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                   F.sum(err * err).alias("_sse"),
                   F.sum(F.pow(F.col("actual") - mean_actual, 2)).alias("_sst"))
    return agg.select("mse", F.sqrt("mse").alias("rmse"), "mae",
                      (1 - F.try_divide("_sse", "_sst")).alias("r2"))


def _batch_fit(spark: SparkSession, data_dir: str):
    df = batch_sales(raw_lines(spark, data_dir),
                     columns=["line_id", "revenue"] + BATCH_X).checkpoint(eager=True)
    return RG.fit_ols(df, "revenue", BATCH_X)


def batch_revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue on quantity, price, discount and shipping over complete batch sales,
    with standard errors, t and p values and variance inflation."""
    fit = _batch_fit(spark, data_dir)
    coefs = RG.coefficient_rows(fit, ["Intercept"] + BATCH_X)
    vifs = [0.0] + RG.vif(fit)
    rows = [(c[0], c[1], c[2], c[3], c[4], v) for c, v in zip(coefs, vifs)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, "
                                       "t_value double, p_value double, vif double")


def batch_regression_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA table of the batch revenue regression with root MSE, mean, CV and R-squared."""
    fit = _batch_fit(spark, data_dir)
    return spark.createDataFrame(
        RG.anova_rows(fit),
        "source string, df bigint, sum_squares double, mean_square double, f_value double, "
        "p_value double, root_mse double, dependent_mean double, coeff_var double, "
        "r_square double, adj_r_square double")


def _invoice_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return (invoice_features_frame(raw_lines(spark, data_dir))
            .select("total_revenue", "log_revenue").checkpoint(eager=True))


def order_value_auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of invoice value and its log with bins from the smaller of the Sturges
    and Freedman-Diaconis widths."""
    vals = _invoice_values(spark, data_dir)
    q = quantiles(vals, ["total_revenue", "log_revenue"], [0.25, 0.75])
    series = {}
    for c in ("total_revenue", "log_revenue"):
        s = q[c]
        if not s["count"]:
            continue
        iqr = s["q"][0.75] - s["q"][0.25]
        series[c] = (c, auto_bins(s["count"], s["min"], s["max"], iqr))
    return histograms(vals, series)


def order_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of invoice value and its log on a 200-point grid."""
    vals = _invoice_values(spark, data_dir)
    return kde(vals, {"total_revenue": "total_revenue", "log_revenue": "log_revenue"}, 200)


