"""Ordinary least squares with inference and diagnostics.

One aggregate pass collects the count, means and all pairwise co-moments of
the response and predictors (Spark's covariance aggregates merge partial
results with the numerically stable pairwise update). Everything else follows
from that (p+1)-by-(p+1) matrix on the driver: coefficients, standard errors,
ANOVA, variance inflation and the design's condition number. A second pass over
the residuals (coefficients as literals) gives their moments; Durbin-Watson
uses positions from range-partitioned running totals and a neighbour join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.stats import (
    bias_corrected_excess_kurtosis,
    bias_corrected_skew,
    f_upper_p,
    t_quantile,
    t_two_sided_p,
)
from tillwise.operators.ordering import running_totals, with_neighbours


@dataclass
class OlsFit:
    y: str
    xs: list[str]
    n: int
    means: np.ndarray          # predictors then response
    scatter: np.ndarray        # centred cross-products, predictors then response
    beta: np.ndarray           # slopes
    intercept: float
    sse: float
    sst: float

    @property
    def p(self) -> int:
        return len(self.xs)

    @property
    def df_resid(self) -> int:
        return self.n - self.p - 1

    @property
    def sigma2(self) -> float:
        return self.sse / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid

    def prediction(self) -> Column:
        e = F.lit(float(self.intercept))
        for b, x in zip(self.beta, self.xs):
            e = e + F.lit(float(b)) * F.col(x)
        return e

    def covariance(self) -> np.ndarray:
        """Covariance of (intercept, slopes) estimates."""
        sxx = self.scatter[: self.p, : self.p]
        inv = np.linalg.pinv(sxx)
        mx = self.means[: self.p]
        cov = np.zeros((self.p + 1, self.p + 1))
        cov[0, 0] = 1.0 / self.n + mx @ inv @ mx
        cov[0, 1:] = cov[1:, 0] = -(inv @ mx)
        cov[1:, 1:] = inv
        return cov * self.sigma2

    def gram(self) -> np.ndarray:
        """X'X of the design with its intercept column."""
        mx = self.means[: self.p]
        g = np.zeros((self.p + 1, self.p + 1))
        g[0, 0] = self.n
        g[0, 1:] = g[1:, 0] = self.n * mx
        g[1:, 1:] = self.scatter[: self.p, : self.p] + self.n * np.outer(mx, mx)
        return g


def fit_ols(df: DataFrame, y: str, xs: list[str]) -> OlsFit:
    """Least squares with an intercept over rows where the response and every predictor
    are present. Rank-deficient designs resolve through the pseudo-inverse."""
    cols = xs + [y]
    complete = df.dropna(subset=cols)
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            exprs.append(F.covar_pop(F.col(a).cast("double"), F.col(cols[j]).cast("double"))
                         .alias(f"c{i}_{j}"))
    row = complete.agg(*exprs).first()
    n = row["n"]
    k = len(cols)
    means = np.array([row[f"m{i}"] or 0.0 for i in range(k)])
    scatter = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            scatter[i, j] = scatter[j, i] = (row[f"c{i}_{j}"] or 0.0) * n
    p = len(xs)
    sxx, sxy, syy = scatter[:p, :p], scatter[:p, p], scatter[p, p]
    beta = np.linalg.pinv(sxx) @ sxy
    intercept = float(means[p] - beta @ means[:p])
    fit = OlsFit(y, xs, n, means, scatter, beta, intercept, 0.0, float(syy))
    # Exact residual sum of squares from a pass over the rows.
    resid = F.col(y) - fit.prediction()
    fit.sse = float(complete.agg(F.sum(resid * resid)).first()[0] or 0.0)
    return fit


def coefficient_rows(fit: OlsFit, names: list[str], alpha: float = 0.05) -> list[tuple]:
    """(term, estimate, std_error, t_value, p_value, ci_low, ci_high, significant)."""
    est = np.concatenate([[fit.intercept], fit.beta])
    se = np.sqrt(np.clip(np.diag(fit.covariance()), 0, None))
    tq = t_quantile(1 - alpha / 2, fit.df_resid) if fit.df_resid > 0 else float("nan")
    rows = []
    for name, b, s in zip(names, est, se):
        t = float(b / s) if s > 0 else float("nan")
        pv = t_two_sided_p(t, fit.df_resid)
        pv = None if pv is None else float(pv)
        rows.append((name, float(b), float(s), float(t), pv, float(b - tq * s), float(b + tq * s),
                     bool(pv is not None and pv < alpha)))
    return rows


def residual_moments(df: DataFrame, fit: OlsFit) -> dict:
    """n, mean and central moments 2 to 4 of the residuals (one pass)."""
    complete = df.dropna(subset=fit.xs + [fit.y])
    e = F.col(fit.y) - fit.prediction()
    mean = complete.agg(F.avg(e)).first()[0] or 0.0
    d = e - F.lit(mean)
    row = complete.agg(F.count(F.lit(1)).alias("n"), F.avg(d * d).alias("m2"),
                       F.avg(d * d * d).alias("m3"), F.avg(d * d * d * d).alias("m4")).first()
    return {"n": row["n"], "mean": mean, "m2": row["m2"], "m3": row["m3"], "m4": row["m4"]}


def shape(moments: dict) -> dict:
    """Uncorrected and bias-corrected skewness and kurtosis of the residuals."""
    n, m2, m3, m4 = moments["n"], moments["m2"], moments["m3"], moments["m4"]
    if not m2:
        return {"g1": None, "kurt": None, "skew": None, "excess": None}
    g1 = m3 / m2 ** 1.5
    kurt = m4 / (m2 * m2)
    return {"g1": g1, "kurt": kurt, "skew": bias_corrected_skew(n, g1),
            "excess": bias_corrected_excess_kurtosis(n, kurt - 3.0)}


def durbin_watson(df: DataFrame, fit: OlsFit, order: list[str]) -> float | None:
    """Sum of squared successive residual differences over the residual sum of squares,
    residuals taken in ascending order of the ``order`` columns (nulls last)."""
    complete = df.dropna(subset=fit.xs + [fit.y])
    res = complete.select(*order, (F.col(fit.y) - fit.prediction()).alias("_e"),
                          F.lit(1).alias("_one"))
    ranked = running_totals(res, [F.col(c).asc_nulls_last() for c in order],
                            ["_one"]).select("position", "_e")
    pairs = with_neighbours(ranked, "position", ["_e"])
    row = pairs.agg(F.sum(F.pow(F.col("_e") - F.col("prev__e"), 2)).alias("num"),
                    F.sum(F.col("_e") * F.col("_e")).alias("den")).first()
    return float(row["num"] / row["den"]) if row["den"] else None


def skewness_score(n: int, skewness: float) -> float:
    """Normal score of a sample skewness under normality: D'Agostino's (1970) fit of a Johnson SU
    curve, whose width follows from the statistic's own kurtosis."""
    spread = math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
    kurtosis = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    squared = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(skewness / spread * math.sqrt((squared - 1) / 2)) / math.sqrt(math.log(squared) / 2)


def kurtosis_score(n: int, kurtosis: float) -> float:
    """Normal score of a sample kurtosis (3 for a normal curve) under normality: the cube-root
    transformation of Anscombe and Glynn (1983)."""
    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skewness = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(
        6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / skewness * (2 / skewness + math.hypot(1, 2 / skewness))
    stretch = 1 + (kurtosis - mean) / math.sqrt(variance) * math.sqrt(2 / (freedom - 4))
    if stretch == 0:
        return math.nan
    unit = 2 / (9 * freedom)
    return (1 - unit - math.cbrt((1 - 2 / freedom) / stretch)) / math.sqrt(unit)


def dagostino_k2(n: int, g1: float, kurt: float) -> float:
    """D'Agostino-Pearson omnibus statistic from the sample skewness and (Pearson) kurtosis."""
    return skewness_score(n, g1) ** 2 + kurtosis_score(n, kurt) ** 2


def anova_rows(fit: OlsFit) -> list[tuple]:
    """Model, Error and Corrected Total rows with the fit figures on every row."""
    p, n = fit.p, fit.n
    ssr = fit.sst - fit.sse
    msm = ssr / p
    mse = fit.sse / fit.df_resid if fit.df_resid > 0 else float("nan")
    f = msm / mse if mse > 0 else float("nan")
    pv = f_upper_p(f, p, fit.df_resid)
    root = math.sqrt(mse) if mse == mse else float("nan")
    mean_y = float(fit.means[p])
    cv = 100 * root / mean_y if mean_y else None
    common = (root, mean_y, cv, fit.r2, fit.adj_r2)
    return [("Model", p, ssr, msm, f, pv, *common),
            ("Error", fit.df_resid, fit.sse, mse, None, None, *common),
            ("Corrected Total", n - 1, fit.sst, None, None, None, *common)]


def vif(fit: OlsFit) -> list[float]:
    """Variance inflation of each predictor: the diagonal of the inverse correlation matrix."""
    sxx = fit.scatter[: fit.p, : fit.p]
    d = np.sqrt(np.diag(sxx))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = sxx / np.outer(d, d)
    return [float(v) for v in np.diag(np.linalg.pinv(corr))]


def condition_number(fit: OlsFit) -> float:
    """sqrt(largest / smallest eigenvalue) of X'X, X the design with its intercept."""
    ev = np.linalg.eigvalsh(fit.gram())
    return float(math.sqrt(ev.max() / ev.min())) if ev.min() > 0 else float("inf")
