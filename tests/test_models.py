"""Models against NumPy: logistic regression, least squares, k-means and silhouettes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillwise.operators import regression as RG
from tillwise.operators.classification import fit_logistic, score_logistic
from tillwise.plans import regression, retention, segmentation
from tillwise.plans.common import raw_lines


def newton_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimises |w|^2 / 2 + sum of log-losses, intercept unpenalised (first weight)."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + pen @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, (400, 3))
    y = (rng.uniform(size=400) < 1 / (1 + np.exp(-(x @ [2.0, -1.0, 0.5] - 0.3)))).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, y int, a double, b double, c double")
    model = fit_logistic(df, ["a", "b", "c"], "y")
    got = np.array(sorted((r["id"], r["probability"]) for r in
                          score_logistic(model, df, ["a", "b", "c"]).collect()))[:, 1]
    w = newton_logistic(x, y)
    want = 1 / (1 + np.exp(-(np.hstack([np.ones((400, 1)), x]) @ w)))
    assert np.abs(got - want).max() < 1e-6


def test_retention_scores_match_newton_on_the_feed(spark):
    scores = retention.scores_frame(raw_lines(spark, data_dir("sf0.01")))
    from tillwise.plans.features import customer_split_frame
    feats = customer_split_frame(raw_lines(spark, data_dir("sf0.01"))).toPandas()
    train = feats[feats["split"] == "train"]
    cols = retention.FEATURES
    lo, hi = train[cols].min(), train[cols].max()
    scale = (hi - lo).replace(0, np.nan)
    x = ((feats[cols] - lo) / scale).fillna(0.0).to_numpy(float)
    xt = x[feats["split"].to_numpy() == "train"]
    w = newton_logistic(xt, train["returned"].to_numpy(float))
    want = dict(zip(feats["customer_id"], 1 / (1 + np.exp(-(np.hstack(
        [np.ones((len(x), 1)), x]) @ w)))))
    got = {r["customer_id"]: r["probability"] for r in scores.collect()}
    assert max(abs(got[k] - want[k]) for k in want) < 1e-4


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3)) * [1.0, 100.0, 0.01] + [5.0, -3.0, 10.0]
    y = 1.5 + x @ [0.3, -0.02, 40.0] + rng.normal(scale=2.0, size=500)
    df = spark.createDataFrame([(float(y[i]), *map(float, x[i])) for i in range(500)],
                               "y double, a double, b double, c double")
    fit = RG.fit_ols(df, "y", ["a", "b", "c"])
    xb = np.hstack([np.ones((500, 1)), x])
    beta, *_ = np.linalg.lstsq(xb, y, rcond=None)
    resid = y - xb @ beta
    sigma2 = resid @ resid / (500 - 4)
    r_inv = np.linalg.inv(np.linalg.qr(xb, mode="r"))
    se = np.sqrt(np.diag(sigma2 * r_inv @ r_inv.T))
    rows = RG.coefficient_rows(fit, ["const", "a", "b", "c"])
    assert np.allclose([r[1] for r in rows], beta, rtol=1e-8, atol=1e-10)
    assert np.allclose([r[2] for r in rows], se, rtol=1e-6)
    assert fit.sse == pytest.approx(resid @ resid, rel=1e-9)
    ev = np.linalg.eigvalsh(xb.T @ xb)
    assert RG.condition_number(fit) == pytest.approx(np.sqrt(ev.max() / ev.min()), rel=1e-6)
    ordered = df.withColumn("o", F.col("a")).toPandas().sort_values("o")
    e = ordered["y"].to_numpy() - np.hstack([np.ones((500, 1)), ordered[["a", "b", "c"]]
                                             .to_numpy()]) @ beta
    want_dw = np.sum(np.diff(e) ** 2) / np.sum(e ** 2)
    assert RG.durbin_watson(df.withColumn("o", F.col("a")), fit, ["o"]) == pytest.approx(
        want_dw, rel=1e-6)


def test_durbin_watson_small_case(spark):
    df = spark.createDataFrame([(i, r, 0.0) for i, r in enumerate([1.0, -1.0, 1.0, -1.0])],
                               "o long, y double, x double")
    fit = RG.OlsFit("y", ["x"], 4, np.array([0.0, 0.0]), np.zeros((2, 2)), np.array([0.0]),
                    0.0, 4.0, 4.0)
    assert RG.durbin_watson(df, fit, ["o"]) == pytest.approx(3.0)


def test_order_value_outputs_are_consistent(spark):
    d = data_dir("sf0.01")
    coefs = {r["term"]: r for r in regression.order_value_ols_coefficients(spark, d).collect()}
    assert list(coefs)[0] == "const" and len(coefs) == 8
    pred = regression.order_value_predictions(spark, d).toPandas()
    split = regression.invoice_split(raw_lines(spark, d)).toPandas()
    assert len(pred) == int(np.ceil(0.2 * len(split)))
    test = split.set_index("invoice").loc[pred["invoice"]]
    manual = coefs["const"]["estimate"] + sum(
        coefs[c]["estimate"] * test[c].to_numpy(float) for c in regression.ORDER_VALUE_X)
    assert np.allclose(pred["predicted"].to_numpy(), manual, rtol=1e-9)


def _rfm_points(spark):
    return segmentation.rfm_points(raw_lines(spark, data_dir("sf0.01"))).toPandas()


def test_kmeans_segments_are_a_local_optimum(spark):
    seg = segmentation.rfm_kmeans_segments(spark, data_dir("sf0.01"), 4).toPandas()
    x = seg[["recency_z", "frequency_z", "monetary_z"]].to_numpy()
    lab = seg["cluster"].to_numpy()
    k = 4
    assert set(lab) == set(range(k))
    centres = np.array([x[lab == c].mean(axis=0) for c in range(k)])
    sizes = np.array([(lab == c).sum() for c in range(k)])
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (d2[np.arange(len(x)), lab] <= d2.min(axis=1) + 1e-9).all()
    own = d2[np.arange(len(x)), lab]
    for c in range(k):
        gain = sizes[c] / (sizes[c] + 1) * d2[:, c] - np.where(
            sizes[lab] > 1, sizes[lab] / np.maximum(sizes[lab] - 1, 1) * own, 0)  # a lone customer frees nothing
        gain[lab == c] = np.inf
        assert (gain >= -1e-9).all()


def test_lloyd_steps_match_numpy(spark):
    pts = _rfm_points(spark).sort_values("customer_id")
    x = pts[["recency_z", "frequency_z", "monetary_z"]].to_numpy()
    centres = x[:4].copy()
    for _ in range(10):
        d2 = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
        lab = d2.argmin(axis=1)
        centres = np.array([x[lab == c].mean(axis=0) if (lab == c).any() else centres[c]
                            for c in range(4)])
    d2 = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    got = segmentation.rfm_lloyd_steps(spark, data_dir("sf0.01")).toPandas()
    got = got.set_index("customer_id").loc[pts["customer_id"]]
    assert (got["cluster"].to_numpy() == d2.argmin(axis=1)).all()
    assert np.allclose(got["distance"].to_numpy(), np.sqrt(d2.min(axis=1)), rtol=1e-9)


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(axis=2))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = (b - a) / max(a, b)
    return s.mean()
