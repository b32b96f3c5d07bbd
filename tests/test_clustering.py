"""Cluster sweeps, silhouettes and cluster reports against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tillwise.plans import segmentation
from tillwise.plans.common import raw_lines


def _frame(spark, x: np.ndarray, **labels):
    names = [f"x{j}" for j in range(x.shape[1])]
    return spark.createDataFrame(pd.DataFrame({"customer_id": np.arange(len(x)), **dict(zip(names, x.T, strict=True)), **labels})), names


def _best_cost(x: np.ndarray, k: int, starts: int = 30) -> float:
    draw, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = x[draw.choice(len(x), k, replace=False)]
        for _ in range(100):
            label = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[label == c].mean(axis=0) if (label == c).any() else centres[c] for c in range(k)])
        best = min(best, ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best


def test_elbow_and_sweep_agree(spark):
    elbow = {r["k"]: r["wcss"] for r in segmentation.kmeans_elbow(spark, data_dir("sf0.01")).collect()}
    assert list(elbow) == list(range(1, 11)) and all(elbow[k] > elbow[k + 1] for k in range(1, 10))
    points = segmentation.rfm_points(raw_lines(spark, data_dir("sf0.01")))
    assert elbow[1] == pytest.approx(3 * points.count())  # three standardised values
    sweep = segmentation.rfm_silhouette_sweep(spark, data_dir("sf0.01")).collect()
    assert sorted(r["k"] for r in sweep) == list(range(2, 9)) and all(-1 <= r["silhouette"] <= 1 for r in sweep)


def test_batch_cluster_reports_follow_from_the_clusters(spark):
    d = data_dir("sf0.01")
    x = segmentation.batch_customer_clusters(spark, d).toPandas()
    means = segmentation.batch_cluster_means(spark, d).toPandas().set_index("cluster")
    summary = segmentation.batch_cluster_summary(spark, d).toPandas().set_index("cluster")
    overall = segmentation.batch_cluster_report_overall(spark, d).first()
    groups = x.groupby("cluster")
    values = x[segmentation.RFM].to_numpy()
    centres = groups[segmentation.RFM].mean()
    assert set(means.index) == set(summary.index) == set(groups.groups) and means["customers"].sum() == len(x)
    for c in segmentation.RFM:
        assert np.allclose(means[f"{c}_mean"].sort_index(), centres[c])
        assert np.allclose(means[f"{c}_sd"].astype(float).sort_index(), groups[c].std(), equal_nan=True)
        within = ((x[c] - groups[c].transform("mean")) ** 2).sum()
        assert np.allclose(summary[f"r_square_{c}"].astype(float), 1 - within / ((x[c] - x[c].mean()) ** 2).sum())
    gaps = np.sqrt(((centres.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)) + np.diag([np.inf] * len(centres))
    assert np.allclose(summary.sort_index()["centroid_distance"], gaps.min(axis=1))
    assert np.allclose(summary.sort_index()["nearest_cluster"], centres.index[gaps.argmin(axis=1)])
    assert np.allclose(summary.sort_index()["max_distance"], groups["distance"].max(), atol=1e-8)
    assert np.allclose(x["distance"], np.sqrt(((values - centres.loc[x["cluster"]].to_numpy()) ** 2).sum(axis=1)), atol=1e-8)
    assert summary["ccc"].iloc[0] == pytest.approx(overall["ccc"]) and summary["pseudo_f"].iloc[0] == pytest.approx(overall["pseudo_f"])
