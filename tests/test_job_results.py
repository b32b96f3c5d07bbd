"""Results of whole jobs against plain Python and NumPy, on the small test tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir, run_sql, to_pandas
from tillwise.plans import features, lines, profiling, regression, reports, retention, segmentation
from tillwise.plans.common import LINES_SQL_PREAMBLE


def _lines(folder: str, view: str = "lines") -> pd.DataFrame:
    return run_sql(data_dir(folder), f"{LINES_SQL_PREAMBLE} SELECT * FROM {view}")


def _student_p(t: float, df: int) -> float:
    """Two-sided tail of Student's distribution, by integrating its density after x = tan(u)."""
    norm = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    u = np.linspace(math.atan(abs(t)), math.pi / 2, 200_001)[:-1]
    x = np.tan(u)
    density = np.exp(norm - (df + 1) / 2 * np.log1p(x * x / df)) * (1 + x * x)
    return 2 * float(np.trapezoid(density, u))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_line_derivation(spark, folder):
    found = to_pandas(lines.batch_line_derivation(spark, data_dir(folder))).set_index("line_id")
    raw = _lines(folder).set_index("line_id")
    regions = {r["country"]: r["region"] for r in reports.country_summary(spark, data_dir(folder)).collect()}
    assert len(found) == len(raw)
    for i, r in raw.iterrows():
        q, price, revenue = (None if pd.isna(v) else v for v in (r["quantity"], r["price"], r["revenue"]))
        got = found.loc[i]
        text = r["description"]
        assert got["description"] == ("Unknown" if pd.isna(text) or not text.strip(" ") else text)
        assert got["transaction_type"] == ("Return" if q is None or q < 0 else "Sale")
        assert got["high_value"] == ("Yes" if revenue is not None and revenue >= 150 else "No")
        assert got["score"] == sum(v is not None and v > 0 for v in (q, price, revenue))
        assert got["customer_missing"] == int(pd.isna(r["customer_id"]))
        if pd.isna(r["invoice_ts"]):
            assert pd.isna(got["month"]) and pd.isna(got["weekday"])
        else:
            day = r["invoice_ts"]
            assert (got["month"], got["year"], got["weekday"]) == (day.month, day.year, day.isoweekday() % 7 + 1)
        parts = (q, price, *(None if pd.isna(r[c]) else r[c] for c in ("discount", "shipping_cost")))
        if None in parts:
            assert pd.isna(got["net_revenue"])
        else:
            assert got["net_revenue"] == pytest.approx(parts[0] * parts[1] * (1 - parts[2]) + parts[3])
        name = None if pd.isna(r["country"]) else r["country"].rstrip(" ")
        if name in regions:
            assert got["region"] == regions[name]


def test_correlations_of_batch_sales(spark):
    sales = _lines("sf0.01", "batch_sales")
    for r in profiling.correlation_tests(spark, data_dir("sf0.01")).collect():
        a, b, r_value, n, p = (r[c] for c in ("x", "y", "r", "n", "p_value"))
        pair = sales[[a, b]].dropna() if a != b else sales[[a]].dropna()
        assert n == len(pair)
        if a == b:
            assert r_value == 1
            continue
        expected = np.corrcoef(pair[a], pair[b])[0, 1]
        assert r_value == pytest.approx(expected, abs=1e-9)
        t = expected * math.sqrt((n - 2) / (1 - expected**2))
        assert p == pytest.approx(_student_p(t, n - 2), rel=1e-3, abs=1e-12)


def test_approximate_figures_are_close(spark):
    sales = _lines("sf0.01", "sales")
    for r in profiling.approx_measure_quantiles(spark, data_dir("sf0.01")).collect():
        measure, p, value = r
        values = np.sort(sales[measure].to_numpy(float))
        low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
        assert low <= p * len(values) + 0.001 * len(values) + 1 and high >= p * len(values) - 0.001 * len(values) - 1
    exact = sales.dropna(subset=["country"]).groupby("country")["customer_id"].nunique()
    found = {r["country"]: r["customers"] for r in reports.approx_distinct_customers_by_country(spark, data_dir("sf0.01")).collect()}
    assert set(found) == set(exact.index) and all(abs(found[c] - n) <= max(1, 0.05 * n) for c, n in exact.items())


def test_one_hot_countries(spark):
    d = data_dir("sf0.001")
    codes = {r["country"]: r["code"] for r in features.country_label_codes(spark, d).collect()}
    rows = features.country_one_hot(spark, d).collect()
    assert rows and all(list(r["one_hot"]) == [i == codes[r["country"]] for i in range(len(codes))] for r in rows)


def test_segment_centres_and_lloyd_profile(spark):
    d = data_dir("sf0.01")
    segments = to_pandas(segmentation.rfm_kmeans_segments(spark, d, 3))
    centres = to_pandas(segmentation.rfm_cluster_centres(spark, d, 3))
    by = segments.groupby("cluster")
    # Which number a segment has is open, so rows are compared in the order of their size and centre.
    expected = by[segmentation.RFM_Z].mean().assign(customers=by.size())
    key = ["customers", *segmentation.RFM_Z]
    assert np.allclose(centres.sort_values(key)[key], expected.sort_values(key)[key])
    labels = to_pandas(segmentation.rfm_lloyd_steps(spark, d)).merge(to_pandas(features.customer_rfm(spark, d)), on="customer_id")
    profile = to_pandas(segmentation.rfm_lloyd_profile(spark, d)).set_index("cluster").sort_index()
    for c in segmentation.RFM:
        assert np.allclose(profile[c], labels.groupby("cluster")[c].mean(), atol=0.0051)
    assert (profile["customers"] == labels.groupby("cluster").size()).all()


def test_classifier_reports_follow_from_the_scores(spark):
    d = data_dir("sf0.01")
    scores = to_pandas(retention.retention_model_scores(spark, d))
    test = scores[scores["split"] == "test"]
    cells = {(r["actual"], r["predicted"]): r["count"] for r in retention.retention_confusion_matrix(spark, d).collect()}
    assert cells == {(a, p): int(((test["returned"] == a) & (test["predicted"] == p)).sum()) for a in (0, 1) for p in (0, 1)}
    expected, total = {}, len(test)
    for k in (0, 1):
        hit, said, real = cells[k, k], cells[0, k] + cells[1, k], cells[k, 0] + cells[k, 1]
        precision, recall = hit / said if said else 0.0, hit / real if real else 0.0
        expected[f"class_{k}"] = (precision, recall, 2 * precision * recall / (precision + recall) if hit else 0.0, real)
    one, two = expected.values()
    expected["macro"] = (*((a + b) / 2 for a, b in zip(one[:3], two[:3], strict=True)), total)
    expected["weighted"] = (*((a * one[3] + b * two[3]) / total for a, b in zip(one[:3], two[:3], strict=True)), total)
    report = {r[0]: tuple(r)[1:] for r in retention.retention_classification_report(spark, d).collect()}
    assert report == {name: pytest.approx(figures) for name, figures in expected.items()}
    figures = retention.retention_accuracy_f1(spark, d).first()
    assert tuple(figures) == pytest.approx(((cells[0, 0] + cells[1, 1]) / total, expected["weighted"][2], total))


def _least_squares(x: np.ndarray, y: np.ndarray):
    design = np.column_stack([np.ones(len(x)), x])
    w = np.linalg.lstsq(design, y, rcond=None)[0]
    rest = y - design @ w
    spread = rest @ rest / (len(y) - design.shape[1])
    return w, rest, np.sqrt(spread * np.diag(np.linalg.inv(design.T @ design)))


def test_order_value_fit_and_its_reports(spark, tmp_path):
    d = data_dir("sf0.01")
    coefficients = regression.order_value_ols_coefficients(spark, d, str(tmp_path / "split")).collect()
    split = to_pandas(spark.read.parquet(str(tmp_path / "split")))
    train = split[split["split"] == "train"].dropna(subset=[*regression.ORDER_VALUE_X, "log_revenue"])
    x, y = train[regression.ORDER_VALUE_X].to_numpy(float), train["log_revenue"].to_numpy(float)
    w, rest, errors = _least_squares(x, y)
    assert np.allclose([r["estimate"] for r in coefficients], w, rtol=1e-6) and np.allclose([r["std_error"] for r in coefficients], errors, rtol=1e-5)
    for r in coefficients:
        assert r["p_value"] == pytest.approx(_student_p(r["t_value"], len(y) - 8), rel=1e-3, abs=1e-12)
    n, sse, sst = len(y), rest @ rest, ((y - y.mean()) ** 2).sum()
    stats = regression.order_value_ols_fit_stats(spark, d).first()
    likelihood = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    ordered = train.assign(rest=rest).sort_values(["invoice_ts", "invoice"], na_position="first")["rest"].to_numpy()
    centred = rest - rest.mean()
    skew = (centred**3).mean() / (centred**2).mean() ** 1.5
    kurtosis = (centred**4).mean() / (centred**2).mean() ** 2
    assert stats["r2"] == pytest.approx(1 - sse / sst) and stats["adj_r2"] == pytest.approx(1 - sse / (n - 8) * (n - 1) / sst)
    assert stats["f_stat"] == pytest.approx((sst - sse) / 7 / (sse / (n - 8))) and stats["nobs"] == n and stats["df_model"] == 7
    assert stats["aic"] == pytest.approx(16 - 2 * likelihood) and stats["bic"] == pytest.approx(8 * math.log(n) - 2 * likelihood)
    assert stats["durbin_watson"] == pytest.approx((np.diff(ordered) ** 2).sum() / sse, rel=1e-6)
    assert stats["skewness"] == pytest.approx(skew, abs=0.01)
    more = regression.order_value_ols_diagnostics(spark, d).first()
    assert more["jarque_bera"] == pytest.approx(n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4), rel=1e-6)
    assert more["jb_p"] == pytest.approx(math.exp(-more["jarque_bera"] / 2))
    assert more["condition_number"] == pytest.approx(np.linalg.cond(np.column_stack([np.ones(n), x])), rel=1e-4)
    test = split[split["split"] == "test"]
    gap = test["log_revenue"] - (w[0] + test[regression.ORDER_VALUE_X].to_numpy(float) @ w[1:])
    errors = regression.order_value_test_metrics(spark, d).first()
    centred = test["log_revenue"] - test["log_revenue"].mean()
    assert tuple(errors) == pytest.approx(((gap**2).mean(), math.sqrt((gap**2).mean()), gap.abs().mean(), 1 - (gap**2).sum() / (centred**2).sum()))


def test_order_value_histogram_bins(spark):
    d = data_dir("sf0.01")
    values = to_pandas(features.invoice_features(spark, d))
    found = to_pandas(regression.order_value_auto_histogram(spark, d))
    for name in ("total_revenue", "log_revenue"):
        known = values[name].dropna()
        size, n = np.ptp(known), len(known)
        width = min(size / (math.log2(n) + 1), 2 * (known.quantile(0.75) - known.quantile(0.25)) / n ** (1 / 3))
        counts, edges = np.histogram(known, bins=math.ceil(size / width))
        bins = found[found["series"] == name].sort_values("bin")
        assert len(bins) == len(counts) and np.allclose(bins["low"], edges[:-1]) and bins["count"].sum() == counts.sum()
        assert np.abs(bins["count"].to_numpy() - counts).sum() <= 4  # values on an edge


def test_batch_revenue_regression_and_anova(spark):
    d = data_dir("sf0.01")
    data = _lines("sf0.01", "batch_sales")[["revenue", *regression.BATCH_X]].dropna()
    x, y = data[regression.BATCH_X].to_numpy(float), data["revenue"].to_numpy(float)
    w, rest, errors = _least_squares(x, y)
    rows = regression.batch_revenue_regression(spark, d).collect()
    assert [r["term"] for r in rows] == ["Intercept", *regression.BATCH_X]
    assert np.allclose([r["estimate"] for r in rows], w, rtol=1e-6, atol=1e-9) and np.allclose([r["std_error"] for r in rows], errors, rtol=1e-5)
    for j, r in enumerate(rows[1:]):
        others = np.delete(x, j, axis=1)
        left = _least_squares(others, x[:, j])[1]
        assert r["vif"] == pytest.approx(((x[:, j] - x[:, j].mean()) ** 2).sum() / (left @ left), rel=1e-6)
    table = {r["source"]: r for r in regression.batch_regression_anova(spark, d).collect()}
    n, sse, sst = len(y), rest @ rest, ((y - y.mean()) ** 2).sum()
    assert [table[s]["df"] for s in ("Model", "Error", "Corrected Total")] == [4, n - 5, n - 1]
    assert [table[s]["sum_squares"] for s in ("Model", "Error", "Corrected Total")] == pytest.approx([sst - sse, sse, sst], rel=1e-6)
    assert table["Model"]["f_value"] == pytest.approx((sst - sse) / 4 / (sse / (n - 5)), rel=1e-6)
    root = math.sqrt(sse / (n - 5))
    for r in table.values():
        assert (r["root_mse"], r["dependent_mean"], r["coeff_var"], r["r_square"], r["adj_r_square"]) == pytest.approx(
            (root, y.mean(), 100 * root / y.mean(), 1 - sse / sst, 1 - (sse / (n - 5)) / (sst / (n - 1))), rel=1e-6)
