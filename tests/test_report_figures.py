"""Model and distribution reports against NumPy on whole small tables."""

from __future__ import annotations

import numpy as np

from tests.conftest import data_dir, run_sql
from tillwise.operators import profiling as P
from tillwise.operators.features import lookup
from tillwise.plans import profiling, regression, retention


def test_invoice_times_match_sql(spark):
    for name in ("sf0.001", "odd"):
        got = profiling.describe_invoice_times(spark, data_dir(name)).first()
        want = run_sql(data_dir(name), profiling.DESCRIBE_INVOICE_TIMES_SQL).iloc[0]
        assert list(got) == [want["count"]] + [want[c].to_pydatetime() for c in got.asDict() if c != "count"]


def test_classifier_weights_balance_the_training_errors(spark):
    data = data_dir("sf0.001")
    terms = {r["term"]: r for r in retention.retention_model_coefficients(spark, data).collect()}
    scaled, _, _ = retention.fitted(retention.raw_lines(spark, data))
    train = scaled.where("split = 'train'").toPandas()
    x = train[retention.FEATURES].to_numpy(dtype=float)
    w = np.array([terms[c]["weight"] for c in retention.FEATURES])
    error = train["returned"].to_numpy(dtype=float) - 1 / (1 + np.exp(-(terms["intercept"]["weight"] + x @ w)))
    assert abs(error.sum()) < 1e-4 * len(x)
    assert np.abs(x.T @ error - w).max() < 1e-4 * len(x)


def test_density_sums_kernels_of_all_values(spark):
    x = np.random.default_rng(5).normal(size=9000)
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    got = P.kde(df, {"x": "x"}, 20).orderBy("point").toPandas()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 20)
    want = np.exp(-((grid[:, None] - x) / h) ** 2 / 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], want)


def test_lookup_keeps_rows_and_column_order(spark):
    df = spark.createDataFrame([("b", 1), ("x", 2), (None, 3), ("b", 4)], "k string, n int")
    table = spark.createDataFrame([("a", 0), ("b", 1)], "k string, code int")
    out = lookup(df, table, "k", "code")
    assert out.columns == ["k", "n", "code"]
    assert sorted((r["n"], r["code"]) for r in out.collect() if r["code"] is not None) == [(1, 1), (4, 1)]
    assert out.count() == 4


def test_invoice_split_is_saved(spark, tmp_path):
    path = str(tmp_path / "split")
    regression.order_value_ols_coefficients(spark, data_dir("sf0.001"), path)
    rows = spark.read.parquet(path)
    n = rows.count()
    assert n == rows.select("invoice").distinct().count()
    assert rows.where("split = 'test'").count() == -(-n // 5)
