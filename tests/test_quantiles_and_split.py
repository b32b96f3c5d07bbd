"""Exact rank selection against NumPy, and the exact-size random split."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillwise.operators.features import exact_split
from tillwise.operators.quantiles import quantiles, values_at_ranks


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    # Heavy ties, a long tail and nulls.
    vals = np.concatenate([rng.integers(0, 20, 3000), rng.lognormal(3, 2, 2000).round(2)])
    rows = [(float(v),) for v in vals] + [(None,)] * 50
    df = spark.createDataFrame(rows, "x double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = quantiles(df, ["x"], probs)["x"]
    for p in probs:
        assert got["q"][p] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_averaged_rule_matches_definition(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 9.0, 7.0, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = quantiles(df, ["x"], [0.25, 0.5, 0.75], method="averaged")["x"]["q"]
    s = sorted(vals)
    n = len(s)

    def rule(p):
        j = n * p
        return (s[int(j) - 1] + s[int(j)]) / 2 if j == int(j) else s[math.ceil(j) - 1]
    assert got == {p: rule(p) for p in (0.25, 0.5, 0.75)}


def test_values_at_ranks(spark):
    vals = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in vals[::-1]], "x double").repartition(5)
    _, found = values_at_ranks(df, {"x": [0, 1234, 9999]})
    assert found["x"] == {0: 0.0, 1234: 1234.0, 9999: 9999.0}


def test_every_rank_of_odd_numbers(spark):
    vals = [0.0, -0.0, 5e-324, -5e-324, 1e308, -1e308, math.inf, -math.inf, 1.0, 1.0000000000000002, -1.0, 1 / 3, 2.0**60, 3.0, 3.0]
    df = spark.createDataFrame([(v, None) for v in vals], "x double, y double").repartition(4)
    stats, found = values_at_ranks(df, {"x": [*range(len(vals)), -1], "y": [0]})
    assert [found["x"][i] for i in range(len(vals))] == sorted(vals) and found["y"] == {}
    assert stats["x"]["count"] == len(vals) and stats["y"]["count"] == 0


def test_split_size_is_exact_and_stable(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 1001)], "customer_id long")
    a = exact_split(df, "customer_id", 0.2, 10)
    b = exact_split(df.repartition(13), "customer_id", 0.2, 10)
    test_a = {r[0] for r in a.where("split = 'test'").select("customer_id").collect()}
    test_b = {r[0] for r in b.where("split = 'test'").select("customer_id").collect()}
    assert len(test_a) == math.ceil(0.2 * 1000) == 200
    assert test_a == test_b
    other = {r[0] for r in exact_split(df, "customer_id", 0.2, 11).where("split = 'test'")
             .select("customer_id").collect()}
    assert other != test_a
