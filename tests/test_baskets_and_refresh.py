"""As-of joins, shared baskets, next-period scores and saved sets of tables, on small made-up rows and the test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, data_dir, run_sql, to_pandas
from tillwise.operators import baskets
from tillwise.plans import baskets as baskets_plans
from tillwise.plans import campaigns, products, refresh, retention, segmentation
from tillwise.plans.common import raw_lines
from tillwise.plans.features import retention_features_frame, sales_halves
from tillwise.sources.order_lines import sales
from tillwise.sources.saved_tables import save_tables, saved_names, saved_table

START = dt.datetime(2024, 1, 1)


def test_latest_before_with_ties_gaps_and_nulls(spark):
    draw = random.Random(1)

    def rows(n, first):
        return [(first + i, draw.choice([1, 1, 1, 2, None]), draw.choice("ab"), draw.choice([None, *[START + dt.timedelta(hours=6 * h) for h in range(40)]]),
                 draw.randint(1, 99)) for i in range(n)]

    asked, past = rows(150, 0), rows(60, 1000)
    schema = "id long, customer int, item string, at timestamp_ntz, units int"
    found = baskets.latest_before(spark.createDataFrame(asked, schema), spark.createDataFrame(past, schema), ["customer", "item"], "at", "id", "units")
    expected = {}
    for i, customer, item, at, _ in asked:
        known = customer is not None and at is not None
        fits = [(p[3], p[0], p[4]) for p in past if known and p[1] == customer and p[2] == item and p[3] is not None and p[3] <= at]
        expected[i] = max(fits, default=None)
    assert {r["id"]: r["latest"] and tuple(r["latest"]) for r in found.collect()} == expected
    assert any(expected.values()) and found.columns == ["id", "customer", "item", "at", "units", "latest"]


def test_pairs_of_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_PART_ITEMS", 7)
    draw = random.Random(2)
    items = {b: draw.sample(range(60), n) for b, n in enumerate([1, 2, 5, 60, 40, 8])}
    expected = Counter((a, b) for of in items.values() for a in of for b in of if a != b)
    frame = spark.createDataFrame([(b, i) for b, of in items.items() for i in of], "basket int, item int")
    found = baskets.bought_together(frame.repartition(3), "basket", "item").collect()
    assert {(r["item"], r["partner"]): r["together"] for r in found} == expected and len(found) == len(expected)


def test_next_period_scores(spark, tmp_path):
    raw = raw_lines(spark, data_dir("sf0.01"))
    train = retention_features_frame(raw).toPandas()
    found = retention.next_period_return_scores(spark, data_dir("sf0.01"), str(tmp_path / "model")).toPandas()
    # Newton's method for the same objective
    x, y = train[retention.FEATURES].to_numpy(float), train["returned"].to_numpy(float)
    low, width = x.min(axis=0), np.ptp(x, axis=0)
    z = np.column_stack([np.ones(len(x)), (x - low) / np.where(width, width, 1)])
    w, penalty = np.zeros(z.shape[1]), np.diag([0.0] + [1.0] * (z.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z + penalty, z.T @ (p - y) + penalty @ w)
    later = np.column_stack([np.ones(len(found)), (found[retention.FEATURES].to_numpy(float) - low) / np.where(width, width, 1)])
    assert np.allclose(found["probability"], 1 / (1 + np.exp(-later @ w)), rtol=1e-3)
    sales = sales_halves(raw).where("half = 2").toPandas()
    by = sales.groupby("customer_id")
    found = found.set_index("customer_id").sort_index()
    assert list(found.index) == sorted(by.groups)
    assert np.allclose(found["total_revenue"], by["revenue"].sum()) and (found["frequency"] == by["invoice"].nunique()).all()
    latest = sales_halves(raw).agg(F.max("invoice_ts")).first()[0]
    assert (found["recency"] == (latest - by["invoice_ts"].max()).dt.days).all()
    countries = sorted(set(train["country"]))
    assert (found["country_code"] == [sum(k < c for k in countries) for c in found["country"]]).all()


def test_unknown_countries_keep_the_codes_of_known_ones(spark):
    terms = spark.createDataFrame([("intercept", 0.5, None, None), ("country_code", 1.0, 0.0, 2.0), ("frequency", 3.0, 4.0, 4.0)],
                                  "term string, weight double, low double, high double")
    known = spark.createDataFrame([("B", 0), ("D", 1), ("É", 2)], "country string, country_code int")
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "É"), (6, "Ü")], "customer_id long, country string")
    found = {r["customer_id"]: r for r in retention.RetentionModel(terms, known).score(customers).collect()}
    assert [found[i]["country_code"] for i in range(1, 7)] == [0, 0, 1, 1, 2, 3]
    assert found[6]["probability"] == pytest.approx(1 / (1 + np.exp(-2)))


def test_a_run_that_fails_leaves_the_old_tables(spark, tmp_path):
    folder = str(tmp_path / "set")
    one, two = spark.range(3), spark.range(5)
    broken = spark.range(9).select(F.raise_error(F.lit("made up for the test")).alias("id"))
    assert saved_names(spark, folder) == []
    save_tables(spark, folder, {"x": one, "y": two})
    for _ in range(2):
        with pytest.raises(Exception, match="made up"):
            save_tables(spark, folder, {"x": two, "y": broken})
        assert saved_table(spark, folder, "x").count() == 3 and saved_table(spark, folder, "y").count() == 5
    save_tables(spark, folder, {"x": saved_table(spark, folder, "x").union(two)})  # made of the set it replaces
    assert saved_names(spark, folder) == ["x"] and saved_table(spark, folder, "x").count() == 8
    with pytest.raises(FileNotFoundError):
        saved_table(spark, folder, "y")


def test_batch_report_saves_all_tables(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path / "report")
    for _ in range(2):
        summary = segmentation.batch_report_run(spark, d, out)
    assert saved_names(spark, out) == ["country_summary", "product_top25", "customer_clusters"]
    assert saved_table(spark, out, "product_top25").count() == 25
    assert saved_table(spark, out, "customer_clusters").count() == segmentation.batch_customer_clusters(spark, d).count()
    assert summary.count() == segmentation._country_summary(spark, d).count()


def test_analysis_refresh(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path / "analysis")
    rows = {r["table_name"]: r["rows"] for r in refresh.analysis_refresh(spark, d, out).collect()}
    assert len(rows) == 14 and all(rows.values()) and set(rows) == set(saved_names(spark, out))
    segments, centres = (to_pandas(saved_table(spark, out, name)) for name in ("rfm_kmeans_segments", "rfm_cluster_centres"))
    assert centres["customers"].sum() == len(segments)
    assert np.allclose(centres.set_index("cluster")["recency_z"].sort_index(), segments.groupby("cluster")["recency_z"].mean())
    scores = to_pandas(saved_table(spark, out, "retention_model_scores"))
    test = scores[scores["split"] == "test"]
    assert saved_table(spark, out, "retention_accuracy_f1").first()["accuracy"] == pytest.approx((test["returned"] == test["predicted"]).mean())


def test_sales_history_is_the_same_after_a_second_run(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path / "history")
    first = to_pandas(refresh.build_sales_history(spark, d, out))
    stored = spark.read.parquet(f"{out}/lines").count()
    again = to_pandas(refresh.build_sales_history(spark, d, out))
    assert_frames_match(again, first, ["month", "source"])
    assert spark.read.parquet(f"{out}/lines").count() == stored == first["lines"].sum()
    assert set(first["source"]) == {"feed", "export"} and first["month"].isna().any()
    assert_frames_match(first[first["source"] == "feed"], run_sql(d, refresh.FEED_HISTORY_SQL), ["month"], rel=1e-6, abs_=1e-6)


def test_offers_leave_out_what_was_bought(spark):
    baskets_of = {1: "ab", 2: "bc", 3: "bcd", 4: "e", 5: "ad"}
    items = spark.createDataFrame([(b, i) for b, of in baskets_of.items() for i in of], "basket int, item string")
    bought = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "e")], "customer int, item string")
    found = baskets.offers(bought, baskets.bought_together(items, "basket", "item"), "customer", "item", 2)
    # c meets b twice; d meets a and b once each, so the smaller code comes first. e sold alone only.
    assert sorted(map(tuple, found.collect())) == [(1, 1, "c", 2), (1, 2, "d", 2), (2, 1, "b", 2), (2, 2, "d", 1)]


def test_offers_are_the_same_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_PART_PURCHASES", 40)
    monkeypatch.setattr(baskets, "_BLOCK_PAIRS", 100)
    draw = random.Random(3)
    counts = {(a, b): draw.randint(1, 4) for a in range(40) for b in range(a) if draw.random() < 0.4}
    counts |= {(b, a): k for (a, b), k in counts.items()}
    bought = {c: set(draw.sample(range(45), draw.choice([1, 3, 30]))) for c in range(25)}
    expected = set()
    for c, own in bought.items():
        sums = Counter()
        for (a, b), k in counts.items():
            if a in own and b not in own:
                sums[b] += k
        expected |= {(c, r, i, k) for r, (i, k) in enumerate(sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:4], 1)}
    found = baskets.offers(spark.createDataFrame([(c, i) for c, own in bought.items() for i in own], "customer int, item int"),
                           spark.createDataFrame([(*p, k) for p, k in counts.items()], "item int, partner int, together long"), "customer", "item", 4)
    rows = list(map(tuple, found.collect()))
    assert set(rows) == expected and len(rows) == len(expected)


def test_retention_campaign_is_replaced_by_the_next_run(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path / "campaign")
    campaigns.retention_campaign(spark, d, out)
    found = to_pandas(campaigns.retention_campaign(spark, d, out)).set_index("customer_id").sort_index()
    scores = to_pandas(retention.next_period_return_scores(spark, d)).set_index("customer_id").sort_index()
    assert list(found.index) == list(scores.index)
    assert np.allclose(found["probability"], scores["probability"], rtol=1e-3) and np.allclose(found["revenue"], scores["total_revenue"])
    assert (found["at_risk"] == (found["probability"] <= 0.5)).all()
    assert np.allclose(found["revenue_at_risk"], (1 - found["probability"]) * found["revenue"])
    offered = {}
    for r in baskets_plans.customer_offers(spark, d).orderBy("customer_id", "rank").collect():
        offered.setdefault(r["customer_id"], []).append(r["stock_code"])
    assert {c: list(o) for c, o in found["offers"].items()} == {c: offered.get(c, []) for c in found.index}


def test_forecasts_of_past_months_do_not_know_them(spark, tmp_path):
    """Made-up lines: twice as many units in the last three months change no forecast of them."""
    raw = raw_lines(spark, data_dir("sf0.01"))
    latest = F.substring(F.max(F.when(F.col("invoice_date").rlike("^[0-9]{4}-"), F.col("invoice_date"))), 1, 4)
    year = raw.agg(latest).first()[0]
    recent = F.col("invoice_date").rlike(f"^{year}-1[0-2]-|^[0-9]{{2}}/1[0-2]/{year}")
    raw.withColumn("quantity", F.when(recent, F.col("quantity") * 2).otherwise(F.col("quantity"))).write.parquet(f"{tmp_path}/order_lines.parquet")
    one, two = (to_pandas(products.forecast_product_demand(spark, d)).set_index(["stock_code", "month"]).sort_index()
                for d in (data_dir("sf0.01"), str(tmp_path)))
    known = one["actual"].notna()
    assert known.sum() * 2 == len(one) and (two["actual"][known] == 2 * one["actual"][known]).all()
    assert (one["forecast"][known] == two["forecast"][known]).all() and (one["forecast"] >= 0).all()


def test_pair_counts_are_spread_over_tasks_by_the_number_of_items(spark, monkeypatch, capsys):
    monkeypatch.setattr(baskets, "_TASK_ITEMS", 1)
    items = spark.createDataFrame([(b, i) for b in range(9) for i in range(b + 1)], "basket int, item int")
    found = baskets.bought_together(items, "basket", "item")
    found.explain()
    assert ", 46), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {(r["item"], r["partner"]): r["together"] for r in found.collect()} == {(a, b): 9 - max(a, b) for a in range(9) for b in range(9) if a != b}


def test_items_of_a_customer_are_copied_as_one_row(spark, capsys):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "customer int, item int")
    pairs = spark.createDataFrame([(1, 3, 2), (3, 1, 2)], "item int, partner int, together long")
    found = baskets.offers(bought, pairs, "customer", "item", 2)
    found.explain()
    assert "collect_list(item" in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 2), (2, 1, 1, 2)]


def test_items_sold_are_stored_as_columns_and_shuffled_once(spark, capsys):
    sold = baskets_plans._sold(spark, data_dir("sf0.001"), ["customer_id", "invoice", "stock_code"])
    sold.explain()
    out = capsys.readouterr().out
    assert "Scan parquet" in out and "Exchange" not in out
    products = baskets_plans._numbered_products(sold)
    sold.join(products, "stock_code").explain()  # a small list of products travels to the items
    assert "SortMergeJoin" not in capsys.readouterr().out
    lines = sales(raw_lines(spark, data_dir("sf0.001")), ["line_id", "customer_id", "invoice", "stock_code"]).drop("line_id").distinct()
    assert sorted(map(tuple, sold.collect())) == sorted(map(tuple, lines.collect()))
