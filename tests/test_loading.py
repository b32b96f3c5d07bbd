"""The first-available loader and the typed-line layout."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tillwise.plans import features, lines, profiling, refresh, reports
from tillwise.plans.common import raw_lines
from tillwise.plans.exports import NoSourceFound, load_first_available
from tillwise.plans.lines import load_order_lines
from tillwise.sources import order_lines
from tillwise.sources.order_lines import LINE_COLUMNS


def test_first_existing_candidate_wins(spark, tmp_path):
    d = data_dir("sf0.001")
    missing = str(tmp_path / "nowhere.parquet")
    df = load_first_available(spark, [missing, os.path.join(d, "order_lines.parquet"),
                                      os.path.join(d, "export_files.parquet")])
    assert df.columns == LINE_COLUMNS
    assert df.count() == spark.read.parquet(os.path.join(d, "order_lines.parquet")) \
        .select("line_id").distinct().count()


def test_exports_candidate_gives_null_ids(spark, tmp_path):
    d = data_dir("sf0.001")
    df = load_first_available(spark, [str(tmp_path / "a.parquet"),
                                      os.path.join(d, "export_files.parquet")])
    row = df.first()
    assert df.columns == LINE_COLUMNS and row["line_id"] is None and row["exported_at"] is None


def test_no_candidate_names_every_location(spark, tmp_path):
    cands = [str(tmp_path / "x.parquet"), str(tmp_path / "y.parquet")]
    with pytest.raises(NoSourceFound) as err:
        load_first_available(spark, cands)
    assert all(c in str(err.value) for c in cands)


def test_unreadable_location_is_an_error(spark, tmp_path):
    bad = tmp_path / "bad.parquet"
    bad.write_text("not parquet")
    with pytest.raises(Exception) as err:
        load_first_available(spark, [str(bad)]).count()
    assert not isinstance(err.value, NoSourceFound)


def test_loaded_table_is_written_and_typed(spark):
    df = load_order_lines(spark, data_dir("sf0.001"))
    types = dict(df.dtypes)
    assert df.columns == LINE_COLUMNS
    assert types["invoice_ts"] == "timestamp_ntz" and types["revenue"] == "double"
    assert df.count() == df.select("line_id").distinct().count()


def test_cleaned_and_routed_lines_are_saved(spark, tmp_path):
    data = data_dir("sf0.001")
    audit = lines.clean_lines_audit(spark, data, str(tmp_path / "clean")).first()
    cleaned = spark.read.parquet(str(tmp_path / "clean"))
    assert cleaned.count() == audit["rows_after"] == audit["rows_before"] - audit["rows_removed"] > 0
    assert cleaned.where("customer_id IS NULL OR description IS NULL").count() == 0
    routed = lines.route_lines(spark, data, str(tmp_path / "routed"))
    for subset in ("sales", "returns", "known"):
        saved = spark.read.parquet(str(tmp_path / "routed" / f"subset={subset}"))
        assert saved.count() == routed.where(routed["subset"] == subset).count() > 0


def test_schema_profile_counts_values_of_distinct_lines(spark):
    data = data_dir("sf0.001")
    typed = load_order_lines(spark, data)
    got = {r["column_name"]: r for r in profiling.schema_profile(spark, data).collect()}
    assert list(got) == LINE_COLUMNS
    for name, kind in typed.dtypes:
        assert got[name]["data_type"] == kind
        assert got[name]["non_null"] == typed.where(typed[name].isNotNull()).count()


@pytest.mark.parametrize("report", [reports.region_report, reports.top_country_report, features.country_expansion_scorecard])
def test_tasks_that_deduplicate_lines_grow_in_number_and_not_in_size(spark, monkeypatch, capsys, report):
    data = data_dir("sf0.001")
    expected = sorted(map(str, report(spark, data).collect()))
    monkeypatch.setattr(order_lines, "_TASK_LINES", 100)
    found = report(spark, data)
    found.explain()
    tasks = spark.read.parquet(f"{data}/order_lines.parquet").count() // 100 + 1
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out and tasks > 8
    assert [r.split("total_revenue")[0] for r in sorted(map(str, found.collect()))] == [r.split("total_revenue")[0] for r in expected]


def test_saved_lines_need_no_second_search_for_copies(spark, tmp_path, capsys):
    raw = raw_lines(spark, data_dir("sf0.001"))
    order_lines.save_lines_once(raw.union(raw), f"{tmp_path}/order_lines.parquet")
    saved = order_lines.lines(raw_lines(spark, str(tmp_path)))
    saved.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(map(str, saved.collect())) == sorted(map(str, order_lines.lines(raw).collect()))
    for report in (profiling.dataset_overview, profiling.missing_value_report):
        assert report(spark, str(tmp_path)).collect() == report(spark, data_dir("sf0.001")).collect()


def test_analysis_refresh_removes_copies_once(spark, tmp_path, monkeypatch):
    searched = []
    found = order_lines.dedup_lines
    monkeypatch.setattr(order_lines, "dedup_lines", lambda raw, rows=0: searched.append(order_lines.held_once(raw)) or found(raw, rows))
    refresh.analysis_refresh(spark, data_dir("sf0.001"), str(tmp_path / "analysis"))
    assert searched and all(searched)
