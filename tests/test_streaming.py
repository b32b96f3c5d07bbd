"""Streaming jobs: exactly once across repeated deliveries and a stop and restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.streaming import lines as S

SCHEMA = S.RAW_SCHEMA


def _line(i, ts, qty=2, cust=7, country="EIRE"):
    return (i, f"inv{i % 3}", "S1", "thing", "cat", qty, "2024-01-0%d 10:00:00" % (1 + i % 5),
            1.5, cust, country, 0.0, 0.0, ts)


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_is_exactly_once_across_restart(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    t0 = dt.datetime(2024, 1, 1, 12)
    first = [_line(i, t0 + dt.timedelta(hours=i)) for i in range(6)]
    _deliver(spark, landing, first)
    S.start_ingest(S.line_stream(spark, landing), table, ckpt).awaitTermination()
    # A repeated delivery of old lines, plus new ones, after a restart.
    later = [_line(i, t0 + dt.timedelta(days=1, hours=i)) for i in range(6, 9)]
    _deliver(spark, landing, first[:3] + later)
    S.start_ingest(S.line_stream(spark, landing), table, ckpt).awaitTermination()
    out = spark.read.parquet(table)
    assert out.count() == 9 and out.select("line_id").distinct().count() == 9


def _follow(spark, tmp_path, start):
    """Ingests what has landed and runs a job on the ingested lines."""
    landing, lines, ckpt = (str(tmp_path / n) for n in ("landing", "lines", "lines-ckpt"))
    S.start_ingest(S.line_stream(spark, landing), lines, ckpt).awaitTermination()
    start(S.ingested_stream(spark, lines), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()


def test_first_delivery_may_come_months_late(spark, tmp_path):
    landing = str(tmp_path / "landing")
    t0 = dt.datetime(2024, 6, 1, 12)
    _deliver(spark, landing, [_line(1, t0)])
    _follow(spark, tmp_path, S.start_monthly_revenue)
    # Line 2 was exported 90 days before line 1 and arrives after it; line 1 comes again.
    _deliver(spark, landing, [_line(2, t0 - dt.timedelta(days=90)), _line(1, t0)])
    _follow(spark, tmp_path, S.start_monthly_revenue)
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "lines")).select("line_id").collect()) == [1, 2]
    assert spark.read.parquet(str(tmp_path / "out")).first()["total_revenue"] == 2 * 3.0


def test_monthly_revenue_counts_each_line_once(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, 12)
    rows = [_line(i, t0 + dt.timedelta(hours=i)) for i in range(5)]
    for _ in range(2):
        _deliver(spark, str(tmp_path / "landing"), rows)
        _follow(spark, tmp_path, S.start_monthly_revenue)
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert [(r["month"], r["total_revenue"]) for r in got] == [("2024-01", 5 * 2 * 1.5)]


def test_invoice_may_go_on_months_later(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, 12)
    for first, days in ((0, 0), (3, 150)):  # both deliveries hold lines of inv0, inv1 and inv2
        _deliver(spark, str(tmp_path / "landing"),
                 [_line(i, t0 + dt.timedelta(days=days, hours=i)) for i in range(first, first + 3)])
        _follow(spark, tmp_path, S.start_customer_rfm)
    row = S.customer_rfm_view(spark, str(tmp_path / "out")).where(F.col("customer_id") == 7).first()
    assert row["frequency"] == 3 and row["monetary"] == 6 * 3.0 and row["recency"] == 1


def test_customer_state_batch_replay_adds_nothing(spark, tmp_path):
    state = str(tmp_path / "state")
    write = S.invoice_state_writer(state)
    schema = "customer_id long, invoice string, invoice_ts timestamp_ntz, revenue double"
    t = dt.datetime(2024, 1, 5, 10)
    first = spark.createDataFrame([(1, "a", t, 2.0), (1, "a", t, 3.0), (2, "b", t, 1.0)], schema)
    second = spark.createDataFrame([(1, "a", t + dt.timedelta(days=3), 4.0),
                                    (1, "c", t + dt.timedelta(days=3), 5.0)], schema)
    for batch_id, batch in enumerate([first, second]):
        write(batch, batch_id)
        write(batch, batch_id)  # a replay after a failure
    rows = {r["customer_id"]: r for r in S.customer_rfm_view(spark, state).collect()}
    assert (rows[1]["recency"], rows[1]["frequency"], rows[1]["monetary"]) == (1, 2, 14.0)
    assert (rows[2]["recency"], rows[2]["frequency"], rows[2]["monetary"]) == (4, 1, 1.0)


def test_large_months_are_stored_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "_FILE_LINES", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    t0 = dt.datetime(2024, 1, 1, 12)
    for first in (0, 40):  # the second delivery repeats 20 lines of the first
        rows = [_line(i, t0 + dt.timedelta(hours=i)) for i in range(first, first + 60)]
        _deliver(spark, landing, rows + rows[:5])
        S.start_ingest(S.line_stream(spark, landing), table, ckpt).awaitTermination()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(table)
    assert sorted(r["line_id"] for r in stored.collect()) == list(range(100))
    assert stored.where("line_id < 60").select(F.input_file_name()).distinct().count() > 1


@pytest.mark.parametrize("start", [S.start_country_revenue, S.start_customer_rfm, S.start_monthly_revenue])
def test_lines_of_an_invoice_stay_together(spark, tmp_path, monkeypatch, start):
    monkeypatch.setattr(S, "_FILE_LINES", 5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    t0 = dt.datetime(2024, 1, 1, 12)
    _deliver(spark, str(tmp_path / "landing"), [_line(i, t0 + dt.timedelta(hours=i)) for i in range(60)])
    _follow(spark, tmp_path, start)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(str(tmp_path / "lines")).select("invoice", F.input_file_name().alias("file")).distinct()
    assert stored.count() == 3 and stored.select("file").distinct().count() > 1
