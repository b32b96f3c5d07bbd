"""CSV export parsing against a plain-Python parse of the same bytes."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillwise.plans.exports import ingest_exports, load_first_available, load_untyped_exports, save_untyped
from tillwise.sources import exports as X

NAMES = {"Invoice": "invoice", "StockCode": "stock_code", "Description": "description",
         "Category": "category", "Quantity": "quantity", "InvoiceDate": "invoice_date",
         "Price": "price", "CustomerID": "customer_id", "Country": "country",
         "Discount": "discount", "ShippingCost": "shipping_cost"}


def split_line(line: str):
    """Fields of one CSV line, or None when its quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def parse_date(s):
    if s is None:
        return None
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                     (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
                     (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%d/%m/%Y %H:%M")):
        if re.fullmatch(pat, s):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


def whole(s):
    if s is None or not re.fullmatch(r"\s*[+-]?\d+(\.0*)?\s*", s):
        return None
    return int(s.strip().split(".")[0])


def number(s):
    try:
        return float(s) if s is not None else None
    except ValueError:
        return None


def python_parse(path, content: bytes):
    try:
        text, enc = content.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, enc = content.decode("latin-1"), "ISO-8859-1"
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    header = [h.strip() for h in lines[0].split(",")]
    good, bad, data = [], [], 0
    for no, line in enumerate(lines[1:], start=2):
        if line == "":
            continue
        data += 1
        f = split_line(line)
        if f is None or len(f) != len(header):
            bad.append((path, no, line))
            continue
        rec = {v: None for v in NAMES.values()}
        for name, val in zip(header, f):
            if name in NAMES:
                rec[NAMES[name]] = None if val in ("", "NA") else val
        good.append((path, no, rec["invoice"], rec["stock_code"], rec["description"],
                     rec["category"], whole(rec["quantity"]), parse_date(rec["invoice_date"]),
                     number(rec["price"]), whole(rec["customer_id"]), rec["country"],
                     number(rec["discount"]), number(rec["shipping_cost"])))
    return enc, header, data, good, bad


def _files(spark, folder):
    return spark.read.parquet(os.path.join(data_dir(folder), "export_files.parquet"))


def _made_up_files(spark):
    # Made-up export files for the test: a Latin-1 file with a quoted comma, doubled
    # quotes, NA tokens, a '.0' customer id, a short line, an extra field, an open
    # quote, a blank line, CRLF endings and padded header names.
    latin = ("Invoice , StockCode,Description,Quantity,InvoiceDate,Price,CustomerID,Country\r\n"
             '1,A1,"CR\xc8ME, ""BIG""",2,2024-01-02 10:00:00,1.5,12346.0,EIRE\r\n'
             "2,A2,NA,,31/02/2024 10:00,x,NA,\r\n"
             "3,A3,short\r\n"
             "4,A4,extra,1,2024-01-02T10:00:00,1,1,UK,zz\r\n"
             '5,A5,"open,1,2024-01-02 10:00:00,1,1,UK\r\n'
             "\r\n"
             "6,A6,  spaced  ,3.0,05/01/2024 09:30,2,20149406,Spain\r\n").encode("latin-1")
    utf = ("Invoice,StockCode,Description,Category,Quantity,InvoiceDate,Price,CustomerID,"
           "Country,Discount,ShippingCost\n"
           "7,B1,MÜSLI BOWL,Kitchen,4,2025-02-03 11:12:13,2.25,,Germany,0.1,4.95\n").encode()
    rows = [("made/latin.csv", dt.datetime(2024, 1, 3), len(latin), bytearray(latin)),
            ("made/utf.csv", dt.datetime(2025, 2, 4), len(utf), bytearray(utf))]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, "
                                       "content binary")


@pytest.mark.parametrize("source", ["sf0.01", "odd", "made"])
def test_ingest_matches_python_parse(spark, source):
    files = _made_up_files(spark) if source == "made" else _files(spark, source)
    expected_good, expected_bad, report = [], [], {}
    for r in files.collect():
        enc, header, data, good, bad = python_parse(r["path"], bytes(r["content"]))
        expected_good += good
        expected_bad += bad
        report[r["path"]] = (enc, header, data, len(good), len(bad))
    parsed = X.parse_files(files)
    got_good = sorted(tuple(r) for r in X.typed_export_lines(parsed).collect())
    got_bad = sorted(tuple(r) for r in X.quarantined_lines(parsed).collect())
    assert got_good == sorted(expected_good)
    assert got_bad == sorted(expected_bad)
    got_report = {r["path"]: (r["encoding"], list(r["header"]), r["data_lines"], r["loaded"],
                              r["quarantined"]) for r in X.file_report(files).collect()}
    assert got_report == report


def test_made_up_file_details(spark):
    rows = {r["line_no"]: r for r in X.typed_export_lines(X.parse_files(
        _made_up_files(spark).where("path = 'made/latin.csv'"))).collect()}
    assert rows[2]["description"] == 'CRÈME, "BIG"' and rows[2]["customer_id"] == 12346
    assert rows[3]["description"] is None and rows[3]["invoice_ts"] is None
    assert rows[3]["price"] is None and rows[3]["quantity"] is None
    assert rows[8]["description"] == "  spaced  " and rows[8]["quantity"] == 3
    assert set(rows) == {2, 3, 8}


def test_ingest_writes_three_tables(spark, tmp_path):
    out = ingest_exports(_made_up_files(spark), str(tmp_path / "ingest"))
    assert spark.read.parquet(out["lines"]).count() == 4
    assert spark.read.parquet(out["quarantine"]).count() == 3
    assert spark.read.parquet(out["files"]).count() == 2


def test_very_long_quoted_fields(spark):
    # Made up for the test: one field of 100,000 characters, one full of quotes, one never closed.
    head = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,CustomerID,Country"
    row = "{},S1,{},1,2024-03-01 10:00:00,2.5,12345,France"
    lines = [head, row.format(1, '"' + "x" * 100_000 + '"'), row.format(2, '"' + '""' * 50_000 + '"'),
             row.format(3, '"' + "x" * 100_000)]
    content = bytearray("\n".join(lines).encode())
    files = spark.createDataFrame([("made/long.csv", dt.datetime(2024, 3, 2), len(content), content)],
                                  "path string, modified_at timestamp, length long, content binary")
    parsed = X.parse_files(files)
    found = {r["invoice"]: len(r["description"]) for r in X.typed_export_lines(parsed).collect()}
    assert found == {"1": 100_000, "2": 50_000}
    assert X.quarantined_lines(parsed).count() == 1


def _bare(frame):
    """Rows whose path is only the file's name."""
    return frame.withColumn("path", F.element_at(F.split("path", "/"), -1))


@pytest.mark.parametrize("block", ["128m", "1k"])
def test_text_files_give_the_same_rows_as_a_table_of_files(spark, tmp_path, block):
    files = _made_up_files(spark).union(_files(spark, "odd").limit(3)).collect()
    (tmp_path / "made").mkdir()
    for r in files:
        (tmp_path / "made" / os.path.basename(r["path"])).write_bytes(bytes(r["content"]))
    table = _bare(spark.createDataFrame(files))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)  # small blocks cut files in many places
    try:
        where = f"{tmp_path}/made/*.csv"
        found = X.parse_text_files(spark, where)
        expected = X.parse_files(table)
        for read in (X.typed_export_lines, X.quarantined_lines):
            assert sorted(map(str, _bare(read(found)).collect())) == sorted(map(str, read(expected).collect()))
        assert sorted(map(str, _bare(X.text_file_report(spark, where)).collect())) == sorted(map(str, X.file_report(table).collect()))
        out = ingest_exports(where, str(tmp_path / f"ingest-{block}"))
        assert spark.read.parquet(out["files"]).count() == len(files)
        assert load_first_available(spark, [f"{tmp_path}/none/*.csv", where]).count() == X.typed_export_lines(expected).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_very_many_commas_are_quarantined(spark):
    content = bytearray(b"Invoice,StockCode\n" + b"," * 100_000 + b"\n1,A\n")
    files = spark.createDataFrame([("made/commas.csv", dt.datetime(2024, 3, 2), len(content), content)],
                                  "path string, modified_at timestamp, length long, content binary")
    parsed = X.parse_files(files)
    assert [r["line_no"] for r in X.quarantined_lines(parsed).collect()] == [2]
    assert [r["invoice"] for r in X.typed_export_lines(parsed).collect()] == ["1"]


def test_types_of_unknown_columns(spark, tmp_path):
    # Made-up files: whole numbers, numbers too large for them, decimals, dates, blanks, names that differ in case.
    texts = ['id,Big,rate, day ,note,none,ID\n1,9223372036854775807,1,2024-01-01,"12",,x\n-2,9223372036854775808,.5e3,NA," 3",NA,y\n3\n',
             "id,extra\n+4,7\n", "only\n", ""]
    files = spark.createDataFrame([(f"made/{i}.csv", bytearray(t.encode())) for i, t in enumerate(texts)], "path string, content binary")
    types = {r[0]: r[1:] for r in save_untyped(X.parse_files(files), str(tmp_path / "table")).collect()}
    assert types == {"id": ("bigint", 3), "Big": ("double", 2), "rate": ("double", 2), "day": ("string", 1), "note": ("string", 2),
                     "none": ("string", 0), "ID": ("string", 2), "extra": ("bigint", 1)}
    table = spark.read.parquet(str(tmp_path / "table"))
    rows = {r["id_2"]: r for r in table.collect()}
    assert table.count() == 3 and rows[4]["extra"] == 7 and rows[4]["rate"] is None and rows[-2]["note"] == " 3" and rows[-2]["rate"] == 500
    files.withColumn("length", F.lit(1)).write.parquet(str(tmp_path / "export_files.parquet"))
    report = {r["column_name"]: r for r in load_untyped_exports(spark, str(tmp_path)).collect()}
    assert report["id"]["files"] == 2 and tuple(report["only"]) == ("only", "string", 0, 1) and len(report) == 9
