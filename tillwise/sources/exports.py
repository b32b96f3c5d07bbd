"""Raw CSV exports of invoice lines, as a table with one file per row (path, modified_at, length,
content) or as the ``.csv`` files themselves.

Files in a table are decoded, split into physical lines and tokenised with built-in string and
regex functions, without a shuffle. ``.csv`` files are read line by line in blocks, so a
file of any size spreads over many tasks; a first pass finds each file's encoding and header and how many lines each
block has, which gives every line its number. Both ways lead to the same rows.

* Encoding: UTF-8 when every byte is valid UTF-8, otherwise ISO-8859-1.
* Lines end in ``\\n`` or ``\\r\\n``; a trailing line end adds no line; line 1 is
  the header, whose names are trimmed of outer spaces.
* Fields are comma-separated; a double-quoted field may hold commas and doubled
  quotes. A line whose quoting is malformed (a quote left open at line end) or
  whose field count differs from the header's is broken and quarantined.
* Empty fields and the token ``NA`` are null; other text is kept untrimmed.
  Whole numbers may carry ``.0``; unparseable numbers are null; columns missing
  from a file's header are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_invoice_time

# Header name in the export -> output column (the exports' own spelling).
HEADER_COLUMNS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Category": "category",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "CustomerID": "customer_id",
    "Country": "country",
    "Discount": "discount",
    "ShippingCost": "shipping_cost",
}

EXPORT_LINE_COLUMNS = [
    "path", "line_no", "invoice", "stock_code", "description", "category", "quantity",
    "invoice_ts", "price", "customer_id", "country", "discount", "shipping_cost",
]

# One field, preceded by the comma that opens it (the line is prefixed with a comma,
# so every field match is non-empty): a quoted field, or unquoted text.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
# A whole well-formed line (comma-prefixed): quoted fields close before the next comma.
_WELL_FORMED = r'^(?:,(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|))*+$'


def is_text_location(location: str) -> bool:
    """Whether a location names ``.csv`` files (a file, folder or glob) rather than a table of files."""
    return location.endswith(".csv") or "*" in location


def _numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """(path, line_no, text, encoding, header): every physical line of ``.csv`` files, decoded."""
    # Values keep the bytes of the file, whatever its encoding. A line belongs to the block in which it begins.
    read = spark.read.option("lineSep", "\n").text(location).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), "value")
    blocks = read.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"), F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
        F.min_by("value", "id").alias("first_value"))
    file, before = Window.partitionBy("path"), Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    known = blocks.select(
        F.col("path").alias("of"), F.col("block").alias("at"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first_id")).alias("offset"),
        F.bool_and("utf8").over(file).alias("utf8"), F.min_by("first_value", "block").over(file).alias("first_value"))

    def decoded(value: Column) -> Column:
        text = F.when(F.col("utf8"), value).otherwise(F.decode(value.cast("binary"), "ISO-8859-1"))
        return F.regexp_replace(text, "\r$", "")

    # A few rows per block; where they are too many to be broadcast, Spark splits the lines of large files.
    return read.join(known, (F.col("path") == F.col("of")) & (F.col("block") == F.col("at"))).select(
        "path", (F.col("id") + F.col("offset")).alias("line_no"), decoded(F.col("value")).alias("text"),
        F.when(F.col("utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        _header(F.array(decoded(F.col("first_value")))).alias("header"))


def _decoded(files: DataFrame) -> DataFrame:
    utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    text = F.when(utf8, F.decode("content", "UTF-8")).otherwise(F.decode("content", "ISO-8859-1"))
    return files.select(
        "path",
        F.when(utf8, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        F.transform(F.split(text, "\n"), lambda s: F.regexp_replace(s, "\r$", "")).alias("lines"))


def _header(lines: Column) -> Column:
    return F.transform(F.split(F.element_at(lines, 1), ","), lambda h: F.trim(h))


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def _is_loaded(line: Column, header: Column) -> Column:
    prefixed = F.concat(F.lit(","), line)
    return prefixed.rlike(_WELL_FORMED) & (F.size(_fields(line)) == F.size(header))


def _data_lines(lines: Column) -> Column:
    """Physical lines after the header, with their 1-based line numbers, empty ones dropped."""
    numbered = F.transform(lines, lambda s, i: F.struct(s.alias("text"), (i + 1).alias("no")))
    return F.filter(numbered, lambda r: (r["no"] > 1) & (r["text"] != ""))


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.select("path", "encoding", "header", "line_no", F.col("text").alias("raw"),
                        _is_loaded(F.col("text"), F.col("header")).alias("loaded"), _fields(F.col("text")).alias("fields"))


def parse_files(files: DataFrame) -> DataFrame:
    """One row per non-empty data line of a table of files: path, line_no, raw text, fields, header and status."""
    dec = _decoded(files).withColumn("header", _header(F.col("lines")))
    rows = dec.select("path", "encoding", "header", F.explode(_data_lines(F.col("lines"))).alias("l"))
    return _parsed(rows.select("path", "encoding", "header", F.col("l.no").cast("long").alias("line_no"), F.col("l.text").alias("text")))


def parse_text_files(spark: SparkSession, location: str) -> DataFrame:
    """The rows of ``parse_files`` for the ``.csv`` files at a location, however large they are."""
    return _parsed(_numbered_lines(spark, location).where("line_no > 1 AND text <> ''"))


def parse_exports(spark: SparkSession, location: str) -> DataFrame:
    """The rows of ``parse_files`` for a table of files or for ``.csv`` files."""
    return parse_text_files(spark, location) if is_text_location(location) else parse_files(spark.read.parquet(location))


def _text(name: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return _value(F.when(pos > 0, F.element_at(F.col("fields"), pos)))


def _value(raw: Column) -> Column:
    """A field without its quotes; null if it is empty or ``NA``."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(raw)
    return F.when((value == "") | (value == "NA"), F.lit(None).cast("string")).otherwise(value)


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$"),
                  F.regexp_replace(F.trim(text), r"\.0*$", "").try_cast("long"))


def typed_export_lines(parsed: DataFrame) -> DataFrame:
    """Typed invoice lines of the well-formed rows of ``parse_files``."""
    ok = parsed.where(F.col("loaded"))
    return ok.select(
        "path", "line_no",
        _text("Invoice").alias("invoice"), _text("StockCode").alias("stock_code"),
        _text("Description").alias("description"), _text("Category").alias("category"),
        _whole_number(_text("Quantity")).alias("quantity"),
        parse_invoice_time(_text("InvoiceDate")).alias("invoice_ts"),
        _text("Price").try_cast("double").alias("price"),
        _whole_number(_text("CustomerID")).alias("customer_id"),
        _text("Country").alias("country"),
        _text("Discount").try_cast("double").alias("discount"),
        _text("ShippingCost").try_cast("double").alias("shipping_cost"))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Broken data lines with their file, line number and raw text."""
    return parsed.where(~F.col("loaded")).select("path", "line_no", "raw")


def text_file_report(spark: SparkSession, location: str) -> DataFrame:
    """The rows of ``file_report`` for the ``.csv`` files at a location."""
    lines = _numbered_lines(spark, location)
    data = (F.col("line_no") > 1) & (F.col("text") != "")
    return lines.groupBy("path", "encoding", "header").agg(
        F.count_if(data).alias("data_lines"), F.count_if(data & _is_loaded(F.col("text"), F.col("header"))).alias("loaded")).withColumn(
        "quarantined", F.col("data_lines") - F.col("loaded"))


def file_report(files: DataFrame) -> DataFrame:
    """Per file: encoding, trimmed header, data lines, loaded and quarantined counts.

    Counted inside each file's row with higher-order functions: no shuffle.
    """
    dec = _decoded(files).withColumn("header", _header(F.col("lines")))
    data = _data_lines(F.col("lines"))
    loaded = F.size(F.filter(data, lambda r: _is_loaded(r["text"], F.col("header"))))
    return dec.select("path", "encoding", "header",
                      F.size(data).cast("long").alias("data_lines"),
                      loaded.cast("long").alias("loaded")).withColumn(
        "quarantined", F.col("data_lines") - F.col("loaded"))


def _named_values(parsed: DataFrame) -> DataFrame:
    """(name, value): every value of every line, null if empty or ``NA``. Of equal names in a header, the first counts."""
    return parsed.where("loaded").select(F.explode(F.transform(F.array_distinct("header"), lambda name: F.struct(
        name.alias("name"), _value(F.element_at("fields", F.array_position("header", name).cast("int"))).alias("value")))).alias("v")).select("v.*")


def column_types(parsed: DataFrame) -> DataFrame:
    """(column_name, data_type, non_null): the narrowest type that holds all values of each column.

    ``bigint`` if all are whole numbers of 64 bits, else ``double`` if all are decimal numbers, else ``string``; a column
    without values is a string too. Tasks send one row per column, whatever the number of lines.
    """
    value = F.col("value")
    whole = value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("long").isNotNull()
    decimal = value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return _named_values(parsed).groupBy(F.col("name").alias("column_name")).agg(
        F.count("value").alias("non_null"), F.bool_and(whole).alias("whole"), F.bool_and(decimal).alias("decimal")).select(
        "column_name", F.when(F.col("whole"), "bigint").when(F.col("decimal"), "double").otherwise("string").alias("data_type"), "non_null")


def untyped_lines(parsed: DataFrame, types: dict[str, str]) -> DataFrame:
    """The well-formed lines with one column per name of ``types``, null where a file lacks the column.

    Most readers do not tell names apart by case and want no empty ones. A name that repeats an earlier one but for case gets a number
    appended, and the empty name becomes ``unnamed``.
    """
    taken: set[str] = set()
    columns = []
    for name, kind in types.items():
        label, n = name or "unnamed", 2
        while label.lower() in taken:
            label, n = f"{name or 'unnamed'}_{n}", n + 1
        taken.add(label.lower())
        columns.append(_text(name).cast(kind).alias(label))
    return parsed.where("loaded").select(*columns)
