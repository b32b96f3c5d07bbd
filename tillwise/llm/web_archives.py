"""Conversion of legacy ARC web archives into WARC files, and a reader of the result.

ARC records begin with one line whose fields depend on the file's version and end with the
record's length. The converter gives each record the identifier, time, type and digests that a
WARC record has, and stores a payload that other captures repeat only once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.tables import kept, parted

# Header fields of an ARC record by version; the file's first record names the version.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
_DATE = re.compile(rb"[0-9]{8,14}")
REPEAT_BYTES = 1000
_CAPTURE = "record_id string, url string, ip string, captured_at string, http_header binary, payload binary, digest string"


def _open(data: bytes) -> io.BufferedIOBase:
    """A reader of a file that is plain or made of gzip members."""
    return gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response; a block without a header is all payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    return (head + gap, payload) if gap and head.startswith(b"HTTP/") else (b"", block)


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each capture in an ARC file.

    After a broken header, reading goes on at the next line that is a header. A file ends with the first
    record that is cut short, also by damaged or missing compressed data.
    """
    fields = None
    with _open(data) as file, suppress(EOFError, gzip.BadGzipFile, zlib.error):
        while line := file.readline():
            count = len(fields) if fields else (10 if line.count(b" ") >= 9 else 5)
            values = line.strip().rsplit(b" ", count - 1)
            if len(values) < 5 or not values[-1].isdigit() or not _DATE.fullmatch(values[2]):
                continue
            content = file.read(int(values[-1]))
            if len(content) < int(values[-1]):
                return
            if values[0].startswith(b"filedesc:"):
                fields = ARC_FIELDS.get(content[:1])
                continue
            names = fields or ARC_FIELDS[b"2" if count == 10 else b"1"]
            yield {k: v.decode("utf-8", "replace") for k, v in zip(names, values, strict=True)}, content


def _parse_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _CAPTURE.split(", ")]
    kinds = [pa.binary() if x.endswith("binary") else pa.string() for x in _CAPTURE.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for files in batches:
        for file in files.column("content"):
            rows, held = [], 0
            for at, (header, content) in enumerate(arc_records(file.as_py())):
                d = header["date"].ljust(14, "0")
                when = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                http, payload = _http_parts(content)
                digest = hashlib.sha1(payload).hexdigest()
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['url']} {when} {digest} {hashlib.sha1(http).hexdigest()} {at}")
                rows.append((f"urn:uuid:{name}", header["url"], header["ip"], when, http, payload, digest))
                held += len(content)
                if held > 4 << 20:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the ARC files (plain or gzip) below a path, with a WARC record id for each."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse_arc, _CAPTURE)


def _warc_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n"


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _to_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            repeat = r["original"] is not None
            block = r["http_header"] + (b"" if repeat else r["payload"])
            out.append(_warc_record([
                ("WARC-Type", "revisit" if repeat else "response"), ("WARC-Record-ID", f"<{r['record_id']}>"),
                ("WARC-Date", r["captured_at"]), ("WARC-Target-URI", r["url"]), ("WARC-IP-Address", r["ip"]),
                ("WARC-Payload-Digest", _base32(r["digest"])),
                ("WARC-Block-Digest", _base32(hashlib.sha1(block).hexdigest())),
                ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if repeat else None),
                ("WARC-Refers-To", f"<{r['original']}>" if repeat else None),
                ("Content-Type", "application/http; msgtype=response")], block))
        yield pa.record_batch({"record": pa.array(out, pa.binary())})


def write_warc(captures: DataFrame, path: str, repeat_bytes: int = REPEAT_BYTES) -> None:
    """Writes captures (see ``read_arc``) as gzip WARC files, about one for each archive read and one for each
    shuffled part of the repeated captures.

    Of captures with equal payloads of at least ``repeat_bytes``, the latest (then the greatest record
    id) is a response; the others become revisits of it, without the payload. Smaller payloads are
    always stored.
    """
    size = F.octet_length("payload")
    names = kept(captures.select("record_id", "captured_at", "digest", size.alias("size")), "captures")
    last = names.where(F.col("size") >= repeat_bytes).groupBy("digest").agg(
        F.max(F.struct("captured_at", "record_id")).getField("record_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    repeats = names.where(F.col("size") >= repeat_bytes).join(last, "digest").where("record_id <> original").select("record_id", "original")
    repeats = kept(repeats, "revisits")
    maybe, single = parted(captures, ["record_id"], repeats.select("record_id"))
    records = maybe.join(repeats, "record_id", "left").unionByName(
        single.withColumn("original", F.lit(None).cast("string"))).mapInArrow(_to_warc, "record binary")
    # A record ends with two line ends; the text writer adds the second. Bytes pass through it as they are.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    with _open(data) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            header = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.partition(b":")
                header[name.decode("latin-1").lower()] = value.strip().decode("utf-8", "replace")
            yield header, file.read(int(header["content-length"]))


_RECORD = ("record_id string, record_type string, url string, captured_at string, refers_to string, digest string, "
           "http_header binary, payload binary")


def _parse_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORD.split(", ")]
    kinds = [pa.binary() if x.endswith("binary") else pa.string() for x in _RECORD.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for files in batches:
        for file in files.column("content"):
            rows, held = [], 0
            for header, block in warc_records(file.as_py()):
                kind = header["warc-type"]
                if kind not in ("response", "revisit"):
                    continue
                http, payload = _http_parts(block)
                digest = base64.b32decode(header["warc-payload-digest"].removeprefix("sha1:")).hex()
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"Payload of {header['warc-record-id']} does not have its digest")
                rows.append((header["warc-record-id"].strip("<>"), kind, header.get("warc-target-uri"), header["warc-date"],
                             header.get("warc-refers-to", "").strip("<>") or None, digest, http,
                             payload if kind == "response" else None))
                held += len(block)
                if held > 4 << 20:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the WARC files below a path. A response's payload is checked against
    its digest; a revisit has none and names the response that holds it in ``refers_to``."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse_warc, _RECORD)


def captures_table(records: DataFrame) -> DataFrame:
    """One row per record with the size of its full payload, also where another record holds it:
    ``record_id``, ``record_type``, ``url``, ``captured_at``, ``refers_to``, ``digest``, ``http_header``
    and ``payload_bytes``."""
    slim = kept(records.withColumn("own_bytes", F.octet_length("payload")).drop("payload"), "records")
    full = slim.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("own_bytes").alias("full_bytes"))
    return slim.join(full, "refers_to", "left").select(
        "record_id", "record_type", "url", "captured_at", "refers_to", "digest", "http_header",
        F.coalesce("own_bytes", "full_bytes").cast("long").alias("payload_bytes"))
