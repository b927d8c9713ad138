"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a version block that names the fields of every record's
header line; the last field is the record's length in bytes. Versions 1 and 2
differ in those fields. What WARC asks for and ARC doesn't have is derived: the
record id from the archive's name and the record's place in it, the time from
the 14-digit date, the type from the content, and the digest from the payload.

A payload that an earlier record already has becomes a ``revisit``, which keeps
the HTTP header and refers to that record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.sources.versions import materialize

RECORD = "record_id string, type string, url string, date string, content_type string, http_header binary, payload binary, payload_sha256 string, refers_to string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMES = ["record_id", "type", "url", "date", "content_type", "http_header", "payload", "payload_sha256", "refers_to"]


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its empty line, and the payload; no header if the block doesn't start with one."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (b"", block) if end < 0 else (block[: end + 4], block[end + 4 :])


def _date(digits: str) -> str:
    """An ARC date (yyyymmddhhmmss, or fewer digits) as a WARC date."""
    d = (digits + "00000101000000"[len(digits) :])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def read_arc(name: str, file: BinaryIO) -> Iterator[tuple]:
    """The records after the version block, as ``RECORD`` rows. What can't be read raises ``ValueError``."""
    about = file.readline().rsplit(b" ", 1)
    if len(about) < 2:
        raise ValueError("no version block")
    lines = file.read(int(about[1])).split(b"\n")
    if len(lines) < 2:
        raise ValueError("no field names")
    fields = lines[1].decode("latin-1").strip().split(" ")
    at = file.tell()
    while line := file.readline():
        if line.strip():
            # An address may hold spaces, so the fields are counted from the end.
            header = dict(zip(fields, line.rstrip(b"\n").decode("utf-8", "replace").rsplit(" ", len(fields) - 1), strict=True))
            length = int(header["Archive-length"])
            block = file.read(length)
            if len(block) < length:
                raise ValueError(f"record at {at} cut short")
            http, payload = _split_http(block)
            record = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>"
            kind = "response" if http or header["URL"].startswith("dns:") else "resource"
            yield record, kind, header["URL"], _date(header["Archive-date"]), "application/http;msgtype=response" if http else header["Content-type"], http, payload, hashlib.sha256(payload).hexdigest(), None
        at = file.tell()


def read_warc_file(file: BinaryIO) -> Iterator[tuple]:
    """The records of a WARC file that have a payload digest, as ``RECORD`` rows; their ends follow from the declared lengths."""
    while line := file.readline():
        if not line.strip():
            continue
        header = {}
        while (field := file.readline()).strip():
            key, _, value = field.decode("utf-8", "replace").partition(":")
            header[key.lower()] = value.strip()
        block = file.read(int(header["content-length"]))
        if digest := header.get("warc-payload-digest"):
            http, payload = _split_http(block)
            yield header["warc-record-id"], header["warc-type"], header["warc-target-uri"], header["warc-date"], header["content-type"], http, payload, digest.removeprefix("sha256:"), header.get("warc-refers-to")


def _open(content: bytes) -> BinaryIO:
    file = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=file)) if content[:2] == b"\x1f\x8b" else file


def _rows(name: str, read, strict: bool) -> object:
    """Records of archives (``name``, ``content``) in batches of a few MB. A file is unpacked as it is read, and ends at its first fault, which is an error if ``strict``."""
    schema = pa.schema([(n, pa.binary() if n in ("http_header", "payload") else pa.string()) for n in [*_NAMES, "archive", "issue"]])

    def records(row: dict) -> Iterator[tuple]:
        try:
            for record in read(row["name"], _open(row["content"])):
                yield *record, row["name"], None
        except (ValueError, KeyError, EOFError, OSError, zlib.error) as fault:
            if strict:
                raise ValueError(f"{row['name']}: {fault}") from fault
            yield *[None] * len(_NAMES), row["name"], str(fault) or type(fault).__name__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for record in records(row):
                    rows.append(record)
                    size += len(record[6] or b"")
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types, strict=True)], schema=schema)

    run.__name__ = name
    return run


def _read_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.select("name", "content").mapInArrow(_rows("read_arcs", read_arc, strict=False), f"{RECORD}, archive string, issue string")


def convert_arcs(arcs: DataFrame) -> DataFrame:
    """WARC records of ARC files (``name``, ``content``; gzipped or not), without revisits.

    Of a damaged file, the records before the fault; see ``archive_issues``.
    """
    return _read_arcs(arcs).where("issue is null").select(*_NAMES)


def archive_issues(arcs: DataFrame) -> DataFrame:
    """``archive, issue`` for each ARC file that is empty, damaged or cut short."""
    return _read_arcs(arcs).where("issue is not null").select("archive", "issue")


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 100) -> DataFrame:
    """Make every response a ``revisit`` whose payload an earlier one, by ``order``, has; payloads under ``least_bytes`` are kept.

    ``order`` is unique among responses. Payloads aren't compared but by digest;
    a payload that a third of all responses have is one group of narrow rows.
    """
    keys = records.where((F.col("type") == "response") & (F.octet_length("payload") >= least_bytes)).select("record_id", "payload_sha256", order.alias("_order"))
    keys = materialize(keys, "payload-digests")
    first = keys.groupBy("payload_sha256").agg(F.min_by("record_id", "_order").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again = keys.join(first, "payload_sha256").where("record_id <> _first").select("record_id", "_first")
    marked = records.join(again, "record_id", "left")
    is_again = F.col("_first").isNotNull()
    return marked.select(
        "record_id", F.when(is_again, "revisit").otherwise(F.col("type")).alias("type"), "url", "date", "content_type", "http_header",
        F.when(~is_again, F.col("payload")).alias("payload"), "payload_sha256", F.col("_first").alias("refers_to"),
    )


def write_warc(records: DataFrame, path: str, records_per_file: int = 5_000) -> None:
    """Write ``RECORD`` rows as gzipped WARC 1.1 files to a new folder."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.concat(F.coalesce("http_header", F.lit(b"")), F.coalesce("payload", F.lit(b"")))
    refers = F.concat(line("WARC-Refers-To", F.col("refers_to")), F.lit(f"WARC-Profile: {_PROFILE}\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.coalesce("url", F.lit(""))), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_sha256")),
        F.coalesce(refers, F.lit("")), line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
    )
    # Two line ends close a record, as they close a line of this writer, which passes bytes through.
    rows = records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``RECORD`` rows of the WARC files under ``path``, gzipped or not; records without a payload are skipped."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("name"), "content")
    return files.mapInArrow(_rows("read_warcs", lambda _, file: read_warc_file(file), strict=True), f"{RECORD}, archive string, issue string").select(*_NAMES)
