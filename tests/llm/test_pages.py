"""Web archives and page texts on made-up archives and pages."""

from __future__ import annotations

import gzip
import uuid

from pyspark.sql import functions as F

from foilake.llm.labelled_pages import PAGES
from foilake.llm.page_text import PageModel, extract_main_text, main_text, read_page
from foilake.llm.web_archives import RECORD, archive_issues, convert_arcs, mark_revisits, read_warc, write_warc

FIELDS = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version: int, blocks: list[tuple[bytes, bytes]]) -> bytes:
    about = b"%d 0 test\n%s\n" % (version, FIELDS[version])
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(about), about)
    for url, block in blocks:
        out += url + b" 1.2.3.4 20010203040506 text/html " + (b"200 - - 0 t.arc " if version == 2 else b"") + b"%d\n" % len(block) + block + b"\n"
    return out


def test_archives_of_both_versions_survive_the_round_trip(spark, scratch_dir):
    odd = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\n"
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    blocks = [(b"http://a/x y", http + odd), (b"http://b/", http + odd), (b"http://c/", http + b"small"), (b"http://d/", http + b"small"), (b"http://e/", b"no header"), (b"http://f/", b"")]
    arcs = spark.createDataFrame([("one.arc", bytearray(arc(1, blocks))), ("two.arc", bytearray(arc(2, blocks)[:-3]))], "name string, content binary")
    records = convert_arcs(arcs)
    path = f"{scratch_dir}/warc-{uuid.uuid4().hex}"
    write_warc(mark_revisits(records, F.struct("record_id")), path)
    back = {r.record_id: r for r in read_warc(spark, path).collect()}
    want = {r.record_id: r for r in records.collect()}
    assert back.keys() == want.keys() and 11 <= len(back) <= 12
    assert sum(r.type == "revisit" for r in back.values()) == 3  # of four equal long payloads
    for key, r in back.items():
        assert (r.url, r.date, r.payload_sha256, bytes(r.http_header)) == (want[key].url, "2001-02-03T04:05:06Z", want[key].payload_sha256, bytes(want[key].http_header))
        source = back[r.refers_to] if r.type == "revisit" else r
        assert bytes(source.payload) == bytes(want[key].payload)
    assert read_warc(spark, path).schema == spark.createDataFrame([], RECORD).schema


def test_damaged_archives_are_reported_and_read_as_far_as_they_go(spark):
    whole = arc(1, [(b"http://a/", b"one"), (b"http://b/", b"two" * 2_000)])
    files = {"whole": whole, "packed": gzip.compress(whole), "empty": b"", "cut": whole[:-40], "cut packed": gzip.compress(whole)[:-12], "no archive": b"<html>\n", "bad length": whole.replace(b" 3\none", b" x\none")}
    arcs = spark.createDataFrame([(n, bytearray(c)) for n, c in files.items()], "name string, content binary")
    assert {r.archive for r in archive_issues(arcs).collect()} == files.keys() - {"whole", "packed"}
    payloads = [bytes(r.payload) for r in convert_arcs(arcs).collect()]
    assert payloads.count(b"two" * 2_000) >= 2 and payloads.count(b"one") >= 3
    assert convert_arcs(arcs.limit(0)).count() == 0


def test_records_without_a_payload_are_skipped(spark, scratch_dir):
    path = f"{scratch_dir}/warc-{uuid.uuid4().hex}"
    record = "WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2001-02-03T04:05:06Z\r\nContent-Length: 9\r\n\r\nsoftware:\r\n\r\n"
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(path)
    assert read_warc(spark, path).count() == 0


def test_main_text_of_a_page_with_open_tags():
    model = PageModel(PAGES)
    page = "<nav><ul><li><a href=/>Up</a></ul></nav><div class=ad>Buy!</div><article><h1>A  &amp; B</h1><p><b>One<br>two.<p>Three &eacute;.</article><footer>&copy; me"
    assert main_text(page, model) == "A & B\n\nOne two.\n\nThree é."
    assert main_text("", model) == main_text("plain", model) == ""


def test_a_head_ends_without_its_closing_tag():
    model = PageModel(PAGES)
    head, article = "<!doctype html><html><head><meta charset=utf-8><title>T</title><style>p {}</style>", "<article><h1>A</h1><p>One two three.</article>"
    for between in ("</head><body>", "<body>", "", "<noscript><link rel=x><body>", "<span>Up</span>", "<img src=x>", "Up "):
        assert main_text(f"{head}{between}{article}", model) == "A\n\nOne two three.", between
    assert main_text(f"{head}<noscript><p>Old</p></noscript>\n<script>x</script><body>{article}", model) == "A\n\nOne two three."


def test_labels_of_left_out_pages_are_found():
    right = total = 0
    for i, html in enumerate(PAGES):
        page = read_page(html)
        found = PageModel(PAGES[:i] + PAGES[i + 1 :]).main_probabilities(page)
        right += sum((p > 0.5) == bool(b.label) for p, b in zip(found, page.blocks, strict=True))
        total += len(found)
    assert right / total > 0.9


def test_null_and_very_long_pages(spark):
    long = "<article>" + "<p>word word." * 20_000 + "</article>"
    got = [r.t for r in spark.createDataFrame([(None,), (long,), ("<div>" * 5_000,)], "html string").select(extract_main_text(F.col("html")).alias("t")).collect()]
    assert got[0] == "" and got[1].count("word.") == 20_000 and got[2] == ""
