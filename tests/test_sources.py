"""Readers checked against files the tests write and against plain-Python models of them."""

from __future__ import annotations

import hashlib
import os
import tempfile

from foilake.sources import files


def test_csv_layouts_are_renamed_and_stacked_by_name(spark):
    d = tempfile.mkdtemp(prefix="feeds-")
    # made-up feed files in two header layouts; one cell holds a quoted newline
    with open(os.path.join(d, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('request_number,summary_en,pages\nA-1,"two\nlines",3\nA-2,,\n')
    with open(os.path.join(d, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("pages,request_number,extra\n5,B-1,x\n")
    a = files.rename_headers(files.scan_csv(spark, os.path.join(d, "a.csv")))
    b = files.rename_headers(files.scan_csv(spark, os.path.join(d, "b.csv")))
    stacked = files.stack_sources([a, b])
    got = sorted((r.identifier, r.abstract_en, r.number_of_pages, r.extra, r.file_name) for r in stacked.collect())
    assert got == [("A-1", "two\nlines", "3", None, "a.csv"), ("A-2", None, None, None, "a.csv"), ("B-1", None, "5", "x", "b.csv")]


def test_attachments_match_a_file_walk(spark):
    root = tempfile.mkdtemp(prefix="store-")
    contents = {"bc/2015/03/42/Release package.pdf": b"%PDF-1.4 x", "nl/2014/a.csv": b"a,b\n1,2\n", "nl/empty.txt": b""}
    for rel, data in contents.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    got = sorted((r.path, r.byte_size, r.sha1) for r in files.scan_attachments(spark, root).collect())
    assert got == sorted((rel, len(data), hashlib.sha1(data).hexdigest()) for rel, data in contents.items())
    only_pdf = [r.path for r in files.scan_attachments(spark, root, "*.pdf").collect()]
    assert only_pdf == ["bc/2015/03/42/Release package.pdf"]


def test_written_summaries_read_back(spark, tdir):
    from foilake.plans import staged as staged_jobs

    out = staged_jobs.write_staged_summaries(spark, tdir, tempfile.mkdtemp(prefix="summaries-"))
    schema = "division_id string, id string, rank bigint"
    back = files.scan_summaries(spark, out["json"], schema)
    want = staged_jobs.sort_canonical_summaries(spark, tdir)
    assert sorted((r.division_id, r.id, r.rank) for r in back.collect()) == sorted((r.division_id, r.id, r.rank) for r in want.collect())
    assert back.where("source = ''").count() == 0


def test_select_sources(spark):
    manifest = spark.createDataFrame(
        [("ca", "federal", True), ("ca_on_toronto", "municipal", True), ("ca_nl", "provincial", None)],
        "source string, level string, active boolean",
    )
    got = sorted(r.source for r in files.select_sources(manifest, {"level": ["municipal", "provincial"], "active": True}).collect())
    assert got == ["ca_on_toronto"]
    assert [r.source for r in files.select_sources(manifest, {"active": None}).collect()] == ["ca_nl"]


def test_documents_measured_from_their_bytes(spark):
    import io
    import wave
    import zipfile

    from foilake.operators import documents

    root = tempfile.mkdtemp(prefix="docs-")

    def put(rel: str, data: bytes) -> None:
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)

    put("list.csv", b'a,b\n1,"x\ny"\n2,z\n')
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(8000)
        w.writeframes(b"\x00\x00" * 12000)
    put("call.wav", buf.getvalue())
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", "<worksheet><sheetData><row r='1'/><row r='2'><c/></row><row r='3'></row></sheetData></worksheet>")
    put("table.xlsx", book.getvalue())
    put("broken.wav", b"not a wave file")  # made-up damaged file
    put("scan.pdf", b"%PDF-1.4")
    got = {r.path: (r.number_of_rows, r.duration, r.error is not None, r.media_type) for r in documents.measure_documents(files.scan_attachments(spark, root)).collect()}
    assert got["list.csv"] == (3, None, False, "text/csv")
    assert got["call.wav"] == (None, 1.5, False, "audio/wav")
    assert got["table.xlsx"][:3] == (3, None, False)
    assert got["broken.wav"][:3] == (None, None, True)
    assert got["scan.pdf"] == (None, None, False, "application/pdf")


def test_malformed_records_and_windows_text(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    # made-up feed file: one record has a surplus cell, one lacks a cell
    with open(os.path.join(d, "nl.csv"), "w", encoding="windows-1252") as fh:
        fh.write("number,abstract\nA-1,“Café” – plan\nA-2,x,surplus\nA-3\n")
    rows = files.scan_csv(spark, os.path.join(d, "nl.csv"), encoding="windows-1252")
    got = sorted((r.number, r.abstract, r._corrupt_record) for r in rows.collect())
    assert got == [("A-1", "“Café” – plan", None), ("A-2", "x", "A-2,x,surplus"), ("A-3", None, "A-3")]
    # the same records are reported when only some columns are read
    assert sorted(r.number for r in rows.where("_corrupt_record is not null").select("number").collect()) == ["A-2", "A-3"]
