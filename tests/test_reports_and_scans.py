"""Published city reports and the ledger of scans, on small made-up pages and files."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from foilake.operators import city_reports, recognition, staged
from foilake.plans import files, scrape
from foilake.plans.staged import normalize_staged_sources
from foilake.sources import versions
from foilake.sources.tables import read_table


def ottawa(*rows: tuple[str, str]) -> str:
    cells = "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in rows)
    return f"<table><caption>From 01-10-2014 to 28-12-2014</caption><tr><th>Number</th><th>Summary</th></tr>{cells}</table>"


def fetches(spark, *pages: tuple[int, str, str]):
    rows = [(i, url, datetime(2020, 1, i), html) for i, url, html in pages]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")


def test_changes_between_fetches_of_a_report(spark):
    o, h = "https://ottawa.example.ca/p", "https://halifax.example.ca/p"
    halifax = "<table width=611><tr><th>Request</th></tr><tr><td>AR-1</td><td>2014</td><td>May</td></tr><tr><td>Request Summary: R&amp;D {}</td></tr></table>"
    pages = fetches(
        spark,
        (1, o, ottawa(("A-1", "one"), ("A - 2", "two"), ("A-2", "other"), ("A-3", "x&nbsp; y"))),
        (2, h, halifax.format("a")),
        (3, o, ottawa(("A-2", " two"), ("A-3", "x y"), ("A-4", "<b>new</b>"))),
        (4, h, halifax.format("b")),
        (5, o, "<p>Closed</p>"),
    )
    found = {(r.page_id, r.number): (r.change, r.old_details, r.new_details) for r in city_reports.report_changes(pages).collect()}
    assert found == {
        (3, "A-1"): ("removed", "one", None),
        (3, "A-4"): ("added", None, "new"),
        (4, "AR-1"): ("changed", "2014 May Request Summary: R&D a", "2014 May Request Summary: R&D b"),
        **{(5, n): ("removed", d, None) for n, d in (("A-2", "two"), ("A-3", "x y"), ("A-4", "new"))},
    }


def test_a_second_scrape_of_the_same_pages_adds_no_version(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/cities-{uuid.uuid4().hex}"
    first = scrape.write_city_versions(spark, small_dir, root)
    assert first.count() > 0 and first.where("size(documents) > 0").count() > 0
    assert first.where(F.exists("documents", lambda d: ~d["download_url"].startswith("https://"))).count() == 0
    assert scrape.write_city_versions(spark, small_dir, root).count() == 0
    assert len(versions.committed_versions(spark, root)) == 1


def test_pdfs_are_tested_once_and_flags_are_kept(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/scans-{uuid.uuid4().hex}"
    ledger = files.decide_scans(spark, small_dir, root)
    decided = {(r.path, r.sha1): r.scan for r in ledger.collect()}
    assert len(decided) == ledger.count() > 0
    latest = staged.latest(read_table(spark, small_dir, "staged_responses").where(staged.is_bc()))
    stored = read_table(spark, small_dir, "stored_files")
    assert recognition.new_decisions(stored, latest, ledger).count() == 0
    assert files.decide_scans(spark, small_dir, root).count() == len(decided)
    assert len(versions.committed_versions(spark, root)) == 1
    changed = stored.withColumn("sha1", F.when(F.col("path") == F.lit(stored.where(F.lower("path").isin([p for p, _ in decided])).first().path), "new").otherwise(F.col("sha1")))
    assert recognition.new_decisions(changed, latest, ledger).count() == 1
    flagged = recognition.pdf_flags(stored, latest).where("flag is not null")
    assert flagged.count() > 0 and not {(r.path, r.sha1) for r in flagged.collect()} & decided.keys()


def test_scan_decisions_collect_no_table_on_the_driver(spark, small_dir):
    latest = staged.latest(read_table(spark, small_dir, "staged_responses").where(staged.is_bc()))
    stored = read_table(spark, small_dir, "stored_files")
    ledger = spark.createDataFrame([("bc/2015/01/a/b.pdf", "0", True)], recognition.LEDGER)
    for job in (recognition.new_decisions, recognition.recognition_plan):
        plan = job(stored, latest, ledger)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_listed_files_are_measured_once(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/measures-{uuid.uuid4().hex}"
    fresh = files.write_nl_measures(spark, small_dir, root)
    assert fresh.count() == files.measure_nl_responses(spark, small_dir).where("stored").count() > 0
    assert files.write_nl_measures(spark, small_dir, root).count() == 0
    assert len(versions.committed_versions(spark, root)) == 1


def test_document_links_of_staged_records_are_escaped(spark, small_dir):
    from urllib.parse import quote

    raw = staged.latest(read_table(spark, small_dir, "staged_responses").where(staged.is_bc())).collect()
    want = {(r.division_id, r.id): [quote(e.url, safe="-_.!~*'();/?:@&=+$,[]") for lists in (r.letters, r.notes, r.files) for e in lists or []] for r in raw}
    found = normalize_staged_sources(spark, small_dir).where(staged.is_bc()).collect()
    assert {(r.division_id, r.id): [d.download_url for d in r.documents] for r in found} == want
