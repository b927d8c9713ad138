"""Operators checked against brute-force models, round trips and tolerances on built or given rows."""

from __future__ import annotations

import datetime
import os
import random
import tempfile
import zipfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foilake.operators import attachments, feeds, pages, quality, records, reports, snapshots
from foilake.plans import files as file_jobs
from foilake.plans import feeds as feed_jobs
from foilake.streaming.upserts import current_records, run_upsert_stream
from foilake.operators import staged
from tests.compare import assert_same_rows, spark_rows


def test_ranks_match_window_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # one group holds most rows; order values repeat, row id breaks ties
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 20)}", rnd.randint(0, 50), i) for i in range(3000)]
    rows += [(None, 1, 10_000), (None, 0, 10_001)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(13)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = records.rank_within(df, "g", order, "r").select("id", "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).select("id", "r")
    assert_same_rows(spark_rows(got), spark_rows(want))
    glob = records.global_rank(df, order, "r").select("id", "r")
    want_g = df.withColumn("r", F.row_number().over(Window.orderBy(*order))).select("id", "r")
    assert_same_rows(spark_rows(glob), spark_rows(want_g))


@pytest.mark.parametrize("partitions", [None, 8])
def test_ranks_are_exact_for_wide_rows_read_from_files(spark, scratch_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    path = f"{scratch_dir}/wide-{partitions}"
    spark.range(1_000_000).select(
        "id", (F.col("id") % 7).cast("string").alias("g"), F.xxhash64("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("payload")
    ).write.parquet(path)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions or 200))
        df = spark.read.parquet(path)
        got = records.rank_within(df, "g", [F.col("v"), F.col("id")], "r")
        want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")).alias("w"))
        joined = got.join(want, "id")
        assert joined.count() == 1_000_000
        assert joined.where("r <> w").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_previous_row_in_order(spark):
    rows = [("u", 1, "a"), ("u", 2, "a"), ("u", 3, "b"), ("v", 1, "b"), ("u", 4, "a")]
    df = spark.createDataFrame(rows, "url string, t int, sha string")
    got = records.with_previous(df, "url", ["t"], ["sha"]).select("url", "t", "prev_sha", "is_first")
    assert sorted(spark_rows(got)) == [("u", 1, None, True), ("u", 2, "a", False), ("u", 3, "a", False), ("u", 4, "b", False), ("v", 1, None, True)]


def test_top_k_per_group_is_bounded_and_exact(spark):
    rows = [("a", f"x{i:04d}") for i in range(500)] + [("b", "z"), ("b", "y")]
    df = spark.createDataFrame(rows, "g string, e string")
    got = records.top_k_per_group(df, ["g"], [F.col("e")], 3)
    assert sorted(spark_rows(got)) == [("a", "x0000"), ("a", "x0001"), ("a", "x0002"), ("b", "y"), ("b", "z")]


def greedy_model(csv, web):
    """Plain greedy matching: CSV rows in order take the first unused equal web row of their block."""
    used, pairs = set(), []
    for c in sorted(csv, key=lambda r: r[1]):
        for w in sorted(web, key=lambda r: r[1]):
            if w[0] in used:
                continue
            if (w[2], w[3], w[4]) == (c[2], c[3], c[4]):
                used.add(w[0])
                pairs.append((c[0], w[0]))
                break
    return pairs


def test_bucket_edges(spark):
    counts = spark.createDataFrame([("a", 10), ("b", 11), ("c", 2_000_000)], "org_code string, requests bigint")
    out = {r.bucket: (r.organizations, r.percent, r.total) for r in feeds.bucket_counts(spark, counts).collect()}
    assert out["1-10"] == (1, 33, 3) and out["11-25"] == (1, 33, 3) and out["26-50"] == (0, 0, 3)
    assert len(out) == 8


def test_decision_pages_exemption(spark):
    nl = "ocd-division/country:ca/province:nl"
    rows = [(nl, "nothing disclosed", 6), (nl, "nothing disclosed", 7), ("x", "all disclosed", 0), ("x", "correction", 0), ("x", "discontinued", 0)]
    df = spark.createDataFrame(rows, "division_id string, decision string, number_of_pages bigint")
    got = sorted(spark_rows(quality.decision_page_violations(df).select("number_of_pages", "direction")))
    assert got == [(0, "should_be_positive"), (7, "should_be_zero")]


def test_validation_requires_a_field_pair(spark):
    from foilake.operators.contract import validation_errors
    from foilake.operators.presets import canonical

    df = spark.createDataFrame([("d", "A-1"), ("d", None)], "division_id string, identifier string")
    recs = canonical(df, {"division_id": F.col("division_id"), "identifier": F.col("identifier")})
    errors = [r[0] for r in recs.select(validation_errors()).collect()]
    assert all(any("record:" in e for e in errs) for errs in errors)


# --- pages: rendered here, with a truncated page and odd markup ------------------------------------

LISTING = (
    '<html><body><table class="results"><tr><th>Title</th></tr>'
    '<tr><td><a href="https://h/foi/recorduid:42">FOI Request -  FIN-2015-00042</a></td>'
    "<td>Budget &amp; plans ...</td><td>March 4, 2015</td><td>Finance <br>Office</td></tr>"
    '</table><a class="next" href="https://h/foi/list?a=1&amp;b=2">Next</a></body></html>'
)
DETAIL = (
    '<html><body><div class="result"><h3>FOI Request - FIN-2015-00042</h3><p>Summary</p><p>First  part</p>'
    "<p>Second<br>line</p><h4>Details</h4><p><b>Applicant Type:</b> Media </p><p><b>Ministry</b>: Finance</p>"
    "<p><b>Fees paid by applicant:</b> $5.00</p><p><b>Odd Label:</b> x</p>"
    '<h4>Files</h4><ul><li><a href="https://h/f/a b.pdf">Release package</a> (1.2MB)</li></ul><div>'
)
NL_TABLE = (
    '<html><body><table><tbody><tr><td><a href="https://g/atipp/200000025.pdf">CLK/1/2013<sup>[2]</sup></a></td>'
    "<td> Report  on x </td><td>2013-01-26</td><td>Office of the Clerk</td></tr></tbody></table>"
    "<p>[2] Fee estimate issued\x00</p></body></html>"
)


@pytest.fixture(scope="module")
def built_pages(spark):
    rows = [
        (1, "https://h/foi/list?start=0", LISTING),
        (2, "https://h/foi/recorduid:42", DETAIL),
        (3, "https://g/atipp/completed?p=1", NL_TABLE),
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("fetched_at", F.current_timestamp())


def test_listing_rows(built_pages):
    r = pages.extract_listing_rows(built_pages).first()
    assert (r.id, r.title, r.identifier, r.abstract, r.date, r.organization) == (
        "42", "FOI Request - FIN-2015-00042", "FIN-2015-00042", "Budget & plans ", "2015-03-04", "Finance Office"
    )
    assert pages.extract_next_links(built_pages).first().next_url == "https://h/foi/list?a=1&b=2"


def test_detail_fields_and_labels(built_pages):
    r = pages.extract_detail_fields(built_pages).first()
    assert (r.applicant_type, r.organization, r.processing_fee, r.publication_date) == ("Media", "Finance", "5.00", None)
    assert r.abstract == "First part\n\nSecondline"
    assert [tuple(x) for x in r.files] == [("Release package", "https://h/f/a b.pdf", "(1.2MB)")]
    assert r.letters == [] and r.notes == []
    lab = pages.check_label_sets(built_pages).first()
    assert lab.missing == ["Publication Date"] and lab.unexpected == ["Odd Label"]


def test_footnoted_rows(built_pages):
    r = pages.extract_footnoted_rows(built_pages).first()
    assert (r.id, r.identifier, r.comments, r.abstract, r.date) == ("200000025", "CLK/1/2013", ["Fee estimate issued"], "Report on x", "2013-01-26")


def test_sanitize_fragment():
    html = '<div class="x"><p onclick="y">Hi <b>there</b></p>\n <script>bad()</script><a href="u" id="k">l</a><font>t</font></div>'
    assert pages.sanitize_fragment(html) == '<div><p>Hi <b>there</b></p><a href="u">l</a>t</div>'


# --- whole tables: approximate answers within their stated tolerance ----------------------------


def test_quantiles_within_rank_tolerance(spark, tdir):
    sizes = sorted(r[0] for r in spark.read.parquet(f"{tdir}/stored_files.parquet").select("byte_size").collect())
    n = len(sizes)
    for row in file_jobs.approx_file_size_quantiles(spark, tdir).collect():
        lo = sizes.index(row.value)
        hi = n - 1 - sizes[::-1].index(row.value)
        target = row.q * n
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_distinct_identifiers_within_five_percent(spark, tdir):
    raw = spark.read.parquet(f"{tdir}/request_rows.parquet")
    exact = {
        r.feed: r.n
        for r in raw.where(F.col("request_number").isNotNull())
        .groupBy("feed")
        .agg(F.count_distinct(F.when(F.trim("request_number") != "", F.trim("request_number"))).alias("n"))
        .collect()
    }
    for r in feed_jobs.approx_distinct_identifiers(spark, tdir).collect():
        assert abs(r.estimate - exact[r.feed]) <= 0.05 * exact[r.feed]


# --- stateful writes: reruns add nothing, streams do not depend on batches ---------------------------


def test_snapshot_rerun_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    rows = [(1, "https://a/x", "2024-01-01 00:00:00", "v1"), (2, "https://a/x", "2024-01-02 00:00:00", "v1"), (3, "https://a/x", "2024-01-03 00:00:00", "v2")]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at string, html string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    first = snapshots.append_snapshot(spark, pages_df, root)
    assert sorted(r.page_id for r in first.collect()) == [1, 3]
    again = snapshots.append_snapshot(spark, pages_df, root)
    assert again.count() == 0
    extra = [(4, "https://a/x", "2024-01-04 00:00:00", "v2"), (5, "https://a/x", "2024-01-05 00:00:00", "v3")]
    more = spark.createDataFrame(rows + extra, "page_id bigint, url string, fetched_at string, html string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    assert sorted(r.page_id for r in snapshots.append_snapshot(spark, more, root).collect()) == [5]
    assert sorted(r.page_id for r in snapshots.changed_fetches(more).collect()) == [1, 3, 5]


def test_stream_matches_batch_in_any_batch_order(spark, tdir):
    staged_df = spark.read.parquet(f"{tdir}/staged_responses.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-")
    # the versions land as several files in shuffled order, late versions included
    for i, part in enumerate(staged_df.randomSplit([1.0] * 4, seed=11)):
        part.write.parquet(os.path.join(src, f"batch{i}"))
    files = [os.path.join(src, d) for d in sorted(os.listdir(src))]
    flat = tempfile.mkdtemp(prefix="stream-flat-")
    for i, d in enumerate(reversed(files)):
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(flat, f"{i:03d}-{f}"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = run_upsert_stream(spark, flat, staged_df.schema, work, max_files_per_trigger=2)
    want = current_records(staged_df)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))
    # a restart over the same input finds nothing new and keeps the table
    again = run_upsert_stream(spark, flat, staged_df.schema, work, max_files_per_trigger=2)
    assert again.count() == want.count()


def test_upsert_is_associative(spark, tdir):
    staged_df = spark.read.parquet(f"{tdir}/staged_responses.parquet")
    a, b = staged_df.randomSplit([0.5, 0.5], seed=5)
    merged = staged.upsert_versions(b, staged.upsert_versions(a)).drop("_winner_at")
    whole = staged.upsert_versions(staged_df).drop("_winner_at")
    assert_same_rows(spark_rows(merged), spark_rows(whole.select(*merged.columns)))


def test_bundles_written_once(spark):
    root = tempfile.mkdtemp(prefix="files-")
    out = tempfile.mkdtemp(prefix="bundles-")
    paths = ["bc/2015/03/77/a.pdf", "bc/2015/03/77/b.pdf", "nl/2015/03/5.pdf"]
    for p in paths:
        os.makedirs(os.path.dirname(os.path.join(root, p)), exist_ok=True)
        with open(os.path.join(root, p), "w") as fh:
            fh.write(p)
    files_df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "file_id bigint, path string")
    manifest = attachments.bundle_manifest(files_df)
    got = sorted((r.bundle, r.entry) for r in manifest.collect())
    assert got == [
        ("bc/2015/03", "03/77/a.pdf"), ("bc/2015/03", "03/77/b.pdf"), ("bc/2015/03/77", "77/a.pdf"),
        ("bc/2015/03/77", "77/b.pdf"), ("nl/2015/03", "03/5.pdf"),
    ]
    written = attachments.write_bundles(manifest, root, out)
    assert sorted(r.bundle for r in written.collect()) == ["bc/2015/03", "bc/2015/03/77", "nl/2015/03"]
    with zipfile.ZipFile(os.path.join(out, "bc%2F2015%2F03.zip")) as z:
        assert sorted(z.namelist()) == ["03/77/a.pdf", "03/77/b.pdf"]
    # a rerun skips the bundles already written
    again = attachments.bundle_manifest(files_df, existing=written)
    assert again.count() == 0


def test_list_detail_disagreements_become_issues(built_pages):
    listing, detail = pages.extract_listing_rows(built_pages), pages.extract_detail_fields(built_pages)
    merged = pages.merge_list_detail(listing, detail)
    got = sorted(spark_rows(pages.list_detail_issues(merged, listing, detail)))
    # the listing names "Finance Office", the detail page "Finance"; the listing abstract is not in the detail one
    assert got == [
        ("bc", "42:1:2", "abstract_missing", "abstract", "Budget & plans ", "First part\n\nSecondline"),
        ("bc", "42:1:2", "organization_differs", "organization", "Finance Office", "Finance"),
    ]
    flagged = merged.select(*[F.col(c).cast("int") for c in pages.LIST_DETAIL_CHECKS]).first()
    assert sum(flagged) == len(got)


ENTRY_TYPE = (
    "struct<title:string,url:string,size_text:string,media_type:string,byte_size:bigint,"
    "number_of_pages:bigint,number_of_rows:bigint,duration:double,scan:boolean>"
)


def test_measures_written_back_only_where_new(spark):
    bc = "ocd-division/country:ca/province:bc"
    schema = (
        f"division_id string, id string, date string, number_of_pages bigint, stage_id bigint, scraped_at timestamp, "
        f"letters array<{ENTRY_TYPE}>, notes array<{ENTRY_TYPE}>, files array<{ENTRY_TYPE}>"
    )

    def e(title, url, size=None, pages=None):
        return (title, url, None, None, size, pages, None, None, None)

    t = datetime.datetime(2015, 5, 1)
    rows = [
        # package not yet measured, letter measured: gains the package's size and pages
        (bc, "A", "2015-03-04", None, 1, t, [], [], [e("Release package", "https://x/a.pdf"), e("Letter", "https://x/l.pdf", 5, 1)]),
        # everything measured already: no new version
        (bc, "B", "2015-03-05", 3, 2, t, [], [], [e("Records", "https://x/b.pdf", 10, 3)]),
        # not stored: nothing to measure
        (bc, "C", "2015-04-01", None, 3, t, [], [], [e("Records", "https://x/c.pdf")]),
    ]
    latest = spark.createDataFrame(rows, schema)
    stored = spark.createDataFrame(
        [(1, "bc/2015/03/A/Release package.pdf", 100, "s", t, "Pages: 7"), (2, "bc/2015/03/B/Records.pdf", 99, "s", t, "Pages: 9")],
        "file_id bigint, path string, byte_size bigint, sha1 string, modified_at timestamp, media_report string",
    )
    out = attachments.write_back_measures(latest, stored, "2016-01-01 00:00:00", 100).collect()
    assert [(r.id, r.stage_id, r.number_of_pages, str(r.scraped_at)) for r in out] == [("A", 101, 7, "2016-01-01 00:00:00")]
    assert [(f.title, f.byte_size, f.number_of_pages) for f in out[0].files] == [("Release package", 100, 7), ("Letter", 5, 1)]
    assert list(out[0].asDict()) == latest.columns


def test_measure_rerun_writes_an_empty_increment(spark, tdir):
    root = tempfile.mkdtemp(prefix="increments-")
    first = file_jobs.write_measured_versions(spark, tdir, root, "2030-01-01 00:00:00")
    second = file_jobs.write_measured_versions(spark, tdir, root, "2030-01-02 00:00:00")
    assert first != second
    assert spark.read.parquet(second).count() == 0
    # after the write-back, no stored file is left with an unmeasured entry
    current = file_jobs.staged_with_increments(spark, tdir, root)
    latest = staged.latest(current.where(staged.is_bc()))
    m = attachments.measured_entries(latest, spark.read.parquet(os.path.join(tdir, "stored_files.parquet")))
    assert m.where(F.col("stored_byte_size").isNotNull() & F.col("entry.byte_size").isNull()).count() == 0


def test_directory_written_in_code_order_with_conflicts_reported(spark, tdir):
    out = tempfile.mkdtemp(prefix="directory-")
    path = feed_jobs.write_organization_directory(spark, tdir, out)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    codes = []
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8") as fh:
            lines = fh.read().splitlines()[1:]
        codes += [line.split(",", 1)[0] for line in lines]
    directory = feed_jobs.organization_directory(spark, tdir)
    assert codes == sorted(codes) and len(codes) == directory.count()
    conflicts = feed_jobs.organization_name_conflicts(spark, tdir)
    assert conflicts.count() == directory.agg(F.sum("conflicts")).first()[0]


def test_staged_summaries_written_in_publication_order(spark, tdir):
    import json

    from foilake.plans import staged as staged_jobs

    out = staged_jobs.write_staged_summaries(spark, tdir, tempfile.mkdtemp(prefix="summaries-"))
    want = {(r.division_id, r.id): r.rank for r in staged_jobs.sort_canonical_summaries(spark, tdir).collect()}
    seen = {}
    for folder in sorted(os.listdir(out["json"])):
        if not folder.startswith("source="):
            continue
        ranks = []
        for part in sorted(f for f in os.listdir(os.path.join(out["json"], folder)) if f.startswith("part-")):
            with open(os.path.join(out["json"], folder, part), encoding="utf-8") as fh:
                for line in fh:
                    rec = json.loads(line)
                    ranks.append(rec["rank"])
                    seen[(rec["division_id"], rec["id"])] = rec["rank"]
        assert ranks == list(range(1, len(ranks) + 1))
    assert seen == want
    assert spark.read.option("header", True).csv(out["csv"]).count() == len(want)


def _folder(path: str) -> str:
    """Last component of a path; the same folder may come back as a qualified URI."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def test_batch_upsert_replay_neither_loses_nor_doubles(spark, tdir):
    from foilake.plans import staged as staged_jobs
    from foilake.sources import versions

    staged_rows = spark.read.parquet(os.path.join(tdir, "staged_responses.parquet"))
    cut = staged_rows.approxQuantile("stage_id", [0.5], 0.0)[0]
    root = tempfile.mkdtemp(prefix="upserts-")
    first = staged_jobs.write_upsert(spark, staged_rows.where(F.col("stage_id") <= cut), root, "batch-1")
    second = staged_jobs.write_upsert(spark, staged_rows.where(F.col("stage_id") > cut), root, "batch-2")
    replay = staged_jobs.write_upsert(spark, staged_rows.where(F.col("stage_id") <= cut), root, "batch-1")
    assert _folder(replay) == _folder(first) and _folder(first) != _folder(second)
    assert versions.committed_versions(spark, root) == [1, 2]
    got = versions.read_latest(spark, root).drop("_winner_at")
    want = staged_jobs.upsert_staged_responses(spark, tdir)
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)))


# Made-up federal search results: one known request whose link differs, one N/A panel, one unknown organization.
PANELS = """<html><body>
<div class="panel panel-default"><div class="panel-heading"><span>A-2015-001</span></div>
<div class="panel-body"><span>Finance Canada</span> <a href="/forms/contact-ati-org?org=Finance&amp;email=ATIP@FIN.GC.CA">Contact</a></div></div>
<div class="panel panel-default"><div class="panel-heading">N/A</div><div class="panel-body"><span>Nobody</span></div></div>
<div class="panel panel-default"><div class="panel-heading"><span>B-9</span></div>
<div class="panel-body"><span>Unknown Office</span><a href="/forms/contact-ati-org?email=Q@Q.CA">c</a></div></div>
</body></html>"""

# Made-up download page with file links and one ordinary link.
LINKS = """<html><body><a href="/files/Requests 2015.csv">csv</a> <a href="report.pdf?x=1">pdf</a>
<a href="https://other.example/a.XLSX">xlsx</a> <a href="/page.html">page</a></body></html>"""


def test_result_panels_and_form_url_check(spark):
    pages_df = spark.createDataFrame([(7, "https://search.example/ati?page=1", PANELS)], "page_id bigint, url string, html string")
    panels = pages.extract_result_panels(pages_df)
    assert sorted(spark_rows(panels.select("organization", "number", "url"))) == [
        ("Finance Canada", "A-2015-001", "/forms/contact-ati-org?org=Finance&email=atip@fin.gc.ca"),
        ("Unknown Office", "B-9", "/forms/contact-ati-org?email=q@q.ca"),
    ]
    expected = spark.createDataFrame(
        [("Finance Canada", "A-2015-001", "/forms/contact-ati-org?org=Finance+Canada&email=atip@fin.gc.ca")],
        "organization string, identifier string, url string",
    )
    got = sorted(spark_rows(pages.check_form_urls(panels, expected).select("record_key", "rule")))
    assert got == [("Finance Canada-A-2015-001", "form_url_differs"), ("Unknown Office-B-9", "unknown_form_key")]


def test_file_links_are_absolute_with_local_names(spark):
    pages_df = spark.createDataFrame([(3, "https://h.example/data/index.html", LINKS)], "page_id bigint, url string, html string")
    got = sorted(spark_rows(pages.extract_links(pages_df, r"(?i)\.(?:csv|xlsx?|docx?|pdf)(?:[?#]|\z)").select("position", "link", "local_name")))
    assert got == [
        (1, "https://h.example/files/Requests%202015.csv", "Requests%202015.csv"),
        (2, "https://h.example/report.pdf", "input.csv"),
        (3, "https://other.example/a.XLSX", "a.XLSX"),
    ]
    with_query = pages.extract_links(pages_df, r"\.pdf", keep_query=True).select("link").first()
    assert with_query.link == "https://h.example/report.pdf?x=1"


# Made-up per-record tables: two records, one with its pages in an Excel file, and one table of another width.
RECORD_TABLES = """<html><body>
<table width="611"><tr><td>Request</td></tr>
<tr><td>AR-15-007</td><td>2015</td><td>March</td><td>12</td><td>Disclosed in Part</td></tr>
<tr><td>Request Summary: Budget   records</td></tr></table>
<table width="611"><tr><td>Request</td></tr>
<tr><td>AR-15-010</td><td>2015</td><td>April</td><td>See Excel file</td><td>Full</td></tr>
<tr><td>Request Summary: Other</td></tr></table>
<table width="500"><tr><td>x</td></tr><tr><td>AR-15-999</td></tr><tr><td>y</td></tr></table>
</body></html>"""

# Made-up activity reports: a caption-dated table and a table whose first row states the period.
PERIOD_TABLES = """<html><body>
<table><caption>Requests completed 01-01-2016 to 31-03-2016</caption>
<tr><th>Number</th><th>Summary</th></tr>
<tr><td>A-2016-001</td><td><p><a href="/o.pdf">Order</a></p> Traffic data <ul><li><a href="/d.pdf">Records</a></li></ul></td></tr>
</table>
<table cellpadding="5"><tr><td>Activity Report for the period January – March 2015</td></tr>
<tr><td>Number</td><td>Summary</td></tr>
<tr><td>15 - 004</td><td>Park permits</td></tr></table>
<table><tr><td>unrelated</td><td>table</td></tr></table>
</body></html>"""


def test_record_tables(spark):
    df = spark.createDataFrame([(1, "https://city.example/requests", RECORD_TABLES), (2, "https://city.example/other", "<p>none</p>")],
                               "page_id bigint, url string, html string")
    got = sorted(spark_rows(pages.extract_record_tables(df).drop("page_id")))
    assert got == [
        (1, "AR-15-007", 7, "2015-03", 12, "12", "disclosed in part", "Budget records"),
        (2, "AR-15-010", 10, "2015-04", None, "See Excel file", "full", "Other"),
    ]


def test_period_tables(spark):
    df = spark.createDataFrame([(5, "https://city.example/reports", PERIOD_TABLES)], "page_id bigint, url string, html string")
    rows = sorted(pages.extract_period_tables(df).collect(), key=lambda r: r.identifier)
    assert [(r.identifier, r.position, r.position_in_period, r.date) for r in rows] == [
        ("15-004", 1, 4, "2015-01-01/2015-03-01"),
        ("A-2016-001", 1, 1, "2016-01-01/2016-03-31"),
    ]
    assert [tuple(d) for d in rows[1].documents] == [("order", "Order", "/o.pdf"), ("disclosure", "Records", "/d.pdf")]
    assert "Traffic data" in rows[1].abstract and rows[0].abstract == "Park permits" and rows[0].documents == []


# Made-up federal search pages: a facet list, a facet page with a contact link, and one whose contact is on its next page.
FACETS = """<ul id="facet-organization"><li><a href="/ati?org=Finance">Finance <span>3</span></a></li>
<li><a href="/ati?org=Health">Health</a></li></ul>"""
CONTACT = '<a title="Contact this organization about this ATI Request." href="/forms/contact-ati-org?email=ATIP@FIN.CA">c</a>'
NEXT = '<ul><li class="next"><a href="/ati?org=Health&amp;page=2">next</a></li></ul>'
CONTACT_2 = '<a title="Contact this organization about this ATI Request." href="/forms/contact-ati-org?email=H@HC.CA&amp;x=1">c</a>'


def test_facet_emails_follow_one_next_page(spark):
    rows = [
        (1, "https://search.example/ati?sort=score", FACETS),
        (5, "https://search.example/ati?sort=score", FACETS),  # the same page, fetched again
        (2, "https://search.example/ati?org=Finance", CONTACT),
        (3, "https://search.example/ati?org=Health", NEXT),
        (4, "https://search.example/ati?org=Health&page=2", CONTACT_2),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("fetched_at", F.timestamp_seconds("page_id"))
    assert sorted(spark_rows(pages.extract_facet_emails(df))) == [("Finance", "atip@fin.ca"), ("Health", "h@hc.ca")]


def test_stream_increments_compact_and_continue(spark, tdir):
    from foilake.streaming import upserts

    staged_df = spark.read.parquet(f"{tdir}/staged_responses.parquet")
    early, late = staged_df.randomSplit([1.0, 1.0], seed=5)
    src = tempfile.mkdtemp(prefix="stream-src-")
    early.write.parquet(os.path.join(src, "a"))
    flat = tempfile.mkdtemp(prefix="stream-flat-")

    def land(folder: str, prefix: str) -> None:
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(flat, f"{prefix}-{f}"))

    land(os.path.join(src, "a"), "a")
    work = tempfile.mkdtemp(prefix="stream-work-")
    root = f"{work}/table"
    upserts.run_upsert_stream(spark, flat, staged_df.schema, work, max_files_per_trigger=1)
    before = spark_rows(upserts.read_current(spark, root))
    assert upserts.compact_increments(spark, root) is not None
    assert sorted(spark_rows(upserts.read_current(spark, root))) == sorted(before)
    late.write.parquet(os.path.join(src, "b"))
    land(os.path.join(src, "b"), "b")
    got = upserts.run_upsert_stream(spark, flat, staged_df.schema, work, max_files_per_trigger=1)
    want = current_records(staged_df)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_listing_rows_without_identifier(spark):
    from foilake.operators import listing

    rows = [(1, "CLK/1/2013"), (2, None), (3, "clk/1/13 and nothing else"), (4, "see CLK/2/2014, EDU/10/2015")]
    df = spark.createDataFrame(rows, "listing_id bigint, identifier string")
    got = sorted(spark_rows(listing.rows_without_identifier(df).select("record_key", "rule", "observed")))
    assert got == [("2", "no_identifier", None), ("3", "no_identifier", "clk/1/13 and nothing else")]
    exploded = sorted(spark_rows(listing.explode_identifiers(df.where(F.col("listing_id") == 4)).select("pos", "identifier", "block")))
    assert exploded == [(0, "CLK/2/2014", "CLK/2/201"), (1, "EDU/10/2015", "EDU/10/201")]


def test_outcomes_by_year_adds_up(spark):
    rows = [("d", "2014-03-01", "all disclosed", 5), ("d", "2014", None, None), ("d", "2014-9", "correction", 2), ("d", "n.d.", "correction", None), ("d", None, None, 1)]
    got = {r.year: r for r in reports.outcomes_by_year(spark.createDataFrame(rows, "division_id string, date string, decision string, number_of_pages bigint")).collect()}
    assert (got[2014].requests, got[2014].number_of_pages, got[2014].all_disclosed, got[2014].correction, got[2014].undecided) == (3, 7, 1, 1, 1)
    assert (got[None].requests, got[None].number_of_pages, got[None].correction, got[None].undecided) == (2, 1, 1, 1)
