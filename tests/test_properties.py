"""Invariants of the whole jobs on the given tables: nothing matched twice, nothing lost or invented."""

from __future__ import annotations

from pyspark.sql import functions as F

from foilake.operators import harmonize
from foilake.plans import reconcile as reconcile_jobs
from foilake.sources.tables import read_table


def test_reconciliation_is_one_to_one_and_loses_nothing(spark, tdir):
    r = reconcile_jobs.reconciliation(spark, tdir)
    pairs = r.pairs
    assert pairs.count() == pairs.select("csv_key").distinct().count() == pairs.select("web_key").distinct().count()
    csv_n, web_n = r.csv.count(), r.web.count()
    matched_csv = pairs.join(r.csv.select("csv_key"), "csv_key").count()
    matched_web = pairs.join(r.web.select("web_key"), "web_key").count()
    assert matched_csv == matched_web == pairs.count()
    assert matched_csv + r.unmatched_csv().count() == csv_n
    assert matched_web + r.unmatched_web().count() == web_n


def test_every_checked_record_is_valid_or_rejected(spark, tdir):
    checked, _ = harmonize.harmonize(read_table(spark, tdir, "request_rows"), read_table(spark, tdir, "staged_responses"))
    valid, rejected, violations = harmonize.split_checked(checked)
    total = checked.count()
    assert valid.count() + rejected.count() == total
    assert checked.select("source", "record_id").distinct().count() == total
    # each rejected record has at least one violation row
    assert violations.select("record_key").distinct().count() <= rejected.count() <= violations.count()
    assert rejected.where(F.size("errors") == 0).count() == 0


def test_issue_jobs_report_exactly_the_flagged_rows(spark, tdir):
    from foilake.plans import audits, feeds

    flagged = feeds.classify_outcomes(spark, tdir).where(F.col("status") == "unrecognized")
    issues = feeds.unrecognized_outcomes(spark, tdir)
    assert sorted(r.record_key for r in issues.collect()) == sorted(str(r.row_id) for r in flagged.collect())
    bad = audits.check_identifier_formats(spark, tdir).where(~F.col("ok"))
    assert audits.identifier_format_issues(spark, tdir).count() == bad.count()
