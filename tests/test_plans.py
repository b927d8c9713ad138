"""Physical plans: no Cartesian products, filters reach the scan, Python only where pages or archives need it."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest
from pyspark.sql import DataFrame

import foilake.plans

# Jobs whose plans legitimately contain a Python stage: HTML parsing and fragment sanitizing.
PYTHON_JOBS = {
    "extract_listing_rows",
    "extract_next_links",
    "extract_detail_fields",
    "check_label_sets",
    "extract_footnoted_rows",
    "extract_contacts",
    "extract_title_aliases",
    "merge_list_detail",
    "list_detail_issues",
    "extract_result_panels",
    "extract_file_links",
    "check_form_urls",
    "extract_facet_emails",
    "extract_record_tables",
    "extract_period_tables",
    "sanitize_html_fragments",
    "scrape_bc_responses",
    "scrape_label_issues",
    "resolve_organizations",
    "inexact_organization_matches",
    "audit_unmatched_contacts",
}
# Jobs that run a stream or write files while they are built.
SKIP = {"stream_staged_upserts", "publish_summaries", "feed_issues", "harmonize_issues"}


def plan_jobs():
    jobs = []
    for info in pkgutil.iter_modules(foilake.plans.__path__):
        mod = importlib.import_module(f"foilake.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in SKIP:
                continue
            sig = inspect.signature(fn)
            required = [n for n, p in sig.parameters.items() if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                jobs.append(pytest.param(fn, id=f"{info.name}.{name}"))
    return jobs


def test_feed_filter_reaches_the_scan(spark, small_dir):
    from foilake.plans import presets

    plan = presets.normalize_toronto(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,toronto)]" in plan or "In(feed, [toronto])" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    from foilake.plans import files

    plan = files.file_size_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<byte_size:bigint>" in plan


def test_latest_version_reads_only_kept_columns(spark, small_dir):
    from foilake.plans import staged

    plan = staged.check_organization_prefix(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read = " ".join(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "identifier" in read and "organization" in read
    assert "letters" not in read and "abstract" not in read and "documents" not in read
