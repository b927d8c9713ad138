"""Jobs over organizations and their contacts: name resolution, missing contacts, request-form links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.operators import organizations, pages, presets
from foilake.operators.feeds import ORGANIZATION_SEPARATOR, english_half, repair_shifted_pages
from foilake.plans.pages import COORDINATORS_URL, TITLES_URL
from foilake.sources.tables import read_table


def _resolved(spark: SparkSession, tables_dir: str, *, aliases: bool = True):
    p = read_table(spark, tables_dir, "web_pages")
    contacts = pages.extract_contacts(p, COORDINATORS_URL)
    alias_table = pages.extract_title_aliases(p, TITLES_URL) if aliases else None
    return organizations.resolve_organizations(contacts, read_table(spark, tables_dir, "organizations"), alias_table)


def resolve_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every organization with the email of the first directory contact that matches it."""
    resolved, _ = _resolved(spark, tables_dir)
    return resolved.drop("position")


def inexact_organization_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory contacts matched to an organization although the names differ."""
    resolved, _ = _resolved(spark, tables_dir)
    return organizations.inexact_matches(resolved)


def audit_unmatched_contacts(spark: SparkSession, tables_dir: str, expected_missing: DataFrame | None = None) -> DataFrame:
    """Directory contacts that match no organization, compared with a known-missing list.

    Without a list, every unmatched email is reported as new.
    """
    _, unmatched = _resolved(spark, tables_dir)
    if expected_missing is None:
        expected_missing = spark.createDataFrame([], "name string, email string")
    return organizations.audit_unmatched(unmatched, expected_missing)


def build_form_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online request-form URL of every federal request, keyed by organization and number."""
    raw = read_table(spark, tables_dir, "request_rows").where(F.col("feed") == "federal")
    repaired = repair_shifted_pages(presets.repair_swapped_columns(raw))
    requests = repaired.select(
        "row_id",
        "org_code",
        english_half(F.col("organization"), ORGANIZATION_SEPARATOR).alias("organization"),
        F.col("request_number").alias("identifier"),
        english_half(F.col("outcome"), " / ").alias("decision_text"),
        "year",
        F.when(F.col("month").rlike(r"\A\d+\z"), F.col("month").cast("int")).alias("month"),
        "pages",
        "summary",
    )
    emails = read_table(spark, tables_dir, "organizations").select("code", F.col("search_email").alias("email"))
    return organizations.build_form_urls(requests, emails)


def check_form_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form links on the federal search pages whose key is unknown or whose URL differs from the built one."""
    observed = pages.extract_result_panels(read_table(spark, tables_dir, "site_pages"))
    return pages.check_form_urls(observed, build_form_urls(spark, tables_dir))
