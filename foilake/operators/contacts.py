"""Operators over organization contacts: email normalization and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.functions.text import normalize_email


def differs(coordinator: F.Column, search: F.Column) -> F.Column:
    """True when the search email is present and differs from the coordinator's (a null coordinator differs)."""
    return search.isNotNull() & ~coordinator.eqNullSafe(search)


def normalize_contact_emails(orgs: DataFrame) -> DataFrame:
    """``org_id, coordinator, search, differs`` with emails normalized."""
    c = normalize_email("coordinator_email")
    s = normalize_email("search_email")
    return orgs.select("org_id", c.alias("coordinator"), s.alias("search"), differs(c, s).alias("differs"))


def compare_contacts(orgs: DataFrame) -> DataFrame:
    """Organizations whose normalized search email is present and differs from the coordinator email."""
    n = normalize_contact_emails(orgs).where(F.col("differs"))
    return n.join(orgs.select("org_id", "name"), "org_id").select("org_id", "name", "coordinator", "search")
