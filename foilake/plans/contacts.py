"""Jobs over organization contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilake.operators import contacts
from foilake.sources.tables import read_table


def normalize_contact_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized coordinator and search-page emails of every organization, and whether they differ."""
    return contacts.normalize_contact_emails(read_table(spark, tables_dir, "organizations"))


NORMALIZE_CONTACT_EMAILS_SQL = """
SELECT org_id, lower(replace(coordinator_email, 'mailto:', '')) AS coordinator,
       lower(replace(search_email, 'mailto:', '')) AS search,
       search_email IS NOT NULL AND lower(replace(coordinator_email, 'mailto:', '')) IS DISTINCT FROM lower(replace(search_email, 'mailto:', '')) AS differs
FROM organizations
"""


def compare_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organizations whose search-page email differs from the coordinator email."""
    return contacts.compare_contacts(read_table(spark, tables_dir, "organizations"))


COMPARE_CONTACTS_SQL = """
SELECT org_id, name, lower(replace(coordinator_email, 'mailto:', '')) AS coordinator,
       lower(replace(search_email, 'mailto:', '')) AS search
FROM organizations
WHERE search_email IS NOT NULL AND lower(replace(coordinator_email, 'mailto:', '')) IS DISTINCT FROM lower(replace(search_email, 'mailto:', ''))
"""
