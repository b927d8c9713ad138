"""Jobs that keep change-only snapshots of fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilake.operators import snapshots
from foilake.sources.tables import read_table


def snapshot_changed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches kept because they are the first of their URL or changed since the fetch before."""
    return snapshots.changed_fetches(read_table(spark, tables_dir, "web_pages"))


SNAPSHOT_CHANGED_PAGES_SQL = """
WITH f AS (
  SELECT page_id, url, fetched_at, sha1(html) AS sha1,
         lag(sha1(html)) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) = 1 AS is_first
  FROM web_pages
)
SELECT page_id, url, fetched_at, sha1, is_first FROM f WHERE is_first OR prev IS DISTINCT FROM sha1
"""
