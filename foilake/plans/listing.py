"""Jobs over the province's web listing: identifier splitting and content deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilake.operators import listing
from foilake.sources.tables import read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_listing")


def explode_listing_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ORG/n/YYYY identifier found in each listing row, with its block key."""
    return listing.explode_identifiers(_listing(spark, tables_dir).select("listing_id", "identifier")).select(
        "listing_id", "pos", "identifier", "block"
    )


EXPLODE_LISTING_IDENTIFIERS_SQL = """
SELECT listing_id, (pos - 1)::INTEGER AS pos, m AS identifier, left(m, length(m) - 1) AS block
FROM (SELECT listing_id, unnest(regexp_extract_all(identifier, '[A-Z]+/[0-9]+/[0-9]{4}')) AS m,
             unnest(generate_series(1, len(regexp_extract_all(identifier, '[A-Z]+/[0-9]+/[0-9]{4}')))) AS pos
      FROM web_listing)
"""


def listing_rows_without_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An issue per web listing row in which no ORG/n/YYYY identifier is found."""
    return listing.rows_without_identifier(_listing(spark, tables_dir))


LISTING_ROWS_WITHOUT_IDENTIFIER_SQL = """
SELECT 'web_listing' AS source, CAST(listing_id AS VARCHAR) AS record_key, 'no_identifier' AS rule,
       'identifier' AS field, identifier AS observed, 'ORG/n/YYYY' AS expected
FROM web_listing
WHERE len(regexp_extract_all(coalesce(identifier, ''), '[A-Z]+/[0-9]+/[0-9]{4}')) = 0
"""


def dedupe_listing_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing identifier rows kept after dropping repeats of the same release in a block."""
    exploded = listing.explode_identifiers(_listing(spark, tables_dir))
    return listing.dedupe_by_content(exploded)


DEDUPE_LISTING_BY_CONTENT_SQL = """
WITH e AS (
  SELECT listing_id, scraped_at, abstract, published, organization, file_sha1,
         unnest(regexp_extract_all(identifier, '[A-Z]+/[0-9]+/[0-9]{4}')) AS identifier
  FROM web_listing
), r AS (
  SELECT *, left(identifier, length(identifier) - 1) AS block,
         CASE WHEN file_sha1 IS NULL THEN 1 ELSE dense_rank() OVER (
           PARTITION BY identifier, abstract, published, organization, file_sha1 ORDER BY scraped_at, listing_id) END AS k
  FROM e
)
SELECT DISTINCT listing_id, identifier, block FROM r WHERE k = 1
"""
