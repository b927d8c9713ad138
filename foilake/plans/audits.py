"""Audit jobs: identifier formats and decision-versus-pages checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilake.operators import quality
from foilake.sources.tables import read_table


def check_identifier_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw record's identifier has its feed's shape (NL codes checked against the code table)."""
    return quality.check_identifier_formats(read_table(spark, tables_dir, "request_rows"), read_table(spark, tables_dir, "org_codes"))


CHECK_IDENTIFIER_FORMATS_SQL = r"""
WITH r AS (
  SELECT row_id, feed, CASE WHEN feed = 'sudbury' THEN replace(trim(request_number), ' ', '') ELSE trim(request_number) END AS id
  FROM request_rows WHERE feed IN ('calgary', 'edmonton', 'nl', 'sudbury', 'toronto', 'waterloo', 'burlington')
)
SELECT row_id, feed, id, coalesce(CASE feed
  WHEN 'calgary' THEN regexp_full_match(id, '\d{4}-[BCFGP]-\d{4}(-\d{3})?')
  WHEN 'edmonton' THEN regexp_full_match(id, '\d{4}-\d{4}(-\d{3})?')
  WHEN 'nl' THEN regexp_full_match(id, '.+/\d{1,3}/\d{4}') AND regexp_extract(id, '^(.+)/\d{1,3}/\d{4}$', 1) IN (SELECT code FROM org_codes WHERE jurisdiction = 'nl')
  WHEN 'sudbury' THEN regexp_full_match(id, 'FOI\d{4}-\d{1,3}')
  WHEN 'toronto' THEN regexp_full_match(id, '(AG|AP|COR|PHI)-\d{4}-\d{5}')
  WHEN 'waterloo' THEN regexp_full_match(id, '\d{5}|\d{7}|\d{8}')
  WHEN 'burlington' THEN regexp_full_match(id, '\d{1,2}') END, false) AS ok
FROM r
"""


def identifier_format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An issue per raw record whose identifier does not have its feed's shape."""
    return quality.identifier_issues(check_identifier_formats(spark, tables_dir))


IDENTIFIER_FORMAT_ISSUES_SQL = f"""
SELECT feed AS source, CAST(row_id AS VARCHAR) AS record_key, 'identifier_format' AS rule,
       'identifier' AS field, id AS observed, CAST(NULL AS VARCHAR) AS expected
FROM ({CHECK_IDENTIFIER_FORMATS_SQL}) t
WHERE NOT ok
"""
