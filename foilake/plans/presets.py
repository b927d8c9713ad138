"""Jobs that map one raw feed to canonical fields with its feed template.

Each job reads ``request_rows``, keeps the feed's rows (the filter reaches the
Parquet scan), applies the preset and returns the canonical columns the feed
provides. Rows left out for unparseable numbers are available from the preset
as an issues table; ``feed_issues`` returns them for every feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.operators import presets
from foilake.operators.issues import union_issues
from foilake.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str, *feeds: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_rows").where(F.col("feed").isin(list(feeds)))


def normalize_calgary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calgary feed in canonical fields."""
    out, _ = presets.normalize_calgary(_feed(spark, tables_dir, "calgary"))
    return out.select("row_id", "division_id", "identifier", "position", "classification", "date_accepted", "date")


NORMALIZE_CALGARY_SQL = r"""
SELECT row_id, 'ocd-division/country:ca/csd:4806016' AS division_id, trim(request_number) AS identifier,
  CASE WHEN regexp_full_match(trim(request_number), '\d{4}-[A-Za-z]-\d{4}(-\d{3})?')
       THEN regexp_extract(trim(request_number), '^\d{4}-[A-Za-z]-(\d{4})', 1)::BIGINT END AS position,
  CASE WHEN regexp_full_match(trim(request_number), '\d{4}-[A-Za-z]-\d{4}(-\d{3})?') THEN
    CASE regexp_extract(trim(request_number), '^\d{4}-([A-Za-z])-', 1)
      WHEN 'B' THEN 'consult' WHEN 'F' THEN 'consult' WHEN 'C' THEN 'personal' WHEN 'P' THEN 'personal'
      WHEN 'G' THEN 'general' END END AS classification,
  CASE WHEN received IS NULL OR trim(received) = '' THEN NULL
       ELSE coalesce(strftime(coalesce(try_strptime(received, '%Y-%m-%d'), try_strptime(received, '%m-%d-%Y')), '%Y-%m-%d'), received) END AS date_accepted,
  CASE WHEN completed IS NULL OR trim(completed) = '' THEN NULL
       ELSE coalesce(strftime(coalesce(try_strptime(completed, '%Y-%m-%d'), try_strptime(completed, '%m-%d-%Y'),
                                       CASE WHEN regexp_full_match(completed, '\d{4}-\d{4}') THEN try_strptime(completed, '%Y-%m%d') END), '%Y-%m-%d'), completed) END AS date
FROM request_rows WHERE feed = 'calgary'
"""


def normalize_edmonton(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edmonton feed in canonical fields."""
    out, _ = presets.normalize_edmonton(_feed(spark, tables_dir, "edmonton"))
    return out.select("row_id", "division_id", "identifier", "position", "abstract", "date_accepted", "date")


NORMALIZE_EDMONTON_SQL = r"""
SELECT row_id, 'ocd-division/country:ca/csd:4811061' AS division_id, trim(request_number) AS identifier,
  CASE WHEN regexp_full_match(trim(request_number), '\d{4}-\d{4}(-\d{3})?')
       THEN regexp_extract(trim(request_number), '^\d{4}-(\d{4})', 1)::BIGINT END AS position,
  summary AS abstract,
  CASE WHEN received IS NULL OR trim(received) = '' THEN NULL
       ELSE coalesce(strftime(CASE WHEN regexp_full_match(received, '[A-Za-z]+ \d{1,2} \d{4}') THEN try_strptime(received, '%B %d %Y') END, '%Y-%m-%d'), received) END AS date_accepted,
  CASE WHEN completed IS NULL OR trim(completed) = '' THEN NULL
       ELSE coalesce(strftime(CASE WHEN regexp_full_match(completed, '[A-Za-z]+ \d{1,2} \d{4}') THEN try_strptime(completed, '%B %d %Y') END, '%Y-%m-%d'), completed) END AS date
FROM request_rows WHERE feed = 'edmonton'
"""


def normalize_nl_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provincial NL CSV feed in canonical fields; rows with unparseable fees or pages are left out."""
    out, _ = presets.normalize_nl(_feed(spark, tables_dir, "nl"))
    return out.select(
        "row_id", "division_id", "identifier", "position", "organization", "application_fee", "processing_fee", "date", "number_of_pages"
    )


_MONEY_OK = r"(trim({c}) IS NULL OR trim({c}) = '' OR trim({c}) = '$-' OR regexp_full_match(trim({c}), '\$?[0-9]+(\.[0-9]+)?'))"
_MONEY = (
    r"CASE WHEN trim({c}) IS NULL OR trim({c}) = '' OR trim({c}) = '$-' THEN NULL "
    r"ELSE CAST(CAST(regexp_replace(trim({c}), '^\$', '') AS DECIMAL(20,2)) AS VARCHAR) END"
)
_PAGES_OK = r"({c} IS NULL OR trim({c}) = '' OR {c} = 'EXCEL' OR regexp_full_match(trim({c}), '[0-9]+(\.0)?'))"
_PAGES = r"CASE WHEN {c} IS NULL OR trim({c}) = '' OR {c} = 'EXCEL' THEN NULL ELSE regexp_replace(trim({c}), '\.0$', '')::BIGINT END"


def _m(c: str) -> str:
    return _MONEY.format(c=c)


def _mok(c: str) -> str:
    return _MONEY_OK.format(c=c)


NORMALIZE_NL_FEED_SQL = rf"""
SELECT row_id, 'ocd-division/country:ca/province:nl' AS division_id, trim(request_number) AS identifier,
  CASE WHEN regexp_matches(trim(request_number), '^[^/]*/\d+/') THEN regexp_extract(trim(request_number), '^[^/]*/(\d+)/', 1)::BIGINT END AS position,
  organization,
  {_m('application_fee')} AS application_fee,
  {_m('processing_fee')} AS processing_fee,
  CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN year || '-' || CASE WHEN length(month) = 1 THEN '0' || month ELSE month END
       ELSE strftime(CASE WHEN regexp_full_match(trim(month_name), '\d{{2}}-[A-Za-z]{{3}}') THEN try_strptime('20' || trim(month_name), '%Y-%b') END, '%Y-%m') END AS date,
  {_PAGES.format(c='pages')} AS number_of_pages
FROM request_rows WHERE feed = 'nl' AND {_mok('application_fee')} AND {_mok('processing_fee')} AND {_PAGES_OK.format(c='pages')}
"""


def normalize_burlington(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burlington feed in canonical fields."""
    out, _ = presets.normalize_burlington(_feed(spark, tables_dir, "burlington"))
    return out.select("row_id", "division_id", "identifier", "position", "organization", "date")


NORMALIZE_BURLINGTON_SQL = r"""
SELECT row_id, 'ocd-division/country:ca/csd:3524002' AS division_id, NULL::VARCHAR AS identifier,
  CASE WHEN request_number IS NULL OR trim(request_number) = '' THEN NULL ELSE regexp_replace(trim(request_number), '\.0$', '')::BIGINT END AS position,
  organization,
  CASE WHEN regexp_full_match(trim(year), '\d{4}') THEN trim(year) END AS date
FROM request_rows WHERE feed = 'burlington'
  AND (request_number IS NULL OR trim(request_number) = '' OR regexp_full_match(trim(request_number), '[0-9]+(\.0)?'))
"""


def normalize_sudbury(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greater Sudbury feed in canonical fields, with the decision taken from its indicator flags."""
    out, _ = presets.normalize_sudbury(_feed(spark, tables_dir, "sudbury"))
    return out.select(
        "row_id",
        "division_id",
        "identifier",
        "position",
        "classification",
        "date_accepted",
        "date",
        "application_fee",
        "processing_fee",
        "waived_fees",
        "unpaid_fees",
        F.col("flag_decision").alias("decision"),
        "several_flags",
    )


NORMALIZE_SUDBURY_SQL = rf"""
SELECT row_id, 'ocd-division/country:ca/csd:3553005' AS division_id, replace(request_number, ' ', '') AS identifier,
  CASE WHEN regexp_matches(replace(request_number, ' ', ''), '-\d+$') THEN regexp_extract(replace(request_number, ' ', ''), '-(\d+)$', 1)::BIGINT END AS position,
  trim(lower(request_class)) AS classification,
  CASE WHEN received IS NULL OR trim(received) = '' THEN NULL
       ELSE coalesce(strftime(CASE WHEN regexp_full_match(received, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime(received, '%m/%d/%Y') END, '%Y-%m-%d'), received) END AS date_accepted,
  CASE WHEN completed IS NULL OR trim(completed) = '' THEN NULL
       ELSE coalesce(strftime(coalesce(
              CASE WHEN regexp_full_match(completed, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime(completed, '%m/%d/%Y') END,
              CASE WHEN regexp_full_match(completed, '\d{{1,2}}/\d{{6}}') THEN try_strptime(completed, '%m/%d%Y') END,
              CASE WHEN regexp_full_match(completed, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime(completed, '%d/%m/%Y') END), '%Y-%m-%d'), completed) END AS date,
  {_m('application_fee')} AS application_fee,
  {_m('processing_fee')} AS processing_fee,
  {_m('waived_fee')} AS waived_fees,
  {_m('unpaid_fee')} AS unpaid_fees,
  CASE WHEN flags IS NULL THEN NULL
       WHEN flags[5] IS NOT NULL THEN 'discontinued' WHEN flags[4] IS NOT NULL THEN 'nothing disclosed'
       WHEN flags[3] IS NOT NULL THEN 'nothing disclosed' WHEN flags[2] IS NOT NULL THEN 'disclosed in part'
       WHEN flags[1] IS NOT NULL THEN 'all disclosed' END AS decision,
  coalesce(len(list_filter(flags, lambda x: x IS NOT NULL)) > 1, false) AS several_flags
FROM request_rows WHERE feed = 'sudbury' AND {_mok('application_fee')} AND {_mok('processing_fee')}
  AND {_mok('waived_fee')} AND {_mok('unpaid_fee')}
"""


def normalize_toronto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toronto feed in canonical fields; rows with unparseable page counts are left out."""
    out, _ = presets.normalize_toronto(_feed(spark, tables_dir, "toronto"))
    return out.select("row_id", "division_id", "identifier", "position", "date_accepted", "date", "number_of_pages")


def _toronto_date(c: str, formats: list[str]) -> str:
    shapes = {
        "%Y-%m-%d": r"\d{4}-\d{1,2}-\d{1,2}",
        "%d-%m-%Y": r"\d{1,2}-\d{1,2}-\d{4}",
        "%B %d, %Y": r"[A-Za-z]+ \d{1,2}, \d{4}",
    }
    tries = ", ".join(f"CASE WHEN regexp_full_match({c}, '{shapes[f]}') THEN try_strptime({c}, '{f}') END" for f in formats)
    return (
        f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN NULL "
        rf"WHEN regexp_full_match(trim({c}), '\d+\.0') THEN strftime(DATE '1900-01-01' + CAST(regexp_extract(trim({c}), '^(\d+)', 1) AS INTEGER), '%Y-%m-%d') "
        f"ELSE coalesce(strftime(coalesce({tries}), '%Y-%m-%d'), {c}) END"
    )


NORMALIZE_TORONTO_SQL = rf"""
SELECT row_id, 'ocd-division/country:ca/csd:3520005' AS division_id,
  CASE WHEN trim(request_number) = '' THEN NULL ELSE trim(request_number) END AS identifier,
  CASE WHEN regexp_matches(trim(request_number), '\d{{5}}$') THEN regexp_extract(trim(request_number), '(\d{{5}})$', 1)::BIGINT END AS position,
  {_toronto_date('received', ['%Y-%m-%d', '%B %d, %Y'])} AS date_accepted,
  {_toronto_date('completed', ['%d-%m-%Y', '%Y-%m-%d', '%B %d, %Y'])} AS date,
  {_PAGES.format(c='pages')} AS number_of_pages
FROM request_rows WHERE feed = 'toronto' AND {_PAGES_OK.format(c='pages')}
"""


def normalize_waterloo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waterloo Region feed in canonical fields."""
    out, _ = presets.normalize_waterloo(_feed(spark, tables_dir, "waterloo"))
    return out.select("row_id", "division_id", "identifier", "identifier_number", "position", "date")


NORMALIZE_WATERLOO_SQL = r"""
SELECT row_id, 'ocd-division/country:ca/cd:3530' AS division_id, trim(request_number) AS identifier,
  CASE WHEN regexp_full_match(trim(request_number), '[0-9]+') THEN trim(request_number)::BIGINT END AS identifier_number,
  CASE WHEN regexp_matches(trim(request_number), '\d$') THEN regexp_extract(trim(request_number), '(\d{1,3})$', 1)::BIGINT END AS position,
  NULL::VARCHAR AS date
FROM request_rows WHERE feed = 'waterloo'
"""


def normalize_federal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal requests and nil reports, repaired and mapped to canonical fields."""
    out, _ = presets.normalize_federal(_feed(spark, tables_dir, "federal", "federal_nil"))
    return out.select(
        "row_id", "feed", "division_id", "identifier", "organization", "date", "abstract", "decision_text", "number_of_pages"
    )


def feed_issues(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """Rows every feed template left out, or each of the named ones, with file and record number."""
    raw = read_table(spark, tables_dir, "request_rows")
    parts = []
    for name in names or presets.PRESETS:
        _, problems = presets.PRESETS[name](raw.where(F.col("feed").isin(list(presets.PRESET_FEEDS[name]))))
        parts.append(problems)
    return union_issues(*parts)
