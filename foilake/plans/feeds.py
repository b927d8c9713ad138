"""Jobs over the raw feed table ``request_rows``: cleaning, profiling and outcome reports.

Each job is ``job(spark, tables_dir) -> DataFrame`` and reads the tables it
needs from ``tables_dir``. The ``*_SQL`` constants state the same results in
plain SQL over the same tables; the test suite runs them in DuckDB and checks
the Spark jobs against them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.operators import feeds, outcomes
from foilake.sources.tables import read_table

# Shared SQL fragments: outcome cleaning and white-space collapsing, written
# for an engine with RE2 regular expressions.
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]+"
_CITATIONS = r"regexp_replace(lower(outcome), '\((?s:.)\)', '', 'g')"


def _cleaned_sql(citations: bool = True) -> str:
    """The outcome cleaning in SQL; ``citations=False`` skips the one-character parenthetical step."""
    text = _CITATIONS if citations else "lower(outcome)"
    return (
        f"trim(regexp_replace(regexp_replace(regexp_replace({text}, "
        r"'\([^)]+\)?', '', 'g'), '[\p{P}\x{FFFC}]', ' ', 'g'), "
        f"'{_WS}', ' ', 'g'), ' ')"
    )


def _sql_text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("'", "''") + "'"


_CLEANED = _cleaned_sql()
_INVALID = (
    r"(?:|=(?:f\d+)?|\d+|[a-z]{3} \d{1,2}|[\d ]{10}|closed|disposition|electronic package sent sept28 15|"
    r"other|request is disregarded|request number|statement of disagreement filed|test disposition)"
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_rows")


def clean_outcome_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned outcome text and whether it is valid or junk, per raw record."""
    return outcomes.clean_outcomes(_raw(spark, tables_dir)).select("row_id", "cleaned", "status")


CLEAN_OUTCOME_TEXT_SQL = f"""
SELECT row_id, cleaned,
       CASE WHEN cleaned IS NULL THEN NULL
            WHEN regexp_full_match(cleaned, '{_INVALID}') THEN 'invalid' ELSE 'valid' END AS status
FROM (SELECT row_id, {_CLEANED} AS cleaned FROM request_rows)
"""


def phrase_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid outcome phrases across all feeds, most frequent first."""
    return outcomes.phrase_frequencies(_raw(spark, tables_dir))


PHRASE_FREQUENCIES_SQL = f"""
SELECT phrase, rows, row_number() OVER (ORDER BY rows DESC, phrase) AS rank
FROM (SELECT cleaned AS phrase, count(*)::BIGINT AS rows
      FROM (SELECT {_CLEANED} AS cleaned FROM request_rows)
      WHERE cleaned IS NOT NULL AND NOT regexp_full_match(cleaned, '{_INVALID}')
      GROUP BY cleaned)
"""


def distinct_parentheticals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased first parentheticals of the outcomes, with counts."""
    return outcomes.distinct_parentheticals(_raw(spark, tables_dir))


DISTINCT_PARENTHETICALS_SQL = r"""
SELECT p AS parenthetical, count(*)::BIGINT AS rows
FROM (SELECT regexp_extract(regexp_replace(lower(outcome), '\((?s:.)\)', '', 'g'), '(\([^)]+\))', 1) AS p
      FROM request_rows WHERE outcome IS NOT NULL)
WHERE p <> ''
GROUP BY p
"""


def squish_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw abstracts with white space collapsed."""
    return feeds.squish_abstracts(_raw(spark, tables_dir))


SQUISH_ABSTRACTS_SQL = f"""
SELECT row_id, trim(regexp_replace(summary, '{_WS}', ' ', 'g'), ' ') AS abstract FROM request_rows
"""


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids of raw records that hold data outside the object id."""
    return feeds.drop_blank_rows(_raw(spark, tables_dir)).select("row_id")


DROP_BLANK_ROWS_SQL = """
SELECT row_id FROM request_rows
WHERE NOT (coalesce(request_number, '') = '' AND coalesce(summary, '') = '' AND coalesce(summary_fr, '') = ''
  AND coalesce(organization, '') = '' AND coalesce(org_code, '') = '' AND coalesce(applicant, '') = ''
  AND coalesce(request_class, '') = '' AND coalesce(received, '') = '' AND coalesce(completed, '') = ''
  AND coalesce(year, '') = '' AND coalesce(month, '') = '' AND coalesce(month_name, '') = ''
  AND coalesce(outcome, '') = '' AND coalesce(pages, '') = '' AND coalesce(application_fee, '') = ''
  AND coalesce(processing_fee, '') = '' AND coalesce(waived_fee, '') = '' AND coalesce(unpaid_fee, '') = ''
  AND (flags IS NULL OR len(list_filter(flags, lambda x: x IS NOT NULL)) = 0))
"""


def number_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record numbers within each landed file, the first data record being 2."""
    return feeds.number_source_rows(_raw(spark, tables_dir)).select("row_id", "file_name", "record_no")


NUMBER_SOURCE_ROWS_SQL = """
SELECT row_id, file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_no, row_id) + 1)::BIGINT AS record_no
FROM request_rows
"""


def repair_shifted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal records with page counts moved back out of the outcome column."""
    raw = _raw(spark, tables_dir).where(F.col("feed") == "federal")
    return feeds.repair_shifted_pages(raw).select("row_id", "outcome", "pages", "repaired")


REPAIR_SHIFTED_PAGES_SQL = """
SELECT row_id,
       CASE WHEN s THEN NULL ELSE outcome END AS outcome,
       CASE WHEN s THEN outcome ELSE pages END AS pages,
       s AS repaired
FROM (SELECT *, coalesce(regexp_full_match(outcome, '[0-9]+') AND pages = '0', false) AS s
      FROM request_rows WHERE feed = 'federal')
"""


def split_bilingual_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English halves of federal outcomes and organizations, with the period and pages cast."""
    raw = _raw(spark, tables_dir).where(F.col("feed").isin("federal", "federal_nil"))
    return feeds.split_bilingual_fields(raw)


SPLIT_BILINGUAL_FIELDS_SQL = r"""
SELECT row_id,
       CASE WHEN feed = 'federal_nil' OR outcome IS NULL THEN NULL
            ELSE CASE WHEN strpos(outcome, ' / ') > 0 THEN substr(outcome, 1, strpos(outcome, ' / ') - 1) ELSE outcome END
       END AS decision_text,
       CASE WHEN organization IS NULL THEN NULL
            WHEN regexp_matches(organization, ' [|-] ') THEN regexp_extract(organization, '^(.*?) [|-] ', 1)
            ELSE organization END AS organization_en,
       CASE WHEN regexp_full_match(year, '[0-9]+') THEN year::INTEGER END AS year,
       CASE WHEN regexp_full_match(month, '[0-9]+') THEN month::INTEGER END AS month,
       CASE WHEN feed = 'federal_nil' THEN NULL WHEN regexp_full_match(pages, '[0-9]+') THEN pages::BIGINT END AS pages
FROM request_rows WHERE feed IN ('federal', 'federal_nil')
"""


def flags_to_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greater Sudbury indicator columns collapsed to the name of the last one set."""
    raw = _raw(spark, tables_dir).where(F.col("feed") == "sudbury")
    return feeds.flags_to_label(raw).select("row_id", "flag_name", "set_count")


FLAGS_TO_DECISION_SQL = """
SELECT row_id,
       CASE WHEN flags IS NULL THEN NULL ELSE
         CASE WHEN flags[5] IS NOT NULL THEN '5_REQUEST_WITHDRAWN,_ABANDONED_OR_NON-JURISDICTIONAL'
              WHEN flags[4] IS NOT NULL THEN '4_NO_RESPONSIVE_RECORD_EXIST'
              WHEN flags[3] IS NOT NULL THEN '3_NO_INFORMATION_DISCLOSED'
              WHEN flags[2] IS NOT NULL THEN '2_INFORMATION_DISCLOSED_IN_PART'
              WHEN flags[1] IS NOT NULL THEN '1_ALL_INFORMATION_DISCLOSED' END END AS flag_name,
       CASE WHEN flags IS NULL THEN 0 ELSE
         (CASE WHEN flags[1] IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN flags[2] IS NOT NULL THEN 1 ELSE 0 END
        + CASE WHEN flags[3] IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN flags[4] IS NOT NULL THEN 1 ELSE 0 END
        + CASE WHEN flags[5] IS NOT NULL THEN 1 ELSE 0 END) END::INTEGER AS set_count
FROM request_rows WHERE feed = 'sudbury'
"""


def feed_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, files, repeats and load span per raw feed."""
    return feeds.feed_load_report(_raw(spark, tables_dir))


FEED_LOAD_REPORT_SQL = """
WITH recs AS (
  SELECT feed, file_name, count(*) AS n, min(loaded_at) AS f, max(loaded_at) AS l
  FROM request_rows
  GROUP BY feed, file_name, request_number, summary, summary_fr, organization, org_code, applicant,
           request_class, received, completed, year, month, month_name, outcome, pages, application_fee,
           processing_fee, waived_fee, unpaid_fee, flags, object_id
)
SELECT feed, sum(n)::BIGINT AS rows, count(DISTINCT file_name)::BIGINT AS files,
       (sum(n) - count(*))::BIGINT AS repeated, min(f) AS first_loaded, max(l) AS last_loaded
FROM recs GROUP BY feed
"""


def count_by_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal requests with released pages, per organization code."""
    return feeds.count_by_organization(_raw(spark, tables_dir))


COUNT_BY_ORGANIZATION_SQL = r"""
SELECT org_code, count(*)::BIGINT AS requests FROM request_rows
WHERE feed = 'federal' AND org_code IS NOT NULL AND regexp_full_match(pages, '[0-9]+(\.0)?')
  AND regexp_replace(pages, '\.0$', '')::HUGEINT > 0
GROUP BY org_code
"""


def bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organizations per size bucket of their paged federal requests."""
    return feeds.bucket_counts(spark, feeds.count_by_organization(_raw(spark, tables_dir)))


BUCKET_COUNTS_SQL = f"""
WITH counts AS ({COUNT_BY_ORGANIZATION_SQL}),
edges(bucket, low, high) AS (VALUES ('1-10', 0, 10), ('11-25', 10, 25), ('26-50', 25, 50), ('51-100', 50, 100),
  ('101-250', 100, 250), ('251-500', 250, 500), ('501-1000', 500, 1000), ('1001-1000000', 1000, 1000000)),
tot AS (SELECT count(*)::BIGINT AS total FROM counts)
SELECT e.bucket, e.low::BIGINT AS low, e.high::BIGINT AS high,
       (SELECT count(*) FROM counts c WHERE c.requests > e.low AND c.requests <= e.high)::BIGINT AS organizations,
       CASE WHEN tot.total = 0 THEN 0 ELSE floor((200 * (SELECT count(*) FROM counts c WHERE c.requests > e.low AND c.requests <= e.high) + tot.total) / (2 * tot.total)) END::BIGINT AS percent,
       tot.total
FROM edges e, tot
"""


def organization_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal organizations by their number of paged requests, in bins 50 wide."""
    return feeds.size_histogram(count_by_organization(spark, tables_dir))


ORGANIZATION_SIZE_HISTOGRAM_SQL = f"""
WITH c AS ({COUNT_BY_ORGANIZATION_SQL}), b AS (SELECT (ceil(requests / 50.0)::BIGINT - 1) * 50 AS low FROM c)
SELECT g.low, g.low + 50 AS high, (SELECT count(*) FROM b WHERE b.low = g.low) AS organizations
FROM (SELECT unnest(generate_series(0, (SELECT max(low) FROM b), 50)) AS low) g
"""


def organization_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per federal organization code, with the number of other names seen."""
    directory, _ = feeds.organization_directory(_raw(spark, tables_dir))
    return directory


def organization_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One issue per later organization name that differs from the name the directory keeps."""
    _, conflicts = feeds.organization_directory(_raw(spark, tables_dir))
    return conflicts


def write_organization_directory(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the directory as CSV sorted by ``org_code`` into a new folder under ``out_dir``; returns the folder.

    A global sort range-partitions on the code, so part files read in name
    order give the directory in code order, and many tasks write it.
    """
    path = f"{out_dir.rstrip('/')}/organization_directory/run-{uuid.uuid4().hex[:12]}"
    directory = organization_directory(spark, tables_dir)
    directory.orderBy("org_code").write.mode("errorifexists").option("header", True).csv(path)
    return path


ORGANIZATION_DIRECTORY_SQL = """
WITH r AS (
  SELECT org_code, trim(organization) AS name, CASE WHEN feed = 'federal' THEN 0 ELSE 1 END AS f, row_id
  FROM request_rows WHERE feed IN ('federal', 'federal_nil') AND org_code IS NOT NULL AND organization IS NOT NULL
)
SELECT org_code, arg_min(name, (f, row_id)) AS name, (count(DISTINCT name) - 1)::BIGINT AS conflicts
FROM r GROUP BY org_code
"""


def approx_distinct_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct request numbers per feed."""
    return feeds.approx_distinct_identifiers(_raw(spark, tables_dir))


def review_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct outcome phrases per rule that matches them, with invalid and unmatched phrases."""
    return outcomes.review_rules(_raw(spark, tables_dir))


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of valid outcome phrases that no rule matches, by row and by distinct phrase."""
    return outcomes.rule_coverage(_raw(spark, tables_dir))


def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision label and status of every raw outcome."""
    return outcomes.classify_outcomes(_raw(spark, tables_dir)).select("row_id", "feed", "outcome", "cleaned", "status", "decision")


def unrecognized_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An issue per raw record whose outcome is valid text that no classification rule matches."""
    classified = outcomes.classify_outcomes(_raw(spark, tables_dir))
    return outcomes.unrecognized_issues(classified, F.col("feed"), F.col("row_id"))


def check_outcome_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each cleaned outcome, without citation removal, is a known disposition phrase."""
    return outcomes.check_outcome_vocabulary(_raw(spark, tables_dir))


CHECK_OUTCOME_VOCABULARY_SQL = f"""
SELECT row_id, feed, outcome, cleaned,
       CASE WHEN outcome IS NULL THEN NULL ELSE list_contains([{", ".join(_sql_text(p) for p in V.KNOWN_DISPOSITIONS)}], cleaned) END AS known
FROM (SELECT row_id, feed, outcome, {_cleaned_sql(citations=False)} AS cleaned FROM request_rows)
"""
