"""Reports over all harmonized feeds: outcomes, response times, backlogs, fees and numbers never published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.operators import harmonize, presets, reports
from foilake.operators.feeds import DECISION_SEPARATOR, english_half, repair_shifted_pages
from foilake.plans import presets as feeds
from foilake.plans import staged
from foilake.sources.tables import read_table

_OUTCOME_COLUMNS = ["division_id", "date", "decision", "decision_text", "number_of_pages"]


def _federal_requests(raw: DataFrame) -> DataFrame:
    """Every federal request, those with an unreadable page count included."""
    repaired = repair_shifted_pages(presets.repair_swapped_columns(raw.where(F.col("feed") == "federal")))
    return repaired.select(
        F.lit(V.DIVISION_IDS["federal"]).alias("division_id"),
        F.col("year").alias("date"),
        F.lit(None).cast("string").alias("decision"),
        english_half(F.col("outcome"), DECISION_SEPARATOR).alias("decision_text"),
        F.when(F.col("pages").rlike(r"\A[0-9]+\z"), F.col("pages").try_cast("bigint")).alias("number_of_pages"),
    )


def outcomes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests of each jurisdiction and year ended in each outcome, and how many pages were released."""
    raw = read_table(spark, tables_dir, "request_rows")
    parts = [_federal_requests(raw), harmonize.staged_records(read_table(spark, tables_dir, "staged_responses")).select(*_OUTCOME_COLUMNS)]
    for name, preset in presets.PRESETS.items():
        if name != "federal":
            rows, _ = preset(raw.where(F.col("feed").isin(*presets.PRESET_FEEDS[name])))
            if "number_of_pages" not in presets.TEMPLATE_FIELDS[name]:
                rows = rows.withColumn("number_of_pages", F.lit(None).cast("bigint"))
            parts.append(rows.select(*_OUTCOME_COLUMNS))
    return reports.outcomes_by_year(harmonize.classify_decisions(reduce(DataFrame.unionByName, parts)))


def _dated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the feeds that state both the day of receipt and the day of the decision."""
    jobs = [feeds.normalize_calgary, feeds.normalize_edmonton, feeds.normalize_sudbury, feeds.normalize_toronto]
    parts = [job(spark, tables_dir).select("row_id", "division_id", "date_accepted", "date") for job in jobs]
    return reduce(DataFrame.unionByName, parts)


def response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long governments take to answer: median and longest days per jurisdiction and year."""
    return reports.response_times(_dated_requests(spark, tables_dir))


_DATED_REQUESTS_SQL = f"""
  SELECT division_id, date_accepted, date FROM ({feeds.NORMALIZE_CALGARY_SQL})
  UNION ALL SELECT division_id, date_accepted, date FROM ({feeds.NORMALIZE_EDMONTON_SQL})
  UNION ALL SELECT division_id, date_accepted, date FROM ({feeds.NORMALIZE_SUDBURY_SQL})
  UNION ALL SELECT division_id, date_accepted, date FROM ({feeds.NORMALIZE_TORONTO_SQL})
"""

RESPONSE_TIMES_SQL = f"""
WITH records AS ({_DATED_REQUESTS_SQL}), days AS (
  SELECT division_id, year(try_cast(date_accepted AS DATE)) AS year,
         try_cast(date AS DATE) - try_cast(date_accepted AS DATE) AS days
  FROM records
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND regexp_full_match(date_accepted, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
SELECT division_id, year, count(*) FILTER (WHERE days >= 0) AS requests, median(days) FILTER (WHERE days >= 0) AS median_days,
       max(days) FILTER (WHERE days >= 0) AS longest_days, count(*) FILTER (WHERE days < 0) AS reversed
FROM days WHERE days IS NOT NULL GROUP BY 1, 2
"""


def reversed_date_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that were decided before they were received, one issue each."""
    return reports.reversed_date_issues(_dated_requests(spark, tables_dir))


def open_requests_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog of each government at the end of every month."""
    return reports.open_requests_by_month(_dated_requests(spark, tables_dir))


OPEN_REQUESTS_BY_MONTH_SQL = f"""
WITH days AS (
  SELECT division_id, try_cast(date_accepted AS DATE) AS received, try_cast(date AS DATE) AS decided FROM ({_DATED_REQUESTS_SQL})
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND regexp_full_match(date_accepted, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_cast(date AS DATE) >= try_cast(date_accepted AS DATE)
), months AS (
  SELECT division_id, unnest(generate_series(date_trunc('month', min(received)), date_trunc('month', max(decided)), INTERVAL 1 MONTH))::DATE AS month
  FROM days GROUP BY 1
)
SELECT division_id, strftime(month, '%Y-%m') AS month,
  count(*) FILTER (WHERE date_trunc('month', received) = month) AS received,
  count(*) FILTER (WHERE date_trunc('month', decided) = month) AS decided,
  count(*) FILTER (WHERE received <= last_day(month) AND decided > last_day(month)) AS open,
  last_day(month) - min(received) FILTER (WHERE received <= last_day(month) AND decided > last_day(month)) AS oldest_days
FROM months JOIN days USING (division_id) GROUP BY division_id, months.month
"""


def fees_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people pay for public records: fees charged, waived and left unpaid per jurisdiction and year."""
    bc = staged.normalize_staged_sources(spark, tables_dir).where(F.col("division_id").endswith("/province:bc"))
    parts = [feeds.normalize_nl_feed(spark, tables_dir), feeds.normalize_sudbury(spark, tables_dir), bc]
    known = [part.select("division_id", "date", *[c for c in reports.FEES if c in part.columns]) for part in parts]
    return reports.fees_by_year(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), known))


def _fee_sql(fee: str) -> str:
    return f"coalesce(sum(CASE WHEN regexp_full_match({fee}, '[0-9]+\\.[0-9]{{2}}') THEN {fee}::DECIMAL(38,2) END), 0) AS {fee}"


FEES_BY_YEAR_SQL = rf"""
WITH records AS (
  SELECT division_id, date, application_fee, processing_fee, NULL::VARCHAR AS waived_fees, NULL::VARCHAR AS unpaid_fees FROM ({feeds.NORMALIZE_NL_FEED_SQL})
  UNION ALL SELECT division_id, date, application_fee, processing_fee, waived_fees, unpaid_fees FROM ({feeds.NORMALIZE_SUDBURY_SQL})
  UNION ALL SELECT division_id, date, NULL, processing_fee, NULL, NULL FROM ({staged.NORMALIZE_STAGED_SOURCES_SQL}) WHERE ends_with(division_id, '/province:bc')
)
SELECT division_id, CASE WHEN regexp_matches(date, '^[0-9]{{4}}') THEN left(date, 4)::INT END AS year, count(*) AS requests,
  count(*) FILTER (WHERE regexp_full_match(application_fee, '[0-9]*[1-9][0-9]*\.[0-9]{{2}}|0+\.([1-9][0-9]|0[1-9])')
    OR regexp_full_match(processing_fee, '[0-9]*[1-9][0-9]*\.[0-9]{{2}}|0+\.([1-9][0-9]|0[1-9])')) AS charged,
  {", ".join(_fee_sql(fee) for fee in reports.FEES)}
FROM records GROUP BY 1, 2
"""


def unreadable_fee_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that count for no fees because a fee can't be read."""
    return feeds.feed_issues(spark, tables_dir, "nl", "sudbury").where(F.col("field").isin("application_fee", "processing_fee", "waived_fee", "unpaid_fee"))


def missing_request_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that governments numbered but never published, as gaps in each series of request numbers."""
    toronto = read_table(spark, tables_dir, "request_rows").where("feed = 'toronto'")
    records = staged.normalize_staged_sources(spark, tables_dir).where(F.col("division_id").endswith("/province:bc") | F.col("division_id").endswith("/csd:3506008"))
    published = toronto.select(F.lit(V.DIVISION_IDS["toronto"]).alias("division_id"), F.col("request_number").alias("identifier"))
    return reports.missing_request_numbers(published.unionByName(records.select("division_id", "identifier")))


MISSING_REQUEST_NUMBERS_SQL = f"""
WITH published AS (
  SELECT '{V.DIVISION_IDS["toronto"]}' AS division_id, trim(request_number) AS identifier FROM request_rows WHERE feed = 'toronto'
  UNION SELECT division_id, trim(identifier) FROM ({staged.NORMALIZE_STAGED_SOURCES_SQL})
  WHERE ends_with(division_id, '/province:bc') OR ends_with(division_id, '/csd:3506008')
), numbers AS (
  SELECT division_id, left(identifier, length(identifier) - 6) AS series, right(identifier, 5)::BIGINT AS number
  FROM published WHERE regexp_full_match(identifier, '[A-Z]+-[0-9]{{4}}-[0-9]{{5}}')
), absent AS (
  SELECT division_id, series, unnest(range(1, max(number))) AS number FROM numbers GROUP BY 1, 2
  EXCEPT SELECT * FROM numbers
), runs AS (SELECT *, number - row_number() OVER (PARTITION BY division_id, series ORDER BY number) AS run FROM absent)
SELECT division_id, series, min(number) AS first_missing, max(number) AS last_missing, count(*) AS missing FROM runs GROUP BY division_id, series, run
"""
