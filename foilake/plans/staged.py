"""Jobs over staged scraper records: latest versions, canonical fields, attachment totals and audits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.operators import staged
from foilake.sources import versions
from foilake.sources.tables import read_table

# Latest version per record, in SQL.
_LATEST = """(SELECT * FROM staged_responses QUALIFY row_number() OVER (
    PARTITION BY division_id, id ORDER BY scraped_at DESC, stage_id DESC) = 1)"""
_LATEST_BC = f"(SELECT * FROM {_LATEST} WHERE ends_with(division_id, '/province:bc'))"


def _latest(spark: SparkSession, tables_dir: str, bc_only: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Latest staged records, with only the ``keep`` columns read when given."""
    df = read_table(spark, tables_dir, "staged_responses")
    if bc_only:
        # the division filter is on the key, so it can run before deduplication
        df = df.where(staged.is_bc())
    return staged.latest(df, keep)


def normalize_staged_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest staged BC, Halifax, Markham and Ottawa records in canonical fields."""
    out = staged.normalize_staged(_latest(spark, tables_dir), escape_urls=True)
    return out.select(
        "division_id",
        "id",
        "identifier",
        "alternate_identifier",
        "position",
        "abstract",
        "organization",
        "applicant_type",
        "date",
        "decision",
        "number_of_pages",
        "processing_fee",
        "documents",
    )


# An address percent-encoded but for the characters that it keeps as a whole.
_ESCAPED_URL = "replace(url_encode(e.url), '%27', chr(39))"
for _sign in "!*();/?:@&=+$,[]":
    _ESCAPED_URL = f"replace({_ESCAPED_URL}, '%{ord(_sign):02X}', '{_sign}')"

NORMALIZE_STAGED_SOURCES_SQL = f"""
SELECT division_id, id, identifier,
  CASE WHEN ends_with(division_id, '/province:bc') THEN id END AS alternate_identifier,
  position, abstract, organization, trim(lower(applicant_type)) AS applicant_type, date, decision,
  number_of_pages, processing_fee,
  CASE WHEN ends_with(division_id, '/province:bc') THEN
    list_concat(
      list_transform(coalesce(letters, []), lambda e: {{'type': 'letter', 'download_url': {_ESCAPED_URL}, 'media_type': e.media_type, 'byte_size': e.byte_size}}),
      list_transform(coalesce(notes, []), lambda e: {{'type': 'note', 'download_url': {_ESCAPED_URL}, 'media_type': e.media_type, 'byte_size': e.byte_size}}),
      list_transform(coalesce(files, []), lambda e: {{'type': 'disclosure', 'download_url': {_ESCAPED_URL}, 'media_type': e.media_type, 'byte_size': e.byte_size}}))
  ELSE list_transform(documents, lambda d: {{'type': d.type, 'download_url': d.download_url, 'media_type': d.media_type, 'byte_size': d.byte_size}})
  END AS documents
FROM {_LATEST}
"""


def total_disclosed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latest BC record, totals of released package and records files."""
    return staged.total_disclosed_files(_latest(spark, tables_dir, bc_only=True, keep=list(staged.ATTACHMENT_LISTS)))


TOTAL_DISCLOSED_FILES_SQL = f"""
WITH e AS (
  SELECT division_id, id, unnest(list_concat(coalesce(letters, []), coalesce(notes, []), coalesce(files, []))) AS a
  FROM {_LATEST_BC}
), m AS (
  SELECT division_id, id, a,
    coalesce(regexp_matches(lower(a.title), 'records|pac[ka][ka]ge'), false) AS hit,
    coalesce(regexp_matches(lower(a.title), 'letter|email|note'), false) AS cover
  FROM e
)
SELECT l.division_id, l.id,
  coalesce(sum(CASE WHEN hit THEN a.byte_size END), 0)::BIGINT AS byte_size,
  coalesce(sum(CASE WHEN hit THEN a.number_of_pages END), 0)::BIGINT AS number_of_pages,
  coalesce(sum(CASE WHEN hit THEN a.number_of_rows END), 0)::BIGINT AS number_of_rows,
  coalesce(sum(CASE WHEN hit THEN a.duration END), 0)::DOUBLE AS duration,
  count(CASE WHEN a IS NOT NULL AND NOT hit AND NOT cover THEN 1 END)::BIGINT AS unrecognized
FROM {_LATEST_BC} l LEFT JOIN m ON l.division_id = m.division_id AND l.id = m.id
GROUP BY l.division_id, l.id
"""


def total_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latest record with nested documents, document count, bytes and pages."""
    return staged.total_documents(_latest(spark, tables_dir, keep=["documents"]))


TOTAL_DOCUMENTS_SQL = f"""
SELECT division_id, id, len(documents)::INTEGER AS documents,
  coalesce(list_sum(list_transform(documents, lambda d: coalesce(d.byte_size, 0))), 0)::BIGINT AS byte_size,
  coalesce(list_sum(list_transform(documents, lambda d: coalesce(d.number_of_pages, 0))), 0)::BIGINT AS number_of_pages
FROM {_LATEST} WHERE documents IS NOT NULL
"""


def attachment_storage_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage key of every attachment of the latest BC records."""
    return staged.attachment_storage_paths(_latest(spark, tables_dir, bc_only=True, keep=["date", *staged.ATTACHMENT_LISTS])).drop("entry")


ATTACHMENT_STORAGE_PATHS_SQL = f"""
WITH e AS (
  SELECT division_id, id, date, 'letters' AS list, unnest(generate_series(0, len(letters) - 1)) AS pos, unnest(letters) AS a FROM {_LATEST_BC} WHERE letters IS NOT NULL
  UNION ALL
  SELECT division_id, id, date, 'notes', unnest(generate_series(0, len(notes) - 1)), unnest(notes) FROM {_LATEST_BC} WHERE notes IS NOT NULL
  UNION ALL
  SELECT division_id, id, date, 'files', unnest(generate_series(0, len(files) - 1)), unnest(files) FROM {_LATEST_BC} WHERE files IS NOT NULL
)
SELECT division_id, id, list, pos::INTEGER AS pos,
  'bc/' || substr(date, 1, 4) || '/' || substr(date, 6, 2) || '/' || id || '/' || a.title || '.' ||
    CASE WHEN strpos(a.url, '.') > 0 THEN regexp_extract(a.url, '([^.]*)$', 1) ELSE a.url END AS path
FROM e
"""


def check_organization_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each latest BC record's identifier code is known and its organization one of the code's titles."""
    codes = read_table(spark, tables_dir, "org_codes")
    return staged.check_organization_prefix(_latest(spark, tables_dir, bc_only=True, keep=["identifier", "organization"]), codes)


CHECK_ORGANIZATION_PREFIX_SQL = f"""
WITH r AS (SELECT division_id, id, organization, nullif(regexp_extract(identifier, '^[A-Z]+', 0), '') AS code FROM {_LATEST_BC}),
c AS (SELECT code AS c_code, list_concat([title], coalesce(alternate_titles, [])) AS titles FROM org_codes WHERE jurisdiction = 'bc')
SELECT division_id, id, code, c_code IS NOT NULL AS known,
  CASE WHEN c_code IS NOT NULL THEN coalesce(list_contains(titles, organization), false) END AS title_ok
FROM r LEFT JOIN c ON r.code = c.c_code
"""


def sort_canonical_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each latest staged record in its jurisdiction's publication order."""
    return staged.sort_canonical(_latest(spark, tables_dir, keep=list(staged.CANONICAL_ORDER_FIELDS))).select("division_id", "id", "rank")


SORT_CANONICAL_SUMMARIES_SQL = f"""
SELECT division_id, id, row_number() OVER (PARTITION BY division_id ORDER BY
  date ASC NULLS LAST, identifier ASC NULLS LAST, position ASC NULLS LAST, organization ASC NULLS LAST,
  decision ASC NULLS LAST, number_of_pages DESC NULLS LAST, abstract ASC NULLS LAST, id ASC NULLS LAST) AS rank
FROM {_LATEST}
"""


def write_staged_summaries(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write each jurisdiction's latest staged records in publication order, as JSON Lines and as CSV.

    Records are ranked once (see ``sort_canonical``) and written to the work
    directory; both copies are then range-partitioned on (source, rank) and
    sorted within partitions, so the part files of a source, read in name
    order, are in publication order and a large source is written by many
    tasks. JSON keeps the nested documents; CSV is the flat copy without them.
    Returns the two folders, each partitioned by ``source``.
    """
    norm = staged.normalize_staged(_latest(spark, tables_dir))
    source_of = F.create_map(*[x for k, v in V.DIVISION_IDS.items() for x in (F.lit(v), F.lit(k))])
    norm = norm.withColumn("source", F.coalesce(F.try_element_at(source_of, F.col("division_id")), F.col("division_id")))
    ranked = versions.materialize(staged.sort_canonical(norm), "staged_summaries")
    ordered = ranked.repartitionByRange("source", "rank").sortWithinPartitions("source", "rank")
    run = f"{out_dir.rstrip('/')}/staged_summaries/run-{uuid.uuid4().hex[:12]}"
    ordered.write.mode("errorifexists").partitionBy("source").json(f"{run}/json")
    flat = [c for c in ordered.columns if c != "documents"]
    ordered.select(*flat).write.mode("errorifexists").partitionBy("source").option("header", True).csv(f"{run}/csv")
    return {"json": f"{run}/json", "csv": f"{run}/csv"}


def upsert_staged_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current table of staged records after merging every stored version."""
    return staged.upsert_versions(read_table(spark, tables_dir, "staged_responses")).drop("_winner_at")


def write_upsert(spark: SparkSession, incoming: DataFrame, table_root: str, batch: str) -> str:
    """Merge one named batch of incoming staged versions into the versioned table of current records.

    The merged table is written as a new version whose folder carries the
    batch name. A batch that already has a committed version is not merged
    again (its folder is returned), so replaying a batch after a stop neither
    loses nor doubles versions; a write cut short leaves no commit marker and
    is ignored by readers and redone.
    """
    done = versions.committed_with_label(spark, table_root, batch)
    if done is not None:
        return done
    current = versions.read_latest(spark, table_root)
    merged = staged.upsert_versions(incoming, current)
    return versions.write_version(merged, table_root, versions.next_version_number(spark, table_root), label=batch)


UPSERT_STAGED_RESPONSES_SQL = """
SELECT division_id, id,
  arg_max_null(identifier, (scraped_at, stage_id)) AS identifier, arg_max_null(title, (scraped_at, stage_id)) AS title,
  arg_max_null(abstract, (scraped_at, stage_id)) AS abstract, arg_max_null(organization, (scraped_at, stage_id)) AS organization,
  arg_max_null(date, (scraped_at, stage_id)) AS date, arg_max_null(decision, (scraped_at, stage_id)) AS decision,
  arg_max_null(number_of_pages, (scraped_at, stage_id)) AS number_of_pages,
  min(scraped_at) AS created_at, max(scraped_at) AS updated_at, count(*)::BIGINT AS versions
FROM staged_responses GROUP BY division_id, id
"""


STREAMED_STAGED_RECORDS_SQL = """
SELECT division_id, id,
  arg_max_null(identifier, (scraped_at, stage_id)) AS identifier, arg_max_null(abstract, (scraped_at, stage_id)) AS abstract,
  arg_max_null(date, (scraped_at, stage_id)) AS date, arg_max_null(decision, (scraped_at, stage_id)) AS decision,
  min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at, count(*)::BIGINT AS versions
FROM staged_responses GROUP BY division_id, id
"""
