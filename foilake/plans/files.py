"""Jobs over stored attachment files: media types, measures, size profiles, work lists and bundles."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.operators import attachments, files, recognition, staged
from foilake.sources import versions
from foilake.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_files")


def _latest_bc(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Latest BC staged records, with only the ``keep`` columns read when given."""
    return staged.latest(read_table(spark, tables_dir, "staged_responses").where(staged.is_bc()), keep)


# Columns the attachment jobs use from a BC record.
_ENTRY_COLUMNS = ["date", "files"]


_EXT = r"lower(regexp_extract(path, '([^.]*)$', 1))"


def media_type_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extension and media type of every stored file."""
    return files.media_types(_files(spark, tables_dir))


MEDIA_TYPE_FROM_PATH_SQL = f"""
SELECT file_id, {_EXT} AS ext, m.mt AS media_type, m.mt IS NOT NULL AS known
FROM stored_files LEFT JOIN (VALUES ('pdf', 'application/pdf'), ('xls', 'application/vnd.ms-excel'),
  ('xlsm', 'application/vnd.ms-excel.sheet.macroEnabled.12'),
  ('xlsx', 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'), ('mp3', 'audio/mpeg'),
  ('wav', 'audio/wav'), ('tif', 'image/tiff'), ('csv', 'text/csv'), ('mp4', 'video/mp4')) m(e, mt)
ON m.e = {_EXT}
"""


def unknown_media_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An issue per stored file whose extension has no known media type."""
    return files.unknown_media_issues(files.media_types(_files(spark, tables_dir)))


UNKNOWN_MEDIA_TYPES_SQL = f"""
SELECT 'stored_files' AS source, CAST(file_id AS VARCHAR) AS record_key, 'unknown_media_type' AS rule,
       'path' AS field, ext AS observed, CAST(NULL AS VARCHAR) AS expected
FROM ({MEDIA_TYPE_FROM_PATH_SQL}) t
WHERE NOT known
"""


def parse_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations in seconds of stored audio and video files."""
    return files.parse_durations(_files(spark, tables_dir))


PARSE_DURATIONS_SQL = rf"""
WITH tok AS (
  SELECT file_id, media_report,
    regexp_matches(media_report, '(?m)^Duration +: ') AS has,
    regexp_extract_all(regexp_extract(media_report, '(?m)^Duration +: ([^\n]*)', 1), '\d+[A-Za-z]+') AS toks
  FROM stored_files WHERE {_EXT} IN ('mp3', 'wav', 'mp4')
)
SELECT file_id,
  CASE WHEN media_report IS NULL OR NOT has THEN NULL
       ELSE coalesce(list_sum(list_transform(toks, lambda x:
              CAST(regexp_extract(x, '^(\d+)', 1) AS DOUBLE) *
              CASE regexp_extract(x, '([A-Za-z]+)$', 1) WHEN 'h' THEN 3600.0 WHEN 'mn' THEN 60.0 WHEN 's' THEN 1.0 WHEN 'ms' THEN 0.001 END)), 0.0)
         + CASE WHEN list_bool_or(list_transform(toks, lambda x: regexp_extract(x, '([A-Za-z]+)$', 1) NOT IN ('h', 'mn', 's', 'ms'))) THEN NULL ELSE 0 END
  END AS duration
FROM tok
"""


def measure_from_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page counts and durations of stored files, read from their media reports."""
    return files.measure_from_reports(_files(spark, tables_dir))


MEASURE_FROM_REPORTS_SQL = rf"""
WITH tok AS (
  SELECT file_id, media_report, {_EXT} AS ext,
    regexp_matches(media_report, '(?m)^Duration +: ') AS has,
    regexp_extract_all(regexp_extract(media_report, '(?m)^Duration +: ([^\n]*)', 1), '\d+[A-Za-z]+') AS toks
  FROM stored_files
)
SELECT file_id,
  CASE WHEN ext = 'pdf' AND regexp_matches(media_report, '(?m)^Pages: +\d+$') THEN regexp_extract(media_report, '(?m)^Pages: +(\d+)$', 1)::BIGINT
       WHEN ext = 'tif' AND media_report IS NOT NULL THEN
         CASE WHEN contains(media_report, 'Subfile Type: multi-page document')
              THEN (regexp_extract_all(media_report, '\bPage Number: (\d+)', 1))[-1]::BIGINT + 1 ELSE 1 END
  END AS number_of_pages,
  CASE WHEN ext IN ('mp3', 'wav', 'mp4') AND media_report IS NOT NULL AND has THEN
       coalesce(list_sum(list_transform(toks, lambda x:
              CAST(regexp_extract(x, '^(\d+)', 1) AS DOUBLE) *
              CASE regexp_extract(x, '([A-Za-z]+)$', 1) WHEN 'h' THEN 3600.0 WHEN 'mn' THEN 60.0 WHEN 's' THEN 1.0 WHEN 'ms' THEN 0.001 END)), 0.0)
         + CASE WHEN list_bool_or(list_transform(toks, lambda x: regexp_extract(x, '([A-Za-z]+)$', 1) NOT IN ('h', 'mn', 's', 'ms'))) THEN NULL ELSE 0 END
  END AS duration
FROM tok
"""


def file_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of stored file sizes in 1 MiB bins, with the large-file shares."""
    return files.file_size_profile(_files(spark, tables_dir))


FILE_SIZE_PROFILE_SQL = """
WITH b AS (
  SELECT floor(byte_size / 1048576)::BIGINT AS bin, count(*)::BIGINT AS files, sum(byte_size)::BIGINT AS bytes
  FROM stored_files GROUP BY 1
), t AS (
  SELECT count(*) FILTER (WHERE byte_size > 26214400)::DOUBLE / count(*) AS sf,
         coalesce(sum(byte_size) FILTER (WHERE byte_size > 26214400), 0)::DOUBLE / sum(byte_size) AS sb
  FROM stored_files
)
SELECT bin, files, bytes, sf AS share_files_large, sb AS share_bytes_large FROM b, t
"""


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored file sizes."""
    return files.size_quantiles(_files(spark, tables_dir))


def flag_scanned_pdfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PDFs whose text, without boilerplate, is short enough to need text recognition.

    BC files are joined to their record (through the attachment storage path)
    so the record's own identifier is removed from the text first. A scan flag
    that an attachment already has is kept, and its file isn't tested again.
    """
    f = _files(spark, tables_dir).where(files.extension("path") == "pdf")
    is_bc = F.lower(F.substring_index(F.col("path"), "/", 1)) == "bc"
    latest = _latest_bc(spark, tables_dir, keep=["date", "identifier", *staged.ATTACHMENT_LISTS])
    paths = staged.attachment_storage_paths(latest, carry=["identifier"])
    # a storage path names one record; should two claim it, the least identifier is taken
    owners = paths.groupBy(F.lower(F.col("path")).alias("_lpath")).agg(F.min("identifier").alias("identifier"), F.max("entry.scan").alias("flag"))
    pdfs = f.where(is_bc).withColumn("_lpath", F.lower(F.col("path"))).join(owners, "_lpath", "left")
    return files.flag_scanned(pdfs).unionByName(files.flag_scanned(f.where(~is_bc)))  # only BC text is shuffled


def decide_scans(spark: SparkSession, tables_dir: str, ledger_root: str) -> DataFrame:
    """Test the PDFs that the ledger under ``ledger_root`` has no decision on, add theirs, and return the whole ledger.

    A run that finds nothing to test adds nothing.
    """
    empty = spark.createDataFrame([], recognition.LEDGER)
    ledger = versions.read_committed(spark, ledger_root)
    latest = _latest_bc(spark, tables_dir, keep=["date", "identifier", *staged.ATTACHMENT_LISTS])
    fresh = versions.materialize(recognition.new_decisions(_files(spark, tables_dir), latest, empty if ledger is None else ledger), "scan-tests")
    if not fresh.isEmpty():
        versions.write_version(fresh, ledger_root, versions.next_version_number(spark, ledger_root))
        ledger = versions.read_committed(spark, ledger_root)
    return empty if ledger is None else ledger


def plan_text_recognition(spark: SparkSession, tables_dir: str, ledger_root: str | None = None) -> DataFrame:
    """Scans among the stored PDFs per source and month: files, bytes and pages to recognize.

    Decisions are kept under ``ledger_root`` (a folder of the work directory for
    these tables if not given), so later runs only test new and changed files.
    """
    root = ledger_root or f"{versions.work_dir(spark)}/scan-decisions/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    latest = _latest_bc(spark, tables_dir, keep=["date", "identifier", *staged.ATTACHMENT_LISTS])
    return recognition.recognition_plan(_files(spark, tables_dir), latest, decide_scans(spark, tables_dir, root))


PLAN_TEXT_RECOGNITION_SQL = rf"""
WITH latest AS (
  SELECT * FROM staged_responses WHERE ends_with(division_id, '/province:bc')
  QUALIFY row_number() OVER (PARTITION BY division_id, id ORDER BY scraped_at DESC, stage_id DESC) = 1
), entries AS (
  SELECT id, identifier, date, unnest(list_concat(coalesce(letters, []), coalesce(notes, []), coalesce(files, []))) AS a FROM latest
), owners AS (
  SELECT lower('bc/' || substr(date, 1, 4) || '/' || substr(date, 6, 2) || '/' || id || '/' || a.title || '.' || regexp_extract(a.url, '([^.]*)$', 1)) AS p,
         min(identifier) AS identifier, bool_or(a.scan) AS flag
  FROM entries GROUP BY 1
), pdfs AS (
  SELECT f.file_id, lower(f.path) AS p, f.byte_size, o.flag, o.identifier, regexp_replace(f.extracted_text, '\s+', ' ', 'g') AS t
  FROM stored_files f LEFT JOIN owners o ON o.p = lower(f.path)
  WHERE regexp_matches(lower(f.path), '^(bc|nl)/.*\.pdf$')
), tested AS (
  SELECT *, CASE WHEN p LIKE 'bc/%' THEN
      regexp_replace(regexp_replace(CASE WHEN identifier IS NULL THEN t ELSE regexp_replace(t, '\b' || identifier || '\b', '', 'g') END, '\b[Ss]\.? ?\d+\b,*', '', 'g'), '\b(?:Page:? )?\d+\b', '', 'g')
    ELSE regexp_replace(regexp_replace(t, '\b[A-Z]+-\d+-\d+\b', '', 'g'), '\b(?:Page )?\d+\b', '', 'g') END AS rest
  FROM pdfs
)
SELECT left(p, 2) AS source, substr(p, 4, 4) || '-' || substr(p, 9, 2) AS month, count(*) AS files,
       coalesce(sum(byte_size), 0)::BIGINT AS byte_size, coalesce(sum(number_of_pages), 0)::BIGINT AS number_of_pages
FROM tested JOIN ({MEASURE_FROM_REPORTS_SQL}) m USING (file_id)
WHERE coalesce(flag, length(trim(regexp_replace(rest, '\s+', ' ', 'g'))) <= 1000)
GROUP BY 1, 2
"""


def pending_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BC files entries not yet stored, or stored but not yet measured or scan-tested."""
    return attachments.pending_attachments(_latest_bc(spark, tables_dir, keep=_ENTRY_COLUMNS), _files(spark, tables_dir))


_LATEST_BC = """(SELECT * FROM staged_responses WHERE ends_with(division_id, '/province:bc') QUALIFY row_number() OVER (
    PARTITION BY division_id, id ORDER BY scraped_at DESC, stage_id DESC) = 1)"""
_ENTRIES = f"""(SELECT division_id, id, a,
    'bc/' || substr(date, 1, 4) || '/' || substr(date, 6, 2) || '/' || id || '/' || a.title || '.' ||
    CASE WHEN strpos(a.url, '.') > 0 THEN regexp_extract(a.url, '([^.]*)$', 1) ELSE a.url END AS path
  FROM (SELECT division_id, id, date, unnest(files) AS a FROM {_LATEST_BC} WHERE files IS NOT NULL))"""

PENDING_ATTACHMENTS_SQL = f"""
SELECT division_id, id, path,
  CASE WHEN s.lp IS NULL THEN 'missing' ELSE 'unmeasured' END AS kind
FROM {_ENTRIES} e LEFT JOIN (SELECT DISTINCT lower(path) AS lp FROM stored_files) s ON s.lp = lower(e.path)
WHERE s.lp IS NULL OR e.a.byte_size IS NULL OR e.a.scan IS NULL
"""


def measure_bc_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latest BC record: files entries, stored ones, and stored size and pages of released files."""
    return attachments.measure_bc_attachments(_latest_bc(spark, tables_dir, keep=_ENTRY_COLUMNS), _files(spark, tables_dir))


def staged_with_increments(spark: SparkSession, tables_dir: str, increments_root: str) -> DataFrame:
    """The landed staged records plus every committed increment of new versions under ``increments_root``."""
    landed = read_table(spark, tables_dir, "staged_responses")
    added = versions.read_committed(spark, increments_root)
    return landed if added is None else landed.unionByName(added.select(*landed.columns))


def write_measured_versions(spark: SparkSession, tables_dir: str, increments_root: str, as_of: str) -> str:
    """Measure BC files entries from stored files and append the changed records as an increment of new versions.

    Only the new versions are written (one folder per run under
    ``increments_root``), never the whole table; readers stack the landed table
    and the increments with ``staged_with_increments`` and the latest version
    of each record wins. Records already measured gain no version, so a rerun
    after a restart writes an empty increment. Returns the folder written.
    """
    current = staged_with_increments(spark, tables_dir, increments_root)
    # new stage ids start above every id in the table (one scalar aggregate)
    offset = current.agg(F.coalesce(F.max("stage_id"), F.lit(0))).first()[0]
    fresh = attachments.write_back_measures(staged.latest(current.where(staged.is_bc())), _files(spark, tables_dir), as_of, offset)
    return versions.write_version(fresh, increments_root, versions.next_version_number(spark, increments_root))


MEASURE_BC_ATTACHMENTS_SQL = rf"""
WITH s AS (
  SELECT lower(path) AS lp, arg_max(byte_size, (modified_at, file_id)) AS sb,
         arg_max_null(CASE WHEN regexp_matches(media_report, 'Pages:\s*\d+') THEN regexp_extract(media_report, 'Pages:\s*(\d+)', 1)::BIGINT END, (modified_at, file_id)) AS sp
  FROM stored_files GROUP BY 1
), e AS (
  SELECT e.division_id, e.id, s.lp IS NOT NULL AS stored, coalesce(regexp_matches(lower(e.a.title), 'records|pac[ka][ka]ge'), false) AS hit, sb, sp
  FROM {_ENTRIES} e LEFT JOIN s ON s.lp = lower(e.path)
)
SELECT l.division_id, l.id,
  count(e.id)::BIGINT AS files, count(*) FILTER (WHERE e.stored)::BIGINT AS stored,
  coalesce(sum(CASE WHEN e.hit AND e.stored THEN e.sb END), 0)::BIGINT AS byte_size,
  coalesce(sum(CASE WHEN e.hit AND e.stored THEN e.sp END), 0)::BIGINT AS number_of_pages
FROM {_LATEST_BC} l LEFT JOIN e ON l.division_id = e.division_id AND l.id = e.id
GROUP BY l.division_id, l.id
"""


def bundle_attachment_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of archive bundles: every stored file under each ancestor folder below the year."""
    return attachments.bundle_manifest(_files(spark, tables_dir))


BUNDLE_ATTACHMENT_ARCHIVES_SQL = """
WITH p AS (SELECT file_id, path, string_split(path, '/') AS parts FROM stored_files)
SELECT array_to_string(parts[1:k], '/') AS bundle, file_id, path, array_to_string(parts[k:], '/') AS entry
FROM p, LATERAL (SELECT unnest(generate_series(3, len(parts) - 1)) AS k) g
WHERE len(parts) >= 4
"""


def measured_nl_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NL web listing with each response's stored file."""
    return files.measure_listing(read_table(spark, tables_dir, "web_listing"), _files(spark, tables_dir), "nl")


def measure_nl_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True size and length of every released NL file, and where the published figures are wrong."""
    return files.listing_measures(measured_nl_listing(spark, tables_dir))


MEASURE_NL_RESPONSES_SQL = f"""
WITH stored AS (
  SELECT lower(path) AS p, arg_max(file_id, file_id) AS file_id, arg_max(byte_size, file_id) AS byte_size
  FROM stored_files GROUP BY 1
), found AS (
  SELECT l.*, s.file_id, s.byte_size AS true_size
  FROM web_listing l LEFT JOIN stored s
  ON s.p = lower('nl/' || left(published, 4) || '/' || substr(published, 6, 2) || '/' || listing_id || '.' || regexp_extract(download_url, '([^.]*)$', 1))
)
SELECT listing_id, f.file_id IS NOT NULL AS stored, t.media_type, f.true_size AS byte_size, m.number_of_pages, m.duration,
  coalesce(f.byte_size <> f.true_size, false) AS size_differs, coalesce(f.number_of_pages <> m.number_of_pages, false) AS pages_differ
FROM found f
LEFT JOIN (SELECT DISTINCT * FROM ({MEASURE_FROM_REPORTS_SQL})) m ON m.file_id = f.file_id
LEFT JOIN (SELECT DISTINCT * FROM ({MEDIA_TYPE_FROM_PATH_SQL})) t ON t.file_id = f.file_id
"""


def write_nl_measures(spark: SparkSession, tables_dir: str, measures_root: str) -> DataFrame:
    """Append the measures of responses whose stored file is new or changed as an increment under ``measures_root``, and return them.

    Each increment is a new version of those responses' measures. Files that were
    measured before are skipped, so a run after a restart writes what is missing,
    and one without new files writes nothing.
    """
    listing = measured_nl_listing(spark, tables_dir).where("file is not null")
    found = files.listing_measures(listing).join(listing.select("listing_id", "file.path"), "listing_id")
    known = versions.read_committed(spark, measures_root)
    if known is not None:
        found = found.join(known.select("listing_id", "path", "byte_size"), ["listing_id", "path", "byte_size"], "left_anti")
    fresh = versions.materialize(found, "nl-measures")
    if not fresh.isEmpty():
        versions.write_version(fresh, measures_root, versions.next_version_number(spark, measures_root))
    return fresh


def nl_file_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Released NL files that aren't stored, and stored ones of unknown media type."""
    return files.listing_file_issues(measured_nl_listing(spark, tables_dir))


def write_document_texts(texts: DataFrame, path: str) -> None:
    """Write texts as a new folder of CSV files with a header.

    Every cell is quoted and quotes are doubled, so that line breaks, outer white
    space and backslashes in a text come back as they were.
    """
    texts.write.csv(path, header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def export_document_texts(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the text of every released NL document for full-text review in a document search tool.

    The CSV files go to ``path``, or to a new folder under the work directory.
    """
    texts = files.document_texts(read_table(spark, tables_dir, "web_listing"), _files(spark, tables_dir), "nl")
    write_document_texts(texts, path or f"{versions.work_dir(spark)}/document-texts/run-{uuid.uuid4().hex}")
    return texts


EXPORT_DOCUMENT_TEXTS_SQL = r"""
WITH stored AS (SELECT lower(path) AS p, max(file_id) AS file_id FROM stored_files GROUP BY 1)
SELECT listing_id AS id, concat_ws(': ', identifier, trim(regexp_replace(abstract, '[\s\x0B\x85\p{Z}]+', ' ', 'g'))) AS title, download_url AS url,
  concat_ws(', ', organization, left(published, 4)) AS tags, extracted_text AS text
FROM web_listing l
JOIN stored s ON s.p = lower('nl/' || left(published, 4) || '/' || substr(published, 6, 2) || '/' || listing_id || '.' || regexp_extract(download_url, '([^.]*)$', 1))
JOIN (SELECT DISTINCT file_id, extracted_text FROM stored_files) USING (file_id)
WHERE extracted_text IS NOT NULL
"""
