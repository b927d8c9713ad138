"""Attachment work lists, measuring and archive bundles: staged attachment lists meet stored files.

Attachment entries are matched to stored files by storage path, compared
case-insensitively. Stored files are first reduced to one row per
lower-cased path (the newest), so the match is an equi-join on a unique key.
"""

from __future__ import annotations

import os
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.operators import records, staged

KEYS = staged.KEYS


def stored_by_path(files: DataFrame) -> DataFrame:
    """One stored file per lower-cased path: the most recently modified (ties by file id)."""
    keyed = files.select(F.lower(F.col("path")).alias("_lpath"), "file_id", "path", "byte_size", "sha1", "modified_at", "media_report")
    return records.latest_version(keyed, ["_lpath"], ["modified_at", "file_id"])


def file_entries(latest_bc: DataFrame) -> DataFrame:
    """Entries of the ``files`` list of each record with their storage path."""
    paths = staged.attachment_storage_paths(latest_bc, lists=("files",))
    return paths.select(*KEYS, "pos", "path", "entry")


def pending_attachments(latest_bc: DataFrame, files: DataFrame) -> DataFrame:
    """Work list: files entries with no stored file (``missing``), or stored but unmeasured or not scan-tested."""
    entries = file_entries(latest_bc).withColumn("_lpath", F.lower(F.col("path")))
    stored = stored_by_path(files).select("_lpath", F.lit(True).alias("_stored"))
    joined = entries.join(stored, "_lpath", "left")
    kind = F.when(F.col("_stored").isNull(), F.lit("missing")).when(
        F.col("entry.byte_size").isNull() | F.col("entry.scan").isNull(), F.lit("unmeasured")
    )
    return joined.select(*KEYS, "path", kind.alias("kind")).where(F.col("kind").isNotNull())


# Pages of a stored file, from its report's "Pages:" line.
def _report_pages() -> F.Column:
    r = F.col("media_report")
    return F.when(r.rlike(r"Pages:\s*\d+"), F.regexp_extract(r, r"Pages:\s*(\d+)", 1).try_cast("long"))


def measured_entries(latest_bc: DataFrame, files: DataFrame) -> DataFrame:
    """Each files entry with its stored file (if any): stored size and report pages."""
    entries = file_entries(latest_bc).withColumn("_lpath", F.lower(F.col("path")))
    stored = stored_by_path(files).select(
        "_lpath",
        F.col("file_id").alias("stored_file_id"),
        F.col("byte_size").alias("stored_byte_size"),
        _report_pages().alias("stored_pages"),
    )
    return entries.join(stored, "_lpath", "left").drop("_lpath")


def measure_bc_attachments(latest_bc: DataFrame, files: DataFrame) -> DataFrame:
    """Per record: files entries, how many are stored, and the stored size and pages of released files.

    The per-entry rows are reduced by a grouped sum on the record key, with
    partial aggregation before the shuffle; records without files keep zeros
    through a left join from the records themselves.
    """
    m = measured_entries(latest_bc, files)
    released = staged.title_matches(F.col("entry"), staged.DISCLOSED_TITLE)
    stored = F.col("stored_file_id").isNotNull()
    per_record = m.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(stored).alias("stored"),
        F.coalesce(F.sum(F.when(released & stored, F.col("stored_byte_size"))), F.lit(0)).cast("long").alias("byte_size"),
        F.coalesce(F.sum(F.when(released & stored, F.col("stored_pages"))), F.lit(0)).cast("long").alias("number_of_pages"),
    )
    recs = latest_bc.select(*KEYS)
    out = recs.join(per_record, list(KEYS), "left")
    return out.select(
        *KEYS,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("files", "stored", "byte_size", "number_of_pages")],
    )


def write_back_measures(latest_bc: DataFrame, files: DataFrame, as_of: str, stage_offset: int) -> DataFrame:
    """New staged versions of the BC records that gained a measurement, with their page totals.

    Entries that already carry a size or page count keep it; entries with a
    stored file get its size and report pages. Only records with at least one
    newly measured entry get a new version, so a rerun after a restart (whose
    latest versions already hold the measures) writes nothing. The record's
    ``number_of_pages`` becomes the page total of its released files. New
    versions are stamped ``as_of`` with stage ids ``stage_offset + stage_id``
    and can be appended to the staged table (the latest version then wins).
    """
    m = measured_entries(latest_bc, files)
    fresh = (F.col("entry.byte_size").isNull() & F.col("stored_byte_size").isNotNull()) | (
        F.col("entry.number_of_pages").isNull() & F.col("stored_pages").isNotNull()
    )
    measured = m.select(
        *KEYS,
        "pos",
        fresh.alias("_fresh"),
        F.struct(
            F.col("entry.title").alias("title"),
            F.col("entry.url").alias("url"),
            F.col("entry.size_text").alias("size_text"),
            F.col("entry.media_type").alias("media_type"),
            F.coalesce(F.col("entry.byte_size"), F.col("stored_byte_size")).alias("byte_size"),
            F.coalesce(F.col("entry.number_of_pages"), F.col("stored_pages")).alias("number_of_pages"),
            F.col("entry.number_of_rows").alias("number_of_rows"),
            F.col("entry.duration").alias("duration"),
            F.col("entry.scan").alias("scan"),
        ).alias("entry"),
    )
    # rebuild each record's list in order; a group is the entries of one record
    rebuilt = (
        measured.groupBy(*KEYS)
        .agg(F.array_sort(F.collect_list(F.struct("pos", "entry"))).alias("_e"), F.max(F.col("_fresh").cast("int")).alias("_fresh"))
        .where(F.col("_fresh") == 1)
        .select(*KEYS, F.transform("_e", lambda x: x.getField("entry")).alias("_files"))
    )
    out = latest_bc.join(rebuilt, list(KEYS)).withColumn("files", F.col("_files")).drop("_files")
    return out.withColumns(
        {
            "number_of_pages": staged.disclosed_total("number_of_pages", F.lit(0).cast("bigint")),
            "scraped_at": F.lit(as_of).cast("timestamp"),
            "stage_id": F.col("stage_id") + F.lit(stage_offset),
        }
    ).select(*latest_bc.columns)


def bundle_manifest(files: DataFrame, existing: DataFrame | None = None, year_depth: int = 2) -> DataFrame:
    """One row per (bundle, file): every ancestor folder deeper than ``source/YYYY``.

    ``entry`` is the file's path relative to the bundle folder's parent. Bundles
    listed in ``existing`` (a ``bundle`` column) are skipped.
    """
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    depths = F.when(n >= year_depth + 2, F.sequence(F.lit(year_depth + 1), n - 1)).otherwise(F.array().cast("array<int>"))
    exploded = files.select("file_id", "path", parts.alias("_parts"), F.explode(depths).alias("_k"))
    manifest = exploded.select(
        F.array_join(F.slice("_parts", F.lit(1), F.col("_k")), "/").alias("bundle"),
        "file_id",
        "path",
        F.array_join(F.slice("_parts", F.col("_k"), F.size("_parts") - F.col("_k") + 1), "/").alias("entry"),
    )
    if existing is not None:
        if "missing" in existing.columns:  # as ``write_bundles`` returns them: incomplete archives are written again
            existing = existing.where(F.size("missing") == 0)
        manifest = manifest.join(existing.select("bundle").distinct(), "bundle", "left_anti")
    return manifest


def _zip_writer(files_root: str, out_dir: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, archive, written, missing = None, None, [], []

        def close():
            if archive is not None:
                archive.close()
                if not missing:
                    os.replace(current[1], current[2])
                written.append((current[0], missing))

        for pdf in batches:
            for bundle, path, entry in zip(pdf["bundle"], pdf["path"], pdf["entry"]):
                if current is None or bundle != current[0]:
                    close()
                    target = os.path.join(out_dir, quote(bundle, safe="") + ".zip")
                    tmp = target + ".partial"
                    current = (bundle, tmp, target)
                    missing = []
                    archive = zipfile.ZipFile(tmp, "w", zipfile.ZIP_STORED)
                src = os.path.join(files_root, path)
                if os.path.exists(src):
                    archive.write(src, entry)
                else:
                    missing.append(path)
        close()
        yield pd.DataFrame(written, columns=["bundle", "missing"])

    return write


def write_bundles(manifest: DataFrame, files_root: str, out_dir: str) -> DataFrame:
    """Write one ZIP archive per bundle on the executors; returns each bundle with its ``missing`` files.

    Rows are partitioned by bundle and sorted by entry, so each task streams
    its bundles' files into archives one at a time; an archive appears under
    its final name only once complete, so a rerun (after an anti-join with the
    bundles written) skips finished bundles. An archive that lacks a file keeps
    its temporary name and is written again by the next run.
    """
    ordered = manifest.repartition("bundle").sortWithinPartitions("bundle", "entry")
    return ordered.select("bundle", "path", "entry").mapInPandas(_zip_writer(files_root, out_dir), "bundle string, missing array<string>")
