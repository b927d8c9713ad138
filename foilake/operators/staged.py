"""Operators over staged scraper records (one row per stored version of a record).

A staged record is keyed by ``(division_id, id)`` and versioned by
``scraped_at`` (ties broken by the unique ``stage_id``). BC records carry three
attachment lists (letters, notes, files); one city carries nested documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.urls import escape_url
from foilake.operators import records

KEYS = ("division_id", "id")
VERSION_ORDER = ("scraped_at", "stage_id")
ATTACHMENT_LISTS = ("letters", "notes", "files")
LIST_TYPES = {"letters": "letter", "notes": "note", "files": "disclosure"}

# An attachment title naming the released records: "records", or "package"
# with the letters k and a in either order ("pacakge").
DISCLOSED_TITLE = r"records|pac[ka][ka]ge"
# Titles of covering material: letters, emails and notes.
COVER_TITLE = r"letter|email|note"


def latest(staged: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The latest version of each record, with the ``keep`` columns (default: all)."""
    return records.latest_version(staged, KEYS, VERSION_ORDER, keep)


def is_bc(division: Column | str = "division_id") -> Column:
    c = F.col(division) if isinstance(division, str) else division
    return c.endswith(V.BC_DIVISION_SUFFIX)


def all_attachments(lists: Sequence[str] = ATTACHMENT_LISTS) -> Column:
    """Every entry of the attachment lists, in list order; null lists count as empty."""
    return F.concat(*[F.coalesce(F.col(n), F.array()) for n in lists])


def title_matches(entry: Column, pattern: str) -> Column:
    return F.coalesce(F.lower(entry.getField("title")).rlike(pattern), F.lit(False))


def disclosed_total(field: str, zero: Column) -> Column:
    """Sum of ``field`` over a record's released package and records files (nulls count as ``zero``)."""
    chosen = F.filter(all_attachments(), lambda e: title_matches(e, DISCLOSED_TITLE))
    return F.aggregate(chosen, zero, lambda acc, e: acc + F.coalesce(e.getField(field), zero))


def total_disclosed_files(latest_bc: DataFrame) -> DataFrame:
    """Per record, the measured size and length of released package and records files.

    Summed over every attachment list with array higher-order functions, so the
    work stays row-local; ``unrecognized`` counts entries that are neither
    released records nor covering letters, emails or notes.
    """
    entries = all_attachments()
    total = disclosed_total

    unrecognized = F.size(
        F.filter(entries, lambda e: ~title_matches(e, DISCLOSED_TITLE) & ~title_matches(e, COVER_TITLE))
    )
    return latest_bc.select(
        *KEYS,
        total("byte_size", F.lit(0).cast("bigint")).alias("byte_size"),
        total("number_of_pages", F.lit(0).cast("bigint")).alias("number_of_pages"),
        total("number_of_rows", F.lit(0).cast("bigint")).alias("number_of_rows"),
        total("duration", F.lit(0.0).cast("double")).alias("duration"),
        unrecognized.cast("bigint").alias("unrecognized"),
    )


def total_documents(latest_records: DataFrame) -> DataFrame:
    """Per record with nested documents: document count and summed bytes and pages."""
    docs = F.col("documents")

    def total(field: str) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(docs, zero, lambda acc, d: acc + F.coalesce(d.getField(field), zero))

    return latest_records.where(docs.isNotNull()).select(
        *KEYS,
        F.size(docs).cast("int").alias("documents"),
        total("byte_size").alias("byte_size"),
        total("number_of_pages").alias("number_of_pages"),
    )


def attachment_entries(latest_bc: DataFrame, lists: Sequence[str] = ATTACHMENT_LISTS, carry: Sequence[str] = ()) -> DataFrame:
    """One row per attachment: ``list`` name, 0-based ``pos``, the entry's fields and the ``carry`` record columns."""
    def tag(name: str):
        return lambda e, i: F.struct(F.lit(name).alias("list"), i.alias("pos"), e.alias("entry"))

    tagged = F.concat(*[F.transform(F.coalesce(F.col(n), F.array()), tag(n)) for n in lists])
    exploded = latest_bc.select(*KEYS, "date", *carry, F.explode(tagged).alias("_a"))
    return exploded.select(
        *KEYS, "date", *carry, F.col("_a.list").alias("list"), F.col("_a.pos").cast("int").alias("pos"), F.col("_a.entry").alias("entry")
    )


def storage_path(division_prefix: str, date: Column, record_id: Column, title: Column, url: Column) -> Column:
    """``<prefix>/YYYY/MM/<id>/<title>.<extension of url>``, with YYYY-MM from the record's date."""
    return F.concat(
        F.lit(division_prefix + "/"),
        F.substring(date, 1, 4),
        F.lit("/"),
        F.substring(date, 6, 2),
        F.lit("/"),
        record_id,
        F.lit("/"),
        title,
        F.lit("."),
        F.substring_index(url, ".", -1),
    )


def attachment_storage_paths(latest_bc: DataFrame, lists: Sequence[str] = ATTACHMENT_LISTS, carry: Sequence[str] = ()) -> DataFrame:
    """One row per BC attachment with the storage key of its file (and the ``carry`` record columns)."""
    entries = attachment_entries(latest_bc, lists, carry)
    path = storage_path("bc", F.col("date"), F.col("id"), F.col("entry.title"), F.col("entry.url"))
    return entries.select(*KEYS, *carry, "list", "pos", path.alias("path"), "entry")


def bc_documents(escape: bool = False) -> Column:
    """BC attachment lists as typed documents: letters, then notes, then files, in list order."""

    def doc(e: Column, kind: str) -> Column:
        url = e.getField("url")
        return F.struct(
            F.lit(kind).alias("type"),
            (escape_url(url) if escape else url).alias("download_url"),
            e.getField("media_type").alias("media_type"),
            e.getField("byte_size").alias("byte_size"),
        )

    def typed(kind: str):
        return lambda e: doc(e, kind)

    return F.concat(*[F.transform(F.coalesce(F.col(n), F.array()), typed(LIST_TYPES[n])) for n in ATTACHMENT_LISTS])


def staged_documents() -> Column:
    """Nested documents as staged, cut to type, download URL, media type and size."""
    return F.transform(
        F.col("documents"),
        lambda d: F.struct(
            d.getField("type").alias("type"),
            d.getField("download_url").alias("download_url"),
            d.getField("media_type").alias("media_type"),
            d.getField("byte_size").alias("byte_size"),
        ),
    )


def normalize_staged(latest_records: DataFrame, escape_urls: bool = False) -> DataFrame:
    """Staged BC, Halifax, Markham and Ottawa records in canonical fields."""
    bc = is_bc()
    return latest_records.select(
        *KEYS,
        "identifier",
        F.when(bc, F.col("id")).alias("alternate_identifier"),
        "position",
        "abstract",
        "organization",
        F.trim(F.lower(F.col("applicant_type"))).alias("applicant_type"),
        "date",
        "decision",
        "number_of_pages",
        "processing_fee",
        F.when(bc, bc_documents(escape_urls)).otherwise(staged_documents()).alias("documents"),
        (F.when(bc, escape_url(F.col("url"))).otherwise(F.col("url")) if escape_urls else F.col("url")).alias("url"),
    )


# Fields of the canonical publication order.
CANONICAL_ORDER_FIELDS = ("date", "identifier", "position", "organization", "decision", "number_of_pages", "abstract")


def sort_canonical(latest_records: DataFrame, group: str = "division_id") -> DataFrame:
    """Rank of each record in the canonical publication order within its division.

    Order: date, identifier, position, organization, decision ascending, pages
    descending, then abstract and id; nulls last in every key.
    """
    order = [
        F.col("date").asc_nulls_last(),
        F.col("identifier").asc_nulls_last(),
        F.col("position").asc_nulls_last(),
        F.col("organization").asc_nulls_last(),
        F.col("decision").asc_nulls_last(),
        F.col("number_of_pages").desc_nulls_last(),
        F.col("abstract").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]
    return records.rank_within(latest_records, group, order, "rank")


UPSERT_FIELDS = ("identifier", "title", "abstract", "organization", "date", "decision", "number_of_pages")


def upsert_versions(incoming: DataFrame, current: DataFrame | None = None, fields: Sequence[str] = UPSERT_FIELDS) -> DataFrame:
    """Merge incoming versions into the current table of records.

    The winning version per key has the greatest ``(scraped_at, stage_id)``, so a
    version that arrives late with an older time never replaces a newer one.
    ``created_at`` and ``updated_at`` are the least and greatest version times
    and ``versions`` counts versions. ``current`` (same output schema plus
    ``_winner_at``) is optional; merging is associative, so batches may arrive
    in any grouping.
    """
    cols = [*KEYS, *fields, "scraped_at", "stage_id"]
    summary = records.version_summary(incoming.select(*cols), KEYS, VERSION_ORDER, "scraped_at")
    fresh = summary.select(
        *KEYS,
        *fields,
        F.col("_first").alias("created_at"),
        F.col("_last").alias("updated_at"),
        F.col("_versions").alias("versions"),
        F.struct(F.col("scraped_at"), F.col("stage_id")).alias("_winner_at"),
    )
    if current is None:
        return fresh
    both = current.select(*fresh.columns).unionByName(fresh)
    merged = both.groupBy(*KEYS).agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), F.col("_winner_at")).alias("_w"),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        F.sum("versions").alias("versions"),
        F.max("_winner_at").alias("_winner_at"),
    )
    return merged.select(*KEYS, *[F.col("_w").getField(f).alias(f) for f in fields], "created_at", "updated_at", "versions", "_winner_at")


def check_organization_prefix(latest_bc: DataFrame, org_codes: DataFrame, jurisdiction: str = "bc") -> DataFrame:
    """Whether each identifier's leading capitals are a known code and the organization one of its titles.

    Output ``division_id, id, code, known, title_ok`` (``title_ok`` null when
    the code is unknown). The code table is a small dimension; the join is an
    equi-join that adaptive execution broadcasts when it is small.
    """
    codes = org_codes.where(F.col("jurisdiction") == jurisdiction).select(
        F.col("code").alias("_code"),
        F.array_union(F.array(F.col("title")), F.coalesce(F.col("alternate_titles"), F.array())).alias("_titles"),
    )
    recs = latest_bc.select(*KEYS, "organization", F.nullif(F.regexp_extract(F.col("identifier"), r"\A[A-Z]+", 0), F.lit("")).alias("code"))
    joined = recs.join(codes, recs["code"] == codes["_code"], "left")
    known = F.col("_code").isNotNull()
    return joined.select(
        *KEYS,
        "code",
        known.alias("known"),
        F.when(known, F.coalesce(F.array_contains(F.col("_titles"), F.col("organization")), F.lit(False))).alias("title_ok"),
    )
