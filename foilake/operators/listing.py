"""Operators over the published web listing of one province's completed requests.

A listing row may name several identifiers (``X/1/2014 and X/2/2014``) and
carry footnote markup. Identifiers are compared by block, the identifier
without its last character, because the web and CSV systems disagree about
the year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.operators.issues import issues

# One ORG/n/YYYY identifier.
IDENTIFIER = r"[A-Z]+/[0-9]+/[0-9]{4}"


def block_of(identifier: Column) -> Column:
    """The identifier without its last character: ``FIN/1/2014`` is in block ``FIN/1/201``."""
    return F.left(identifier, F.length(identifier) - 1)


def explode_identifiers(listing: DataFrame, col: str = "identifier") -> DataFrame:
    """One row per identifier found in the field: ``pos``, ``identifier`` and ``block``, plus the other columns."""
    others = [c for c in listing.columns if c != col]
    found = F.regexp_extract_all(F.col(col), F.lit(IDENTIFIER), 0)
    exploded = listing.select(*others, F.posexplode(found).alias("pos", col))
    return exploded.withColumn("pos", F.col("pos").cast("int")).withColumn("block", block_of(F.col(col)))


def rows_without_identifier(listing: DataFrame, col: str = "identifier") -> DataFrame:
    """An issue per listing row in which no identifier is found."""
    none = listing.where(F.size(F.regexp_extract_all(F.coalesce(F.col(col), F.lit("")), F.lit(IDENTIFIER), 0)) == 0)
    return issues(none, "web_listing", F.col("listing_id"), "no_identifier", col, F.col(col), "ORG/n/YYYY")


CONTENT_COLUMNS = ("identifier", "abstract", "published", "organization", "file_sha1")


def dedupe_by_content(exploded: DataFrame, order: tuple[str, ...] = ("scraped_at", "listing_id")) -> DataFrame:
    """Drop identifier rows that repeat an earlier row's identifier, abstract, date, organization and file.

    A row with no file digest never repeats. For the others, each group of equal
    content keeps its first row in ``order``; the group aggregate is computed
    map-side first, so a group of many copies costs one row per task.
    Returns the kept ``listing_id, identifier, block`` rows (distinct).
    """
    with_file = exploded.where(F.col("file_sha1").isNotNull())
    firsts = with_file.groupBy(*CONTENT_COLUMNS, "block").agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    kept = firsts.select(F.col("_first.listing_id").alias("listing_id"), "identifier", "block")
    unfiled = exploded.where(F.col("file_sha1").isNull()).select("listing_id", "identifier", "block")
    return kept.unionByName(unfiled).distinct()
