"""Reconciliation jobs: one province's CSV feed against its web listing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.operators import contract, harmonize, presets, reconcile, records
from foilake.plans.files import measured_nl_listing
from foilake.sources import versions
from foilake.sources.tables import read_table


@dataclass
class Reconciliation:
    csv: DataFrame
    web: DataFrame
    dropped: DataFrame
    pairs: DataFrame

    def merged(self) -> DataFrame:
        return reconcile.merge_reconciled(self.pairs, self.csv, self.web)

    def unmatched_csv(self) -> DataFrame:
        return reconcile.csv_only(self.pairs, self.csv)

    def unmatched_web(self) -> DataFrame:
        return reconcile.web_only(self.pairs, self.web)


def nl_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NL feed as published: templated, classified, valid, numbered in publication order."""
    raw = read_table(spark, tables_dir, "request_rows").where(F.col("feed") == "nl")
    recs, _ = presets.normalize_nl(raw)
    recs = recs.withColumn("record_id", F.col("row_id").cast("string"))
    checked = harmonize.classify_decisions(recs).withColumn("errors", contract.validation_errors())
    valid = versions.materialize(checked, "nl_records").where(F.size("errors") == 0).drop("errors")
    ranked = records.global_rank(valid, [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_last() for c, d in harmonize.CANONICAL_ORDER], "csv_order")
    return ranked.withColumn("csv_key", F.col("row_id").cast("string"))


def reconciliation(spark: SparkSession, tables_dir: str, faults: reconcile.KnownFaults = reconcile.KnownFaults()) -> Reconciliation:
    """Both sides and their matched pairs; sizes and pages measured from stored files replace the published ones."""
    measured = measured_nl_listing(spark, tables_dir)
    listing = measured.withColumns({c: F.coalesce(f"file.{c}", c) for c in ("byte_size", "number_of_pages")}).drop("file")
    csv = reconcile.csv_side(nl_csv_records(spark, tables_dir), faults.csv_abstracts, faults.organizations)
    web, dropped = reconcile.web_side(listing, faults.repeated_listing_ids, faults.web_abstracts, faults.organizations)
    web = web.withColumn("web_key", F.concat_ws("#", F.col("listing_id").cast("string"), F.col("pos").cast("string")))
    csv = versions.materialize(csv, "nl_csv")
    web = versions.materialize(web, "nl_web")
    pairs = versions.materialize(reconcile.match_one_to_one(csv, web, faults.wrong_abstracts), "nl_pairs")
    return Reconciliation(csv, web, dropped, pairs)


def match_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs of NL CSV rows and web listing rows, with both identifiers."""
    r = reconciliation(spark, tables_dir)
    return r.pairs.join(r.csv.select("csv_key", "row_id", F.col("identifier").alias("csv_identifier")), "csv_key").join(
        r.web.select("web_key", "listing_id", F.col("identifier").alias("web_identifier")), "web_key"
    ).select("row_id", "listing_id", "csv_identifier", "web_identifier")


def merge_reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs merged into one record each, with a disclosure document."""
    return reconciliation(spark, tables_dir).merged().drop("csv_key", "web_key")


def append_unreconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched, CSV-only and web-only NL records in the same fifteen fields."""
    r = reconciliation(spark, tables_dir)
    return reconcile.append_unreconciled(r.merged(), r.unmatched_csv(), r.unmatched_web(), V.DIVISION_IDS["nl"])


def diff_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched CSV rows against the still-unused web rows of their block."""
    r = reconciliation(spark, tables_dir)
    return reconcile.diff_near_misses(r.pairs, r.csv, r.web)


def _as_of(spark: SparkSession, tables_dir: str) -> str:
    """The reporting date: the day of the latest listing scrape (one scalar aggregate)."""
    row = read_table(spark, tables_dir, "web_listing").agg(F.date_format(F.max("scraped_at"), "yyyy-MM-dd").alias("d")).first()
    return row["d"] if row and row["d"] else "1970-01-01"


def reconciliation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates, web-only (recent and old) and CSV-only counts, as of the latest listing scrape."""
    r = reconciliation(spark, tables_dir)
    return reconcile.reconciliation_stats(r.dropped, r.unmatched_csv(), r.unmatched_web(), _as_of(spark, tables_dir))


def reconcile_nl_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole reconciliation: the reconciled NL record set in publication order.

    The near misses and counts of the same run come from ``diff_near_misses``
    and ``reconciliation_stats``.
    """
    r = reconciliation(spark, tables_dir)
    combined = reconcile.append_unreconciled(r.merged(), r.unmatched_csv(), r.unmatched_web(), V.DIVISION_IDS["nl"])
    order = [F.col(c).asc_nulls_last() for c in ("date", "identifier", "position", "organization", "decision")]
    order += [F.col("number_of_pages").desc_nulls_last(), F.col("abstract").asc_nulls_last(), F.col("id").asc_nulls_last(), F.col("origin").asc_nulls_last()]
    return records.global_rank(combined, order, "rank")
