"""The BC scraping job: fetched listing and detail pages into the staged-record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.operators import city_reports, pages, records, staged
from foilake.plans.files import staged_with_increments
from foilake.sources import versions
from foilake.sources.tables import read_table

ENTRY = "struct<title:string,url:string,size_text:string,media_type:string,byte_size:bigint,number_of_pages:bigint,number_of_rows:bigint,duration:double,scan:boolean>"


def _entries(c: str) -> F.Column:
    return F.transform(
        F.col(c),
        lambda e: F.struct(
            e.getField("title").alias("title"),
            e.getField("url").alias("url"),
            e.getField("size_text").alias("size_text"),
            F.lit(None).cast("string").alias("media_type"),
            F.lit(None).cast("bigint").alias("byte_size"),
            F.lit(None).cast("bigint").alias("number_of_pages"),
            F.lit(None).cast("bigint").alias("number_of_rows"),
            F.lit(None).cast("double").alias("duration"),
            F.lit(None).cast("boolean").alias("scan"),
        ),
    )


def scraped_versions(web_pages: DataFrame) -> DataFrame:
    """New staged versions built from listing rows joined to their detail pages (detail values win)."""
    # a record is listed again on every later fetch of its listing page; its newest row is joined
    fetched = pages.extract_listing_rows(web_pages).join(web_pages.select("page_id", "fetched_at"), "page_id")
    listing = records.latest_version(fetched, ["url"], ["fetched_at", "page_id", "position"]).drop("fetched_at", "page_id", "position")
    detail = pages.extract_detail_fields(web_pages).join(web_pages.select("page_id", "fetched_at"), "page_id")
    d = detail.select(
        F.col("page_id").alias("stage_id"),
        F.col("url").alias("_durl"),
        F.col("applicant_type").alias("_applicant"),
        F.col("organization").alias("_d_org"),
        F.col("processing_fee").alias("_fee"),
        F.col("publication_date").alias("_d_date"),
        F.col("abstract").alias("_d_abs"),
        _entries("letters").alias("letters"),
        _entries("notes").alias("notes"),
        _entries("files").alias("files"),
        F.col("fetched_at").alias("scraped_at"),
    )
    j = listing.join(d, listing["url"] == d["_durl"])
    return j.select(
        "stage_id",
        F.lit(V.DIVISION_IDS["bc"]).alias("division_id"),
        "id",
        "title",
        "identifier",
        F.regexp_extract(F.col("identifier"), r"\A[A-Z]{3}-\d{4}-0*(\d+)\z", 1).try_cast("long").alias("position"),
        F.coalesce(F.col("_d_abs"), F.col("abstract")).alias("abstract"),
        F.coalesce(F.col("_d_org"), F.col("organization")).alias("organization"),
        F.col("_applicant").alias("applicant_type"),
        F.col("_fee").alias("processing_fee"),
        F.coalesce(F.col("_d_date"), F.col("date")).alias("date"),
        F.lit(None).cast("string").alias("decision"),
        "url",
        F.lit(None).cast("bigint").alias("number_of_pages"),
        "letters",
        "notes",
        "files",
        "scraped_at",
    )


def scrape_bc_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped BC records merged into the current staged table (insert or update by jurisdiction and id)."""
    current = staged.upsert_versions(read_table(spark, tables_dir, "staged_responses"))
    incoming = scraped_versions(read_table(spark, tables_dir, "web_pages"))
    return staged.upsert_versions(incoming, current).drop("_winner_at")


def scrape_label_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail pages missing required labels (the scrape's label check)."""
    return pages.check_label_sets(read_table(spark, tables_dir, "web_pages"))


def scrape_city_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged records of Halifax, Markham and Ottawa after an update from their published reports, with documents."""
    table = read_table(spark, tables_dir, "staged_responses")
    cities = F.col("division_id").isin([V.DIVISION_IDS[c] for c in city_reports.CITIES])
    fields = (*staged.UPSERT_FIELDS, "position", "url", "documents")
    found = city_reports.city_versions(read_table(spark, tables_dir, "site_pages"))
    fresh = city_reports.changed_versions(found, staged.latest(table.where(cities))).withColumnRenamed("page_id", "stage_id")
    incoming = fresh.withColumns({c: F.lit(None).cast("string") for c in ("title", "organization")})
    return staged.upsert_versions(incoming, staged.upsert_versions(table.where(cities), fields=fields), fields=fields).drop("_winner_at")


def write_city_versions(spark: SparkSession, tables_dir: str, increments_root: str) -> DataFrame:
    """Append new versions of changed city records as an increment under ``increments_root``, and return them.

    ``staged_with_increments`` reads the table with all increments. Without
    changes since the last run nothing is written.
    """
    current = staged_with_increments(spark, tables_dir, increments_root)
    offset = current.agg(F.coalesce(F.max("stage_id"), F.lit(0))).first()[0]
    found = city_reports.city_versions(read_table(spark, tables_dir, "site_pages"))
    fresh = city_reports.changed_versions(found, staged.latest(current)).withColumn("stage_id", F.col("page_id") + offset)
    rows = versions.materialize(spark.createDataFrame([], current.schema).unionByName(fresh.drop("page_id"), allowMissingColumns=True), "city-versions")
    if not rows.isEmpty():
        versions.write_version(rows, increments_root, versions.next_version_number(spark, increments_root))
    return rows


def city_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cities added to, removed from or reworded in their published reports after the fact."""
    return city_reports.report_changes(read_table(spark, tables_dir, "site_pages"))
