"""Jobs over fetched web pages: listing and detail extraction, footnoted tables, directories, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.operators import pages
from foilake.sources.tables import read_table

# Directory pages read by the contact and title jobs.
COORDINATORS_URL = "https://directory.example.ca/coordinators"
TITLES_URL = "https://directory.example.ca/titles"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_pages")


def _site_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages of the city and federal search sites."""
    return read_table(spark, tables_dir, "site_pages")


def extract_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every fetched BC result-list page."""
    return pages.extract_listing_rows(_pages(spark, tables_dir))


def extract_next_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-page link of every fetched BC result-list page."""
    return pages.extract_next_links(_pages(spark, tables_dir))


def extract_detail_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled values, abstract and attachment lists of every fetched BC detail page."""
    return pages.extract_detail_fields(_pages(spark, tables_dir)).drop("url")


def check_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BC detail pages that miss a required label, with missing and unexpected labels."""
    return pages.check_label_sets(_pages(spark, tables_dir))


def extract_footnoted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the NL completed-request tables with their footnotes as comments."""
    return pages.extract_footnoted_rows(_pages(spark, tables_dir))


def extract_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinator names and emails from the latest fetch of the coordinator directory."""
    return pages.extract_contacts(_pages(spark, tables_dir), COORDINATORS_URL)


def extract_title_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal-title to applied-title aliases from the latest fetch of the title directory."""
    return pages.extract_title_aliases(_pages(spark, tables_dir), TITLES_URL)


def merge_list_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BC listing rows joined to their detail pages, with disagreement flags."""
    p = _pages(spark, tables_dir)
    return pages.merge_list_detail(pages.extract_listing_rows(p), pages.extract_detail_fields(p))


def list_detail_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One issue row per disagreement between a BC listing row and its detail page."""
    p = _pages(spark, tables_dir)
    listing, detail = pages.extract_listing_rows(p), pages.extract_detail_fields(p)
    return pages.list_detail_issues(pages.merge_list_detail(listing, detail), listing, detail)


# Links to stored files: spreadsheets, documents, CSV and PDF, in any case.
FILE_LINK = r"(?i)\.(?:csv|xlsx?|docx?|pdf)(?:[?#]|\z)"


def extract_file_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link to a stored file on the fetched pages, absolute, with the name it is stored under."""
    return pages.extract_links(_pages(spark, tables_dir), FILE_LINK)


def extract_result_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization, request number and form link of each federal search result panel."""
    return pages.extract_result_panels(_site_pages(spark, tables_dir))


def extract_facet_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organization facet of the federal search pages with its contact email."""
    return pages.extract_facet_emails(_site_pages(spark, tables_dir))


def extract_record_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Halifax per-record tables from every fetched page."""
    return pages.extract_record_tables(_site_pages(spark, tables_dir))


def extract_period_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markham and Ottawa activity-report rows with their reporting period and documents."""
    return pages.extract_period_tables(_site_pages(spark, tables_dir))


def sanitize_html_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTML abstracts of staged records reduced to safe tags with href attributes only."""
    staged = read_table(spark, tables_dir, "staged_responses").select("stage_id", "abstract")
    return pages.sanitize_html(staged.where(F.col("abstract").contains("<")), "abstract", "stage_id")
