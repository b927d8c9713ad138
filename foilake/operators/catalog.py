"""Data-catalogue search results: which stored datasets come from Canadian sources, and their titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source keys that are neither Canadian nor worth reporting.
IGNORED_SOURCE_KEYS = [
    "Cybertech_Systems_&_Software",
    "Jersey_City_Community",
    "North_American_Cartographic_Information_Society",
    "OpenDataDC",
    "Sunlight_Labs",
    "ThinkData_Works",
]

RESULTS_SCHEMA = "struct<data_sets:array<struct<source:struct<key:string,url:string>,data_set_metas:array<struct<title:string>>>>>"

TITLE_WIDTH = 60


def _datasets(results: DataFrame, body: str) -> DataFrame:
    parsed = results.select(F.from_json(F.col(body), RESULTS_SCHEMA).alias("_r"))
    return parsed.select(F.explode_outer("_r.data_sets").alias("d")).where(F.col("d").isNotNull())


def catalog_titles(results: DataFrame, body: str = "body", width: int = TITLE_WIDTH) -> DataFrame:
    """``source_url, title`` for every dataset title of a source whose key starts with the word CA.

    Titles are cut or padded with spaces to ``width`` characters. The result is
    ordered by source URL (a distributed sort), which groups each source's
    titles without gathering them into one row. A dataset without titles has none.
    """
    ds = _datasets(results, body).where(F.col("d.source.key").rlike(r"\ACA\b"))
    titles = ds.select(F.col("d.source.url").alias("source_url"), F.explode("d.data_set_metas").alias("m"))
    out = titles.select("source_url", F.rpad(F.substring(F.coalesce(F.col("m.title"), F.lit("")), 1, width), width, " ").alias("title"))
    return out.orderBy("source_url")


def other_source_keys(results: DataFrame, body: str = "body", ignore: Sequence[str] = IGNORED_SOURCE_KEYS) -> DataFrame:
    """Distinct non-Canadian source keys that are neither US keys nor on the ignore list."""
    ds = _datasets(results, body)
    key = F.col("d.source.key")
    ignored = r"\AUS(?:[_-]|\z)|\A(?:" + "|".join(ignore) + r")\z"
    return ds.where(~key.rlike(r"\ACA\b") & ~key.rlike(ignored)).select(key.alias("key")).distinct()
