"""Whole jobs lose no record: counts, keys and ranks against their inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foilake.plans import harmonize, scrape
from foilake.sources.tables import read_table
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def large_dir():
    return tables_dir("sf0.1")


def test_every_valid_record_is_ranked_once(spark, large_dir):
    out = harmonize.harmonize_request_feeds(spark, large_dir)
    valid = harmonize.validate_records(spark, large_dir)
    valid = valid.where("valid") if "valid" in valid.columns else valid.where(F.size("errors") == 0)
    assert out.count() == valid.count()
    rank = next(c for c in out.columns if c == "rank" or c.endswith("_rank") or c == "publication_order")
    wrong = out.groupBy("division_id").agg(F.count("*").alias("n"), F.countDistinct(rank).alias("d"), F.min(rank).alias("a"), F.max(rank).alias("b"))
    assert wrong.where("d <> n or a <> 1 or b <> n").count() == 0


def test_one_scraped_version_for_each_detail_page(spark, large_dir):
    versions = scrape.scraped_versions(read_table(spark, large_dir, "web_pages"))
    assert versions.count() == versions.select("stage_id").distinct().count()
