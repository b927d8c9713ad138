"""Jobs over stored answers of data-catalogue searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilake.operators import catalog
from foilake.sources.tables import read_table


def group_catalog_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of every dataset of a Canadian source, by source URL."""
    return catalog.catalog_titles(read_table(spark, tables_dir, "catalog_results"))
