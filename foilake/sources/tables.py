"""Readers for the landed tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the scan, so callers
just select and filter what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "request_rows",
    "web_listing",
    "staged_responses",
    "stored_files",
    "web_pages",
    "org_codes",
    "organizations",
    "catalog_results",
    "site_pages",
    "landed_files",
    "missing_contacts",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy handles on every table of one folder: ``Tables(spark, d).request_rows``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over all cores, for steps with much work on each row.

    Only a table whose files give fewer partitions than there are cores, so a
    small one, is shuffled for that.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
