"""The loading job: landed CSV files of all feeds, each in its own encoding, with every malformed record reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.operators.issues import issues, row_key
from foilake.sources.csv_records import Sources, load_csv

#: The columns of a request log that later steps read first.
TEXT_COLUMNS = ("request_number", "organization", "summary", "outcome")


def load_csv_feeds(spark: SparkSession, feeds: Sources, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """``feed, path, record_no, malformed, text`` and the ``columns`` of every record of all feeds.

    ``feeds`` maps a feed's name to its files and their encoding. Malformed
    records are kept, without cells; ``malformed_record_issues`` reports them.
    """
    return load_csv(spark, feeds, columns).withColumnRenamed("source", "feed")


def malformed_record_issues(records: DataFrame) -> DataFrame:
    """An issue for each malformed record: its file, its number there and its text."""
    return issues(records.where("malformed"), F.col("feed"), row_key("path", "record_no"), "malformed_record", observed=F.col("text"))
