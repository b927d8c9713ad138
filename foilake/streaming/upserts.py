"""Structured Streaming form of the staged-record upsert.

Versions of scraped records arrive as a stream of Parquet files. A streaming
aggregation keyed by ``(division_id, id)`` keeps, per key, the winning version
(greatest ``scraped_at``, ties by ``stage_id``), the first and last times and
the version count. The state holds one row per key, so no watermark is needed
to bound it by time, and a version arriving late with an older time can never
replace a newer one, however late it comes.

Each micro-batch emits the full current row of every key it changed (update
mode); ``foreachBatch`` appends just those rows, tagged with the batch id, as
version ``batch_id + 1`` of an increments table, so a batch writes in
proportion to its changes, never the whole table. The current table is the
newest row per key across the committed increments (``read_current``, a
``max_by`` aggregate with map-side combine). A batch replayed after a failure
writes the same rows again under the same batch id, which the newest-row rule
absorbs, so the table is exactly-once. The query's checkpoint holds the source
offsets and the aggregation state, so a stopped stream resumes where it left
off.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.operators import records
from foilake.sources import versions
from foilake.sources.tables import table_path

KEYS = ("division_id", "id")
FIELDS = ("identifier", "abstract", "date", "decision")
OUTPUT = (*KEYS, *FIELDS, "first_scraped_at", "last_scraped_at", "versions")


def current_records(versions_stream: DataFrame) -> DataFrame:
    """The keyed aggregation: latest fields, first and last version times, version count."""
    winner = F.max_by(F.struct(*[F.col(f) for f in FIELDS]), F.struct(F.col("scraped_at"), F.col("stage_id")))
    agg = versions_stream.groupBy(*KEYS).agg(
        winner.alias("_w"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(*KEYS, *[F.col("_w").getField(f).alias(f) for f in FIELDS], "first_scraped_at", "last_scraped_at", "versions")


def merge_batch(table_root: str):
    """A ``foreachBatch`` function that appends the changed keys' rows as one increment."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch.select(*OUTPUT).withColumn("_batch", F.lit(batch_id).cast("long")), table_root, batch_id + 1)

    return merge


# Label of the version folders that hold a compacted copy of the current table.
COMPACTED = "compacted"


def _increments(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The committed increments from the newest compaction on."""
    return versions.read_committed(spark, table_root, since=versions.latest_labelled_version(spark, table_root, COMPACTED))


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current table: per key, the row of the latest batch among the committed increments; None before any."""
    increments = _increments(spark, table_root)
    if increments is None:
        return None
    return records.latest_version(increments, KEYS, ["_batch"], keep=[c for c in OUTPUT if c not in KEYS])


def compact_increments(spark: SparkSession, table_root: str) -> str | None:
    """Write the current table as one increment so that later reads start from it; returns its folder.

    The copy keeps each key's batch id and takes the number of the newest
    committed increment, so batches written afterwards (higher numbers) are
    still read on top of it. It may run while the stream runs; a rerun only
    adds an equal copy.
    """
    increments = _increments(spark, table_root)
    if increments is None:
        return None
    number = versions.latest_version_number(spark, table_root)
    current = records.latest_version(increments, KEYS, ["_batch"], keep=[*[c for c in OUTPUT if c not in KEYS], "_batch"])
    return versions.write_version(current, table_root, number, label=COMPACTED)


def _stream_source(spark: SparkSession, source: str, schema, max_files_per_trigger: int) -> DataFrame:
    """A file stream over ``source``: a folder of Parquet files, or one Parquet file (via its folder)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def run_upsert_stream(spark: SparkSession, source: str, schema, work: str, max_files_per_trigger: int = 256) -> DataFrame:
    """Run the stream over everything available now, then return the current table."""
    stream = _stream_source(spark, source, schema, max_files_per_trigger)
    table_root = f"{work}/table"
    query = (
        current_records(stream.select(*KEYS, *FIELDS, "scraped_at", "stage_id"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(merge_batch(table_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = read_current(spark, table_root)
    if latest is None:
        return spark.createDataFrame([], current_records(spark.read.schema(schema).parquet(source).limit(0)).schema)
    return latest


def stream_staged_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current staged records kept up to date by a stream over the staged versions.

    Durable state (checkpoint and table) lives under the session's checkpoint
    directory, in a folder named after the source path.
    """
    source = table_path(tables_dir, "staged_responses")
    schema = spark.read.parquet(source).schema
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    work = f"{versions.work_dir(spark)}/stream_staged_upserts/{tag}"
    return run_upsert_stream(spark, source, schema, work)
