"""Readers for landed files: headed CSV feeds, published summaries and stored attachments.

Feeds arrive as CSV files whose headers differ between sources and years.
``scan_csv`` reads one header layout as all-string columns with its lineage;
``stack_sources`` stacks layouts by column name. Spark's CSV reader aligns
several files by position, so files with different headers are read
separately and stacked by name.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"

# Federal feed headers and the names the federal template reads.
FEDERAL_HEADERS = {
    "year": "year",
    "month": "month",
    "request_number": "identifier",
    "summary_en": "abstract_en",
    "summary_fr": "abstract_fr",
    "disposition": "decision",
    "pages": "number_of_pages",
    "owner_org": "organization_id",
    "owner_org_title": "organization",
}


# Windows-1252 is ISO-8859-1 but for these signs, which stand where that has control characters.
_WINDOWS_SIGNS = {chr(b): bytes([b]).decode("windows-1252", "ignore") for b in range(0x80, 0xA0)}


def from_windows(c: Column | str) -> Column:
    """Windows-1252 text that was read as ISO-8859-1."""
    signs = {latin: sign for latin, sign in _WINDOWS_SIGNS.items() if sign}
    return F.translate(c, "".join(signs), "".join(signs.values()))


def scan_csv(spark: SparkSession, paths: str | Sequence[str], encoding: str = "UTF-8", multiline: bool = True) -> DataFrame:
    """Headed CSV as strings, with ``file_name`` and the text of malformed records in ``_corrupt_record``.

    A record is malformed when it has more or fewer cells than the header. Spark
    refuses queries that read no other column than ``_corrupt_record``.
    Quoted newlines are allowed (``multiLine``), quotes escape quotes, and empty
    cells are null. ``encoding`` is one that Spark reads, or ``windows-1252``.
    """
    windows = encoding.lower() == "windows-1252"
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("encoding", "ISO-8859-1" if windows else encoding)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("inferSchema", False)
    )
    paths = list(paths) if not isinstance(paths, str) else paths
    header = reader.csv(paths).schema
    df = reader.schema(StructType([*header, StructField(CORRUPT, StringType())])).csv(paths)
    if windows:
        df = df.withColumns({c: from_windows(c) for c in df.columns})
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def rename_headers(df: DataFrame, aliases: Mapping[str, str] = FEDERAL_HEADERS) -> DataFrame:
    """Rename the known headers and pass the others through."""
    return df.withColumnsRenamed({k: v for k, v in aliases.items() if k in df.columns})


def stack_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column a frame lacks is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def select_sources(manifest: DataFrame, criteria: Mapping[str, object]) -> DataFrame:
    """Rows of a source manifest meeting every criterion; a list value means membership."""
    cond = F.lit(True)
    for column, value in criteria.items():
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(column).isin(list(value))
        else:
            cond = cond & F.col(column).eqNullSafe(F.lit(value))
    return manifest.where(cond)


def scan_summaries(spark: SparkSession, path: str, schema) -> DataFrame:
    """Published JSON Lines summaries, with ``source`` taken from the ``source=`` folder."""
    return spark.read.schema(schema).json(path).withColumn(
        "source", F.regexp_extract(F.col("_metadata.file_path"), r"source=([^/]+)", 1)
    )


def _empty_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Zero-length files under ``root`` whose name matches ``glob``, from a metadata-only listing."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if status.getLen() == 0 and fnmatch.fnmatchcase(name, glob) and not name.startswith((".", "_")):
            found.append((status.getPath().toString(), int(status.getModificationTime())))
    rows = spark.createDataFrame(found, "path string, _mtime long")
    return rows.select(
        "path",
        F.lit(0).cast("long").alias("length"),
        F.timestamp_millis(F.col("_mtime")).alias("modificationTime"),
        F.lit(b"").cast("binary").alias("content"),
    )


def scan_attachments(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Stored files under ``root`` (recursively): path relative to root, size, SHA-1, time and bytes.

    Each file is one row, so parallelism comes from the number of files; a
    single value cannot exceed 2 GB. Spark's file sources produce no rows for
    zero-length files, so those come from a listing of file metadata (no
    content is read) and are stacked on.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root)
    files = files.select("path", "length", "modificationTime", "content").unionByName(_empty_files(spark, root, glob))
    base = root.split("://", 1)[-1].rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"\A.*?\Q" + base + r"\E/", "")
    return files.select(
        rel.alias("path"),
        F.col("length").alias("byte_size"),
        F.sha1("content").alias("sha1"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
