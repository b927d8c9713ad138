"""Versioned Parquet tables: each write is a new numbered folder, readers take the newest complete one.

``root/v=000001-<token>``, ``root/v=000002-<token>``, ... Spark marks a
finished write with a ``_SUCCESS`` file, so a write interrupted by a lost
driver leaves a folder without the marker, which readers skip. Every write goes
to a folder of its own (the token is unique), so nothing is ever overwritten or
deleted: a job that rewrites a table never touches the path it reads from, and
a step replayed with the same version number simply adds an equal copy.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _version_dirs(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(version, path, complete) for every version folder under ``root``."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            number = int(name[2:].split("-", 1)[0])
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            out.append((number, status.getPath().toString(), bool(fs.exists(marker))))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, ascending."""
    return sorted({n for n, _, done in _version_dirs(spark, root) if done})


def committed_path(spark: SparkSession, root: str, version: int) -> str | None:
    """A complete folder of ``version``, or None."""
    paths = [p for n, p, done in _version_dirs(spark, root) if done and n == version]
    return paths[0] if paths else None


def latest_version_number(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    path = committed_path(spark, root, version)
    return None if path is None else spark.read.parquet(path)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of the table, or None when there is none."""
    v = latest_version_number(spark, root)
    return None if v is None else read_version(spark, root, v)


def read_committed(spark: SparkSession, root: str, since: int | None = None) -> DataFrame | None:
    """Every complete version under ``root`` (from version ``since`` on, when given) stacked.

    For tables whose versions are increments; None when there is none.
    """
    paths = [p for n, p, done in _version_dirs(spark, root) if done and (since is None or n >= since)]
    return spark.read.parquet(*paths) if paths else None


def latest_labelled_version(spark: SparkSession, root: str, label: str) -> int | None:
    """Number of the newest complete version written with ``label``, or None."""
    found = [n for n, p, done in _version_dirs(spark, root) if done and _tag(label) in p.rsplit("/", 1)[-1]]
    return max(found) if found else None


def next_version_number(spark: SparkSession, root: str) -> int:
    """One more than any version folder present, complete or not."""
    dirs = _version_dirs(spark, root)
    return (max(n for n, _, _ in dirs) + 1) if dirs else 1


def _tag(label: str) -> str:
    """What identifies a label in a folder name; labels that differ in any character have different tags."""
    return f"-{hashlib.sha256(label.encode()).hexdigest()[:16]}-"


def _token(label: str | None) -> str:
    """A folder-safe unique suffix; a given label is kept readable in front of it."""
    unique = uuid.uuid4().hex[:12]
    return unique if label is None else f"{re.sub(r'[^A-Za-z0-9_]', '_', label)}{_tag(label)}{unique}"


def committed_with_label(spark: SparkSession, root: str, label: str) -> str | None:
    """The complete version folder written with ``label``, or None."""
    found = [p for _, p, done in _version_dirs(spark, root) if done and _tag(label) in p.rsplit("/", 1)[-1]]
    return found[0] if found else None


def write_version(
    df: DataFrame, root: str, version: int, partition_by: list[str] | None = None, fmt: str = "parquet", label: str | None = None
) -> str:
    """Write ``df`` as ``version`` into a new folder of its own (named with ``label`` when given) and return the folder."""
    path = f"{root.rstrip('/')}/v={version:06d}-{_token(label)}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def work_dir(spark: SparkSession) -> str:
    """The shared folder for durable intermediate state.

    The cluster's checkpoint directory (``SparkContext`` checkpoint dir or
    ``spark.checkpoint.dir``) when set, else a ``foilake_work`` folder under the
    session's warehouse directory; both are settings read from the session.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/foilake_work"
    return d.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the work directory and return a frame reading it.

    Later steps that read the result several times (ranking, publishing,
    audits) then scan files instead of recomputing the whole lineage, and a lost
    executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
