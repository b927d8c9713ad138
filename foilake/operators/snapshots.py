"""Change-only snapshots of fetched pages.

A fetch is kept when it is the first of its URL or its content digest differs
from the fetch just before it. Kept payloads are appended under
``source/year/date`` folders and the last digest per URL is stored, so the next
run compares against it and a rerun over the same fetches adds nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.operators import records
from foilake.sources import versions


def digest(html: F.Column) -> F.Column:
    """Lower-case hex SHA-1 of the text encoded as UTF-8."""
    return F.sha1(F.encode(html, "UTF-8"))


def changed_fetches(pages: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, sha1, is_first`` for each fetch that is new or changed.

    Only the digest (not the page) goes through the ordering shuffle.
    """
    slim = pages.select("page_id", "url", "fetched_at", digest(F.col("html")).alias("sha1"))
    ordered = records.with_previous(slim, "url", ["fetched_at", "page_id"], ["sha1"])
    kept = ordered.where(F.col("is_first") | ~F.col("prev_sha1").eqNullSafe(F.col("sha1")))
    return kept.select("page_id", "url", "fetched_at", "sha1", "is_first")


def committed_payloads(spark: SparkSession, root: str) -> DataFrame | None:
    """All payloads of finished runs under ``root``; what a run left that stopped before its end isn't read."""
    digests = versions.read_committed(spark, f"{root}/digests")
    if digests is None:
        return None
    folders = [r["payloads"] for r in digests.select("payloads").distinct().collect()]  # one for each run
    found = [spark.read.option("basePath", f).parquet(f) for f in sorted(folders)]
    return reduce(DataFrame.unionByName, found)


def append_snapshot(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Append changed payloads under ``root/payloads`` and store the last digest per URL.

    Fetches at or before the stored last fetch of their URL were handled by an
    earlier run and are skipped; the first new fetch of a URL is compared with
    the stored digest. Returns the payload rows appended by this run.
    """
    digests_root = f"{root}/digests"
    stored = versions.read_latest(spark, digests_root)
    version = (versions.latest_version_number(spark, digests_root) or 0) + 1
    fetches = pages.select("page_id", "url", "fetched_at", "html")
    if stored is not None:
        last = stored.select(F.col("url").alias("_u"), F.col("fetched_at").alias("_t"), F.col("page_id").alias("_p"), F.col("sha1").alias("_s"))
        fetches = fetches.join(last, fetches["url"] == last["_u"], "left")
        newer = F.col("_u").isNull() | (F.struct("fetched_at", "page_id") > F.struct(F.col("_t"), F.col("_p")))
        fetches = fetches.where(newer)
        # the stored last fetch stands in as the row before the first new fetch
        seed = stored.select("page_id", "url", "fetched_at", F.lit(None).cast("string").alias("html"), F.col("sha1").alias("_seed"))
        slim = fetches.select("page_id", "url", "fetched_at", digest(F.col("html")).alias("sha1"), F.lit(None).cast("string").alias("_seed"))
        both = slim.unionByName(seed.select("page_id", "url", "fetched_at", F.col("_seed").alias("sha1"), "_seed"))
    else:
        both = fetches.select("page_id", "url", "fetched_at", digest(F.col("html")).alias("sha1"), F.lit(None).cast("string").alias("_seed"))
    ordered = records.with_previous(both, "url", ["fetched_at", "page_id"], ["sha1"])
    kept = ordered.where(F.col("_seed").isNull() & (F.col("is_first") | ~F.col("prev_sha1").eqNullSafe(F.col("sha1"))))
    payloads = kept.select("page_id", "sha1").join(pages.select("page_id", "url", "fetched_at", "html"), "page_id")
    payloads = payloads.withColumns(
        {
            "source": F.coalesce(F.parse_url(F.col("url"), F.lit("HOST")), F.lit("unknown")),
            "year": F.year("fetched_at"),
            "date": F.date_format("fetched_at", "yyyy-MM-dd"),
        }
    )
    # a folder of this run's own: it counts once the digests that name it are committed
    target = f"{root}/payloads/batch={version:06d}-{uuid.uuid4().hex[:12]}"
    payloads.write.mode("errorifexists").partitionBy("source", "year", "date").parquet(target)
    last_seen = records.latest_version(both.select("url", "fetched_at", "page_id", "sha1"), ["url"], ["fetched_at", "page_id"])
    versions.write_version(last_seen.withColumn("payloads", F.lit(target)), digests_root, version)
    return spark.read.schema(payloads.schema).parquet(target)
