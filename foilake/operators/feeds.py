"""Operators over raw feed records (one string cell per column, as read).

The raw table has one row per landed CSV record with its load lineage
(``row_id, feed, file_name, line_no, loaded_at``). These operators clean,
repair, profile and audit those records before a feed template maps them to
the canonical record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.text import squish
from foilake.functions.values import strict_int
from foilake.operators import records
from foilake.operators.issues import issues, row_key

LOAD_COLUMNS = ("row_id", "feed", "file_name", "line_no", "loaded_at")

# Data columns of a raw record, in the order the feeds present them.
DATA_COLUMNS = (
    "request_number",
    "summary",
    "summary_fr",
    "organization",
    "org_code",
    "applicant",
    "request_class",
    "received",
    "completed",
    "year",
    "month",
    "month_name",
    "outcome",
    "pages",
    "application_fee",
    "processing_fee",
    "waived_fee",
    "unpaid_fee",
)


def is_blank_record(ignore: Sequence[str] = ("object_id",)) -> F.Column:
    """True when every data column is null or empty and ``flags`` holds only nulls.

    Columns in ``ignore`` (the object id) and the load columns do not count.
    """
    text_cols = [c for c in DATA_COLUMNS if c not in ignore]
    empty = [F.coalesce(F.col(c) == "", F.lit(True)) for c in text_cols]
    flags_empty = F.coalesce(F.forall(F.col("flags"), lambda x: x.isNull()), F.lit(True))
    cond = flags_empty
    for e in empty:
        cond = cond & e
    return cond


def drop_blank_rows(raw: DataFrame, ignore: Sequence[str] = ("object_id",)) -> DataFrame:
    """Rows that carry data in at least one column other than those in ``ignore``."""
    return raw.where(~is_blank_record(ignore))


def number_source_rows(raw: DataFrame, start: int = 2) -> DataFrame:
    """Record number within each landed file, by line then row id; the first data record is ``start``."""
    return records.number_within(raw, "file_name", ["line_no", "row_id"], name="record_no", start=start)


def squish_abstracts(raw: DataFrame) -> DataFrame:
    """The abstract with all Unicode white space runs collapsed to one space and trimmed."""
    return raw.select("row_id", squish("summary").alias("abstract"))


def repair_shifted_pages(df: DataFrame, rows: Column | None = None) -> DataFrame:
    """Move a page count that slipped into ``outcome`` back to ``pages``.

    When the outcome is all digits and pages is exactly ``'0'``, pages takes the
    outcome and the outcome becomes null; only in ``rows`` if given. Adds ``repaired``.
    """
    shifted = F.coalesce(F.col("outcome").rlike(r"\A[0-9]+\z") & (F.col("pages") == "0"), F.lit(False))
    shifted = shifted if rows is None else rows & shifted
    return df.withColumns(
        {
            "repaired": shifted,
            "pages": F.when(shifted, F.col("outcome")).otherwise(F.col("pages")),
            "outcome": F.when(shifted, F.lit(None).cast("string")).otherwise(F.col("outcome")),
        }
    )


def english_half(c: F.Column, separator_pattern: str) -> F.Column:
    """Text before the first separator match, the whole text when there is none; null stays null."""
    return F.get(F.split(c, separator_pattern, 2), 0)


DECISION_SEPARATOR = " / "
ORGANIZATION_SEPARATOR = r" [|-] "


def split_bilingual_fields(df: DataFrame, nil_feed: str = "federal_nil") -> DataFrame:
    """English halves of the bilingual outcome and organization; period and pages as integers.

    Nil-report rows carry only a period and an organization, so their decision
    text and pages are null.
    """
    is_nil = F.col("feed") == nil_feed
    return df.select(
        "row_id",
        F.when(is_nil, F.lit(None).cast("string"))
        .otherwise(english_half(F.col("outcome"), " / "))
        .alias("decision_text"),
        english_half(F.col("organization"), ORGANIZATION_SEPARATOR).alias("organization_en"),
        strict_int(F.col("year")).alias("year"),
        strict_int(F.col("month")).alias("month"),
        F.when(is_nil, F.lit(None).cast("long"))
        .otherwise(F.when(F.col("pages").rlike(r"\A[0-9]+\z"), F.col("pages").try_cast("long")))
        .alias("pages"),
    )


def flags_to_label(df: DataFrame, names: Sequence[str] = V.SUDBURY_FLAGS, flags: str = "flags") -> DataFrame:
    """Name of the last set indicator, and how many are set.

    Position i of the ``flags`` array stands for ``names[i]``; any non-null
    element is set. Adds ``flag_name`` (null when none or when flags is null)
    and ``set_count``.
    """
    name_arr = F.array(*[F.lit(n) for n in names])
    set_names = F.filter(
        F.transform(name_arr, lambda n, i: F.when(F.get(F.col(flags), i).isNotNull(), n)),
        lambda x: x.isNotNull(),
    )
    return df.withColumns(
        {
            "flag_name": F.when(F.col(flags).isNotNull(), F.try_element_at(set_names, F.lit(-1))),
            "set_count": F.when(F.col(flags).isNotNull(), F.size(set_names)).otherwise(F.lit(0)).cast("int"),
        }
    )


def several_flags_issues(labelled: DataFrame, source: str) -> DataFrame:
    """One issue per row with more than one indicator set; ``expected`` is the flag that decides."""
    bad = labelled.where(F.col("set_count") > 1)
    return issues(
        bad,
        source,
        row_key("file_name", "line_no"),
        "several_flags",
        "flags",
        F.array_join(F.transform(F.col("flags"), lambda x: F.coalesce(x, F.lit(""))), ","),
        F.col("flag_name"),
    )


def feed_load_report(raw: DataFrame) -> DataFrame:
    """Per feed: rows, files, repeated records and the load time span.

    Two rows are the same record when all columns but ``row_id``, ``line_no``
    and ``loaded_at`` are equal. Exact repeats collapse in the map-side partial
    aggregate, so the shuffle carries distinct records only.
    """
    record_cols = [c for c in raw.columns if c not in ("row_id", "line_no", "loaded_at")]
    per_record = raw.groupBy(*record_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    return per_record.groupBy("feed").agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("file_name").alias("files"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )


def organization_directory(raw: DataFrame, feeds: Sequence[str] = ("federal", "federal_nil")) -> tuple[DataFrame, DataFrame]:
    """One trimmed name per organization code: the first in feed order, then row order.

    Returns ``(directory, conflicts)``; ``directory`` is ``org_code, name,
    conflicts`` and ``conflicts`` one issue row per later, differing name.
    """
    feed_rank = F.lit(len(feeds))
    for i, f in reversed(list(enumerate(feeds))):
        feed_rank = F.when(F.col("feed") == f, F.lit(i)).otherwise(feed_rank)
    rows = raw.where(F.col("feed").isin(list(feeds)) & F.col("org_code").isNotNull() & F.col("organization").isNotNull())
    rows = rows.select("org_code", F.trim(F.col("organization")).alias("name"), feed_rank.alias("_feed"), "row_id")
    directory, conflicts = records.first_with_conflicts(rows, "org_code", "name", ["_feed", "row_id"])
    conflict_issues = issues(
        conflicts,
        "federal",
        F.col("org_code"),
        "organization_name_conflict",
        "organization",
        F.col("name"),
        F.col("first_name"),
    )
    return directory, conflict_issues


PAGES_COUNT = r"\A[0-9]+(?:\.0)?\z"


def count_by_organization(raw: DataFrame, feed: str = "federal") -> DataFrame:
    """Requests with a positive page count per organization code (repeats included)."""
    pages = F.regexp_replace(F.col("pages"), r"\.0\z", "").try_cast("decimal(38,0)")
    counting = raw.where(
        (F.col("feed") == feed)
        & F.col("org_code").isNotNull()
        & F.col("pages").rlike(PAGES_COUNT)
        & (pages > 0)
    )
    return counting.groupBy("org_code").agg(F.count(F.lit(1)).alias("requests"))


def bucket_edges(spark: SparkSession, edges: Sequence[int] = V.BUCKET_EDGES) -> DataFrame:
    """The bucket table ``(bucket, low, high)``: ``(low, high]`` with low the previous edge."""
    rows, low = [], 0
    for high in edges:
        rows.append((f"{low + 1}-{high}", low, high))
        low = high
    return spark.createDataFrame(rows, "bucket string, low bigint, high bigint")


def bucket_of(value: F.Column, edges: Sequence[int] = V.BUCKET_EDGES) -> F.Column:
    """Label ``'low+1-high'`` of the ``(low, high]`` bucket holding ``value``; null outside all."""
    expr, low = None, 0
    for high in edges:
        cond = (value > F.lit(low)) & (value <= F.lit(high))
        label = F.lit(f"{low + 1}-{high}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        low = high
    return expr


def bucket_counts(spark: SparkSession, counts: DataFrame, value: str = "requests", edges: Sequence[int] = V.BUCKET_EDGES) -> DataFrame:
    """Organizations per ``(low, high]`` bucket of ``value``, all buckets kept, with percentages.

    The bucket is a column expression, so the per-organization counts reduce to
    at most one row per bucket (plus one for values outside every bucket)
    before anything is joined; the total is summed over those few rows.
    """
    per_bucket = counts.groupBy(bucket_of(F.col(value), edges).alias("bucket")).agg(F.count(F.lit(1)).alias("_orgs"))
    table = bucket_edges(spark, edges)
    both = table.join(per_bucket, table["bucket"].eqNullSafe(per_bucket["bucket"]), "full_outer").select(
        F.coalesce(table["bucket"], per_bucket["bucket"]).alias("bucket"),
        "low",
        "high",
        F.coalesce(F.col("_orgs"), F.lit(0)).cast("long").alias("organizations"),
    )
    # at most len(edges) + 1 rows, so a frame-wide window is a bounded step
    both = both.withColumn("total", F.sum("organizations").over(Window.partitionBy(F.lit(0))).cast("long"))
    orgs, tot = F.col("organizations"), F.col("total")
    # half-up rounding of 100 * orgs / total in exact integer arithmetic
    percent = F.when(tot == 0, F.lit(0)).otherwise(F.floor((F.lit(200) * orgs + tot) / (F.lit(2) * tot)))
    return both.where(F.col("low").isNotNull()).select(
        "bucket", "low", "high", "organizations", percent.cast("long").alias("percent"), "total"
    )


def size_histogram(counts: DataFrame, value: str = "requests", width: int = 50) -> DataFrame:
    """Organizations per bin ``(low, high]`` of ``value``, ``width`` wide, from 0 to the bin of the greatest; empty bins count 0."""
    low = (F.ceil(F.col(value) / F.lit(width)) - 1) * width
    filled = counts.groupBy(low.cast("long").alias("low")).agg(F.count(F.lit(1)).alias("_n"))
    bins = filled.agg(F.max("low").alias("_last")).where("_last is not null").select(F.explode(F.sequence(F.lit(0).cast("long"), "_last", F.lit(width).cast("long"))).alias("low"))
    return bins.join(filled, "low", "left").select("low", (F.col("low") + width).alias("high"), F.coalesce("_n", F.lit(0)).cast("long").alias("organizations"))


def approx_distinct_identifiers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct trimmed request numbers per feed."""
    ident = F.trim(F.col("request_number"))
    return (
        raw.where(F.col("request_number").isNotNull())
        .groupBy("feed")
        .agg(F.approx_count_distinct(F.when(ident != "", ident), rsd).cast("double").alias("estimate"))
    )
