"""The harmonizing pipeline: every feed through its template, one classified and validated record set.

``harmonize`` stacks the raw feeds (each through its preset) and the staged
scraper records, classifies outcomes, validates every record against the
canonical contract and returns ``(records, rejected, issues)``. ``publish``
writes each source's valid records, sorted in publication order, as nested
JSON Lines and as a flat CSV copy in the template's column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.text import classify_cleaned, clean_outcome, map_vocabulary, outcome_status
from foilake.operators import contract, presets, records, staged
from foilake.operators.issues import issues, union_issues
from foilake.sources.versions import materialize

# What a template found in a row: problems, whether the row is a record nevertheless, and where it stands.
FINDINGS = ["problems", "readable", "place"]
SOURCE_OF_DIVISION = {v: k for k, v in V.DIVISION_IDS.items()}

# ``record_id`` is unique within a source: the raw row id of a feed record, the
# record id of a staged one. It ends every publication order and keys joins back.
CANONICAL_COLUMNS = ["source", "row_id", "record_id", *presets.CANONICAL_FIELDS, "documents", "decision_text"]


def _full_document(d: Column) -> Column:
    return F.struct(
        d.getField("type").alias("type"),
        F.lit(None).cast("string").alias("title"),
        d.getField("download_url").alias("download_url"),
        d.getField("media_type").alias("media_type"),
        d.getField("byte_size").alias("byte_size"),
        F.lit(None).cast("bigint").alias("number_of_pages"),
        F.lit(None).cast("bigint").alias("number_of_rows"),
        F.lit(None).cast("double").alias("duration"),
    )


def staged_records(staged_versions: DataFrame) -> DataFrame:
    """Latest staged records in canonical fields; BC URLs escaped, applicant types mapped."""
    latest = staged.latest(staged_versions)
    norm = staged.normalize_staged(latest, escape_urls=True)
    source_map = F.create_map(*[x for k, v in SOURCE_OF_DIVISION.items() for x in (F.lit(k), F.lit(v))])
    fields = {
        "division_id": F.col("division_id"),
        "identifier": F.col("identifier"),
        "alternate_identifier": F.col("alternate_identifier"),
        "position": F.col("position"),
        "abstract": F.col("abstract"),
        "organization": F.col("organization"),
        "applicant_type": map_vocabulary(F.col("applicant_type"), V.APPLICANT_TYPES),
        "processing_fee": F.col("processing_fee"),
        "date": F.col("date"),
        "url": F.col("url"),
        "number_of_pages": F.col("number_of_pages"),
        "documents": F.transform(F.col("documents"), _full_document),
    }
    out = presets.canonical(norm.withColumn("record_id", F.col("id")), fields, F.col("decision"), carry=("record_id",))
    return out.select(
        F.coalesce(F.try_element_at(source_map, F.col("division_id")), F.col("division_id")).alias("source"),
        F.lit(None).cast("bigint").alias("row_id"),
        *[c for c in out.columns if c not in ("row_id",)],
    ).select(*CANONICAL_COLUMNS)


def classify_decisions(recs: DataFrame) -> DataFrame:
    """Set ``decision`` from ``decision_text`` and keep the outcome status for reporting."""
    # cleaned once in its own projection, then tested by the status and the rules
    with_clean = recs.withColumn("_cleaned", clean_outcome(F.col("decision_text")))
    status = outcome_status(F.col("_cleaned"))
    label = classify_cleaned(F.col("_cleaned"))
    found = with_clean.withColumns({"_status": status, "_label": label})
    valid = F.col("_status") == "valid"
    return found.select(
        *[F.when(valid, F.col("_label")).alias(c) if c == "decision" else c for c in recs.columns],
        F.when(valid & F.col("_label").isNull(), F.lit("unrecognized")).otherwise(F.col("_status")).alias("outcome_status"),
    )


def harmonize_rows(raw: DataFrame, staged_versions: DataFrame) -> DataFrame:
    """Every raw feed and staged source, classified and checked, in one pass over either table.

    Rows carry what ``checked_records`` and ``row_issues`` tell apart. Callers
    that need both, or filter on ``errors``, write this frame once: a filter placed
    directly above the pipeline would be pushed down and evaluate every parse again.
    """
    found = {"problems": F.lit(None).cast(presets.PROBLEMS), "readable": F.lit(True), "place": F.lit(None).cast("string")}
    everything = presets.apply_templates(raw).drop("feed", "file_name", "line_no").unionByName(staged_records(staged_versions).withColumns(found))
    return classify_decisions(everything).withColumn("errors", contract.validation_errors())


def checked_records(rows: DataFrame) -> DataFrame:
    """The canonical records of ``harmonize_rows`` with their ``errors`` (empty when valid)."""
    return rows.where("readable").drop(*FINDINGS)


def row_issues(rows: DataFrame) -> DataFrame:
    """Values that don't parse, rows with several flags and outcomes that no rule knows."""
    found = rows.where(F.size("problems") > 0).withColumn("_p", F.explode("problems"))
    unrecognized = rows.where(F.col("readable") & (F.col("outcome_status") == "unrecognized"))
    return union_issues(
        found.select("source", F.col("place").alias("record_key"), "_p.rule", "_p.field", "_p.observed", "_p.expected"),
        issues(unrecognized, F.col("source"), F.col("record_id"), "unrecognized_decision", "decision", F.col("decision_text"), None),
    )


def harmonize(raw: DataFrame, staged_versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(checked, issues)`` over every raw feed and staged source; the rows of ``harmonize_rows`` are written once for both."""
    rows = materialize(harmonize_rows(raw, staged_versions), "harmonized")
    return checked_records(rows), row_issues(rows)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(valid, rejected, violations)`` from checked records; ``violations`` is one issue per broken rule."""
    valid = checked.where(F.size("errors") == 0).drop("errors")
    rejected = checked.where(F.size("errors") > 0)
    key = F.col("record_id")
    violations = issues(rejected.withColumn("_e", F.explode("errors")), F.col("source"), key, "schema_violation", None, F.col("_e"), None)
    return valid, rejected, violations


# Publication order of each source: the canonical keys, except where a source
# is published by its identifier alone.
CANONICAL_ORDER = [
    ("date", "asc"),
    ("date_accepted", "asc"),
    ("identifier", "asc"),
    ("position", "asc"),
    ("organization", "asc"),
    ("classification", "asc"),
    ("decision", "asc"),
    ("number_of_pages", "desc"),
    ("abstract", "asc"),
    ("row_id", "asc"),
    ("record_id", "asc"),
]
SORT_OVERRIDES = {"edmonton": [("identifier", "asc"), ("row_id", "asc"), ("record_id", "asc")]}


def _order(keys: list[tuple[str, str]]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_last() for c, d in keys]


def publication_rank(valid: DataFrame) -> DataFrame:
    """Rank of each record in its source's publication order (skew-proof: see ``rank_within``)."""
    default = valid.where(~F.col("source").isin(list(SORT_OVERRIDES)))
    ranked = records.rank_within(default, "source", _order(CANONICAL_ORDER), "rank")
    for source, keys in SORT_OVERRIDES.items():
        ranked = ranked.unionByName(records.rank_within(valid.where(F.col("source") == source), "source", _order(keys), "rank"))
    return ranked


def publish(valid: DataFrame, out_dir: str) -> dict[str, str]:
    """Write sorted JSON Lines (nulls omitted, documents nested) and flat CSV copies per source.

    Rows are range-partitioned on (source, rank) and sorted within partitions,
    so each source's files, read in part order, are in publication order and
    one large source is written by many tasks. The CSV copies are made from the
    written JSON (pruned to one source folder at a time), so the pipeline runs
    once. Returns the two output folders.
    """
    spark = valid.sparkSession
    ranked = publication_rank(valid)
    canonical = [*presets.CANONICAL_FIELDS, "documents"]
    ordered = ranked.select("source", "rank", *canonical).repartitionByRange("source", "rank").sortWithinPartitions("source", "rank")
    json_path = f"{out_dir}/json"
    ordered.write.mode("errorifexists").partitionBy("source").json(json_path)
    schema = ordered.drop("source").schema
    csv_path = f"{out_dir}/csv"
    for source, fields in presets.TEMPLATE_FIELDS.items():
        src = f"{json_path}/source={source}"
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(src)
        if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            continue
        part = spark.read.schema(schema).json(src).repartitionByRange("rank").sortWithinPartitions("rank")
        (
            part.select(*[F.col(f).cast("string") for f in fields])
            .write.mode("errorifexists")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{csv_path}/source={source}")
        )
    return {"json": json_path, "csv": csv_path}
