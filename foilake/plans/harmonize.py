"""The whole harmonizing job and the audits that run over its output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.text import decision_of, in_vocabulary, map_vocabulary
from foilake.operators import harmonize, presets, quality, staged
from foilake.operators.feeds import ORGANIZATION_SEPARATOR, repair_shifted_pages
from foilake.operators.issues import issues, union_issues
from foilake.sources import versions
from foilake.sources.tables import read_table, spread


def _checked(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return harmonize.harmonize(spread(read_table(spark, tables_dir, "request_rows")), read_table(spark, tables_dir, "staged_responses"))


def _harmonized(spark: SparkSession, tables_dir: str):
    """(valid, rejected, issues)."""
    checked, problems = _checked(spark, tables_dir)
    valid, rejected, violations = harmonize.split_checked(checked)
    return valid, rejected, union_issues(problems, violations)


def harmonize_request_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw feed and staged source in canonical, classified, validated form, ranked for publication."""
    valid, _, _ = _harmonized(spark, tables_dir)
    return harmonize.publication_rank(valid).drop("decision_text", "outcome_status")


def harmonize_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issues table of the harmonizing job: unparsed values, unknown outcomes, contract violations."""
    _, _, problems = _harmonized(spark, tables_dir)
    return problems


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every canonical record with ``valid`` and the list of broken constraints."""
    checked, _ = _checked(spark, tables_dir)
    return checked.select("source", "row_id", "record_id", "division_id", "identifier", (F.size("errors") == 0).alias("valid"), "errors")


def publish_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the validated summaries per source (JSON Lines and CSV) and read the JSON back.

    Output goes to a new folder under the session's work directory for each run.
    """
    valid, _, _ = _harmonized(spark, tables_dir)
    out = f"{versions.work_dir(spark)}/published/run-{uuid.uuid4().hex[:12]}"
    paths = harmonize.publish(valid, out)
    return spark.read.json(paths["json"])


def _violations(valid: DataFrame) -> DataFrame:
    """Decision-versus-pages violations of the valid records, with their raw wording."""
    violations = versions.materialize(quality.decision_page_violations(valid), "violations")
    return quality.join_raw_wording(violations, valid)


def check_decision_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose page count contradicts the decision, with the raw outcome wording."""
    valid, _, _ = _harmonized(spark, tables_dir)
    v = _violations(valid)
    return v.select(
        "source", "row_id", "record_id", "division_id", "identifier", "organization", "decision", "number_of_pages", "direction", "raw_decision"
    )


def summarize_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations counted by source, direction, decision and raw wording, with a few examples each."""
    valid, _, _ = _harmonized(spark, tables_dir)
    return quality.summarize_violations(_violations(valid))


def check_bilingual_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal rows whose outcome lacks a language separator yet classifies, or whose organization lacks one."""
    raw = read_table(spark, tables_dir, "request_rows").where(F.col("feed").isin("federal", "federal_nil"))
    repaired = repair_shifted_pages(presets.repair_swapped_columns(raw))
    outcome = F.col("outcome")
    decision_flag = (
        outcome.isNotNull()
        & ~outcome.rlike("[/|]")
        & ~F.coalesce(in_vocabulary(outcome), F.lit(False))
        & decision_of(outcome).isNotNull()
    )
    org_flag = F.col("organization").isNotNull() & ~F.col("organization").rlike(ORGANIZATION_SEPARATOR)
    out = repaired.select(
        "row_id",
        "feed",
        "file_name",
        "line_no",
        "outcome",
        "organization",
        F.coalesce(decision_flag, F.lit(False)).alias("decision_unsplit"),
        F.coalesce(org_flag, F.lit(False)).alias("organization_unsplit"),
    )
    return out.where(F.col("decision_unsplit") | F.col("organization_unsplit"))


def map_applicant_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant and request-class text of every raw row mapped to the canonical vocabularies."""
    raw = read_table(spark, tables_dir, "request_rows")
    return raw.select(
        "row_id",
        "feed",
        "applicant",
        map_vocabulary("applicant", V.APPLICANT_TYPES).alias("applicant_type"),
        "request_class",
        map_vocabulary("request_class", V.CLASSIFICATIONS).alias("classification"),
    )


def _values_sql(mapping: dict[str, str | None]) -> str:
    def text(v: str | None) -> str:
        return "NULL" if v is None else "'" + v.replace("'", "''") + "'"

    return ", ".join(f"({text(k)}, {text(v)})" for k, v in mapping.items())


MAP_APPLICANT_TYPES_SQL = f"""
WITH a(k, v) AS (VALUES {_values_sql(V.APPLICANT_TYPES)}),
     c(k, v) AS (VALUES {_values_sql(V.CLASSIFICATIONS)})
SELECT r.row_id, r.feed, r.applicant,
       CASE WHEN a.k IS NOT NULL THEN a.v ELSE trim(lower(r.applicant)) END AS applicant_type,
       r.request_class,
       CASE WHEN c.k IS NOT NULL THEN c.v ELSE trim(lower(r.request_class)) END AS classification
FROM request_rows r
LEFT JOIN a ON a.k = trim(lower(r.applicant))
LEFT JOIN c ON c.k = trim(lower(r.request_class))
"""


def published_identifier_issues(valid: DataFrame, org_codes: DataFrame) -> DataFrame:
    """Published records whose audited field does not have its source's shape (NL codes looked up)."""
    rules = V.PUBLISHED_IDENTIFIER_RULES
    field_value = F.lit(None).cast("string")
    shape_ok = F.lit(True)
    for source, (field, pattern) in rules.items():
        is_src = F.col("source") == source
        field_value = F.when(is_src, F.col(field).cast("string")).otherwise(field_value)
        shape_ok = F.when(is_src, F.coalesce(F.col(field).cast("string").rlike(rf"\A(?:{pattern})\z"), F.lit(False))).otherwise(shape_ok)
    nl_code = F.when(F.col("source") == "nl", F.nullif(F.regexp_extract(F.col("identifier"), r"\A(.+)/\d{1,3}/\d{4}\z", 1), F.lit("")))
    checked = valid.where(F.col("source").isin(list(rules))).select(
        "source", "record_id", "identifier", field_value.alias("value"), shape_ok.alias("_shape"), nl_code.alias("_code")
    )
    codes = org_codes.where(F.col("jurisdiction") == "nl").select(F.col("code").alias("_known")).distinct()
    joined = checked.join(codes, checked["_code"] == codes["_known"], "left")
    ok = F.col("_shape") & ((F.col("source") != "nl") | F.col("_known").isNotNull())
    key = F.col("record_id")
    return issues(joined.where(~ok), F.col("source"), key, "identifier_format", "identifier", F.col("value"), None)


def organization_prefix_issues(valid: DataFrame, org_codes: DataFrame) -> DataFrame:
    """BC and NL records whose identifier code is unknown or whose organization is not one of its titles."""
    parts = []
    for source in ("bc", "nl"):
        recs = valid.where(F.col("source") == source).select(
            F.col("division_id"), F.coalesce(F.col("alternate_identifier"), F.col("row_id").cast("string")).alias("id"), "identifier", "organization"
        )
        checked = staged.check_organization_prefix(recs, org_codes, jurisdiction=source).join(
            recs.select("division_id", "id", "organization"), ["division_id", "id"]
        )
        unknown = issues(checked.where(~F.col("known")), source, F.col("id"), "unknown_organization_code", "identifier", F.col("code"), None)
        mismatch = issues(
            checked.where(F.col("known") & ~F.col("title_ok")), source, F.col("id"), "organization_not_in_code_titles", "organization", F.col("organization"), F.col("code")
        )
        parts += [unknown, mismatch]
    return union_issues(*parts)


def audit_published_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All audits of the published summaries as one issues table.

    Identifier formats, organization prefixes and decision-versus-pages
    violations (one issue per group of the violation summary).
    """
    valid, _, _ = _harmonized(spark, tables_dir)
    codes = read_table(spark, tables_dir, "org_codes")
    summary = quality.summarize_violations(_violations(valid))
    violation_issues = issues(
        summary,
        F.col("division_id"),
        F.concat_ws(" | ", F.col("decision"), F.coalesce(F.col("raw_decision"), F.lit(""))),
        "decision_pages_violation",
        "number_of_pages",
        F.col("violations").cast("string"),
        F.col("direction"),
    )
    return union_issues(published_identifier_issues(valid, codes), organization_prefix_issues(valid, codes), violation_issues)
