"""Audits of harmonized records: identifier formats, the canonical contract, decisions against pages.

Every audit returns rows; nothing is printed and nothing raises.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.operators import records
from foilake.operators.issues import issues

# Whole-string identifier shapes per feed. NL identifiers start with an
# organization code from its code table, checked by a join.
IDENTIFIER_RULES = {
    "calgary": r"\d{4}-[BCFGP]-\d{4}(?:-\d{3})?",
    "edmonton": r"\d{4}-\d{4}(?:-\d{3})?",
    "nl": r"(.+)/\d{1,3}/\d{4}",
    "sudbury": r"FOI\d{4}-\d{1,3}",
    "toronto": r"(?:AG|AP|COR|PHI)-\d{4}-\d{5}",
    "waterloo": r"\d{5}|\d{7}|\d{8}",
    "burlington": r"\d{1,2}",
}
CODED_FEEDS = {"nl": "nl"}


def audit_identifier(feed: Column, request_number: Column) -> Column:
    """The identifier as audited: trimmed, and for Sudbury with all spaces removed."""
    trimmed = F.trim(request_number)
    return F.when(feed == "sudbury", F.regexp_replace(trimmed, " ", "")).otherwise(trimmed)


def check_identifier_formats(
    raw: DataFrame,
    org_codes: DataFrame,
    rules: Mapping[str, str] = IDENTIFIER_RULES,
    coded: Mapping[str, str] = CODED_FEEDS,
) -> DataFrame:
    """``row_id, feed, id, ok`` for every row of a feed that has a rule.

    A feed in ``coded`` must also start with a code of that jurisdiction's
    code table: the code is cut from the identifier and looked up with a left
    equi-join on the small code table.
    """
    rows = raw.where(F.col("feed").isin(list(rules))).select(
        "row_id", "feed", audit_identifier(F.col("feed"), F.col("request_number")).alias("id")
    )
    shape_ok = F.lit(False)
    for feed, pattern in rules.items():
        shape_ok = F.when(F.col("feed") == feed, F.coalesce(F.col("id").rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))).otherwise(shape_ok)
    code = F.lit(None).cast("string")
    for feed, pattern in rules.items():
        if feed in coded:
            code = F.when(F.col("feed") == feed, F.nullif(F.regexp_extract(F.col("id"), r"\A(?:" + pattern + r")\z", 1), F.lit(""))).otherwise(code)
    rows = rows.withColumns({"_shape": shape_ok, "_code": code})
    codes = org_codes.select(F.col("jurisdiction").alias("_jur"), F.col("code").alias("_known")).distinct()
    jur = F.lit(None).cast("string")
    for feed, j in coded.items():
        jur = F.when(F.col("feed") == feed, F.lit(j)).otherwise(jur)
    rows = rows.withColumn("_jur_of", jur)
    joined = rows.join(codes, (rows["_jur_of"] == codes["_jur"]) & (rows["_code"] == codes["_known"]), "left")
    needs_code = F.col("_jur_of").isNotNull()
    ok = F.col("_shape") & (~needs_code | F.col("_known").isNotNull())
    return joined.select("row_id", "feed", "id", ok.alias("ok"))


def identifier_issues(checked: DataFrame) -> DataFrame:
    return issues(checked.where(~F.col("ok")), F.col("feed"), F.col("row_id"), "identifier_format", "identifier", F.col("id"), None)


# --- decisions against pages ---------------------------------------------------

NL_LETTER_PAGES = 6


def decision_page_violations(
    recs: DataFrame,
    no_page_decisions: Sequence[str] = V.NO_PAGE_DECISIONS,
    nl_division: str = V.DIVISION_IDS["nl"],
    nl_letter_pages: int = NL_LETTER_PAGES,
) -> DataFrame:
    """Records whose page count contradicts the decision.

    Needs both fields and ignores corrections. Pages above zero with a
    no-release decision, or zero pages with any other decision, are flagged as
    ``should_be_zero`` and ``should_be_positive``. NL publishes letters of up to
    six pages when nothing is disclosed, so those pass.
    """
    pages, decision = F.col("number_of_pages"), F.col("decision")
    no_release = decision.isin(list(no_page_decisions))
    direction = F.when((pages > 0) & no_release, F.lit("should_be_zero")).when((pages == 0) & ~no_release, F.lit("should_be_positive"))
    exempt = (F.col("division_id") == nl_division) & (pages <= nl_letter_pages) & (decision == "nothing disclosed")
    return (
        recs.where(pages.isNotNull() & decision.isNotNull() & (decision != "correction"))
        .withColumn("direction", direction)
        .where(F.col("direction").isNotNull() & ~exempt)
    )


def join_raw_wording(violations: DataFrame, raw: DataFrame) -> DataFrame:
    """Attach the raw outcome wording of each violation.

    Both sides carry ``(source, record_id)``, unique per record, so this is one
    left equi-join with at most one match per violation; every violation is
    kept, with null wording when its record is absent from ``raw``.
    """
    wording = raw.select(F.col("source").alias("_s"), F.col("record_id").alias("_r"), F.col("decision_text").alias("raw_decision"))
    cond = (F.col("source") == F.col("_s")) & (F.col("record_id") == F.col("_r"))
    return violations.join(wording, cond, "left").drop("_s", "_r")


def summarize_violations(violations: DataFrame, examples: int = 5) -> DataFrame:
    """Counts of violations by source, direction, decision and raw wording, most frequent first.

    Examples are capped per group before they are gathered: each group keeps
    its ``examples`` smallest distinct example texts through a salted top-k,
    so a group holding most violations never lands whole in one task.
    """
    group = ["division_id", "direction", "decision", "raw_decision"]
    text = F.concat_ws(
        " ",
        F.coalesce(F.col("identifier"), F.lit("")),
        F.col("number_of_pages").cast("string"),
        F.coalesce(F.col("organization"), F.lit("")),
    )
    counts = violations.groupBy(*group).agg(F.count(F.lit(1)).alias("violations"))
    distinct_examples = violations.select(*group, text.alias("example")).distinct()
    top = records.top_k_per_group(distinct_examples, group, [F.col("example")], examples)
    # at most ``examples`` rows per group reach this collect
    gathered = top.groupBy(*group).agg(F.sort_array(F.collect_list("example")).alias("examples"))
    cond = [counts[c].eqNullSafe(gathered[c]) for c in group]
    joined = counts.join(gathered, cond, "left").select(*[counts[c] for c in group], "violations", "examples")
    return joined.orderBy(F.desc("violations"), *[F.asc_nulls_last(c) for c in group])
