"""Operators over free-text request outcomes: cleaning, classification and rule review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.text import CuesByPlace, classify_cleaned, clean_outcome, cues_found, first_parenthetical, has_cue, in_vocabulary, outcome_status
from foilake.operators import records
from foilake.operators.issues import issues


def clean_outcomes(df: DataFrame, col: str = "outcome") -> DataFrame:
    """Adds ``cleaned`` and ``status`` ('valid' or 'invalid'; null for a null outcome)."""
    cleaned = clean_outcome(F.col(col))
    return df.withColumn("cleaned", cleaned).withColumn("status", outcome_status(F.col("cleaned")))


def classify_outcomes(df: DataFrame, col: str = "outcome", rules: Mapping[str, CuesByPlace] = V.DECISION_CUES) -> DataFrame:
    """Adds ``cleaned``, ``status`` and ``decision``.

    ``status`` becomes 'unrecognized' for a valid outcome that no rule matches;
    its decision is null, like that of an invalid one, but it is reported.
    """
    out = clean_outcomes(df, col).withColumn("decision", classify_cleaned(F.col("cleaned"), rules))
    return out.withColumns(
        {
            "decision": F.when(F.col("status") == "valid", F.col("decision")),
            "status": F.when((F.col("status") == "valid") & F.col("decision").isNull(), F.lit("unrecognized")).otherwise(F.col("status")),
        }
    )


def unrecognized_issues(classified: DataFrame, source: F.Column | str, key: F.Column, col: str = "outcome") -> DataFrame:
    """An issue per outcome that is valid text yet matches no rule."""
    return issues(classified.where(F.col("status") == "unrecognized"), source, key, "unrecognized_decision", col, F.col(col), None)


def valid_phrases(df: DataFrame, col: str = "outcome") -> DataFrame:
    """Cleaned, valid outcome phrases, one row per input row."""
    return clean_outcomes(df, col).where(F.col("status") == "valid").select(F.col("cleaned").alias("phrase"))


def phrase_frequencies(df: DataFrame, col: str = "outcome") -> DataFrame:
    """Rows per distinct valid phrase, ranked by frequency then by phrase."""
    counts = valid_phrases(df, col).groupBy("phrase").agg(F.count(F.lit(1)).alias("rows"))
    return records.global_rank(counts, [F.col("rows").desc(), F.col("phrase").asc()], "rank")


def distinct_parentheticals(df: DataFrame, col: str = "outcome") -> DataFrame:
    """Distinct first parentheticals (after one-character citations are dropped) and their counts."""
    p = first_parenthetical(F.col(col))
    return (
        df.where(F.col(col).isNotNull())
        .select(p.alias("parenthetical"))
        .where(F.col("parenthetical").isNotNull())
        .groupBy("parenthetical")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def review_rules(df: DataFrame, col: str = "outcome", rules: Mapping[str, CuesByPlace] = V.DECISION_CUES) -> DataFrame:
    """For every rule, the distinct phrases it matches on its own; plus invalid and unmatched ones.

    Output ``rule, phrase, rows, cues, other_rules``: ``rule`` is a decision
    label, 'invalid' or 'unmatched'; ``cues`` lists the rule's cues found in the
    phrase; ``other_rules`` the other rules that also match, which shows where
    the order of the rules decides the label.
    """
    cleaned = clean_outcomes(df, col).where(F.col("cleaned").isNotNull())
    distinct = cleaned.groupBy(F.col("cleaned").alias("phrase"), "status").agg(F.count(F.lit(1)).alias("rows"))
    phrase = F.col("phrase")
    found = F.array_compact(
        F.array(*[F.when(has_cue(phrase, cues), F.struct(F.lit(label).alias("rule"), cues_found(phrase, cues).alias("cues"))) for label, cues in rules.items()])
    )
    valid = F.col("status") == "valid"
    return (
        distinct.withColumn("_found", F.when(valid, found))
        .select("phrase", "rows", "status", F.col("_found.rule").alias("_rules"), F.explode_outer("_found").alias("_match"))
        .withColumn("rule", F.coalesce(F.col("_match.rule"), F.when(valid, F.lit("unmatched")).otherwise(F.lit("invalid"))))
        .select(
            "rule",
            "phrase",
            "rows",
            F.coalesce(F.col("_match.cues"), F.array().cast("array<string>")).alias("cues"),
            F.coalesce(F.array_remove(F.col("_rules"), F.col("rule")), F.array().cast("array<string>")).alias("other_rules"),
        )
    )


def rule_coverage(df: DataFrame, col: str = "outcome", rules: Mapping[str, CuesByPlace] = V.DECISION_CUES) -> DataFrame:
    """Share (in percent) of valid phrases that no rule matches, by row and by distinct phrase."""
    counts = valid_phrases(df, col).groupBy("phrase").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("_label", classify_cleaned(F.col("phrase"), rules))
    unmatched = F.col("_label").isNull()
    return counts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("valid_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("rows"))), F.lit(0)).alias("unmatched_rows"),
        F.count(F.lit(1)).alias("valid_phrases"),
        F.count_if(unmatched).alias("unmatched_phrases"),
    ).select(
        "valid_rows",
        "unmatched_rows",
        F.try_divide(F.col("unmatched_rows") * 100.0, F.col("valid_rows")).alias("percent_rows"),
        "valid_phrases",
        "unmatched_phrases",
        F.try_divide(F.col("unmatched_phrases") * 100.0, F.col("valid_phrases")).alias("percent_phrases"),
    )


def check_outcome_vocabulary(df: DataFrame, col: str = "outcome", phrases: Sequence[str] = V.KNOWN_DISPOSITIONS) -> DataFrame:
    """Whether each outcome, cleaned without citation removal, is a known phrase."""
    return df.select(
        "row_id",
        "feed",
        F.col(col).alias("outcome"),
        clean_outcome(F.col(col), citations=False).alias("cleaned"),
        F.when(F.col(col).isNotNull(), in_vocabulary(F.col(col), phrases)).alias("known"),
    )
