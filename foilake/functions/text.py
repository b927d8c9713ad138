"""Column expressions for free text: white space, outcomes, vocabularies.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: Column | str) -> Column:
    """Collapse every run of Unicode white space (no-break spaces included) to one space and trim."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def blank_to_null(c: Column | str) -> Column:
    """Null when the text is null or only white space, else the text unchanged."""
    c = _col(c)
    return F.when(squish(c) != "", c)


def clean_outcome(c: Column | str, citations: bool = True) -> Column:
    """Normalize a free-text outcome for classification.

    Lower-case; drop one-character parentheticals (when ``citations``) and then
    any other parenthetical, closed or not; turn punctuation into spaces; squish.
    Null stays null.
    """
    text = F.lower(_col(c))
    if citations:
        text = F.regexp_replace(text, V.PARENTHETICAL_CITATION, "")
    text = F.regexp_replace(text, V.PARENTHETICAL, "")
    text = F.regexp_replace(text, V.PUNCTUATION, " ")
    return squish(text)


def outcome_status(cleaned: Column | str) -> Column:
    """'invalid' for junk outcomes, 'valid' otherwise, null for null."""
    cleaned = _col(cleaned)
    return F.when(cleaned.isNull(), F.lit(None)).when(
        cleaned.rlike(V.INVALID_OUTCOME), F.lit("invalid")
    ).otherwise(F.lit("valid"))


CuesByPlace = Mapping[str, Sequence[str]]

# Where in the text a cue counts.
CUE_PLACES = {
    "whole text": "^{cue}$",
    "at the start": "^{cue}",
    "after all": r"\ball? .*\b{cue}",
    "anywhere": r"\b{cue}",
}


def cue_pattern(place: str, cue: str) -> str:
    """The regular expression that finds one cue: whole words, or the start of a word before "*"."""
    words = cue.removesuffix("*") if cue.endswith("*") else cue + r"\b"
    return CUE_PLACES[place].format(cue=words)


def has_cue(cleaned: Column, cues: CuesByPlace) -> Column:
    """Whether any of a label's cues occurs in the cleaned text."""
    return cleaned.rlike("(?U)" + "|".join(cue_pattern(place, cue) for place, words in cues.items() for cue in words))


def cues_found(cleaned: Column, cues: CuesByPlace) -> Column:
    """The label's cues that occur in the cleaned text, each as it is listed."""
    found = [F.when(cleaned.rlike("(?U)" + cue_pattern(place, cue)), F.lit(f"{place}: {cue}")) for place, words in cues.items() for cue in words]
    return F.array_compact(F.array(*found))


def classify_cleaned(cleaned: Column | str, rules: Mapping[str, CuesByPlace] = V.DECISION_CUES) -> Column:
    """The first label with a cue in the cleaned text, else null."""
    cleaned = _col(cleaned)
    return F.coalesce(*[F.when(has_cue(cleaned, cues), F.lit(label)) for label, cues in rules.items()])


def classify_outcome(c: Column | str, rules: Mapping[str, CuesByPlace] = V.DECISION_CUES) -> Column:
    """Struct (cleaned, status, decision): status is valid, invalid or unrecognized.

    An invalid outcome and an unrecognized one both give a null decision; the
    status tells them apart so unrecognized ones can be reported.
    """
    cleaned = clean_outcome(c)
    status = outcome_status(cleaned)
    label = classify_cleaned(cleaned, rules)
    final_status = F.when(status == "valid", F.when(label.isNull(), F.lit("unrecognized")).otherwise("valid")).otherwise(status)
    return F.struct(
        cleaned.alias("cleaned"),
        final_status.alias("status"),
        F.when(status == "valid", label).alias("decision"),
    )


def decision_of(c: Column | str) -> Column:
    """Canonical decision label of a raw outcome, null when junk or unrecognized."""
    return classify_outcome(c).getField("decision")


def first_parenthetical(c: Column | str) -> Column:
    """The first closed parenthetical of the lower-cased text after one-character citations are removed."""
    text = F.regexp_replace(F.lower(_col(c)), V.PARENTHETICAL_CITATION, "")
    return F.nullif(F.regexp_extract(text, r"(\([^)]+\))", 1), F.lit(""))


def in_vocabulary(c: Column | str, phrases: Sequence[str] = V.KNOWN_DISPOSITIONS) -> Column:
    """Whether the text, cleaned without the citation step, is one of the phrases."""
    return clean_outcome(c, citations=False).isin(list(phrases))


def literal_map(mapping: Mapping[str, str | None]) -> Column:
    """A literal MapType column; None values are kept as null map values."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v).cast("string")) for k, v in mapping.items()))


def map_vocabulary(c: Column | str, mapping: Mapping[str, str | None]) -> Column:
    """Lower-case and trim, then look up; unknown values pass through and keys mapped to None give null."""
    key = F.trim(F.lower(_col(c)))
    m = literal_map(mapping)
    return F.when(F.map_contains_key(m, key), m[key]).otherwise(key)


def normalize_email(c: Column | str) -> Column:
    """Remove every 'mailto:' and lower-case."""
    return F.lower(F.replace(_col(c), F.lit("mailto:"), F.lit("")))
