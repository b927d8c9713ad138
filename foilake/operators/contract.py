"""The canonical request record and its validation.

``validation_errors`` builds, per row, the list of broken constraints as one
native array expression (types are fixed by the DataFrame schema; the checks
cover enumerations, patterns, required field pairs and nested documents).
``validate_records`` splits a frame into valid rows and rejected rows with
their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V

DATE_DAY = r"\A[0-9]{4}(?:-[0-9]{2}){2}\z"
MONEY = r"\A[0-9]+\.[0-9]{2}\z"
DATE_ONE = r"[0-9]{4}(?:-[0-9]{2}){0,2}"
DATE_ANY = rf"\A(?:{DATE_ONE}|{DATE_ONE}/{DATE_ONE})\z"
URI = r"\A[A-Za-z][A-Za-z0-9+.\-]*:[^\s<>\"{}|\\^`]*\z"

MEDIA_TYPE_VALUES = sorted(V.MEDIA_TYPES.values())

# At least one of these field pairs must be present.
REQUIRED_PAIRS = [("identifier", "date"), ("identifier", "abstract"), ("position", "date"), ("date", "abstract")]


def _check(cond: Column, message: str) -> Column:
    """``message`` when ``cond`` is true (a broken rule), else null."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(message))


def _enum(field: str, values: list[str]) -> Column:
    return _check(F.col(field).isNotNull() & ~F.col(field).isin(values), f"{field}: not one of the allowed values")


def _pattern(field: str, pattern: str) -> Column:
    return _check(F.col(field).isNotNull() & ~F.col(field).rlike(pattern), f"{field}: does not match the expected pattern")


def _document_errors() -> Column:
    docs = F.coalesce(F.col("documents"), F.array())

    def bad(d: Column) -> Column:
        return (
            d.isNull()
            | d.getField("type").isNull()
            | ~d.getField("type").isin(V.DOCUMENT_TYPES)
            | d.getField("download_url").isNull()
            | ~d.getField("download_url").rlike(URI)
            | d.getField("media_type").isNull()
            | ~d.getField("media_type").isin(MEDIA_TYPE_VALUES)
            | d.getField("byte_size").isNull()
        )

    return _check(F.exists(docs, lambda d: F.coalesce(bad(d), F.lit(True))), "documents: an item lacks a valid type, download_url, media_type or byte_size")


def validation_errors() -> Column:
    """Array of messages for every broken constraint of the canonical record (empty when valid)."""
    pair_ok = F.lit(False)
    for a, b in REQUIRED_PAIRS:
        pair_ok = pair_ok | (F.col(a).isNotNull() & F.col(b).isNotNull())
    checks = [
        _check(F.col("division_id").isNull(), "division_id: required"),
        _check(~pair_ok, "record: needs identifier+date, identifier+abstract, position+date or date+abstract"),
        _enum("classification", V.CLASSIFICATION_VALUES),
        _enum("applicant_type", V.APPLICANT_TYPE_VALUES),
        _enum("decision", V.DECISION_VALUES),
        _pattern("date_accepted", DATE_DAY),
        _pattern("application_fee", MONEY),
        _pattern("processing_fee", MONEY),
        _pattern("waived_fees", MONEY),
        _pattern("unpaid_fees", MONEY),
        _pattern("date", DATE_ANY),
        _pattern("url", URI),
        _document_errors(),
    ]
    return F.array_compact(F.array(*checks))


def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (valid, rejected); rejected rows carry an ``errors`` array."""
    checked = records.withColumn("errors", validation_errors())
    valid = checked.where(F.size("errors") == 0).drop("errors")
    rejected = checked.where(F.size("errors") > 0)
    return valid, rejected
