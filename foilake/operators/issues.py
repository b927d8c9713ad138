"""The issues table: every data-quality problem is a row, never a printed line.

Schema: ``source, record_key, rule, field, observed, expected``. Operators that
find problems return them in this shape so that all issues of a job can be
stacked with ``unionByName`` and written next to the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISSUE_COLUMNS = ("source", "record_key", "rule", "field", "observed", "expected")
ISSUE_SCHEMA = "source string, record_key string, rule string, field string, observed string, expected string"


def _s(c: Column | str | None) -> Column:
    if c is None:
        return F.lit(None).cast("string")
    if isinstance(c, str):
        return F.lit(c)
    return c.cast("string")


def issues(
    df: DataFrame,
    source: Column | str | None,
    record_key: Column | str | None,
    rule: str,
    field: Column | str | None = None,
    observed: Column | str | None = None,
    expected: Column | str | None = None,
) -> DataFrame:
    """Turn the rows of ``df`` into issue rows; string arguments are literals."""
    return df.select(
        _s(source).alias("source"),
        _s(record_key).alias("record_key"),
        F.lit(rule).alias("rule"),
        _s(field).alias("field"),
        _s(observed).alias("observed"),
        _s(expected).alias("expected"),
    )


def union_issues(*frames: DataFrame) -> DataFrame:
    """Stack issue frames."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_key(*cols: Column | str) -> Column:
    """A readable record key from one or more columns, such as ``file.csv:12``."""
    return F.concat_ws(":", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])
