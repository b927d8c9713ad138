"""Column expressions that parse dates, money and counts out of raw text.

A parse either gives a value, a deliberate null (a blank cell, a sentinel such
as ``EXCEL`` or the accounting dash ``$-``) or fails. Failures are never folded
into nulls: each parser comes with a ``*_is_bad`` predicate so that callers can
leave the row out and report it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.text import _col, squish

SERIAL = r"\A\d+\.0\z"


def parse_date(c: Column | str, formats: Sequence[str], serial: bool = True, epoch: str = V.SERIAL_EPOCH) -> Column:
    """Text to ``YYYY-MM-DD``.

    Blank gives null. With ``serial``, digits ending ``.0`` count days after
    ``epoch``. Otherwise the first Spark datetime pattern that parses wins, and
    text that none parses passes through unchanged for validation to reject.
    """
    raw = _col(c)
    text = F.trim(raw)
    parsed = F.coalesce(*[F.try_to_date(raw, fmt) for fmt in formats]) if formats else F.lit(None).cast("date")
    if serial:
        days = F.regexp_extract(text, r"\A(\d+)\.0\z", 1).try_cast("int")
        parsed = F.when(text.rlike(SERIAL), F.date_add(F.lit(epoch).cast("date"), days)).otherwise(parsed)
    # the parse appears once: a failed parse formats to null and falls back to the text
    return F.when(raw.isNull() | (squish(raw) == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), raw)
    )


def year_month(year: Column | str, month: Column | str, raise_zero: bool = False) -> Column:
    """``YYYY-MM`` from year and month numbers (month zero-padded); null if either is null."""
    y = _col(year)
    m = _col(month).try_cast("int")
    if raise_zero:
        m = F.greatest(m, F.lit(1))
    return F.when(y.isNotNull() & m.isNotNull(), F.concat(F.trim(y.cast("string")), F.lit("-"), F.lpad(m.cast("string"), 2, "0")))


def year_month_from_label(c: Column | str) -> Column:
    """``YYYY-MM`` from a ``yy-Mon`` label such as ``15-Jan`` (years 2000-2099)."""
    text = F.trim(_col(c))
    yy = F.regexp_extract(text, r"\A(\d{2})-[A-Za-z]{3}\z", 1)
    mon = F.regexp_extract(text, r"\A\d{2}-([A-Za-z]{3})\z", 1)
    parsed = F.try_to_date(F.concat(F.lit("20"), yy, F.lit("-"), mon, F.lit("-01")), "yyyy-MMM-dd")
    return F.date_format(parsed, "yyyy-MM")


# --- money -----------------------------------------------------------------

MONEY_NUMBER = r"\A\$?[0-9]+(?:\.[0-9]+)?\z"


def _money_text(c: Column | str) -> Column:
    return F.trim(_col(c))


def money_is_null(c: Column | str) -> Column:
    """Blank, null and the accounting dash ``$-`` stand for no amount."""
    t = _money_text(c)
    return t.isNull() | (squish(_col(c)) == "") | (t == "$-")


def money_is_bad(c: Column | str) -> Column:
    """Text that is neither a no-amount marker nor a plain amount (``1,200.00``)."""
    t = _money_text(c)
    return ~money_is_null(c) & ~F.coalesce(t.rlike(MONEY_NUMBER), F.lit(False))


def parse_money(c: Column | str) -> Column:
    """Amount with two decimals, rounded half-up; one leading ``$`` is dropped."""
    t = _money_text(c)
    number = F.regexp_replace(t, r"\A\$", "").try_cast("decimal(20,2)")
    return F.when(~money_is_null(c) & t.rlike(MONEY_NUMBER), number.cast("string"))


# --- integers --------------------------------------------------------------

INTEGER_TEXT = r"\A[0-9]+(?:\.0)?\z"


def integer_is_null(c: Column | str, sentinels: Sequence[str] = ("EXCEL",)) -> Column:
    raw = _col(c)
    return raw.isNull() | (squish(raw) == "") | raw.isin(list(sentinels))


def integer_is_bad(c: Column | str, sentinels: Sequence[str] = ("EXCEL",)) -> Column:
    """Text that is neither a sentinel, nor blank, nor digits with an optional ``.0``."""
    raw = _col(c)
    return ~integer_is_null(raw, sentinels) & ~F.coalesce(F.trim(raw).rlike(INTEGER_TEXT), F.lit(False))


def parse_integer(c: Column | str, sentinels: Sequence[str] = ("EXCEL",)) -> Column:
    """Digits, or digits ending ``.0``, as a long; sentinels and blanks give null."""
    t = F.trim(_col(c))
    return F.when(
        ~integer_is_null(c, sentinels) & t.rlike(INTEGER_TEXT),
        F.regexp_replace(t, r"\.0\z", "").try_cast("long"),
    )


def digits_to_long(c: Column | str) -> Column:
    """A string of ASCII digits as a long (leading zeros dropped), else null."""
    t = _col(c)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("long"))


def strict_int(c: Column | str) -> Column:
    """An integer when the text is all ASCII digits, else null."""
    t = _col(c)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("int"))
