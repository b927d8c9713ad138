"""URL column expressions: escaping whole URLs and encoding query strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foilake.functions.text import _col

# Characters a whole URL keeps unescaped besides letters and digits: the
# unreserved marks and the reserved delimiters.
URL_KEEP = "-_.!~*'();/?:@&=+$,[]"


def _restore(c: Column, chars: str) -> Column:
    for ch in chars:
        if ch in "-_.*":
            continue  # never escaped by url_encode
        c = F.replace(c, F.lit("%{:02X}".format(ord(ch))), F.lit(ch))
    return c


def escape_url(c: Column | str) -> Column:
    """Percent-encode the unsafe characters of a whole URL, keeping its delimiters.

    ``url_encode`` escapes everything but ``[A-Za-z0-9.-*_]`` and writes a space
    as ``+``; spaces become ``%20`` first, then the kept characters are restored.
    """
    encoded = F.replace(F.url_encode(_col(c)), F.lit("+"), F.lit("%20"))
    return _restore(encoded, URL_KEEP)


def html_escape(c: Column) -> Column:
    """HTML-escape ``& < > " '`` (the apostrophe as ``&#039;``)."""
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        c = F.replace(c, F.lit(ch), F.lit(ent))
    return c


def encode_component(c: Column) -> Column:
    """Percent-encode a query value, leaving ``/`` and ``~`` as they are and a space as ``%20``."""
    encoded = F.replace(F.replace(F.url_encode(c), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    return F.replace(F.replace(encoded, F.lit("%2F"), F.lit("/")), F.lit("%7E"), F.lit("~"))


def encode_query(params: Mapping[str, Column], raw_keys: Sequence[str] = ()) -> Column:
    """``k=v&...`` from named values.

    Null becomes empty, CR and CRLF line breaks become LF and BEL characters are dropped.
    Keys in ``raw_keys`` are used as they are; other values are HTML-escaped and
    then percent-encoded.
    """
    parts = []
    for key, value in params.items():
        v = F.coalesce(value.cast("string"), F.lit(""))
        v = F.regexp_replace(F.regexp_replace(v, "\r\n?", "\n"), "\u0007", "")
        if key not in raw_keys:
            v = encode_component(html_escape(v))
        parts.append(F.concat(F.lit(key + "="), v))
    return F.concat_ws("&", *parts)
