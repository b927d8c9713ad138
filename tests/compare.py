"""Compare a Spark result with rows from another engine, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql, columns=None):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return [tuple(_norm(x) for x in r) for r in rows]


def _short(rows, width=400):
    return [str(r)[:width] for r in rows]


def assert_same_rows(got, want, show=3):
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())
    extra = list((cg - cw).elements())
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"missing {len(missing)} e.g. {_short(sorted(missing, key=str)[:show])}; extra {len(extra)} e.g. {_short(sorted(extra, key=str)[:show])}"
    )
