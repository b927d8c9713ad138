"""Every job that states its result in SQL must agree with DuckDB on the same tables.

A job ``plans.<module>.<name>`` is paired with ``<NAME>_SQL`` in the same
module when that constant exists.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import foilake.plans
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck


def oracle_pairs():
    pairs = []
    for info in pkgutil.iter_modules(foilake.plans.__path__):
        mod = importlib.import_module(f"foilake.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(mod, name), id=f"{info.name}.{fn.__name__}"))
    return pairs


@pytest.mark.parametrize("job,sql", oracle_pairs())
def test_job_matches_sql(spark, tdir, job, sql):
    df = job(spark, tdir)
    got = spark_rows(df)
    want = duck_rows(duck(tdir), sql, df.columns)
    assert_same_rows(got, want)
