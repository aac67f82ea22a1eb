"""Each job with a ``<NAME>_SQL`` constant must return the same rows as that SQL in DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import freshviews.jobs as jobs_pkg
from tests.compare import assert_same_rows, duck, duck_columns, duck_rows, spark_rows


def _cases():
    out = []
    for info in pkgutil.iter_modules(jobs_pkg.__path__):
        mod = importlib.import_module(f"freshviews.jobs.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append(pytest.param(mod, name, id=f"{info.name}.{name}"))
    return out


@pytest.mark.parametrize("module,name", _cases())
def test_job_matches_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    sql = getattr(module, f"{name.upper()}_SQL")
    con = duck(sf001)
    expected = duck_rows(con, sql)
    assert df.columns == duck_columns(con, sql)
    assert_same_rows(spark_rows(df), expected, df.columns)


@pytest.mark.parametrize("module,name", _cases())
def test_job_matches_sql_on_odd_rows(spark, odd, module, name):
    """The same check on tables with nulls, repeated rows and repeated keys."""
    df = getattr(module, name)(spark, odd)
    sql = getattr(module, f"{name.upper()}_SQL")
    expected = duck_rows(duck(odd), sql)
    assert_same_rows(spark_rows(df), expected, df.columns)
