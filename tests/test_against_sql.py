"""Every job that carries a SQL statement of its result returns the rows DuckDB returns.

A job ``f`` in a ``fleetscope.plans`` module is paired with the module constant
``F_SQL`` that states its result as plain SQL over the same tables.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import fleetscope.plans
from tests.compare import assert_same_rows, duckdb_over


def _pairs():
    out = []
    for info in pkgutil.iter_modules(fleetscope.plans.__path__):
        mod = importlib.import_module(f"fleetscope.plans.{info.name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duckdb_over(sf_dir), sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_over(odd_dir), sql)
