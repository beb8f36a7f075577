"""Every job that has reference SQL beside it returns the same rows as DuckDB."""

import importlib
import pkgutil

import pytest

import dimflow.plans
from compare import assert_same_rows


def _cases():
    out = []
    for info in pkgutil.iter_modules(dimflow.plans.__path__):
        mod = importlib.import_module(f"dimflow.plans.{info.name}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append(pytest.param(mod, name[:-4].lower(), getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("mod,job,sql", _cases())
def test_job_matches_reference_sql(spark, sf001, mod, job, sql):
    df = getattr(mod, job)(spark, sf001)
    assert_same_rows(df, sql, sf001)
