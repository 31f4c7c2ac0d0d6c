"""Every job with a reference SQL constant matches DuckDB over the same tables."""

import importlib
import pkgutil

import pytest

import repairscope.plans as plans
from tests.compare import assert_same, duckdb_frame


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"repairscope.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duckdb_frame(sf001, sql))
