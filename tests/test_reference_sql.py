"""Every job with a reference SQL statement returns the same rows as DuckDB
running that statement over the same tables (dirty table set and smallest scale)."""

from __future__ import annotations

import os

import pytest

from compare import data_root, diff, duck
from lakeops.plans import stream_jobs, table_jobs, warehouse_jobs
from lakeops.plans.sql import reference_sql

SQL = reference_sql()


def job(name):
    for module in (warehouse_jobs, table_jobs, stream_jobs):
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    df = job(name)(spark, folder)
    expected = duck(folder).sql(SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    problem = diff([tuple(r) for r in df.collect()], expected.fetchall())
    assert not problem, problem


def test_every_reference_sql_has_a_job():
    for name in SQL:
        job(name)
