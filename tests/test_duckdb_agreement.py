"""Each job equals its DuckDB statement on the small odd-rows copy and on sf0.001."""

import os

import pytest

from hirelens.plans import duckdb_sql, jobs
from tests.compare import compare, duck_connection

NAMES = sorted(n[:-4].lower() for n in dir(duckdb_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {path}")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, folder, name):
    con = duck_connection(folder)
    ok, msg = compare(getattr(jobs, name)(spark, folder), con, getattr(duckdb_sql, name.upper() + "_SQL"))
    assert ok, msg
