"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import importlib

import pytest

from crimpstat.plans import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

PLAN_MODULES = ("logs", "accounting", "reports", "spc", "ingest", "snapshots")


def job(name):
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"crimpstat.plans.{m}")
        except ImportError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


SQL = reference_sql.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small_dir, name):
    cols, rows = duckdb_rows(small_dir, SQL[name])
    assert_same_rows(job(name)(spark, small_dir), cols, rows)
