"""Every job with a DuckDB statement returns what DuckDB computes from the same tables."""

import importlib

import pytest

from eventlens.plans.oracles import ORACLE_SQL
from eventlens.testing import duckdb_rows, same_rows, spark_rows

PLAN_MODULES = ["orders", "clickstream", "logs", "rosters", "people", "stores", "classifier", "generators"]


def plan(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"eventlens.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, data_root, scale, name):
    base = f"{data_root}/{scale}"
    got = spark_rows(plan(name)(spark, base))
    want = duckdb_rows(base, ORACLE_SQL[name])
    ok, msg = same_rows(got, want)
    assert ok, msg
