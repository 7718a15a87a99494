"""Tests that each built-in query matches its reference SQL, where one is defined."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from logtally import plans
from tests.support import assert_matches_sql

PLAN_MODULES = [
    importlib.import_module(f"{plans.__name__}.{info.name}")
    for info in pkgutil.iter_modules(plans.__path__)
]
QUERY_SQL_CASES = [
    pytest.param(query, vars(module)[f"{name.upper()}_SQL"], id=name)
    for module in PLAN_MODULES
    for name, query in vars(module).items()
    if callable(query) and f"{name.upper()}_SQL" in vars(module)
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
