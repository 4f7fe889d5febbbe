"""Check each query that has reference SQL against that SQL, on edge-case and empty tables."""

import importlib.util

import pytest

from riskloom.plans.catalog import discover_queries
from tests.compare import assert_same_rows, run_sql


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := _get_reference_sql(query))
}


def test_most_queries_have_reference_sql():
    assert len(QUERIES_WITH_SQL) >= 53


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    expected = run_sql(awkward_dir, sql)
    assert len(expected) > 0
    assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(query(spark, empty_dir), run_sql(empty_dir, sql))
