"""Check every query that has a SQL equivalent against DuckDB, on sample and edge-case rows."""

import pytest

from tagtide import catalog
from tests.support import assert_tables_equal, run_duckdb_query

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.queries().items()
    if catalog.get_duckdb_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_dir, name):
    expected = run_duckdb_query(odd_dir, catalog.get_duckdb_sql(QUERIES_WITH_SQL[name]))
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES_WITH_SQL[name](spark, odd_dir), expected)
