"""Check that every query handles empty input tables."""

import pytest

from tagtide import catalog
from tests.support import TABLES, append_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_rows(tables_dir, table, [])
    return str(tables_dir)


@pytest.mark.usefixtures("two_partitions")
@pytest.mark.parametrize(
    ("name", "query"), catalog.queries().items(), ids=catalog.queries()
)
def test_query_handles_empty_tables(spark, empty_dir, name, query):
    fixed_row_counts = {"trailing_zero_histogram": 33}
    assert len(query(spark, empty_dir).collect()) == fixed_row_counts.get(name, 0)
