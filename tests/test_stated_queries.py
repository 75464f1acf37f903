"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.support.compare import assert_rows_equal, collect_records, stated
from tests.support.parallel import run_selected
from turnwire.cli import named_queries
from turnwire.queries import sql

QUERIES = named_queries()


@pytest.fixture(scope="module")
def results(request, spark, folder):
    return run_selected(
        request, lambda name: collect_records(QUERIES[name](spark, folder))
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if sql.has_statement(name)])
def test_query_matches_reference_sql(results, folder, name):
    expected = stated(folder, name)
    assert expected
    assert_rows_equal(results[name].result(), expected)
