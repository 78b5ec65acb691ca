"""Tests that each built-in query with a reference SQL statement exactly matches its result."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from windrow.plans.catalog import discover_queries
from windrow.plans.statements import load_statements

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, empty_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert (
        expected.num_rows or data_dir == empty_dir
    ), "the tables do not exercise this query"
    assert_same_rows(discover_queries()[name](spark, data_dir), expected)
