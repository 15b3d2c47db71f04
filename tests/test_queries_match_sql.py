"""Test that every query with a SQL equivalent returns the same rows as that statement."""

import pytest

from tallyhouse.catalogue import QUERIES
from tallyhouse.plain_sql import load_statements
from tests.support import assert_matches_sql

SQL_STATEMENTS = load_statements()


@pytest.mark.parametrize("data", ["odd_data", "empty_data", "small_data"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_STATEMENTS])
def test_matches_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).isEmpty()
