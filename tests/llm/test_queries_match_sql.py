"""Test that corpus queries with a SQL equivalent match the results of that SQL in DuckDB."""

import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.tables import DOCUMENTS, EMBEDDINGS
from tallyhouse.plain_sql import load_statements
from tallyhouse.sources.tables import table_path
from tests.llm.support import to_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.deduplicated_lines,
        queries.shingle_groups,
    ],
)
def test_matches_sql(spark, medium_data, query):
    with duckdb.connect() as conn:
        for table_name in (DOCUMENTS, EMBEDDINGS):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(medium_data, table_name)}'"
            )
        expected = conn.sql(load_statements()[query.__name__])
        result_df = query(spark, medium_data)
        assert result_df.columns == expected.columns
        assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
            expected.fetchall()
        )
