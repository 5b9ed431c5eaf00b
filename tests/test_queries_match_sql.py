"""Every query with reference SQL returns exactly the same result as that SQL run in DuckDB."""

import pytest

from heritally.plans.registry import all_queries, get_query_sql
from tests.support import to_multiset, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, table_dir, name):
    result_df = QUERIES_WITH_SQL[name](spark, table_dir)
    expected = run_sql(table_dir, get_query_sql(QUERIES_WITH_SQL[name]))
    expected_rows = to_multiset(expected.fetchall())

    assert expected_rows
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == expected_rows
