"""Compare every query that has a SQL equivalent with DuckDB's result for that SQL."""

import pytest

from tablewarden import queries
from tablewarden.queries import sql
from tablewarden.session import session_settings
from tests.support import assert_same_rows, connect_duckdb, run_selected_queries


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir):
    """Run the queries, disabling auto-broadcast on edge-case data to exercise large-data paths."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"} if data_dir == odd_dir else {}
    with session_settings(spark, conf):
        yield from run_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize(
    "name", [name for name in sql.names() if name in queries.get_query_registry()]
)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = connect_duckdb(data_dir).sql(sql.statement(name))
    expected_rows = expected.fetchall()
    assert expected_rows, "the data does not exercise this query"
    actual = results[name].result()
    assert actual.column_names == expected.columns
    assert_same_rows(actual, expected_rows)
