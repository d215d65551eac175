"""Check that every query runs against a warehouse of empty tables."""

import pyarrow.parquet as pq
import pytest

from tablewarden import queries
from tests.odd_warehouse import SALES_TABLES
from tests.support import create_arrow_table, run_selected_queries, write_tables

FIXED_ROW_COUNTS = {
    "access_rollup": 1,
    "mask_leak_audit": 22,
    "mask_unsupported_types": 12,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("empty")
    for name, (schema, _) in SALES_TABLES.items():
        pq.write_table(
            create_arrow_table([], schema), warehouse_dir / f"{name}.parquet"
        )
    return write_tables(warehouse_dir)


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    yield from run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", queries.get_query_registry())
def test_query_runs_on_empty_tables(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
