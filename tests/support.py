"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden import queries
from tablewarden.sources.schemas import SCHEMAS
from tablewarden.storage.versioned import VersionedFolder, VersionedTable


def create_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dicts may omit columns.

    `schema` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def make_node(file_path: str, project: str = "shop", **overrides) -> dict:
    """Build a `manifest_nodes` row for a table in dw.hr, named after the file stem."""
    name = Path(file_path).stem
    resource_type = "seed" if file_path.endswith(".csv") else "model"
    return {
        "unique_id": f"{resource_type}.{name}",
        "project_name": project,
        "adapter_type": "redshift",
        "package_name": project,
        "database_name": "dw",
        "schema_name": "hr",
        "model_name": name,
        "materialization": "table",
        "file_path": file_path,
    } | overrides


def write_tables(output_dir: Path, **tables: Iterable) -> str:
    """Write all warehouse input tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def stored(spark: SparkSession, path: Path) -> DataFrame:
    return VersionedTable(spark, str(path)).read()


def read_script_lines(scripts_dir: Path | str, key: str = "**") -> list[str]:
    """Return the lines of the latest scripts. `key` globs subdirectories, e.g. a project partition."""
    part_files = sorted(max(Path(scripts_dir).iterdir()).glob(f"{key}/part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = result.select(list(columns)) if columns else result
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=repr)


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Yield a mapping of query names to result futures, for use in a fixture.

    Names come from the `name` parameter of the module's selected tests. Queries run
    concurrently because a single small query leaves most cores idle.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def run_query(name: str) -> pa.Table:
        return queries.get_query_registry()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        f"{value:.10g}" if isinstance(value, float) else value for value in row
    )


def assert_same_rows(
    result: DataFrame | pa.Table, expected: Iterable[Iterable]
) -> None:
    """Assert that rows are equal as multisets, comparing floats to ten significant digits."""
    actual_counts = Counter(map(_normalize_row, collect_sorted_tuples(result)))
    expected_counts = Counter(map(_normalize_row, expected))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert not (
        missing or extra
    ), f"{len(missing)} missing, such as {missing[:3]}; {len(extra)} extra, such as {extra[:3]}"


@cache
def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_before_write(part_of_path: str, after: int = 0) -> Iterator[None]:
    """Inject a crash before a commit to a path containing `part_of_path`.

    The first `after` matching commits succeed. Asserts that the block fails with this crash.
    """
    original_commit = VersionedFolder._commit
    allowed_commits = iter(range(after))

    def commit_or_crash(folder: VersionedFolder, *args) -> None:
        if part_of_path in folder.path and next(allowed_commits, None) is None:
            raise SimulatedCrash("stopped on purpose")
        original_commit(folder, *args)

    with patch.object(VersionedFolder, "_commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()
