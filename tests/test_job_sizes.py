"""Tests for the intermediate row counts and task counts of jobs on one project with many tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import pytest

from tablewarden import Warehouse, session
from tablewarden.audits import drift
from tablewarden.jobs import privileges
from tablewarden.mining import access_rules
from tablewarden.session import session_settings
from tests.support import assert_same_rows, make_node, write_tables

ANN = ("user", "ann")
HR = ("dw", "hr")
NOW = datetime(2025, 7, 1)
MODELS = [f"table{i}" for i in range(100)]
ROLES = [f"role{i}" for i in range(60)]
TASKS = 8


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    """Build deeply nested models on which a user with many roles has ALL instead of read access."""
    role_memberships = [
        {"identity_type": "role", "identity_name": name} for name in ROLES
    ]
    grants = {name: f'["GRANT SELECT ON hr.{name} TO ann;"]' for name in MODELS}
    warehouse_dir = write_tables(
        tmp_path_factory.mktemp("warehouse"),
        manifest_nodes=[make_node(f"a/b/c/{name}/d/e/{name}.sql") for name in MODELS],
        access_rules=[(1, "shop", "dw", *ANN, "/", "read")],
        identities=[
            ("ann", "user", role_memberships),
            *((name, "role", None) for name in ROLES),
        ],
        catalog_columns=[(*HR, name, "BASE TABLE", "id", "int") for name in MODELS],
        access_state=[
            ("shop", *HR, name, "table", *ANN, grants[name], "[]", NOW)
            for name in MODELS
        ],
        granted_privileges=[
            (*HR, None, *ANN, "USAGE", None),
            *((*HR, name, *ANN, "ALL", None) for name in MODELS),
        ],
    )
    return Warehouse(spark, warehouse_dir)


@contextmanager
def _kilobyte_tasks(spark) -> Iterator[None]:
    conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    with patch.object(session, "STORED_BYTES_PER_TASK", 2**11), session_settings(
        spark, conf
    ):
        yield


def test_compare_privileges_combines_table_privileges_into_one_row(warehouse):
    assert privileges.compare_privileges(warehouse).count() == len(MODELS) + 1


def test_reconcile_scales_tasks_beyond_session_default(spark, warehouse, tmp_path):
    with _kilobyte_tasks(spark):
        script = privileges.reconcile_privileges(warehouse, str(tmp_path))
    assert script.count() == 5 * len(MODELS)
    assert len(list(tmp_path.glob("runs/first/plan/*/part-*"))) > TASKS
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@contextmanager
def _record_join_row_counts(module, join: str) -> Iterator[list[int]]:
    """Patch the named join function and yield a list that records each call's output row count."""
    row_counts = []
    original_join = getattr(module, join)

    def join_and_count(*args):
        joined_df = original_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    with patch.object(module, join, join_and_count):
        yield row_counts


def test_rule_derivation_skips_redundant_subfolders(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path / "warehouse",
        manifest_nodes=[make_node(f"a/b/{name}/c/d/e/{name}.sql") for name in MODELS],
        identities=[(name, "role", None) for name in ROLES],
        catalog_columns=[(*HR, name, "BASE TABLE", "id", "int") for name in MODELS],
        granted_privileges=[
            (*HR, name, "role", role, "ALL" if name == "table7" else "SELECT", None)
            for name in MODELS
            for role in ROLES
        ],
    )
    with _record_join_row_counts(access_rules, "skew_join") as row_counts:
        rules = privileges.derive_access_files(
            Warehouse(spark, warehouse_dir), str(tmp_path / "out")
        )
    assert max(row_counts) <= len(MODELS) * len(ROLES)
    assert_same_rows(
        rules.select("rule_path", "access_level", "node_count"),
        [("/", "read", len(MODELS)), ("/a/b/table7/", "all", 1)] * len(ROLES),
    )


def test_drift_impact_skips_roles_unrelated_to_schema(warehouse, tmp_path):
    with _record_join_row_counts(drift, "tiled_join") as row_counts:
        impact = privileges.report_drift_impact(warehouse, str(tmp_path))
    assert max(row_counts) <= len(MODELS)
    expected_row = ("ann", "DELETE,DROP,INSERT,REFERENCES,UPDATE", "")
    assert_same_rows(
        impact.select("user_name", "gained", "lost"), [expected_row] * len(MODELS)
    )
