"""Tests for reconciling granted privileges and deriving access rules from them."""

from datetime import datetime

import pytest

from tablewarden import Warehouse
from tablewarden.cli import main
from tablewarden.jobs.privileges import derive_access_files, reconcile_privileges
from tests.support import (
    make_node,
    collect_sorted_tuples,
    read_script_lines,
    crash_before_write,
    stored,
    write_tables,
)

ANN, HR = ("user", "ann"), ("dw", "hr")
RULE_COLUMNS = (
    "project_name",
    "database_name",
    "identity_type",
    "identity_name",
    "rule_path",
    "access_level",
)
EXPECTED_STATEMENTS = [
    'REVOKE DELETE ON hr.staff FROM "ann";',
    'REVOKE DROP ON hr.staff FROM "ann";',
    'REVOKE REFERENCES ON hr.staff FROM "ann";',
    "REVOKE SELECT ON hr.desks FROM PUBLIC;",
    'GRANT INSERT ON hr.desks TO "ann";',
    'GRANT UPDATE ON hr.desks TO "ann";',
    'GRANT USAGE ON SCHEMA hr TO "ann";',
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    models = ("staff", "desks", "shared", "leave")
    warehouse_dir = write_tables(
        tmp_path_factory.mktemp("warehouse"),
        manifest_nodes=[
            *(make_node(f"m/{name}.sql") for name in models[:3]),
            make_node("leave.sql", "typo"),
        ],
        access_rules=[
            (1, "shop", "dw", *ANN, "/", "read_write"),
            (2, "typo", "dw", "user", "anne", "/", "read"),
        ],
        identities=[("ann", "user", None)],
        catalog_columns=[(*HR, name, "VIEW", "id", "int") for name in models],
        access_state=[
            ("retired", *HR, "shared", "table", *ANN, "[]", "[]", datetime(2025, 1, 1))
        ],
        granted_privileges=[
            (*HR, "staff", *ANN, "ALL", "root"),
            *((*HR, name, *ANN, "SELECT", "root") for name in models[1:]),
            (*HR, "desks", "public", "public", "SELECT", None),
            (*HR, "desks", "user", "gone", "SELECT", None),
            (*HR, "shared", *ANN, "DROP", None),
            (*HR, None, *ANN, "CREATE", None),
        ],
    )
    return Warehouse(spark, warehouse_dir)


def test_reconcile_recovers_from_crash_and_is_idempotent(spark, warehouse, tmp_path):
    with crash_before_write("/granted_privileges"):
        reconcile_privileges(warehouse, str(tmp_path))
    for _ in range(2):
        script = reconcile_privileges(warehouse, str(tmp_path))
        assert collect_sorted_tuples(script, "seq", "statement") == list(
            enumerate(EXPECTED_STATEMENTS, 1)
        )
    assert read_script_lines(tmp_path / "runs/first/scripts") == EXPECTED_STATEMENTS
    assert reconcile_privileges(warehouse, str(tmp_path), "second").isEmpty()

    failed_projects, shared_tables = (
        stored(spark, tmp_path / "runs/first" / name)
        for name in ("failed_projects", "shared_tables")
    )
    assert collect_sorted_tuples(failed_projects) == [("typo", "unknown_identity")]
    assert collect_sorted_tuples(shared_tables, "model_name", "reason") == [
        ("shared", "unknown_project")
    ]


def test_dry_run_writes_full_plan_without_modifying_state(spark, warehouse, tmp_path):
    path_args = ["--warehouse", warehouse.folder, "--store", str(tmp_path / "store")]
    assert (
        main(["reconcile", *path_args, "--output", str(tmp_path), "--dry-run"], spark)
        == 0
    )
    assert read_script_lines(tmp_path / "runs/first/scripts") == EXPECTED_STATEMENTS
    assert [path.name for path in tmp_path.iterdir()] == ["runs"]


def test_derived_rules_do_not_overgrant_and_uncovered_privileges_are_reported(
    spark, warehouse, tmp_path
):
    rules = derive_access_files(warehouse, str(tmp_path))
    assert collect_sorted_tuples(
        rules, "project_name", "rule_path", "access_level", "node_count"
    ) == [
        ("shop", "/", "read", 3),
        ("shop", "/m/staff/", "all", 1),
        ("typo", "/", "read", 1),
    ]
    uncovered = stored(spark, tmp_path / "uncovered")
    assert collect_sorted_tuples(uncovered, "model_name", "privileges") == [
        ("shared", ["DROP"])
    ]
