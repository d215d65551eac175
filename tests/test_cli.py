"""Tests for CLI commands other than `configure`, using a single-table warehouse. The personal data
and truncated JSON are synthetic.
"""

import hashlib
import json
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tablewarden import queries
from tablewarden.cli import main
from tablewarden.storage.scripts import BuildScripts
from tests.support import (
    create_arrow_table,
    collect_sorted_tuples,
    read_script_lines,
    stored,
    write_tables,
)

NOW = datetime(2025, 7, 1)
STAFF_TABLE = ("dw", "hr", "staff")
GRANTS = ['GRANT SELECT ON hr.staff TO "ann";', 'GRANT USAGE ON SCHEMA hr TO "ann";']
REVOKES = [
    'REVOKE SELECT ON hr.staff FROM "ann";',
    'REVOKE USAGE ON SCHEMA hr FROM "ann";',
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> str:
    node = ("shop", *STAFF_TABLE, "table")
    statements_json = (json.dumps(GRANTS), json.dumps(REVOKES[:1]))
    return write_tables(
        tmp_path_factory.mktemp("warehouse"),
        identities=[("ann", "user", None)],
        catalog_columns=[(*STAFF_TABLE, "BASE TABLE", "country", "char(2)")],
        masking_rules=[
            (1, "shop", "staff", [("country", None, None), ("name", None, None)])
        ],
        access_state=[(*node, "user", "ann", *statements_json, NOW)],
        model_runs=[(7, *node, None, NOW, NOW)],
        configure_requests=[
            {"request_id": 1, "project_name": "shop", "requested_at": NOW}
        ],
    )


@pytest.fixture
def places(warehouse, tmp_path) -> list[str]:
    return ["--warehouse", warehouse, "--output", str(tmp_path / "out")]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries.get_query_registry().keys() and all(
        descriptions.values()
    )


def test_run_writes_query_result_to_output_dir(spark, places, tmp_path):
    assert main(["run", "current_privileges", *places], spark) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "privileges"
    ) == [("SELECT",)]


@pytest.mark.parametrize(("verb", "script"), [("reapply", GRANTS), ("revoke", REVOKES)])
def test_reapplies_or_revokes_all_stored_grants(spark, places, tmp_path, verb, script):
    assert (
        main([f"{verb}-grants", *places, "--store", str(tmp_path / "store")], spark)
        == 0
    )
    part_files = sorted(tmp_path.glob("out/scripts/*/project_name=shop/part-*"))
    assert (
        "".join(part_file.read_text() for part_file in part_files).splitlines()
        == script
    )
    assert not (tmp_path / "store").exists()


def test_offboarding_revokes_grants_when_stored_revokes_are_malformed(spark, tmp_path):
    truncated_json = '["REVOKE ALL ON hr.st'
    statements = {
        "ann": ('["GRANT ALL ON hr.staff TO \\"ann\\";"]', truncated_json),
        "bo": (None, truncated_json),
        "cy": (None, None),
    }
    warehouse = write_tables(
        tmp_path / "warehouse",
        identities=[(name, "user", None) for name in statements],
        catalog_columns=[(*STAFF_TABLE, "BASE TABLE", "id", "int")],
        access_state=[
            ("shop", *STAFF_TABLE, "table", "user", name, *statements[name], NOW)
            for name in statements
        ],
    )
    command = [
        "revoke-grants",
        "--warehouse",
        warehouse,
        "--store",
        str(tmp_path / "store"),
    ]
    identity_args = ["--identity", "user", "ann", "--identity", "user", "bo"]
    assert main([*command, *identity_args, "--output", str(tmp_path)], spark) == 0
    assert read_script_lines(tmp_path / "scripts") == [
        'REVOKE ALL ON hr.staff FROM "ann";',
        'REVOKE ALL ON hr.staff FROM "bo";',
        'REVOKE USAGE ON SCHEMA hr FROM "ann";',
        'REVOKE USAGE ON SCHEMA hr FROM "bo";',
    ]
    assert collect_sorted_tuples(
        stored(spark, tmp_path / "unreadable"), "identity_name"
    ) == [("bo",)]


@pytest.mark.parametrize(
    ("command", "table"), [("hooks", "grant_scripts"), ("follow-builds", "log")]
)
def test_generates_grant_script_for_build(spark, places, tmp_path, command, table):
    assert main([command, *places, "--store", str(tmp_path / "store")], spark) == 0
    script_df = BuildScripts(spark, str(tmp_path / "out" / table)).script(7)
    assert [row.statement for row in script_df.collect()] == GRANTS


def test_follow_builds_rerun_processes_only_new_builds(spark, warehouse, tmp_path):
    warehouse_copy = shutil.copytree(
        warehouse, tmp_path / "copy", ignore=shutil.ignore_patterns("model_r*")
    )
    (warehouse_copy / "model_runs.parquet").mkdir()
    command = [
        "follow-builds",
        "--warehouse",
        str(warehouse_copy),
        "--store",
        str(tmp_path / "store"),
    ]
    for batch_id, run_ids in enumerate([(1, 2), (2, 3)]):
        builds = [
            (run_id, "shop", *STAFF_TABLE, "table", None, NOW, NOW)
            for run_id in run_ids
        ]
        pq.write_table(
            create_arrow_table(builds, "model_runs"),
            warehouse_copy / f"model_runs.parquet/{batch_id}",
        )
        assert main([*command, "--output", str(tmp_path)], spark) == 0
    grants_df = stored(spark, tmp_path / "log").where("phase = 'grant'")
    assert collect_sorted_tuples(grants_df.groupBy("run_id").count()) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_publish_masks_columns_using_rules_and_declared_types(spark, places, tmp_path):
    source_path = tmp_path / "staff.parquet"
    pq.write_table(
        create_arrow_table([(1, "Ann", "XA")], "id int, name string, country string"),
        source_path,
    )
    command = [
        "publish",
        *places,
        "--table",
        *STAFF_TABLE,
        "--source",
        str(source_path),
    ]
    assert main([*command, "--project", "misspelt"], spark) == 2
    assert not (tmp_path / "out").exists()

    assert main([*command, "--project", "shop"], spark) == 0
    published_df = stored(spark, tmp_path / "out/copy")
    assert collect_sorted_tuples(published_df) == [
        (1, hashlib.md5(b"Ann").hexdigest(), "**")
    ]


def test_request_files_are_ingested(spark, warehouse, tmp_path):
    (tmp_path / "rules").mkdir()
    (tmp_path / "rules/1.yml").write_text(
        "databases: {dw: {users: {ann: {+access_level: all}}}}"
    )
    command = [
        *("ingest", "--requests", f"{warehouse}/configure_requests.parquet"),
        *(
            "--manifests",
            str(tmp_path / "absent"),
            "--access-files",
            str(tmp_path / "rules"),
        ),
    ]
    assert main([*command, "--output", str(tmp_path)], spark) == 0
    quarantine_df = stored(spark, tmp_path / "manifests/quarantine")
    assert collect_sorted_tuples(quarantine_df, "reason") == [("missing_file",)]
    rules_df = stored(spark, tmp_path / "access/rules")
    assert collect_sorted_tuples(rules_df) == [(1, "dw", "user", "ann", 1, "/", "all")]
