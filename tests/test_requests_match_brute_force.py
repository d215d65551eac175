"""Compare configure request jobs with brute-force Python, since SQL cannot parse their YAML."""

import pytest
from tablewarden.queries import configure, sql, streams
from tablewarden.queries import requests as queries
from tests.brute_force import load_sorted_requests, compute_desired_access
from tests.support import assert_same_rows, connect_duckdb, read_rows, stored


def test_validate_requests(spark, data_dir):
    expected = [
        (request.request_id, request.project_name, *request.verdict)
        for request in load_sorted_requests(data_dir)
    ]
    assert_same_rows(queries.validate_requests(spark, data_dir), expected)


def test_request_access_impact(spark, data_dir):
    expected, latest_by_project = [], {}
    for request in filter(lambda req: req.sets_access, load_sorted_requests(data_dir)):
        previous_id, old = latest_by_project.get(request.project_name, (None, {}))
        new = request.levels
        changed_count = sum(old[key] != new[key] for key in old.keys() & new.keys())
        counts = (
            len(new),
            len(new.keys() - old.keys()),
            len(old.keys() - new.keys()),
            changed_count,
        )
        expected.append(
            (request.request_id, request.project_name, previous_id, *counts)
        )
        latest_by_project[request.project_name] = request.request_id, new
    assert_same_rows(queries.request_access_impact(spark, data_dir), expected)


def test_access_rule_history(spark, data_dir):
    periods, open_periods_by_project = [], {}
    for request in filter(lambda req: req.sets_access, load_sorted_requests(data_dir)):
        levels = {
            (request.project_name, database, identity_type, identity_name, path): level
            for database, rules in request.rules.items()
            for identity_type, identity_name, _, path, level in reversed(rules)
            if path
        }
        open_periods = open_periods_by_project.setdefault(request.project_name, {})
        for rule in [
            rule
            for rule, period in open_periods.items()
            if levels.get(rule) != period[-3]
        ]:
            open_periods.pop(rule)[-1] = request.requested_at
        for rule in levels.keys() - open_periods.keys():
            open_periods[rule] = [
                *rule,
                request.request_id,
                levels[rule],
                request.requested_at,
                None,
            ]
            periods.append(open_periods[rule])
    assert_same_rows(queries.access_rule_history(spark, data_dir), periods)


def test_active_config_per_build(spark, data_dir):
    requests = load_sorted_requests(data_dir)
    expected = set()
    for run in read_rows(data_dir, "model_runs"):
        project_requests = [
            req for req in requests if req.project_name == run["project_name"]
        ]
        if not project_requests or run["materialization"] == "ephemeral":
            continue
        outcome = None, "no_config"
        for request in project_requests:
            if (
                request.verdict[0] == "ok"
                and request.requested_at <= run["finished_at"]
            ):
                key_columns = ("database_name", "schema_name", "model_name")
                is_covered = any(
                    all(node[c] == run[c] for c in key_columns)
                    for node in request.governed
                )
                outcome = request.request_id, (
                    "covered" if is_covered else "unknown_table"
                )
        expected.add((run["run_id"], run["project_name"], *outcome))
    assert_same_rows(queries.builds_config_in_force(spark, data_dir), expected)


def test_stream_configure_requests(spark, data_dir):
    assert_same_rows(
        streams.stream_configure_requests(spark, data_dir),
        compute_desired_access(data_dir),
    )


def test_policy_scripts_cover_loaded_projects_and_latest_requests(spark, data_dir):
    nodes = connect_duckdb(data_dir).sql(sql.statement("eligible_nodes"))
    project_databases = set(nodes.select("project_name, database_name").fetchall())
    for request in {
        req.project_name: req for req in load_sorted_requests(data_dir)
    }.values():
        if request.verdict[0] == "ok" and request.with_masking is not False:
            project_databases |= {
                (request.project_name, node["database_name"])
                for node in request.governed
            }
    definitions = dict(
        connect_duckdb(data_dir).sql(sql.statement("policy_definitions")).fetchall()
    )
    mask_types = (
        "bigint boolean char date decimal double_precision int real smallint super time"
    )
    mask_types += " timetz timestamp timestamptz varchar"
    suffixes = [
        f"_{effect}_{name}"
        for name in mask_types.split()
        for effect in ("mask", "unmask")
    ]
    existing_policies = {
        (row["database_name"], row["policy_name"])
        for row in read_rows(data_dir, "policy_registry")
    }

    expected = []
    for project, database in project_databases:
        missing = [
            suffix
            for suffix in suffixes
            if (database, project + suffix) not in existing_policies
        ]
        for seq, suffix in enumerate(missing, 1):
            statement = f"CREATE MASKING POLICY {project}{suffix}{definitions[suffix]}"
            expected.append((project, database, seq, project + suffix, statement))
    assert_same_rows(configure.policy_ddl_scripts(spark, data_dir), expected)
