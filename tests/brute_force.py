"""Brute-force reference implementation of configure requests, used to verify the Spark jobs."""

import json
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property
from pathlib import Path

import yaml

from tablewarden.queries import sql
from tests.support import connect_duckdb, read_rows, write_tables

_PARSE_ERRORS = (
    AssertionError,
    AttributeError,
    KeyError,
    TypeError,
    ValueError,
    yaml.YAMLError,
)


def _get_nested_field(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _items_or_empty(mapping):
    assert mapping is None or all(isinstance(key, str) for key in mapping.keys())
    return list((mapping or {}).items())


def _list_or_empty(values):
    assert values is None or isinstance(values, list)
    return values or []


@dataclass
class Request:
    request_id: int
    project_name: str
    requested_at: datetime
    with_access: bool | None
    with_masking: bool | None
    database_override: str | None
    manifest_json: str | None
    access_yaml: str | None
    masking_yaml: str | None

    @cached_property
    def manifest(self) -> dict | None:
        try:
            manifest = json.loads(self.manifest_json)
            assert isinstance(manifest["nodes"], dict)
            assert manifest["metadata"]["project_name"] == self.project_name
        except _PARSE_ERRORS:
            return None
        return manifest

    @cached_property
    def nodes(self) -> list[dict]:
        nodes = []
        for unique_id, raw_node in (
            _get_nested_field(self.manifest, "nodes") or {}
        ).items():
            fields = {
                "package_name": _get_nested_field(raw_node, "package_name"),
                "database_name": _get_nested_field(raw_node, "database"),
                "schema_name": _get_nested_field(raw_node, "schema"),
                "model_name": _get_nested_field(raw_node, "name"),
                "materialization": _get_nested_field(
                    raw_node, "config", "materialized"
                ),
                "file_path": _get_nested_field(raw_node, "original_file_path"),
            }
            resource_type = unique_id.split(".")[0]
            fields["governed"] = (
                None not in fields.values()
                and fields["package_name"] == self.project_name
                and resource_type in ("model", "seed", "snapshot")
                and (resource_type, fields["materialization"]) != ("model", "ephemeral")
            )
            key_fields = {"unique_id": unique_id, "project_name": self.project_name}
            nodes.append(key_fields | {"adapter_type": self.engine} | fields)
        return nodes

    @property
    def engine(self) -> str | None:
        return _get_nested_field(self.manifest, "metadata", "adapter_type")

    @property
    def governed(self) -> list[dict]:
        return [node for node in self.nodes if node["governed"]]

    @cached_property
    def rules(self) -> dict[str, list[tuple]] | None:
        """Access rules by database, as (identity type, identity name, position, path, level)."""
        try:
            databases = yaml.safe_load(self.access_yaml)["databases"]
            assert databases is not None
            return {
                database: [
                    (section[:-1], name, *rule)
                    for section, identities in _items_or_empty(sections)
                    if section in ("users", "roles", "groups")
                    for name, tree in _items_or_empty(identities)
                    for rule in self._walk(tree)
                ]
                for database, sections in _items_or_empty(databases)
            }
        except _PARSE_ERRORS:
            return None

    @staticmethod
    def _walk(tree) -> list[tuple]:
        rules = []
        pending = [("/", *item) for item in _items_or_empty(tree)]
        while pending:
            path, key, value = pending.pop(0)
            if key.startswith("+access_level"):
                assert value in ("read", "write", "read_write", "all")
                rules.append((len(rules) + 1, path, value))
            else:
                pending[:0] = [
                    (path + key + "/", *item) for item in _items_or_empty(value)
                ]
        return rules or [(0, None, None)]

    @cached_property
    def entries(self) -> list[tuple] | None:
        """Masking entries in file order, as (model, [(column, users, roles)])."""
        entries = []
        try:
            models = yaml.safe_load(self.masking_yaml)["configuration"]
            assert models is not None
            for model, config in (
                pair
                for item in _list_or_empty(models)
                for pair in _items_or_empty({**item})
            ):
                entries.append((model, []))
                for item in _list_or_empty(config["columns"]):
                    for column, grantees in _items_or_empty({**item}):
                        grantees = {} if grantees is None else grantees
                        users = _list_or_empty(grantees.get("users_with_access"))
                        roles = _list_or_empty(grantees.get("roles_with_access"))
                        assert all(isinstance(name, str) for name in users + roles)
                        entries[-1][1].append((column, users, roles))
        except _PARSE_ERRORS:
            return None
        return entries

    @cached_property
    def verdict(self) -> tuple[str, str | None]:
        """The validation status and the target database."""
        databases = {node["database_name"] for node in self.governed}
        if self.manifest is None:
            return "bad_manifest", None
        if (self.engine or "").lower() != "redshift":
            return "unsupported_engine", None
        if len(databases) > 1:
            return "multiple_databases", None
        if not databases and not self.database_override:
            return "no_nodes", None
        target_database = self.database_override or databases.pop()
        access_enabled = self.with_access is not False
        masking_enabled = self.with_masking is not False
        error_checks = {
            "missing_access_file": access_enabled and self.access_yaml is None,
            "bad_access_file": access_enabled and self.rules is None,
            "no_database_config": access_enabled
            and target_database not in (self.rules or {}),
            "missing_masking_file": masking_enabled and self.masking_yaml is None,
            "bad_masking_file": masking_enabled and self.entries is None,
        }
        return (
            next((error for error, failed in error_checks.items() if failed), "ok"),
            target_database,
        )

    @property
    def sets_access(self) -> bool:
        return self.verdict[0] == "ok" and self.with_access is not False

    @cached_property
    def levels(self) -> dict[tuple, str]:
        """Access levels keyed by (unique ID, identity type, identity name)."""
        levels = {}
        rules = [rule for rule in self.rules[self.verdict[1]] if rule[3]]
        for node in self.governed:
            extension = ".csv" if node["unique_id"].startswith("seed") else ".sql"
            node_path = "/" + node["file_path"].replace("\\", "/").replace(
                extension, "/"
            )
            for identity_type, name, _, path, level in sorted(
                rules, key=lambda r: (r[3].count("/"), -r[2])
            ):
                if node_path.startswith(path):
                    levels[node["unique_id"], identity_type, name] = level
        return levels


@cache
def load_sorted_requests(data_dir: str) -> list[Request]:
    """Load the requests, deduplicated by ID and sorted oldest first."""
    by_id = {
        row["request_id"]: Request(**row)
        for row in read_rows(data_dir, "configure_requests")
    }
    return sorted(
        by_id.values(), key=lambda request: (request.requested_at, request.request_id)
    )


def compute_desired_access(data_dir: str) -> list[tuple]:
    """Return the access levels granted by each project's latest valid access request."""
    latest_requests = {
        request.project_name: request
        for request in load_sorted_requests(data_dir)
        if request.sets_access
    }
    return [
        (
            project,
            request.request_id,
            unique_id,
            node["schema_name"],
            node["model_name"],
            *identity,
            level,
        )
        for project, request in latest_requests.items()
        for (unique_id, *identity), level in request.levels.items()
        for node in request.governed
        if node["unique_id"] == unique_id
    ]


def manifest_rows(data_dir: str) -> list[tuple]:
    """Return the nodes of all valid manifests."""
    requests = load_sorted_requests(data_dir)
    return [
        (request.request_id, *node.values())
        for request in requests
        for node in request.nodes
    ]


def access_file_rows(data_dir: str) -> list[tuple]:
    """Return the rules of all valid access files."""
    return [
        (request.request_id, database, *rule)
        for request in load_sorted_requests(data_dir)
        for database, rules in (request.rules or {}).items()
        for rule in rules
    ]


def masking_file_rows(data_dir: str) -> list[tuple]:
    """Return the columns listed in all valid masking files."""
    expected = []
    for request in load_sorted_requests(data_dir):
        for entry_number, (model, columns) in enumerate(request.entries or [], 1):
            column_rows = [
                (position, column, "\n".join(users), "\n".join(roles))
                for position, (column, users, roles) in enumerate(columns, 1)
            ]
            for column in column_rows or [(0, None, None, None)]:
                expected.append((request.request_id, entry_number, model, *column))
    return expected


def _write_request_tables(requests, data_dir, folder) -> str:
    """Write a test warehouse whose node and rule tables are built from the requests' files."""
    static_tables = (
        "identities",
        "catalog_columns",
        "attached_policies",
        "access_state",
    )
    return write_tables(
        folder,
        manifest_nodes=[node for request in requests for node in request.governed],
        access_rules=[
            (
                position,
                request.project_name,
                request.governed[0]["database_name"],
                identity_type,
                name,
                *rule,
            )
            for request in requests
            if request.sets_access and request.governed
            for identity_type, name, position, *rule in request.rules[
                request.verdict[1]
            ]
        ],
        masking_rules=[
            (entry_number, request.project_name, *entry)
            for request in requests
            for entry_number, entry in enumerate(request.entries or [])
        ],
        **{name: read_rows(data_dir, name) for name in static_tables},
    )


def script_rows(data_dir: str, tmp_dir: Path) -> list[tuple]:
    """Return the expected statements and errors for each project's latest request."""
    latest_requests = {
        request.project_name: request for request in load_sorted_requests(data_dir)
    }
    valid_requests = [
        request for request in latest_requests.values() if request.verdict[0] == "ok"
    ]
    conn = connect_duckdb(
        _write_request_tables(valid_requests, data_dir, tmp_dir / "tables")
    )

    def plan_and_validate(plan_query: str, validation_query: str) -> tuple[list, set]:
        statements = conn.sql(sql.statement(plan_query)).select(
            "project_name, phase, statement"
        )
        return statements.fetchall(), {
            row[0] for row in conn.sql(sql.statement(validation_query)).fetchall()
        }

    access_plan = plan_and_validate("access_statements", "unknown_access_identities")
    masking_plan = plan_and_validate("masking_statements", "unknown_mask_grantees")
    stages = [
        ("with_access", "unknown_identity", *access_plan),
        ("with_masking", "unknown_grantee", *masking_plan),
    ]
    expected = []
    for project, request in latest_requests.items():
        status = request.verdict[0]
        for flag_name, error, statements, failed_projects in stages:
            if status == "ok" and getattr(request, flag_name) is not False:
                if project in failed_projects:
                    status = error
                else:
                    expected += [
                        (request.request_id, *row)
                        for row in statements
                        if row[0] == project
                    ]
        if status != "ok":
            expected.append((request.request_id, project, "error", status))
    return expected
