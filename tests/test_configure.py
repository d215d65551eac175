"""Tests for the configure job: generated scripts, persisted state and crash recovery."""

import json
from datetime import datetime, timedelta

import pytest

from tablewarden import Warehouse
from tablewarden.errors import UnknownIdentityError
from tablewarden.operators.identities import check_access_identities
from tablewarden.operators.nodes import eligible_nodes
from tests.support import (
    make_node,
    stored,
    write_tables,
)

NOW = datetime(2025, 7, 1)
EARLIER = NOW - timedelta(days=1)
LATER = NOW + timedelta(days=1)

ACCESS_SCRIPT = [
    'REVOKE ALL ON hr.staff FROM "ann";',
    'GRANT SELECT ON hr.staff TO "ann";',
    'GRANT USAGE ON SCHEMA hr TO "ann";',
]
MASKING_SCRIPT = [
    'detach masking policy shop_mask_int on hr.staff ("age") from public;',
    'ATTACH MASKING POLICY shop_mask_varchar ON hr.staff("email") TO PUBLIC;',
    'ATTACH MASKING POLICY shop_unmask_varchar ON hr.staff("email") TO ROLE "hr" PRIORITY 10;',
]


def _make_state_row(project: str, model: str) -> tuple:
    grants = [f'GRANT ALL ON hr.{model} TO "ann";']
    revokes = [f'REVOKE ALL ON hr.{model} FROM "ann";']
    statements = json.dumps(grants), json.dumps(revokes)
    return project, "dw", "hr", model, "table", "user", "ann", *statements, EARLIER


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    """Build three projects: shop (valid), typo (unknown user) and lax (unknown masking grantee)."""
    models = {"shop": "staff", "typo": "leave", "lax": "desks"}
    column_types = {"email": "text", "age": "int4", "home": "geometry"}
    masked_columns = [("email", None, ["hr"]), ("home", [], []), ("Age", [], [])]
    warehouse_dir = write_tables(
        tmp_path_factory.mktemp("warehouse"),
        manifest_nodes=[
            make_node(f"models/{model}.sql", project)
            for project, model in models.items()
        ],
        access_rules=[
            (
                i,
                project,
                "dw",
                "user",
                "anne" if project == "typo" else "ann",
                "/",
                "read",
            )
            for i, project in enumerate(models)
        ],
        masking_rules=[
            (1, "shop", "staff", masked_columns),
            (2, "typo", "leave", masked_columns),
            (3, "lax", "desks", [("email", ["nobody"], None)]),
        ],
        identities=[("ann", "user", None), ("hr", "role", None)],
        catalog_columns=[
            ("dw", "hr", model, "BASE TABLE", *column)
            for model in models.values()
            for column in column_types.items()
        ],
        attached_policies=[
            ("dw", "hr", "staff", '["age"]', "public", "public", "shop_mask_int", 0)
        ],
        policy_registry=[("shop_mask_int", "dw"), ("hand_made", "dw")],
        access_state=[
            _make_state_row(project, model) for project, model in models.items()
        ],
        model_runs=[(7, "shop", "dw", "hr", "staff", "table", None, LATER, LATER)],
    )
    return Warehouse(spark, warehouse_dir)


def test_unknown_identities_fail_in_raise_mode(warehouse):
    nodes = eligible_nodes(warehouse["manifest_nodes"])
    rules = warehouse["access_rules"]
    with pytest.raises(UnknownIdentityError, match="typo .* user:anne"):
        check_access_identities(nodes, rules, warehouse["identities"], "raise")
    valid_nodes = nodes.where("project_name = 'shop'")
    assert check_access_identities(
        valid_nodes, rules, warehouse["identities"], "raise"
    ).isEmpty()
