"""Tests for masking rules, policy attachments and masking plans on small hand-written inputs."""

import pytest

from tablewarden.operators.attachments import diff_attachments
from tablewarden.operators.masking_rules import (
    flatten_masked_columns,
    join_masking_rules,
)
from tablewarden.operators.memberships import get_user_privilege_sources
from tablewarden.operators.nodes import eligible_nodes
from tablewarden.operators.viewers import (
    compute_grantee_precedence,
    compute_viewer_column_effects,
)
from tests.support import create_df, make_node, collect_sorted_tuples

STAFF = ("dw", "hr", "staff")
PUBLIC = ("public", "public")


def _build_masked_nodes(spark, *entries: list | None):
    nodes = eligible_nodes(
        create_df(spark, [make_node("models/staff.sql")], "manifest_nodes")
    )
    rules = [(i, "shop", "staff", columns) for i, columns in enumerate(entries)]
    return join_masking_rules(nodes, create_df(spark, rules, "masking_rules"))


def _build_catalog_columns(spark, **column_types: str):
    columns = [(*STAFF, "BASE TABLE", *column) for column in column_types.items()]
    return create_df(spark, columns, "catalog_columns")


@pytest.mark.parametrize(
    ("entries", "listing"),
    [
        ([], [(0, None, None, None)]),
        ([[("pay", None, [])]], [(1, "pay", "", "")]),
        ([[("pay", ["ann"], None)]], [(1, "pay", "ann", "")]),
        ([[("pay", [], ["sso:hr"])]], [(1, "pay", "", "sso:hr")]),
        (
            [
                [
                    ("pay", ["bo", None, "ann"], ["hr", "audit"]),
                    None,
                    ("age", None, None),
                ]
            ],
            [(1, "pay", "bo\nann", "hr\naudit"), (2, "age", "", "")],
        ),
        ([None, [("pay", None, None)]], [(0, None, None, None)]),
    ],
)
def test_node_uses_columns_from_first_masking_rule(spark, entries, listing):
    assert (
        collect_sorted_tuples(
            flatten_masked_columns(_build_masked_nodes(spark, *entries), [])
        )
        == listing
    )


def test_highest_priority_policy_applies_and_ties_resolve_to_masked(spark):
    users = [(name, "user", [("role", "lead")]) for name in ("ann", "bo")] + [
        ("cy", "user", None)
    ]
    roles = [("lead", "role", [("role", "hr")]), ("hr", "role", None)]
    attachments = [
        (*STAFF, '["pay"]', *PUBLIC, "shop_mask_int", 0),
        (*STAFF, '["pay"]', "hr", "role", "shop_unmask_int", 10),
        (*STAFF, '["pay"]', "bo", "user", "hand_made", 10),
    ]
    effects = compute_viewer_column_effects(
        compute_grantee_precedence(create_df(spark, attachments, "attached_policies")),
        get_user_privilege_sources(create_df(spark, users + roles, "identities")),
    )
    assert collect_sorted_tuples(effects, "user_name", "effect") == [
        ("ann", "raw"),
        ("bo", "masked"),
    ]
