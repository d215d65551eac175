"""Test each report on a small inline dataset against expected rows derived manually from its definition.

The people, payroll data and malformed JSON are synthetic.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from decimal import Decimal
from hashlib import md5

import pyarrow.parquet as pq
import pytest

from tablewarden import queries
from tests.odd_warehouse import SALES_TABLES
from tests.support import create_arrow_table, assert_same_rows, make_node, write_tables

OLD = datetime(2025, 1, 1)
NEW = datetime(2025, 2, 1)
HR = ("dw", "hr")
PAYSLIPS = ("core_dw", "payroll", "payslips")
ANN = ("user", "ann")
BO = ("user", "bo")
CY = ("user", "cy")
LEAD = ("role", "lead")
CLERK = ("role", "clerk")
STAFF = ("group", "staff")
PUBLIC = ("public",) * 2
PRIVILEGES_BY_ACCESS_LEVEL = {
    None: [],
    "read": ["SELECT"],
    "write": ["INSERT", "UPDATE"],
    "read_write": ["SELECT", "INSERT", "UPDATE"],
    "all": ["ALL"],
}
# Ann has the lead role, which inherits clerk. Ann and Bo are in the staff group. Cy has no memberships.
IDENTITIES = [
    ("ann", "user", [LEAD, STAFF, STAFF]),
    ("bo", "user", [STAFF, ("role", None)]),
    ("cy", "user", None),
    ("lead", "role", [CLERK]),
    ("clerk", "role", []),
    ("staff", "group", None),
]
# The FNV-1a hashes of the numbers 0 and 1 as eight little-endian bytes.
FNV_OF_0 = 0xA8C7F832281A39C5 - 2**64
FNV_OF_1 = 0x89CD31291D2AEFA4 - 2**64

CASES: dict[str, tuple[dict, list]] = {}


def register_case(name: str, expected: list, **tables) -> None:
    CASES[name] = tables, expected


def make_access_state(
    model, identity, level, at=NEW, project="shop", schema=HR, **overrides
) -> dict:
    grants = [
        f"GRANT {name} ON t TO u;"
        for name in PRIVILEGES_BY_ACCESS_LEVEL[level] + ["USAGE"] * bool(level)
    ]
    field_names = (
        "project_name",
        "database_name",
        "schema_name",
        "model_name",
        "materialization",
    )
    row = dict(zip(field_names, (project, *schema, model, "table"), strict=True))
    row |= {
        "identity_type": identity[0],
        "identity_name": identity[1],
        "created_timestamp": at,
    }
    return row | {"grants": json.dumps(grants), "revokes": "[]"} | overrides


def make_access_rule(
    rule_id, identity, path, level, project="shop", database="dw"
) -> tuple:
    return rule_id, project, database, *identity, path, level


def column(table, name="id", data_type="int", kind="BASE TABLE", schema=HR) -> tuple:
    return *schema, table, kind, name, data_type


def make_policy_attachment(
    table, name, grantee, policy, priority=0, schema=HR
) -> tuple:
    return (
        *schema,
        table,
        json.dumps([name]) if name else "[cut",
        grantee[1],
        grantee[0],
        policy,
        priority,
    )


def make_masking_rule(entry_id, model, *columns) -> tuple:
    return entry_id, "shop", model, [(name, None, None) for name in columns]


def make_model_build(
    run_id, model, materialization, full_refresh=None, at=NEW
) -> tuple:
    return run_id, "shop", *HR, model, materialization, full_refresh, at, NEW


def make_payslip(payslip_id, **overrides) -> dict:
    return {
        "payslip_id": payslip_id,
        "revision": 1,
        "employer_id": 1,
        "received_at": utc_datetime(1, 12),
    } | overrides


def utc_datetime(day: int, hour: int) -> datetime:
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


def make_payslip_attachment(name, grantee, policy, priority=0) -> tuple:
    return make_policy_attachment(
        PAYSLIPS[2], name, grantee, policy, priority, PAYSLIPS[:2]
    )


register_case(
    "hook_gate",
    model_runs=[
        *[make_model_build(1, "masked", "ephemeral", True)] * 2,
        make_model_build(2, "masked", "snapshot"),
        make_model_build(3, "bare", "snapshot"),
        make_model_build(4, "masked", "view"),
        make_model_build(5, "bare", "seed", True),
        make_model_build(6, "bare", "my_incremental", True),
        make_model_build(7, "bare", "incremental"),
        make_model_build(8, "bare", "View", True),
    ],
    attached_policies=[make_policy_attachment("masked", None, PUBLIC, "p")],
    expected=[
        (1, True, "ephemeral", False, False),
        (2, True, "already_masked", False, True),
        (3, False, "bare_snapshot", True, True),
        (4, True, "rebuilt", True, True),
        (5, False, "full_refresh", True, True),
        (6, False, "full_refresh", True, True),
        (7, False, "skipped", False, True),
        (8, False, "skipped", False, True),
    ],
)
register_case(
    "project_preflight",
    manifest_nodes=[
        *[make_node("a.sql", adapter_type="RedShift")] * 2,
        make_node("b.sql", package_name="vendor", database_name="other"),
        make_node("a.sql", "alien"),
        make_node("b.sql", "alien", adapter_type=None, database_name="other"),
        make_node("a.sql", "split"),
        make_node("b.sql", "split", database_name="other"),
        make_node("a.sql", "hollow", materialization="ephemeral"),
        make_node("a.sql", "lawless"),
    ],
    access_rules=[
        make_access_rule(1, ANN, None, None),
        make_access_rule(2, ANN, "/", "read", "lawless", "dev"),
    ],
    expected=[
        ("shop", "ok", "dw", 1, 1),
        ("alien", "unsupported_engine", None, 2, 2),
        ("split", "multiple_databases", None, 2, 2),
        ("hollow", "no_nodes", None, 0, 0),
        ("lawless", "no_database_config", "dw", 1, 1),
    ],
)
register_case(
    "identity_catalogue",
    identities=[*IDENTITIES[:2], ("staff", "group", None), ("staff", "role", None)],
    access_rules=[
        make_access_rule(1, ANN, "/", "read"),
        make_access_rule(2, ANN, "/a/", "all"),
        make_access_rule(3, ANN, None, None, "p"),
    ],
    expected=[
        (*ANN, "user:ann", True, 0, 2, False),
        (*BO, "user:bo", True, 0, 0, False),
        (*STAFF, "group:staff", False, 2, 0, True),
        ("role", "staff", "role:staff", True, 0, 0, True),
    ],
)
register_case(
    "node_object_status",
    manifest_nodes=[
        make_node("a.sql"),
        make_node("b.sql"),
        make_node("c.sql"),
        make_node("d.sql", materialization="VIEW"),
    ],
    catalog_columns=[
        column("a"),
        column("b", kind=None),
        column("C"),
        column("d", kind="LATE VIEW"),
    ],
    expected=[
        ("shop", "model.a", *HR, "a", "table", "exists"),
        ("shop", "model.b", *HR, "b", "table", "kind_mismatch"),
        ("shop", "model.c", *HR, "c", "table", "missing"),
        ("shop", "model.d", *HR, "d", "view", "exists"),
    ],
)
register_case(
    "state_schema_drift",
    catalog_columns=[
        column(table, name, schema=("dw", "governance"))
        for table, column_names in {
            "p_1_access_config": "ab",
            "temp_p_1_7_access_config": "ba",
            "temp_p_1_8_access_config": "acB",
            "temp_p_1_7_masking_config": "a",
            "temp_p_x_access_config": "a",
        }.items()
        for name in column_names
    ],
    expected=[
        ("dw", "temp_p_1_7_access_config", "p_1_access_config", True, "", "", False),
        ("dw", "temp_p_1_8_access_config", "p_1_access_config", True, "B,c", "b", True),
        ("dw", "temp_p_1_7_masking_config", "p_1_masking_config", False, "", "", False),
    ],
)
register_case(
    "access_changes",
    manifest_nodes=[
        *(make_node(f"{name}.sql") for name in "abcdef"),
        make_node("twin.sql", model_name="f"),
    ],
    access_rules=[
        *(
            make_access_rule(i, ANN, f"/{name}/", "read")
            for i, name in enumerate("acef")
        ),
        make_access_rule(5, ANN, "/d/", "read_write"),
        make_access_rule(6, ANN, "/twin/", "write"),
    ],
    access_state=[
        make_access_state("a", ANN, "read", OLD),
        *(make_access_state(name, ANN, "write") for name in "bcd"),
        make_access_state("e", ANN, "all"),
        make_access_state("f", ANN, "read_write"),
        make_access_state("a", ANN, "all", project="not_valid"),
    ],
    expected=[
        ("shop", *HR, "a", *ANN, None, "read", "added"),
        ("shop", *HR, "b", *ANN, "write", None, "removed"),
        ("shop", *HR, "c", *ANN, "write", "read", "swapped"),
        ("shop", *HR, "d", *ANN, "write", "read_write", "widened"),
        ("shop", *HR, "e", *ANN, "all", "read", "narrowed"),
    ],
)
register_case(
    "rule_usage",
    manifest_nodes=[make_node("m/a.sql"), make_node("m/a.sql"), make_node("m/b.sql")],
    access_rules=[
        make_access_rule(1, ANN, "/m/", "read"),
        make_access_rule(2, ANN, "/m/", "all"),
        make_access_rule(3, ANN, "/m/a/", "write"),
        make_access_rule(4, ANN, "/x/", "read"),
        make_access_rule(5, ANN, "/", "read", database="dev"),
        make_access_rule(6, ANN, "/", "READ", database="dev"),
    ],
    expected=[
        (1, "shop", "active", 2, 1),
        (2, "shop", "shadowed", 2, 0),
        (3, "shop", "active", 1, 1),
        (4, "shop", "dead", 0, 0),
        (5, "shop", "other_database", 0, 0),
        (6, "shop", "invalid", 0, 0),
    ],
)
register_case(
    "redundant_rules",
    access_rules=[
        make_access_rule(1, ANN, "/a/", "read"),
        make_access_rule(2, ANN, "/", "read"),
        make_access_rule(3, ANN, "/a/", "all"),
        make_access_rule(4, ANN, "/a/b/c/", "read"),
        make_access_rule(5, ANN, "/a/d/", "all"),
        make_access_rule(6, ANN, "/a/e", "read"),
        make_access_rule(7, BO, "/a/", "read"),
    ],
    expected=[
        (1, "shop", "/a/", "inherited", 2),
        (3, "shop", "/a/", "repeated", 1),
        (4, "shop", "/a/b/c/", "inherited", 1),
    ],
)
register_case(
    "leftover_schema_usage",
    manifest_nodes=[make_node("a.sql")],
    access_rules=[make_access_rule(1, ANN, "/", "read")],
    identities=IDENTITIES,
    access_state=[
        *(
            make_access_state("a", identity, "read", OLD)
            for identity in (ANN, BO, ("user", "gone"))
        ),
        make_access_state("b", BO, "read"),
        make_access_state("c", BO, None),
        make_access_state("a", CY, "read", project="not_valid"),
    ],
    expected=[(*HR, *BO, NEW, 2)],
)
register_case(
    "orphaned_access_state",
    identities=IDENTITIES,
    catalog_columns=[column("a"), column("now_a_view", kind="VIEW")],
    access_state=[
        make_access_state("a", ANN, "read", OLD, grants=None),
        make_access_state("a", ("user", "gone"), "read", revokes="[1]"),
        make_access_state("gone", ("user", "gone"), "read"),
        *(make_access_state(name, ANN, None) for name in ("gone", "now_a_view", "a")),
        *(make_access_state("a", identity, "read") for identity in (BO, BO, CY)),
    ],
    expected=[
        ("shop", "superseded", 1, 1, 1),
        ("shop", "unreadable", 1, 1, 1),
        ("shop", "dropped_identity", 1, 1, 1),
        ("shop", "missing_table", 2, 2, 1),
        ("shop", "no_access", 1, 1, 1),
        ("shop", "live", 3, 1, 2),
    ],
)
register_case(
    "contested_tables",
    manifest_nodes=[
        make_node("a.sql"),
        make_node("a.sql", "Zoo"),
        make_node("b.sql"),
        make_node("b.sql"),
    ],
    access_rules=[
        *(
            make_access_rule(i, identity, "/", "read")
            for i, identity in enumerate([ANN, BO, CY])
        ),
        make_access_rule(5, ANN, "/", "read", "Zoo"),
        make_access_rule(6, BO, "/", "all", "Zoo"),
    ],
    expected=[(*HR, "a", 2, "Zoo,shop", 3, 2)],
)
register_case(
    "access_rollup",
    access_state=[
        make_access_state("a", ANN, "read"),
        make_access_state("a", ANN, "write", project="other"),
        make_access_state("a", BO, "all"),
        make_access_state("a", ANN, "read", schema=("dw", "sales")),
        make_access_state("a", ANN, "write", schema=("lake", "hr")),
        make_access_state("b", CY, None),
    ],
    expected=[
        ("schema", *HR, 1, 2, 2, 2, 1),
        ("schema", "dw", "sales", 1, 1, 1, 0, 0),
        ("schema", "lake", "hr", 1, 1, 0, 1, 0),
        ("database", "dw", "", 2, 2, 3, 2, 1),
        ("database", "lake", "", 1, 1, 0, 1, 0),
        ("total", "", "", 3, 2, 3, 3, 1),
    ],
)
register_case(
    "broadest_writers",
    access_state=[
        *(
            make_access_state("a", identity, "write")
            for identity in (BO, ANN, LEAD, CY)
        ),
        make_access_state("b", CY, "all"),
        *(make_access_state(name, BO, "read") for name in "cd"),
    ],
    expected=[
        ("dw", 1, *CY, 2, 0.5),
        ("dw", 2, *LEAD, 1, 0.25),
        ("dw", 3, *ANN, 1, 0.25),
    ],
)
register_case(
    "ungoverned_tables",
    catalog_columns=[
        *map(column, ["built", "stored", "masked", "former", "stray"]),
        column("stray", "name"),
        column("state", schema=("dw", "governance")),
    ],
    manifest_nodes=[make_node("built.sql")],
    access_state=[
        make_access_state("stored", ANN, None),
        make_access_state("former", ANN, "read", OLD),
    ],
    masking_state=[("shop", *HR, "masked", "table", None, OLD)],
    attached_policies=[make_policy_attachment("stray", None, PUBLIC, "p")],
    expected=[(*HR, "former", 1, False), (*HR, "stray", 2, True)],
)
register_case(
    "environment_rule_drift",
    manifest_nodes=[make_node("a.sql")],
    access_rules=[
        *(
            make_access_rule(i, ANN, path, "read")
            for i, path in enumerate(["/same/", "/home/", "/level/"])
        ),
        make_access_rule(4, ANN, "/same/", "read", database="dev"),
        make_access_rule(5, ANN, "/same/", "all", database="dev"),
        make_access_rule(6, ANN, "/level/", "all", database="dev"),
        make_access_rule(7, ANN, "/home", "read", database="dev"),
    ],
    expected=[
        ("shop", "dev", *ANN, "/home/", "read", None, "only_home"),
        ("shop", "dev", *ANN, "/home", None, "read", "only_other"),
        ("shop", "dev", *ANN, "/level/", "read", "all", "level"),
    ],
)
register_case(
    "user_privileges",
    identities=IDENTITIES,
    access_state=[
        make_access_state("a", STAFF, "read"),
        make_access_state("a", CLERK, "write"),
        make_access_state("b", ANN, "read"),
        make_access_state("b", LEAD, "all"),
        make_access_state("b", ("user", "gone"), "all"),
    ],
    expected=[
        ("ann", *HR, "a", "read_write", 2, False),
        ("bo", *HR, "a", "read", 1, False),
        ("ann", *HR, "b", "all", 2, True),
    ],
)
register_case(
    "redundant_direct_grants",
    identities=IDENTITIES,
    access_state=[
        *(make_access_state("a", identity, "read_write") for identity in (ANN, BO)),
        make_access_state("a", STAFF, "read"),
        make_access_state("a", CLERK, "write"),
        *(
            make_access_state("b", identity, "read")
            for identity in (ANN, CY, LEAD, STAFF)
        ),
    ],
    expected=[
        ("ann", *HR, "a", "read_write", "role:clerk"),
        ("ann", *HR, "b", "read", "group:staff"),
    ],
)
register_case(
    "retyped_column_policies",
    catalog_columns=[
        column("t", *column_spec)
        for column_spec in [("a", "INT4"), ("b", "int8"), ("c", "geometry")]
    ],
    attached_policies=[
        *(
            make_policy_attachment("t", name, PUBLIC, "p_mask_int")
            for name in ("a", "c", "gone", None)
        ),
        *(
            make_policy_attachment("t", "b", grantee, "p_unmask_int")
            for grantee in (ANN, ANN, LEAD)
        ),
        make_policy_attachment("t", "b", PUBLIC, "hand_made"),
    ],
    expected=[
        (*HR, "t", "b", "p_unmask_int", "int", "int8", "bigint", 2),
        (*HR, "t", "c", "p_mask_int", "int", "geometry", None, 1),
    ],
)
register_case(
    "masking_entry_findings",
    manifest_nodes=[
        *(make_node(f"{name}.sql") for name in "aabc"),
        make_node("twin.sql", model_name="c", schema_name="sales"),
    ],
    masking_rules=[
        make_masking_rule(1, "a", "x"),
        make_masking_rule(2, "a", "x", "y", "y", "X"),
        make_masking_rule(3, "b", None),
        make_masking_rule(4, "c", "x"),
        make_masking_rule(5, "A"),
    ],
    expected=[
        (1, "shop", "a", "ok", 1, 0),
        (2, "shop", "a", "shadowed", 1, 2),
        (3, "shop", "b", "empty", 1, 0),
        (4, "shop", "c", "several_nodes", 2, 0),
        (5, "shop", "A", "no_node", 0, 0),
    ],
)
register_case(
    "exposed_columns",
    manifest_nodes=[make_node("a.sql"), make_node("b.sql")],
    masking_rules=[
        make_masking_rule(1, "a", "masked", "unmasked", "planned"),
        make_masking_rule(2, "b", "id"),
    ],
    catalog_columns=[
        column("a", "masked"),
        column("a", "unmasked"),
        column("b", "id", "geometry"),
    ],
    attached_policies=[
        make_policy_attachment("a", "masked", PUBLIC, "hand_made"),
        make_policy_attachment("a", "unmasked", PUBLIC, "p_unmask_int"),
        make_policy_attachment("b", "id", ANN, "p_mask_int"),
    ],
    identities=IDENTITIES,
    access_state=[
        make_access_state("a", STAFF, "all"),
        make_access_state("a", BO, "write"),
        make_access_state("a", ("user", "gone"), "read"),
    ],
    model_runs=[
        make_model_build(1, "a", "table"),
        make_model_build(2, "a", "table", at=OLD),
    ],
    expected=[(*HR, "a", "unmasked", 1, NEW), (*HR, "b", "id", 0, None)],
)
register_case(
    "masking_coverage",
    catalog_columns=[
        column("a"),
        column("a", "home", "geometry"),
        column("b"),
        column("b", "age"),
    ],
    attached_policies=[
        *(
            make_policy_attachment("a", "home", PUBLIC, policy)
            for policy in ("one", "another")
        ),
        make_policy_attachment("b", "id", PUBLIC, "p_unmask_int"),
        make_policy_attachment("b", "age", ANN, "p_mask_int"),
        make_policy_attachment("b", "gone", PUBLIC, "p_mask_int"),
    ],
    expected=[(*HR, 2, 4, 3, 1, 1, 0.25)],
)
register_case(
    "policy_usage",
    policy_registry=[("busy", "dw"), ("elsewhere", "lake")],
    attached_policies=[
        *(make_policy_attachment("a", name, ANN, "busy") for name in ("x", "x", None)),
        make_policy_attachment("b", "x", ANN, "busy"),
        make_policy_attachment("a", "x", PUBLIC, "elsewhere"),
    ],
    expected=[
        ("dw", "busy", "used", 3, 2, 1),
        ("dw", "elsewhere", "unregistered", 1, 1, 1),
        ("lake", "elsewhere", "unused", 0, 0, 0),
    ],
)
register_case(
    "raw_data_readers",
    identities=IDENTITIES,
    access_state=[
        make_access_state("t", STAFF, "read"),
        make_access_state("t", CY, "write"),
    ],
    attached_policies=[
        *(
            make_policy_attachment("t", name, PUBLIC, "p_mask_int", 5)
            for name in ("exempt", "tied")
        ),
        *(
            make_policy_attachment("t", "exempt", grantee, "p_unmask_int", 10)
            for grantee in (CLERK, CY)
        ),
        make_policy_attachment("t", "tied", ANN, "p_unmask_int", 5),
        make_policy_attachment("t", "hidden_from_one", BO, "p_mask_int"),
    ],
    expected=[
        (*HR, "t", "exempt", 2, 1, 1),
        (*HR, "t", "tied", 2, 0, 0),
        (*HR, "t", "hidden_from_one", 2, 1, 0),
    ],
)
register_case(
    "reidentification_risk",
    payslips=[
        *(make_payslip(n, person_id=n, pay_grade=1) for n in range(5)),
        *(make_payslip(10 + n, person_id=n % 4) for n in range(6)),
        make_payslip(10, person_id=0, revision=2),
        make_payslip(20),
    ],
    expected=[(1, None, None, 4, 6)],
)
register_case(
    "masked_join_group",
    customer=[{"c_custkey": 0, "c_name": " Ann"}, {"c_custkey": 1}],
    orders=[
        {"o_orderkey": 1, "o_custkey": 0, "o_totalprice": 2.5, "o_orderdate": OLD},
        {"o_orderkey": 2, "o_custkey": 0, "o_orderdate": NEW},
        {"o_orderkey": 3, "o_totalprice": 9.0},
        {"o_orderkey": 4, "o_custkey": 7},
    ],
    expected=[
        (FNV_OF_0, md5(b" Ann").hexdigest(), 2, 2.5, NEW),
        (FNV_OF_1, None, 0, None, None),
    ],
)
PAYSLIP_POLICY_ATTACHMENTS = [
    *(
        make_payslip_attachment(name, PUBLIC, "p_mask_x")
        for name in ("person_id", "email", "gross_pay")
    ),
    make_payslip_attachment("gross_pay", CLERK, "p_unmask_x", 10),
    make_payslip_attachment("person_id", BO, "p_unmask_x", 10),
    make_payslip_attachment("email", BO, "p_unmask_x", 0),
]
register_case(
    "masked_read_per_viewer",
    identities=IDENTITIES,
    attached_policies=PAYSLIP_POLICY_ATTACHMENTS,
    payslips=[
        make_payslip(
            1, opened_by="ann", person_id=0, full_name="Di", gross_pay=Decimal(5)
        ),
        make_payslip(
            2,
            opened_by="bo",
            person_id=0,
            email="di@mail.example",
            gross_pay=Decimal(5),
        ),
        *[make_payslip(3)] * 2,
    ],
    expected=[
        (1, 1, "ann", FNV_OF_0, "Di", None, Decimal(5)),
        (2, 1, "bo", 0, None, md5(b"di@mail.example").hexdigest(), Decimal(-999)),
        *[(3, 1, None, None, None, None, Decimal(-999))] * 2,
    ],
)
register_case(
    "stream_raw_view_audit",
    identities=IDENTITIES,
    attached_policies=PAYSLIP_POLICY_ATTACHMENTS,
    payslips=[
        *[make_payslip(1, opened_by="ann", person_id=7)] * 2,
        make_payslip(
            1, opened_by="ann", person_id=7, revision=2, received_at=utc_datetime(1, 23)
        ),
        make_payslip(2, opened_by="ann", received_at=utc_datetime(2, 0)),
        make_payslip(3, opened_by="bo", person_id=7),
        make_payslip(4, person_id=7),
    ],
    expected=[("ann", date(2025, 3, 1), 2, 1), ("ann", date(2025, 3, 2), 1, 0)],
)
register_case(
    "stream_unmasked_build_alerts",
    masking_state=[
        ("shop", *HR, model, "incremental", config, created_at)
        for model, config, created_at in [
            ("bare", '[{"column_name": "x"}]', NEW),
            ("masked", '[{"column_name": "x"}]', NEW),
            ("former", '[{"column_name": "x"}]', OLD),
            ("plain", "[]", NEW),
        ]
    ],
    attached_policies=[make_policy_attachment("masked", None, PUBLIC, "p")],
    model_runs=[
        *[make_model_build(1, "bare", "incremental")] * 2,
        make_model_build(2, "bare", "incremental", at=NEW.replace(hour=23)),
        make_model_build(3, "bare", "incremental", at=OLD),
        make_model_build(4, "bare", "incremental", True),
        *(
            make_model_build(5 + i, name, "incremental")
            for i, name in enumerate(["masked", "former", "plain"])
        ),
    ],
    expected=[
        ("shop", NEW.date(), 2, NEW, NEW.replace(hour=23)),
        ("shop", OLD.date(), 1, OLD, OLD),
    ],
)
DRIFT_TABLES = {
    "identities": IDENTITIES,
    "catalog_columns": [column(name) for name in ("a", "b", "c", "unmanaged")],
    "access_state": [
        *(make_access_state("a", identity, "read") for identity in (STAFF, LEAD, CY)),
        make_access_state("b", ANN, "read", grants="[cut"),
        make_access_state("c", LEAD, "all"),
    ],
    "granted_privileges": [
        *((*HR, None, *grantee, "USAGE", "root") for grantee in (STAFF, LEAD)),
        *((*HR, "a", *grantee, "SELECT", "root") for grantee in (LEAD, CY)),
        *(
            (*HR, "b", *BO, "DROP", grantor)
            for grantor in ("root", "Root", "root", None)
        ),
        (*HR, "b", *PUBLIC, "SELECT", None),
        (*HR, "c", *LEAD, "ALL", "root"),
        (*HR, "unmanaged", *BO, "SELECT", "root"),
    ],
}
register_case(
    "granted_privilege_drift",
    **DRIFT_TABLES,
    expected=[
        (*HR, "", *CY, "USAGE", "missing", ""),
        (*HR, "a", *STAFF, "SELECT", "missing", ""),
        (*HR, "b", *BO, "DROP", "extra", "Root,root"),
        (*HR, "b", *PUBLIC, "SELECT", "extra", ""),
    ],
)
register_case(
    "drift_user_impact",
    **DRIFT_TABLES,
    expected=[
        ("bo", *HR, "a", "", "SELECT"),
        ("cy", *HR, "a", "", "SELECT"),
        ("bo", *HR, "b", "DROP", ""),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_case(name: str, data_dir):
        tables, _ = CASES[name]
        for sales_table in tables.keys() & SALES_TABLES.keys():
            arrow_table = create_arrow_table(
                tables[sales_table], SALES_TABLES[sales_table][0]
            )
            pq.write_table(arrow_table, data_dir / f"{sales_table}.parquet")
        return queries.get_query_registry()[name](
            spark, write_tables(data_dir, **tables)
        ).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    case_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in case_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
