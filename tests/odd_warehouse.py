"""Generate a small random warehouse consisting mostly of edge cases.

All data is synthetic, including the names, payslips and deliberately malformed JSON and YAML. Names
have low cardinality, so key collisions, ties and duplicates are far more common than in real data.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import yaml

from tablewarden.sources.schemas import SCHEMAS
from tests.support import create_arrow_table, write_tables

PROJECTS = [f"p{i}" for i in range(11)] + ["core_mesh", "p/x=1 é%"]
DATABASES = ["core_dw", "core_dw", "Core_dw", "d.b"]
SCHEMA_NAMES = ["payroll", "s.t", "s"]
MODELS = ["payslips", "t.u", "u", "U", "é", "é", "m1", "m2"]
COLUMNS = [
    "email",
    "Email",
    "EMAIL",
    "gross_pay",
    "person_id",
    "full_name",
    'a"b',
    "😀",
    "～",
]
NAMES = ["ann", "Ann", "ann ", 'b"o', "public", "x:y", "😀", "～", "c\\d", "o'n"]
IDENTITIES = list(product(["user", "role", "group"], NAMES))
FOLDERS = ["a", "ab", "a.sql.d", "é", "%", "😀x", ""]
LEVELS = ["read", "write", "read_write", "all"]
MATERIALIZATIONS = ["table"] * 4 + [
    *("view", "View", "incremental", "my_incremental", "seed", "snapshot", "ephemeral")
]
DATA_TYPES = [
    *(
        "text",
        " VarChar (9) ",
        "\tint4\n",
        "bigint",
        "numeric(4,2)",
        "float",
        "double  precision",
    ),
    *("timestamp(6) with time zone", "timetz", "geometry", "", "super", "bpchar"),
]
MALFORMED_JSON_LISTS = [
    *(
        None,
        "",
        "[",
        '["GRANT ALL x"',
        '["GRANT ALL x"] y',
        '["GRANT ALL x", 1]',
        "null",
        "{}",
    ),
    *(
        "['GRANT ALL x']",
        '["email", null]',
        '[["email"]]',
        '"email"',
        '["a\\qb"]',
        '["a"]["b"]',
    ),
]
RUN_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1),
    datetime(2025, 7, 1, 0, 0, 1),
]


class EdgeCaseWarehouse(random.Random):
    """Seeded data generator. Each public method returns rows for the table of the same name."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.home = {project: self.choice(DATABASES) for project in PROJECTS}

    def _rarely(self, default, *edge_cases, share: float = 0.1):
        return self.choice(edge_cases) if self.random() < share else default

    def _repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def _table(self, project: str) -> tuple[str, str, str]:
        return self.home[project], self.choice(SCHEMA_NAMES), self.choice(MODELS)

    def _folders(self) -> list[str]:
        return self.choices(
            FOLDERS, weights=[5, 3, 1, 1, 1, 1, 1], k=self.randint(0, 3)
        )

    def _node(self, project: str, index: int) -> dict:
        database, schema, model = self._table(project)
        resource_type = ["model", "model", "seed", "snapshot", "test"][index % 5]
        file_name = self.choice(FOLDERS[:2]) + self.choice(
            [".sql", ".sql", ".csv", ".py"]
        )
        return {
            "unique_id": f"{resource_type}.n{index}" if index else resource_type,
            "project_name": project,
            "adapter_type": self._rarely("RedShift", None, "other", share=0.004),
            "package_name": self._rarely(
                project, "vendor", share=1 if project == "p0" else 0.1
            ),
            "database_name": self._rarely(
                database, None, None, "elsewhere", share=0.02
            ),
            "schema_name": schema,
            "model_name": model,
            "materialization": self.choice(MATERIALIZATIONS),
            "file_path": self._rarely("/", "\\").join([*self._folders(), file_name]),
        }

    def manifest_nodes(self) -> list:
        rows = []
        for project in PROJECTS:
            nodes = [self._node(project, index) for index in range(20)]
            ids = [node["unique_id"] for node in nodes]
            for index, node in enumerate(nodes):
                parents = [
                    ids[index - 1],
                    self._rarely("source.x", None, *ids, share=0.3),
                ]
                rows.append(
                    node | {"depends_on": self._rarely(parents, None, [], share=0.05)}
                )
        return self._repeated(rows)

    def access_rules(self) -> list:
        rows = []
        for rule_id in self.sample(range(-500, 500), 700):
            project = self.choice(PROJECTS[:1] + PROJECTS[2:] + ["no_nodes"])
            path = "/".join(["", *self._folders(), ""])
            rows.append(
                (
                    rule_id,
                    project,
                    self._rarely(
                        self.home.get(project, "d.b"), "dev", "test", share=0.3
                    ),
                    *self._rarely(
                        self.choice(IDENTITIES[::4]), ("user", "gone"), share=0.004
                    ),
                    self._rarely(
                        path, path[:-1], path[:-2], path[1:], None, share=0.35
                    ),
                    self._rarely(self.choice(LEVELS), None, "READ"),
                )
            )
        return rows

    def _masked_columns(self, nulls: bool = True) -> list | None:
        null_rate = 0.1 if nulls else 0

        def generate_names() -> list | None:
            known_names = self.choices(NAMES, k=self.randint(0, 3))
            names = [self._rarely(name, "gone", share=0.01) for name in known_names]
            return self._rarely(names, None, [*names, None], share=null_rate)

        def generate_entry() -> dict | None:
            column = self._rarely(self.choice(COLUMNS), None, share=null_rate)
            access_lists = {
                "users_with_access": generate_names(),
                "roles_with_access": generate_names(),
            }
            return self._rarely(
                {"column_name": column, **access_lists}, None, share=null_rate
            )

        return self._rarely(
            [generate_entry() for _ in range(self.randint(0, 4))], None, share=null_rate
        )

    def masking_rules(self) -> list:
        return [
            (
                entry_id,
                self.choice(PROJECTS),
                self.choice(MODELS),
                self._masked_columns(),
            )
            for entry_id in self.sample(range(-200, 200), 90)
        ]

    def identities(self) -> list:
        targets = IDENTITIES + [None, ("role", None), ("role", "gone")]
        return [
            (
                name,
                identity_type,
                self._rarely(self.choices(targets, k=self.randint(1, 2)), None, []),
            )
            for identity_type, name in IDENTITIES
        ]

    def catalog_columns(self) -> list:
        staging_tables = [
            "temp_p_1_access_config",
            "temp_p_1_22_masking_config",
            "temp__1_access_config",
        ]
        live_tables = [
            "p_access_config",
            "p_1_masking_config",
            "temp_p_x_access_config",
        ]
        tables = [
            *product(dict.fromkeys(DATABASES), SCHEMA_NAMES, [*MODELS, "stray"]),
            *product(
                dict.fromkeys(DATABASES), ["governance"], staging_tables + live_tables
            ),
        ]
        rows = []
        for table in self.sample(tables, len(tables) - 12):
            table_type = self._rarely(
                "BASE TABLE", "base table", "VIEW", None, share=0.3
            )
            for name in self.sample(COLUMNS, self.randint(5, len(COLUMNS))):
                row_table_type = self._rarely(table_type, "VIEW", share=0.02)
                rows.append((*table, row_table_type, name, self.choice(DATA_TYPES)))
        return rows

    def _policy(self, project: str) -> str:
        suffix = self.choice(["varchar", "int", "time", "double_precision", "blur"])
        return f"{project}_{self.choice(['mask', 'unmask'])}_{suffix}"

    def attached_policies(self) -> list:
        payslips_table = ("core_dw", "payroll", "payslips")
        rows = [
            (*payslips_table, '["gross_pay"]', name, "role", "p_unmask_x", 11)
            for name in NAMES[:4]
        ]
        for project in self.choices(PROJECTS, k=260):
            table = self._rarely(self._table(project), payslips_table)
            columns_json = json.dumps(self.choices(COLUMNS, k=self._rarely(1, 0, 2)))
            identity_type, name = self._rarely(
                self.choice(IDENTITIES), ("public", "public"), share=0.4
            )
            input_columns = self._rarely(columns_json, *MALFORMED_JSON_LISTS[1:])
            max_priority = 10 if table == payslips_table else 2**31 - 1
            priority = self.choice([-(2**31), -1, 0, 0, 10, 10, max_priority])
            rows.append(
                (
                    *table,
                    input_columns,
                    name,
                    identity_type,
                    self._policy(project),
                    priority,
                )
            )
        return self._repeated(rows)

    def policy_registry(self) -> list:
        rows = [
            (self._policy(project), self.choice(DATABASES)) for project in PROJECTS * 8
        ]
        return self._repeated(rows)

    def _stored_node(self) -> tuple:
        project = self.choice(PROJECTS[:-3] + PROJECTS[-2:])
        return project, *self._table(project), self.choice(MATERIALIZATIONS)

    def _run_time(self, project: str) -> datetime:
        run_time = RUN_TIMES[PROJECTS.index(project) % 3]
        return self._rarely(run_time, run_time - timedelta(microseconds=1), share=0.3)

    def access_state(self) -> list:
        rows = []
        for _ in range(900):
            node = self._stored_node()
            identity_type, name = self._rarely(
                self.choice(IDENTITIES[::2]), ("user", "gone")
            )
            keyword = "" if identity_type == "user" else f"{identity_type.upper()} "
            grantee = keyword + '"' + name.replace('"', '""') + '"'
            privileges = self.sample(
                ["SELECT", "INSERT", "UPDATE", "ALL", "select"], self.randint(0, 2)
            )
            grants = [
                f"GRANT {privilege} ON {node[2]}.{node[3]} TO {grantee};"
                for privilege in privileges
            ]
            grants += [f"GRANT USAGE ON SCHEMA {node[2]} TO {grantee};"] * self.randint(
                0, 2
            )
            revokes = [
                f"REVOKE {privilege} ON {node[2]}.{node[3]} FROM {grantee};"
                for privilege in privileges
            ]
            payloads = [
                json.dumps(grants, indent=self._rarely(None, 1)),
                json.dumps(revokes),
            ]
            payloads = [
                self._rarely(payload, payload.replace("G", "\\u0047"))
                for payload in payloads
            ]
            payloads = [
                self._rarely(payload, *MALFORMED_JSON_LISTS) for payload in payloads
            ]
            rows.append(
                (*node, identity_type, name, *payloads, self._run_time(node[0]))
            )
        return self._repeated(rows)

    def masking_state(self) -> list:
        rows = []
        for _ in range(200):
            node = self._stored_node()
            text = json.dumps(self._masked_columns())
            config = self._rarely(
                text, None, text[:-1], text + "]", '{"column_name": "email"}'
            )
            rows.append((*node, config, self._run_time(node[0])))
        return self._repeated(rows)

    def granted_privileges(self) -> list:
        rows = []
        for project in self.choices(PROJECTS, k=2500):
            database, schema, table = self._table(project)
            other_grantees = (
                ("public", "public"),
                ("user", "gone"),
                self.choice(IDENTITIES),
            )
            grantee = self._rarely(self.choice(IDENTITIES[::2]), *other_grantees)
            table = self._rarely(table, None, "", share=0.06)
            common_privileges = (
                ["SELECT", "SELECT", "INSERT", "UPDATE"]
                if table
                else ["USAGE", "CREATE"]
            )
            privilege = self._rarely(
                self.choice(common_privileges),
                "ALL",
                "DROP",
                "select",
                "USAGE",
                share=0.2,
            )
            rows.append(
                (
                    database,
                    schema,
                    table,
                    *grantee,
                    privilege,
                    self.choice([None, *NAMES[:3]]),
                )
            )
        return self._repeated(rows)

    def _moment(self) -> datetime:
        return RUN_TIMES[0] + timedelta(hours=12 * self.randint(0, 5))

    def model_runs(self) -> list:
        refresh_flags = [True, False, None]
        rows = [
            (
                run_id,
                *self._stored_node(),
                self.choice(refresh_flags),
                self._moment(),
                self._moment(),
            )
            for run_id in range(-20, 900)
        ]
        return self._repeated(rows)

    def _manifest(self, project: str) -> str | None:
        entries = []
        for index in self.choices(range(12), k=self._rarely(12, 0)):
            node = self._node(project, index)
            body = {
                "database": node["database_name"],
                "schema": self._rarely(node["schema_name"], None),
                "name": node["model_name"],
                "package_name": node["package_name"],
                "original_file_path": node["file_path"],
                "config": self._rarely(
                    {"materialized": node["materialization"]}, None, {}, 7
                ),
            }
            node_json = json.dumps(
                self._rarely(body, None, 3, share=0.04), ensure_ascii=index % 2
            )
            entries.append(f"{json.dumps(node['unique_id'])}:\n {node_json}")
        adapter_type = self._rarely("REDSHIFT", None, "other", share=0.04)
        declared_project = self._rarely(project, "another", share=0.03)
        metadata = json.dumps(
            {"adapter_type": adapter_type, "project_name": declared_project}
        )
        text = f'{{"nodes": {{{", ".join(entries)}}}, "docs": [1], "metadata": {metadata}}}'
        malformed = [
            None,
            "",
            text[:-1],
            text + "}",
            f"[{text}]",
            f'{{"metadata": {metadata}}}',
        ]
        return self._rarely(text, *malformed, share=0.08)

    def _tree(self, depth: int) -> dict | None:
        keys = self.sample(
            ["+access_level", "+access_level_2", *FOLDERS[:3]], self.randint(0, 3)
        )
        tree = {
            key: (
                self.choice(LEVELS[:2])
                if key.startswith("+")
                else self._tree(depth - 1)
            )
            for key in keys
            if depth or key.startswith("+")
        }
        return self._rarely(tree, None)

    def _access_file(self, project: str) -> str | None:
        shared_tree = self._tree(2)

        def generate_section() -> dict | None:
            names = [
                self._rarely(name, "gone", share=0.02)
                for name in self.sample(NAMES[2:5], 2)
            ]
            return self._rarely(
                {name: self._rarely(self._tree(2), shared_tree) for name in names}, None
            )

        databases = {
            name: self._rarely(
                {key: generate_section() for key in ("groups", "users", "robots")}, None
            )
            for name in (self._rarely(self.home[project], "test"), "dev")
        }
        text = yaml.safe_dump(
            {"databases": databases}, sort_keys=False, allow_unicode=True
        )
        malformed = [
            None,
            "",
            "databases:",
            text + "  - [",
            text.replace(": write", ": Write"),
        ]
        return self._rarely(text, text.replace("\n", "\r\n"), *malformed)

    def _masking_file(self) -> str | None:
        models = []
        for model in self.choices(MODELS, k=self.randint(0, 6)):
            columns = [
                {entry.pop("column_name"): self._rarely(entry, None, {"note": 1})}
                for entry in self._masked_columns(nulls=False)
            ]
            models.append({model: {"columns": self._rarely(columns, None)}})
        text = yaml.safe_dump({"configuration": models}, sort_keys=False)
        malformed = [
            None,
            "configuration:",
            "configuration: [{u: {}}]",
            text.replace("- ann", "- 7"),
        ]
        return self._rarely(text, *malformed)

    def configure_requests(self) -> list:
        flag_values = [True, True, None, None, False]
        rows = [
            (
                *(
                    request_id,
                    project,
                    self._moment(),
                    self.choice(flag_values),
                    self.choice(flag_values),
                ),
                self._rarely(None, "", "dev", "dev", "absent", share=0.3),
                *(
                    self._manifest(project),
                    self._access_file(project),
                    self._masking_file(),
                ),
            )
            for request_id, project in enumerate(self.choices(PROJECTS[:-2], k=110), -5)
        ]
        return self._repeated(rows)

    def payslips(self) -> list:
        floats = [0.0, -0.0, -999.0, 1.5, float("nan"), float("inf")]
        bigints = [0, -1, 7, 8, 9, 2**63 - 1, -(2**63)]
        amounts = [
            "-999",
            "-0.01",
            "0",
            "499.99",
            "500",
            "9999999999.99",
            "-9999999999.99",
        ]
        values_by_column = {
            "person_id": bigints,
            "badge_no": [0, -1, 2**31 - 1, -(2**31)],
            "full_name": ["", " ", *NAMES],
            "email": ["", "@", "a@b@C.example ", "nobody"],
            "country_code": ["**", "XA"],
            "pay_grade": [-999, 1],
            "gross_pay": [Decimal(amount) for amount in amounts],
            "tax_rate": [Decimal("-9.99"), Decimal("30")],
            "ytd_cents": bigints,
            "hours_worked": floats,
            "bonus_factor": floats,
            "birth_date": [date(1, 1, 1), date(1980, 12, 31)],
            "shift_start": ["00:00:00", "08:30:00"],
            "issued_at": [*RUN_TIMES, datetime(2025, 3, 31, 23, 59)],
            "is_contractor": [True, False],
            "details": ['{"*": "*"}', '{"*":"*"}', '{"cut'],
            "signature": [b"", b"\xff"],
            "home_address": [(None, None), ("1 Some Row", "Sometown")],
            "allowances": [[], [None], ["meal"]],
            "remark": ["", "x" * 40_000],
            "opened_by": ["stranger", *NAMES],
        }
        start = datetime(2025, 3, 1, tzinfo=timezone.utc)
        rows = [
            {
                "payslip_id": payslip_id,
                "revision": revision,
                "employer_id": self.choice(bigints),
                "received_at": start
                + timedelta(hours=self.choice([-1, 0, 2, 30, 744, 2000])),
            }
            | {
                name: self._rarely(self.choice(values), None)
                for name, values in values_by_column.items()
            }
            for payslip_id in range(-5, 150)
            for revision in self.sample(range(-1, 4), self.randint(1, 3))
        ]
        return self._repeated(rows)

    def events(self) -> list:
        nullable_column_values = [RUN_TIMES, [-1, 5], ["a"], [2.0], ["{"]]
        column_values = [
            [1, 2, 3],
            *([None, *values] for values in nullable_column_values),
        ]
        return [
            tuple(self.choice(values) for values in column_values) for _ in range(40)
        ]


SALES_TABLES = {
    "customer": (
        "c_custkey bigint, c_name string, c_acctbal double, c_mktsegment string",
        [
            (1, "One", 1.0, "A"),
            (2, None, None, None),
            (-3, "", 0.0, "B"),
            (4, "Idle", 2.0, "B"),
        ],
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz",
        [
            (1, 1, "F", 2.5, RUN_TIMES[0]),
            (2, 1, None, None, RUN_TIMES[1]),
            (3, None, "O", 1.0, None),
            (4, 99, "O", 1.0, None),
            (5, 2, "O", None, None),
        ],
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_extendedprice double",
        [
            (order_key, part_key, 1, 1, None)
            for order_key in (1, 1, 3, 4, 5, 77)
            for part_key in (None, 6)
        ],
    ),
}


def write_edge_case_warehouse(output_dir: Path, seed: int) -> str:
    """Generate all warehouse tables from `seed` and write them as Parquet."""
    warehouse = EdgeCaseWarehouse(seed)
    write_tables(output_dir, **{name: getattr(warehouse, name)() for name in SCHEMAS})
    for name, (schema, rows) in SALES_TABLES.items():
        pq.write_table(create_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)
