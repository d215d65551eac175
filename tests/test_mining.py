"""Validate estimates and suggestions against exact counts, synthetic cases and held-out labels."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from tablewarden import Warehouse
from tablewarden.mining import outliers, roles, sensitive_columns, similarity, sketches
from tablewarden.operators.stored_state import get_current_rights
from tablewarden.queries import mining, payroll, sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_tuples,
    stored,
)

RIGHTS_SCHEMA = (
    "identity_type string, identity_name string, database_name string, schema_name string, "
    "model_name string, rights int"
)
MASKED_NODES_SCHEMA = (
    "database_name string, schema_name string, model_name string, "
    "masked_columns array<struct<column_name: string>>"
)


def _query_statement_result(
    data_dir: str, statement_name: str, query_template: str
) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(query_template.format(f"({sql.statement(statement_name)})"))
        .fetchall()
    )


def _assert_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error <= max(1, 0.05 * count) for error, count in errors) >= 0.99 * len(
        errors
    )


def test_approx_identity_reach_is_within_tolerance(spark, data_dir):
    exact = _query_statement_result(
        data_dir,
        "current_privileges",
        """SELECT identity_type, identity_name,
            count(DISTINCT (database_name, schema_name, model_name)),
            count(DISTINCT (database_name, schema_name))
        FROM {} GROUP BY ALL""",
    )
    estimates = collect_sorted_tuples(mining.approx_identity_reach(spark, data_dir))
    for col_idx in (2, 3):
        _assert_close(
            {r[:2]: r[col_idx] for r in estimates}, {r[:2]: r[col_idx] for r in exact}
        )


def test_approx_headcount_is_within_tolerance(spark, data_dir):
    exact = _query_statement_result(
        data_dir,
        "payslip_masks",
        """SELECT employer, period, count(DISTINCT person_id) FROM (
            SELECT masked.employer_id AS employer, person_id,
                unnest([strftime(issued_at, '%Y-%m'), 'all']) AS period
            FROM {} WHERE person_id IS NOT NULL AND issued_at IS NOT NULL
        ) GROUP BY ALL""",
    )
    estimates = collect_sorted_tuples(payroll.approx_masked_headcount(spark, data_dir))
    _assert_close(
        {row[:2]: row[2] for row in estimates}, {row[:2]: row[2] for row in exact}
    )


def test_approx_headcount_is_within_tolerance_for_large_groups(spark):
    df = spark.range(600_000).selectExpr(
        "0 AS employer",
        "id % 300000 AS person",
        "make_date(2025, 1 + id DIV 400000, 9) AS day",
    )
    estimates = collect_sorted_tuples(
        sketches.estimate_headcount(df, "employer", "person", "day")
    )
    exact = {"2025-01": 300_000, "2025-02": 200_000, "all": 300_000}
    _assert_close({period: count for _, period, count in estimates}, exact)


def _assert_matches_exact_similarity(
    actual: list[tuple], entitlements: dict[tuple, set]
) -> None:
    eligible = sorted(item for item in entitlements.items() if len(item[1]) >= 5)
    expected = {
        (*left, *right, len(a & b), len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(eligible, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert expected and sorted(actual) == sorted(expected)


def test_similar_identities_match_brute_force_jaccard(spark, sample_dir):
    entitlements = defaultdict(set)
    for row in _query_statement_result(sample_dir, "current_privileges", "FROM {}"):
        entitlements[row[4:6]].add((*row[1:4], row[7]))
    _assert_matches_exact_similarity(
        collect_sorted_tuples(mining.similar_identities(spark, sample_dir)),
        entitlements,
    )


def test_similar_identities_at_threshold_and_with_identical_entitlements(spark):
    entitlements = {("user", f"clone{i}"): set(range(-5, 0)) for i in range(12)}
    entitlements["role", "near the clones"] = set(range(-6, 0))
    entitlements["user", "too small"] = set(range(-4, 0))
    for cluster in range(150):
        for identity_type, size in (("user", 10), ("role", 8), ("group", 7)):
            entitlements[identity_type, str(cluster)] = {
                -1,
                *range(10 * cluster + 1, 10 * cluster + size),
            }
    rng = random.Random(0)
    for i in range(150):
        entitlements["user", f"dense{i}"] = set(
            rng.sample(range(14), rng.randint(4, 13))
        )
    rows = [
        (*identity, "d", "s", str(n), 1)
        for identity, tables in entitlements.items()
        for n in tables
    ]
    privileges = create_df(spark, rows * 2, RIGHTS_SCHEMA).withColumn(
        "access_level", lit("read")
    )
    _assert_matches_exact_similarity(
        collect_sorted_tuples(similarity.find_similar_identities(privileges)),
        entitlements,
    )


@pytest.mark.parametrize("min_saving", [-1, 3])
def test_mined_roles_preserve_existing_user_access(spark, data_dir, min_saving):
    warehouse = Warehouse(spark, data_dir)
    rights = get_current_rights(warehouse["access_state"])
    proposal = roles.mine_roles(rights, warehouse["identities"], min_saving)
    inherited_grants = proposal.members.join(proposal.grants, "role_name").drop(
        "role_name"
    )
    direct_grants = _query_statement_result(
        data_dir,
        "current_privileges",
        """SELECT identity_name, database_name, schema_name, model_name,
            CASE WHEN bool_or(access_level = 'all') THEN 'all'
                WHEN count(DISTINCT access_level) = 1 THEN min(access_level) ELSE 'read_write' END
        FROM {} NATURAL JOIN identities WHERE identity_type = 'user' GROUP BY ALL""",
    )
    assert_same_rows(inherited_grants.unionByName(proposal.remain), direct_grants)
    saved_statements = sum(
        saving
        for (saving,) in collect_sorted_tuples(proposal.roles, "saved_statements")
    )
    assert proposal.listing().count() == len(direct_grants) - saved_statements


def test_shared_grants_are_consolidated_into_one_role(spark):
    shared_grants = [
        ("user", name, "d", "s", f"t{n}", 1) for name in "abcx" for n in range(4)
    ]
    rights = create_df(
        spark, [*shared_grants, ("user", "a", "d", "s", "own", 7)], RIGHTS_SCHEMA
    )
    identities = create_df(
        spark, [(name, "user", None) for name in "abc"], "identities"
    )
    proposal = roles.mine_roles(rights, identities)
    assert collect_sorted_tuples(
        proposal.roles, "member_count", "grant_count", "saved_statements"
    ) == [(3, 4, 5)]
    assert collect_sorted_tuples(proposal.remain) == [("a", "d", "s", "own", "all")]


def test_injected_outlier_grants_rank_highest(spark):
    users = [(team, f"u{team}_{i}") for team in range(4) for i in range(8)]
    baseline_grants = {
        (name, f"t{team}_{n}"): 1 for team, name in users for n in range(6)
    }
    outlier_grants = {("u0_0", "t3_1"): 7, ("u1_1", "t1_0"): 3, ("u2_2", "t0_0"): 1}
    rights = [
        ("user", user, "d", "s", table, r)
        for (user, table), r in (baseline_grants | outlier_grants).items()
    ]
    identities = [(name, "user", [("group", f"g{team}"), None]) for team, name in users]
    identities += [(f"g{team}", "group", None) for team in range(4)]
    ranked = outliers.find_unusual_grants(
        create_df(spark, rights, RIGHTS_SCHEMA),
        create_df(spark, identities, "identities"),
    )
    assert collect_sorted_tuples(
        ranked, "rank", "identity_name", "model_name", "peers_with_access"
    ) == [
        (1, "u0_0", "t3_1", 0),
        (2, "u1_1", "t1_0", 0),
        (3, "u2_2", "t0_0", 0),
    ]


def test_users_without_similar_peers_are_flagged_at_identity_level(spark):
    grants = [(f"u{i}", f"t{n}") for i in range(8) for n in range(6)]
    grants += [("stranger", f"own{n}") for n in range(5)] + [("loner", "vault")]
    members = [
        (name, "user", [("group", "team")])
        for name in {name for name, _ in grants} - {"loner"}
    ]
    ranked = outliers.find_unusual_grants(
        create_df(
            spark,
            [("user", name, "d", "s", table, 1) for name, table in grants],
            RIGHTS_SCHEMA,
        ),
        create_df(
            spark,
            [*members, ("loner", "user", None), ("team", "group", None)],
            "identities",
        ),
    )
    assert collect_sorted_tuples(
        ranked, "rank", "identity_name", "model_name", "reason", "entitlement_count"
    ) == [
        (1, "stranger", None, "unlike_its_peers", 5),
        (2, "loner", None, "too_few_peers", 1),
    ]


def test_unusual_grants_are_rare_and_ranked_by_score(spark, sample_dir):
    ranked = sorted(
        collect_sorted_tuples(mining.unusual_grants(spark, sample_dir), "rank", "score")
    )
    ranks, scores = zip(*ranked, strict=True)
    assert list(ranks) == list(range(1, len(ranks) + 1))
    assert list(scores) == sorted(scores, reverse=True)
    assert (
        len(ranks)
        < len(_query_statement_result(sample_dir, "current_privileges", "FROM {}")) / 4
    )


def test_cross_database_outlier_grants_rank_near_top(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    rights = get_current_rights(warehouse["access_state"])
    grants = collect_sorted_tuples(rights, *create_df(spark, [], RIGHTS_SCHEMA).columns)
    eligible_identities = [
        identity
        for identity, count in Counter(row[:2] for row in grants).items()
        if count >= 8
    ]
    rng = random.Random(0)
    identity_databases = {row[:3] for row in grants}
    outlier_grants = [
        (*identity, *rng.choice(grants)[2:5], 1)
        for identity in rng.sample(eligible_identities, 40)
    ]
    outlier_grants = [
        grant for grant in outlier_grants if grant[:3] not in identity_databases
    ]

    rights_with_outliers = rights.unionByName(
        create_df(spark, outlier_grants, RIGHTS_SCHEMA)
    )
    top_ranked = outliers.find_unusual_grants(
        rights_with_outliers, warehouse["identities"]
    ).where("rank <= 130")
    flagged_keys = set(
        collect_sorted_tuples(
            top_ranked, *create_df(spark, [], RIGHTS_SCHEMA).columns[:5]
        )
    )
    assert sum(grant[:5] in flagged_keys for grant in outlier_grants) >= 0.7 * len(
        outlier_grants
    )


def _auc(labeled_scores: list[tuple[bool, float]]) -> float:
    negatives = Counter(score for label, score in labeled_scores if not label)
    concordant_counts = [
        sum(
            count * ((score > neg_score) + (score == neg_score) / 2)
            for neg_score, count in negatives.items()
        )
        for label, score in labeled_scores
        if label
    ]
    return sum(concordant_counts) / len(concordant_counts) / negatives.total()


def test_detects_sensitive_columns_in_held_out_tables(spark, sample_dir):
    scores = mining.suggest_masked_columns(spark, sample_dir)
    labels = _query_statement_result(
        sample_dir,
        "wanted_masking_rows",
        """SELECT c.database_name, c.schema_name, table_name, c.column_name,
            bool_or(c.column_name = w.column_name), md5(table_name)[1] IN ('0', '1', '2', '3')
        FROM catalog_columns c LEFT JOIN {} w ON w.database_name = c.database_name
            AND w.schema_name = c.schema_name AND model_name = table_name
        GROUP BY ALL""",
    )
    assert_same_rows(scores.drop("score"), labels)
    assert all(0 <= score <= 1 for (score,) in collect_sorted_tuples(scores, "score"))
    assert (
        _auc(
            collect_sorted_tuples(
                scores.where("held_out AND label IS NOT NULL"), "label", "score"
            )
        )
        > 0.9
    )


def _suggest_masked_columns(spark, output_dir, masked_by_table: dict[str, list[str]]):
    names = ["homePhone", "guest_phone_2", "phone_count", "total", "", "42"]
    columns = [
        ("d", "s", f"t{n}", None, name, "text") for n in range(30) for name in names
    ]
    nodes = [
        ("d", "s", table, [(name,) for name in masked])
        for table, masked in masked_by_table.items()
    ]
    return sensitive_columns.suggest_masked_columns(
        create_df(spark, nodes, MASKED_NODES_SCHEMA),
        create_df(spark, columns, "catalog_columns"),
        str(output_dir),
    )


def test_held_out_labels_do_not_leak_into_saved_model(spark, tmp_path):
    masked_by_table = {f"t{n}": ["homePhone", "guest_phone_2"] for n in range(25)}
    scores = _suggest_masked_columns(spark, tmp_path / "first", masked_by_table)
    assert collect_sorted_tuples(
        stored(spark, tmp_path / "first/quality"), "auc", "recall"
    ) == [(1.0, 1.0)]

    held_out = {
        table
        for (table,) in collect_sorted_tuples(scores.where("held_out"), "table_name")
    }
    relabeled_scores = _suggest_masked_columns(
        spark, tmp_path / "second", masked_by_table | dict.fromkeys(held_out, ["total"])
    )
    assert collect_sorted_tuples(
        relabeled_scores.drop("label")
    ) == collect_sorted_tuples(scores.drop("label"))

    model = PipelineModel.load(str(tmp_path / "first/model"))
    schema = "column_name string, data_type string"
    unseen_columns = create_df(
        spark, [("Work Phone", "TEXT"), ("row_count", "TEXT")], schema
    )
    score_by_column = dict(
        collect_sorted_tuples(
            sensitive_columns.score_columns(model, unseen_columns),
            "column_name",
            "score",
        )
    )
    assert score_by_column["Work Phone"] > 0.5 > score_by_column["row_count"]


def test_columns_get_default_score_without_masking_rules(spark, tmp_path):
    assert set(
        collect_sorted_tuples(
            _suggest_masked_columns(spark, tmp_path, {}), "label", "score"
        )
    ) == {(None, 0.5)}
