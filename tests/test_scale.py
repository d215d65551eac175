"""Tests for skew handling and traversal of deep graphs."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, spark_partition_id

from tablewarden.audits.lineage import lineage_mask_gaps
from tablewarden.mining.similarity import find_similar_identities
from tablewarden.operators.access import prefix_join
from tablewarden.operators.audience import Audience
from tablewarden.operators.masking_rules import join_masking_rules
from tablewarden.operators.memberships import compute_role_closure
from tablewarden.operators.nodes import eligible_nodes
from tablewarden.operators.ordering import with_row_number, with_running_max
from tablewarden.operators.skew import Lookup, salted_join, skew_join, tiled_join
from tablewarden.session import session_settings
from tests.support import (
    assert_same_rows,
    create_df,
    make_node,
    get_physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    """Simulate large inputs by disabling auto-broadcast and lowering AQE partition thresholds."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, conf):
        yield


def _make_skewed_df(spark, num_rows: int) -> DataFrame:
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS key", "md5(string(id)) AS payload"
    )


def _max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_skew_join_splits_hot_key_unlike_plain_join(spark):
    df = _make_skewed_df(spark, 60_000)
    max_id_df = df.groupBy("key").agg(F.max("id").alias("newest"))
    assert _max_partition_fraction(df.join(max_id_df, "key")) > 0.33
    assert _max_partition_fraction(skew_join(df, max_id_df, ["key"])) < 0.1
    assert collect_sorted_tuples(
        skew_join(df, max_id_df, ["key"])
    ) == collect_sorted_tuples(df.join(max_id_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_without_aqe(spark, how):
    df = _make_skewed_df(spark, 30_000).withColumn("key", expr("nullif(key, 5)"))
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(df, lookup_df, ["key"], how, spread_by=["id"])
        assert _max_partition_fraction(joined_df) < 0.17
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("1MB", True), ("2k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(spark, limit, broadcast):
    df = _make_skewed_df(spark, 30_000)
    max_id_df = df.groupBy("key").agg(F.max("id").alias("newest"))
    expected = collect_sorted_tuples(df.join(max_id_df, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = Lookup.of(max_id_df, ["key"]).join(df, spread_by=["id"])
        assert collect_sorted_tuples(joined_df) == expected
        assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
        assert (
            "hashpartitioning(_key_hash" in get_physical_plan(joined_df)
        ) != broadcast
        assert _max_partition_fraction(joined_df) < 0.1


def test_tiled_join_distributes_duplicate_rows(spark):
    # Always evaluates to 0. Spark would constant-fold a literal out of the join.
    key_expr = "id DIV 10000 AS key"
    duplicates_df = spark.range(1600, numPartitions=1).selectExpr(key_expr)
    right_df = spark.range(8).selectExpr(key_expr, "id")
    joined_df = tiled_join(
        duplicates_df, right_df, ["key"], rows_repeat=True, tile_side=8
    )
    assert joined_df.count() == 12_800
    assert _max_partition_fraction(joined_df) < 0.1
    assert "Sort [_lot" in get_physical_plan(joined_df)


def test_tiled_join_distributes_output_dominated_by_one_key(spark):
    left_df = _make_skewed_df(spark, 900)
    right_df = _make_skewed_df(spark, 600).selectExpr("key", "id AS other")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_side=16)
    assert _max_partition_fraction(joined_df) < 0.1
    assert_same_rows(joined_df, collect_sorted_tuples(left_df.join(right_df, "key")))


def test_running_aggregates_match_window_functions(spark):
    df = _make_skewed_df(spark, 20_000).withColumn(
        "mark", expr("if(id % 701 = 0, id, NULL)")
    )
    window = Window.partitionBy("key").orderBy("payload")
    numbered_df = with_row_number(df, ["key"], ["payload"], "seq")
    assert _max_partition_fraction(numbered_df) < 0.17
    assert_same_rows(
        numbered_df,
        collect_sorted_tuples(df.withColumn("seq", row_number().over(window))),
    )
    assert_same_rows(
        with_running_max(df, ["key"], ["payload"], "mark"),
        collect_sorted_tuples(df.withColumn("mark", F.max("mark").over(window))),
    )


def test_prefix_join_uses_equi_join_for_single_large_project(spark):
    nodes_df = spark.range(50_000).selectExpr(
        "0 AS project", "'/models/d' || id || 'x/' AS path_key"
    )
    rules_df = spark.range(50_000).selectExpr(
        "0 AS project", "'/models/d' || id || 'x' AS rule_path"
    )
    matches_df = prefix_join(nodes_df, rules_df, ["project"])
    assert not any(
        operator in get_physical_plan(matches_df)
        for operator in ("NestedLoop", "Cartesian", "StartsWith")
    )
    assert matches_df.count() == 50_000


def test_audience_does_not_materialize_all_user_table_pairs(spark):
    size = 100_000
    identity_expr = "stack(2, 'group', 'all', 'user', string(id))"
    identity = expr(identity_expr).alias("identity_type", "identity_name")
    table_exprs = (
        "'d' AS database_name",
        "'s' AS schema_name",
        "string(id) AS model_name",
    )
    users_df = spark.range(size).select(expr("string(id) AS user_name"), identity)
    sources_df = users_df.where("identity_type = 'user' OR user_name != '7'")
    audience = Audience.of(
        spark.range(size).select(*map(expr, table_exprs), identity), sources_df
    )

    counts_df = audience.counts().groupBy("user_count").count()
    assert_same_rows(counts_df, [(size, 1), (size - 1, size - 1)])
    candidates_df = spark.range(7, 9).selectExpr(
        *table_exprs, "explode(array('7', '9', 'x')) AS user_name"
    )
    accessible_df = audience.flag(candidates_df).where("reaches")
    assert collect_sorted_tuples(accessible_df, "user_name", "model_name") == [
        ("7", "7"),
        ("9", "7"),
        ("9", "8"),
    ]


def test_tables_shared_by_all_users_generate_no_similarity_candidates(spark):
    privileges_df = spark.range(40_000).selectExpr(
        "'user' AS identity_type",
        "string(id) AS identity_name",
        *("'d' AS database_name", "'s' AS schema_name", "'read' AS access_level"),
        "explode(array('a', 'b', 'c', 'd', 'e', 'f', 'g', 'own' || greatest(id, 1))) AS model_name",
    )
    assert collect_sorted_tuples(find_similar_identities(privileges_df)) == [
        ("user", "0", "user", "1", 8, 1.0)
    ]


def test_role_closure_traverses_long_cycle(spark):
    size = 37
    roles = [
        (f"r{n}", "role", [("role", f"r{(n + 1) % size}")] * 2) for n in range(size)
    ]
    closure_df = compute_role_closure(
        create_df(spark, [*roles, ("ann", "user", [("role", "r0")])], "identities")
    )
    expected = [("ann", f"r{n}", n + 1) for n in range(size)] + [
        (f"r{n}", f"r{(n + distance) % size}", distance)
        for n in range(size)
        for distance in range(1, size)
    ]
    assert_same_rows(
        closure_df.select("identity_name", "held_name", "distance"), expected
    )


def test_lineage_traverses_long_chain_through_ephemeral_nodes(spark):
    chain = [
        make_node(f"m{n}.sql", depends_on=[f"model.m{(n - 1) % 19}"])
        | {"materialization": "ephemeral" if n % 9 else "table"}
        for n in range(19)
    ]
    manifest_df = create_df(spark, chain, "manifest_nodes")
    rules_df = create_df(
        spark, [(1, "shop", "m0", [("email", None, None)])], "masking_rules"
    )
    columns = [("dw", "hr", f"m{n}", None, "email", "text") for n in range(19)]
    gaps_df = lineage_mask_gaps(
        manifest_df,
        join_masking_rules(eligible_nodes(manifest_df), rules_df),
        create_df(spark, columns, "catalog_columns"),
    )
    assert collect_sorted_tuples(gaps_df, "unique_id", "source_id", "distance") == [
        ("model.m18", "model.m0", 18),
        ("model.m9", "model.m0", 9),
    ]


@pytest.mark.parametrize(("length", "hub_side"), [(1500, 0), (27, 60)])
def test_lineage_computes_exact_distances_on_deep_graphs(spark, length, hub_side):
    """Cover long hops on a cycle with shortcuts, and short hops when the graph has a large hub."""
    parents = {n: [(n - 1) % length] + [n - 3] * (n % 50 == 7) for n in range(length)}
    parents[-1] = list(range(5000, 5000 + hub_side))
    parents |= {6000 + n: [-1] for n in range(hub_side)}
    sources = [0, length // 10]

    nearest_source = frontier = {n: (0, f"model.m{n}") for n in sources}
    while frontier := {
        child: min(
            (frontier[p][0] + 1, frontier[p][1]) for p in parent_ids if p in frontier
        )
        for child, parent_ids in parents.items()
        if child not in nearest_source and frontier.keys() & parent_ids
    }:
        nearest_source = nearest_source | frontier

    nodes = [
        make_node(f"m{n}.sql", depends_on=[f"model.m{p}" for p in parents[n]])
        for n in parents
    ]
    manifest_df = create_df(spark, nodes, "manifest_nodes")
    rules = [(n, "shop", f"m{n}", [("email", None, None)]) for n in sources]
    columns = [("dw", "hr", f"m{n}", None, "email", "text") for n in parents]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        gaps_df = lineage_mask_gaps(
            manifest_df,
            join_masking_rules(
                eligible_nodes(manifest_df), create_df(spark, rules, "masking_rules")
            ),
            create_df(spark, columns, "catalog_columns"),
        )
    expected = [
        (f"model.m{n}", *distance_and_source)
        for n, distance_and_source in nearest_source.items()
        if n not in sources
    ]
    assert_same_rows(gaps_df.select("unique_id", "distance", "source_id"), expected)


def test_wide_lookup_keys_are_still_broadcast(spark):
    wide_df = spark.range(100).selectExpr("id AS key", "repeat('x', 500) AS remark")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        lookup = Lookup.of(wide_df, ["key"])
        key_lookup = lookup.where("key < 50").keys()
        assert key_lookup.is_small and not lookup.is_small
        assert key_lookup.matching(wide_df, spread_by=["remark"]).count() == 50
