"""Infer path-based access rules from existing privileges to onboard a warehouse.

Each folder is assigned the highest access level an identity has on every table below it, so rules
never grant additional access. Rules that would repeat the parent folder's level are omitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tablewarden.functions.levels import (
    ALL_PRIVILEGES,
    LEVEL_PRIVILEGES,
    level_to_privileges,
)
from tablewarden.functions.nodes import folder_at, path_depth
from tablewarden.keys import (
    IDENTITY_KEY,
    PROJECT_KEY,
    PROJECT_DATABASE_KEY,
    PROJECT_TABLE_KEY,
    TABLE_KEY,
)
from tablewarden.operators.access import compute_effective_access
from tablewarden.operators.privileges import (
    TABLE_IDENTITY_KEY,
    compare_privileges,
    privilege_bitmask,
    explode_privilege_bitmask,
    explode_table_privileges,
)
from tablewarden.operators.skew import skew_join, tiled_join
from tablewarden.storage.scratch import Materializer, checkpoint

_RULE_PATH_KEY = [*PROJECT_DATABASE_KEY, "rule_path"]


def collect_privilege_sets(granted_privileges: DataFrame) -> DataFrame:
    """Collect the set of granted `privileges` for each table and identity."""
    return granted_privileges.groupBy(*TABLE_IDENTITY_KEY).agg(
        collect_set("privilege").alias("privileges")
    )


def map_privileges_to_paths(
    nodes: DataFrame, privilege_sets: DataFrame, materialize: Materializer = checkpoint
) -> DataFrame:
    """Join the output of `collect_privilege_sets` to each `path_key` that builds the table.

    `weight` is the number of a project's `nodes` that build the table at that path. `branches`
    lists the `depth` and `node_count` of each path prefix, from the root down. A prefix with the
    same nodes as its parent has the same access level and is omitted.
    """
    table_paths = nodes.groupBy(*PROJECT_TABLE_KEY, "path_key").agg(
        count("*").alias("weight")
    )
    node_counts = (
        _explode_path_prefixes(nodes)
        .groupBy(*_RULE_PATH_KEY)
        .agg(count("*").alias("node_count"))
    )
    branches_expr = "filter(paths, (path, at) -> at = 0 OR path.node_count < paths[at - 1].node_count)"
    with_branches = (
        skew_join(
            _explode_path_prefixes(table_paths), node_counts, _RULE_PATH_KEY, "left"
        )
        .groupBy(*table_paths.columns)
        .agg(sort_array(collect_list(struct("depth", "node_count"))).alias("paths"))
        .selectExpr(*table_paths.columns, f"{branches_expr} AS branches")
    )
    return tiled_join(materialize(with_branches), privilege_sets, TABLE_KEY)


def derive_rules(
    path_privileges: DataFrame, materialize: Materializer = checkpoint
) -> DataFrame:
    """Derive access rules from `path_privileges`, including the `node_count` below each path.

    Only paths with multiple nodes need their privileges intersected, and only they can be parents.
    """
    rule_cols = [*_RULE_PATH_KEY, *IDENTITY_KEY, "node_count", "parent_depth"]
    bitmask = sum(
        when(array_contains("privileges", name), privilege_bitmask(name)).otherwise(0)
        for name in ALL_PRIVILEGES
    )
    prefix_privileges = (
        path_privileges.withColumn("bits", bitmask)
        .selectExpr("*", "posexplode(branches) AS (place, branch)")
        .select(
            *(
                *PROJECT_DATABASE_KEY,
                *IDENTITY_KEY,
                "bits",
                "weight",
                "branch.node_count",
            ),
            _path_prefix_at_depth("path_key", col("branch.depth")).alias("rule_path"),
            expr("get(branches, place - 1).depth AS parent_depth"),
        )
    )

    def resolve_levels(paths: DataFrame) -> DataFrame:
        levels = paths.select(*rule_cols, _highest_access_level().alias("access_level"))
        return levels.dropna(subset="access_level")

    common_privileges = (
        prefix_privileges.where("node_count > 1")
        .groupBy(*rule_cols)
        .agg(bit_and("bits").alias("bits"), F.sum("weight").alias("weight"))
    )
    multi_node_levels = materialize(
        resolve_levels(common_privileges.where("weight = node_count"))
    )
    levels = multi_node_levels.unionByName(
        resolve_levels(prefix_privileges.where("node_count = 1"))
    )

    join_key = [*PROJECT_DATABASE_KEY, *IDENTITY_KEY, "access_level", "parent"]
    children = levels.withColumn(
        "parent", _path_prefix_at_depth("rule_path", col("parent_depth"))
    )
    parents = multi_node_levels.withColumnRenamed("rule_path", "parent").select(
        *join_key
    )
    return skew_join(children, parents, join_key, "left_anti").select(
        *PROJECT_DATABASE_KEY, *IDENTITY_KEY, "rule_path", "access_level", "node_count"
    )


def find_uncovered_privileges(
    nodes: DataFrame, path_privileges: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the `privileges` in `path_privileges` that `rules` do not grant, per project."""
    levels = compute_effective_access(nodes, rules.withColumn("rule_id", lit(0)))
    when_all = when(col("access_level") == "all", lit(list(ALL_PRIVILEGES)))
    expected = explode_table_privileges(
        levels, when_all.otherwise(level_to_privileges("access_level")), *PROJECT_KEY
    )
    actual = explode_table_privileges(path_privileges, col("privileges"), *PROJECT_KEY)
    return (
        explode_privilege_bitmask(
            compare_privileges(expected, actual, scope=PROJECT_KEY), "held & ~expected"
        )
        .groupBy(*PROJECT_TABLE_KEY, *IDENTITY_KEY)
        .agg(sort_array(collect_set("privilege")).alias("privileges"))
    )


def _highest_access_level() -> Column:
    required_privileges = LEVEL_PRIVILEGES | {"all": ALL_PRIVILEGES}
    levels_desc = sorted(
        required_privileges, key=lambda level: -len(required_privileges[level])
    )
    level_masks = (
        (level, privilege_bitmask(*required_privileges[level])) for level in levels_desc
    )
    return coalesce(
        *(when(expr(f"(bits & {mask}) = {mask}"), level) for level, mask in level_masks)
    )


def _path_prefix_at_depth(path_col: str, depth: Column) -> Column:
    return concat(folder_at(path_col, depth), lit("/"))


def _explode_path_prefixes(nodes: DataFrame) -> DataFrame:
    with_depth = nodes.withColumn(
        "depth", explode_outer(sequence(lit(1), path_depth("path_key")))
    )
    return with_depth.withColumn(
        "rule_path", _path_prefix_at_depth("path_key", col("depth"))
    )
