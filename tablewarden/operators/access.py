"""Resolve path rules to access levels, using the deepest matching rule per node and identity.

A rule matches the nodes whose path key starts with its path. Testing every rule against every node
in a project would be quadratic, so matching is an equi-join on path prefixes. Each node emits its
ancestor folders, and any other prefix only if a rule ending in the same folder has that length.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    min_by,
    sequence,
)

from tablewarden.functions.levels import ACCESS_LEVELS, rights_to_level, level_to_rights
from tablewarden.functions.nodes import folder_at, path_depth
from tablewarden.functions.statements import grant_statements, revoke_statements
from tablewarden.keys import IDENTITY_KEY, NODE_KEY, PROJECT_DATABASE_KEY, TABLE_KEY
from tablewarden.operators.skew import Lookup, tiled_join


def is_valid_rule() -> Column:
    """Check that a rule has a path and a known level. Other rules only declare their identity."""
    return col("rule_path").isNotNull() & col("access_level").isin(*ACCESS_LEVELS)


def prefix_join(df: DataFrame, rules: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Join each row to the `rules` in its `scope` whose `rule_path` is a prefix of its `path_key`.

    The cost is proportional to the number of ancestor folders per row plus the number of matches.
    """
    # The set of lengths per folder is bounded by the length of the folder's longest rule path.
    partial_path_lengths = (
        rules.where(~col("rule_path").endswith("/"))
        .groupBy(
            *scope, folder_at("rule_path", path_depth("rule_path")).alias("_folder")
        )
        .agg(collect_set(length("rule_path")).alias("_lengths"))
    )
    folders = df.withColumn("_depth", explode(sequence(lit(1), path_depth("path_key"))))
    folders = folders.withColumn("_folder", folder_at("path_key", col("_depth")))
    lengths_expr = (
        "explode(array_union(array(length(_folder) + 1), coalesce(_lengths, array())))"
    )
    prefixes = (
        Lookup.of(partial_path_lengths, [*scope, "_folder"])
        .join(folders, "left", spread_by=["path_key"])
        .withColumn("_length", expr(lengths_expr))
        .withColumn("rule_path", expr("substring(path_key, 1, _length)"))
        # A prefix that extends into a deeper folder is emitted by that folder's row instead.
        .where(
            expr("_length <= length(path_key)")
            & (path_depth("rule_path") <= col("_depth"))
        )
        .select(*df.columns, "rule_path")
    )
    # A rule at a project's root matches all its nodes, so this is where the result fans out.
    return tiled_join(prefixes, rules, [*scope, "rule_path"])


def deduplicate_rules(
    rules: DataFrame, scope: Sequence[str] = PROJECT_DATABASE_KEY
) -> DataFrame:
    """Keep the first rule's `rule_id` and `rights` per identity and path. Later ones never apply."""
    return rules.groupBy(*scope, *IDENTITY_KEY, "rule_path").agg(
        F.min("rule_id").alias("rule_id"),
        min_by(level_to_rights("access_level"), "rule_id").alias("rights"),
    )


def match_rules(
    nodes: DataFrame, rules: DataFrame, scope: Sequence[str] = PROJECT_DATABASE_KEY
) -> DataFrame:
    """Return one row per node and matching rule in its `scope`, after `deduplicate_rules`.

    The lowest `precedence` wins: the deepest rule, then the first in the file. Encoding it as a
    number rather than a struct lets Spark aggregate without sorting.
    """
    precedence = col("rule_id") - path_depth("rule_path") * lit(Decimal(2**64))
    ranked_rules = deduplicate_rules(rules, scope).withColumn("precedence", precedence)
    return prefix_join(nodes, ranked_rules, scope)


def resolve_rule_precedence(
    matches: DataFrame, scope: Sequence[str] = PROJECT_DATABASE_KEY
) -> DataFrame:
    """Return the `access_level` and `rule_id` of the winning match per node and identity."""
    group_cols = dict.fromkeys(
        [*NODE_KEY, *TABLE_KEY, "materialization", *IDENTITY_KEY, *scope]
    )
    return (
        matches.groupBy(*group_cols)
        .agg(
            *(min_by(name, "precedence").alias(name) for name in ("rights", "rule_id"))
        )
        .select(*group_cols, rights_to_level("rights").alias("access_level"), "rule_id")
    )


def compute_effective_access(
    nodes: DataFrame,
    access_rules: DataFrame,
    scope: Sequence[str] = PROJECT_DATABASE_KEY,
) -> DataFrame:
    """Return the effective `access_level` and its `rule_id` for each matched identity and node.

    A deeper rule wins even if it grants less. Rules apply to the nodes that share their `scope`.
    """
    return resolve_rule_precedence(
        match_rules(nodes, access_rules.where(is_valid_rule()), scope), scope
    )


def compute_desired_levels(nodes: DataFrame, access_rules: DataFrame) -> DataFrame:
    """Return effective access levels, with null where a declared identity has no matching rule."""
    # A root fallback rule with no id or level matches every node, and any other rule overrides it.
    fallbacks = access_rules.selectExpr(
        *PROJECT_DATABASE_KEY, *IDENTITY_KEY, "'/' AS rule_path"
    )
    rules = access_rules.where(is_valid_rule()).unionByName(
        fallbacks, allowMissingColumns=True
    )
    return resolve_rule_precedence(match_rules(nodes, rules)).drop("rule_id")


def with_statements(levels: DataFrame) -> DataFrame:
    """Replace `access_level` with the corresponding `grants` and `revokes` statement arrays."""
    statements = {"grants": grant_statements(), "revokes": revoke_statements()}
    return levels.withColumns(statements).drop("access_level")
