"""Rule file audits that detect unused, redundant and conflicting rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tablewarden.functions.levels import rights_to_level, level_to_rights
from tablewarden.functions.nodes import folder_at, path_depth
from tablewarden.functions.statements import identity_label
from tablewarden.keys import (
    IDENTITY_KEY,
    NODE_KEY,
    PROJECT_KEY,
    PROJECT_DATABASE_KEY,
    TABLE_KEY,
)
from tablewarden.operators.access import (
    compute_effective_access,
    deduplicate_rules,
    is_valid_rule,
    match_rules,
)
from tablewarden.operators.identities import EXEMPTABLE_TYPES
from tablewarden.operators.masking_rules import MODEL_KEY, deduplicate_entries
from tablewarden.operators.skew import salted_join, skew_join
from tablewarden.storage.scratch import checkpoint

_RULE_KEY = (*PROJECT_DATABASE_KEY, *IDENTITY_KEY, "rule_path")


def rule_usage(nodes: DataFrame, access_rules: DataFrame) -> DataFrame:
    """Count the nodes each rule matches and takes precedence on, and derive its `status`.

    The status is 'invalid', 'other_database' (the project has no nodes in the rule's database),
    'dead' (matches no nodes), 'shadowed' (never takes precedence) or 'active'.
    """
    partition_cols = [*NODE_KEY, *IDENTITY_KEY]
    precedence_window = Window.partitionBy(
        xxhash64(*partition_cols), *partition_cols
    ).orderBy("precedence")
    usage = (
        match_rules(nodes, access_rules.where(is_valid_rule()))
        .withColumn("wins", row_number().over(precedence_window) == 1)
        .groupBy(*_RULE_KEY, col("rule_id").alias("first_id"))
        .agg(count("*").alias("matched"), count_if("wins").alias("won"))
    )
    active_databases = (
        nodes.select(*PROJECT_DATABASE_KEY)
        .distinct()
        .withColumn("has_nodes", lit(True))
    )
    rules = access_rules.withColumn("valid", coalesce(is_valid_rule(), lit(False)))
    flagged_rules = salted_join(
        rules, active_databases, PROJECT_DATABASE_KEY, "left", spread_by=["rule_id"]
    )
    return skew_join(flagged_rules, usage, _RULE_KEY, "left").selectExpr(
        "rule_id",
        "project_name",
        """CASE WHEN NOT valid THEN 'invalid'
            WHEN has_nodes IS NULL THEN 'other_database'
            WHEN matched IS NULL THEN 'dead'
            WHEN rule_id != first_id OR won = 0 THEN 'shadowed'
            ELSE 'active' END AS status""",
        "if(valid AND matched > 0, matched, 0) AS matched_nodes",
        "if(rule_id = first_id, won, 0) AS won_nodes",
    )


def redundant_rules(access_rules: DataFrame) -> DataFrame:
    """Return redundant folder rules with a `reason` and the covering rule's ID in `covered_by`.

    The reason is 'repeated' if an earlier rule has the same path, and 'inherited' if the nearest
    ancestor folder with a rule grants the same access level.
    """
    folder_rules = access_rules.where(is_valid_rule() & col("rule_path").endswith("/"))
    unique_rules = deduplicate_rules(folder_rules)
    covering_rules = unique_rules.selectExpr(
        *_RULE_KEY, "rule_id AS covered_by", "rights AS covering_rights"
    )

    repeated = (
        skew_join(folder_rules, covering_rules, _RULE_KEY)
        .where("rule_id != covered_by")
        .selectExpr(
            "rule_id", "project_name", "rule_path", "'repeated' AS reason", "covered_by"
        )
    )
    ancestor_folders = (
        unique_rules.withColumnRenamed("rule_path", "own_path")
        .where(path_depth("own_path") > 1)
        .withColumn("depth", explode(sequence(lit(1), path_depth("own_path") - 1)))
        .withColumn("rule_path", concat(folder_at("own_path", col("depth")), lit("/")))
    )
    inherited = (
        skew_join(ancestor_folders, covering_rules, _RULE_KEY)
        .groupBy("rule_id", "project_name", col("own_path").alias("rule_path"))
        .agg(
            max_by("covered_by", "depth").alias("covered_by"),
            expr("max_by(covering_rights = rights, depth) AS restates_parent"),
        )
        .where("restates_parent")
        .selectExpr(
            "rule_id",
            "project_name",
            "rule_path",
            "'inherited' AS reason",
            "covered_by",
        )
    )
    return repeated.unionByName(inherited)


def environment_rule_drift(nodes: DataFrame, access_rules: DataFrame) -> DataFrame:
    """Return rule differences between each project's home (build) database and its other databases."""
    home_databases = (
        nodes.select(*PROJECT_DATABASE_KEY)
        .distinct()
        .groupBy(*PROJECT_KEY)
        .agg(F.max("database_name").alias("home"), count("*").alias("databases"))
        .where("databases = 1")
        .drop("databases")
    )
    database_pairs = (
        access_rules.selectExpr("project_name", "database_name AS other_database")
        .distinct()
        .join(home_databases, list(PROJECT_KEY))
        .where("other_database != home")
    )
    # Each comparison needs the rules of both the home database and the other database.
    exploded_pairs = database_pairs.selectExpr(
        "project_name",
        "other_database",
        "explode(array(home, other_database)) AS database_name",
    )
    rules = access_rules.where(is_valid_rule()).withColumn(
        "rights", level_to_rights("access_level")
    )
    comparison_key = ["project_name", "other_database", *IDENTITY_KEY, "rule_path"]
    return (
        salted_join(rules, exploded_pairs, PROJECT_DATABASE_KEY, spread_by=["rule_id"])
        .groupBy(*comparison_key)
        .agg(
            expr(
                "min_by(rights, if(database_name != other_database, rule_id, NULL)) AS home"
            ),
            expr(
                "min_by(rights, if(database_name = other_database, rule_id, NULL)) AS other"
            ),
        )
        .where("NOT home <=> other")
        .select(
            *comparison_key,
            rights_to_level("home").alias("home_level"),
            rights_to_level("other").alias("other_level"),
            expr(
                """CASE WHEN other IS NULL THEN 'only_home' WHEN home IS NULL THEN 'only_other'
                ELSE 'level' END AS difference"""
            ),
        )
    )


def contested_tables(nodes: DataFrame, access_rules: DataFrame) -> DataFrame:
    """Find tables built by multiple nodes and count the identities with conflicting access."""
    shared_tables = (
        nodes.groupBy(*TABLE_KEY)
        .agg(count("*").alias("node_count"))
        .where("node_count > 1")
    )
    conflicting_nodes = checkpoint(skew_join(nodes, shared_tables, TABLE_KEY))
    projects = array_join(sort_array(collect_set("project_name")), ",").alias(
        "projects"
    )
    tables = conflicting_nodes.groupBy(*TABLE_KEY, "node_count").agg(projects)

    agreement_counts = (
        compute_effective_access(conflicting_nodes.drop("node_count"), access_rules)
        .withColumn("rights", level_to_rights("access_level"))
        .groupBy(*TABLE_KEY, *IDENTITY_KEY)
        .agg(expr("if(min(rights) = max(rights), count(*), 0) AS agreeing_nodes"))
        .groupBy(*TABLE_KEY, "agreeing_nodes")
        .agg(count("*").alias("identities"))
    )
    return (
        tables.join(agreement_counts, list(TABLE_KEY), "left")
        .groupBy(*tables.columns)
        .agg(
            expr("coalesce(sum(identities), 0) AS identity_count"),
            expr(
                "sum(if(agreeing_nodes < node_count, identities, 0)) AS disputed_identities"
            ),
        )
    )


def masking_entry_findings(nodes: DataFrame, masking_rules: DataFrame) -> DataFrame:
    """Return each masking entry's `status` and the number of columns left unmasked by shadowing."""
    column_names_expr = "coalesce(array_compact(masked_columns.column_name), array())"
    effective_entries = deduplicate_entries(masking_rules).selectExpr(
        *MODEL_KEY, "entry_id AS first_id", f"{column_names_expr} AS first_names"
    )
    node_counts = nodes.groupBy(*MODEL_KEY).agg(count("*").alias("node_count"))
    models = effective_entries.join(node_counts, list(MODEL_KEY), "left").fillna(
        {"node_count": 0}
    )
    entries = masking_rules.selectExpr(
        "entry_id", *MODEL_KEY, f"{column_names_expr} AS names"
    )
    return skew_join(entries, models, MODEL_KEY).selectExpr(
        "entry_id",
        *MODEL_KEY,
        """CASE WHEN entry_id != first_id THEN 'shadowed'
            WHEN node_count = 0 THEN 'no_node'
            WHEN size(names) = 0 THEN 'empty'
            WHEN node_count > 1 THEN 'several_nodes'
            ELSE 'ok' END AS status""",
        "node_count",
        "bigint(size(array_except(names, first_names))) AS lost_columns",
    )


def identity_catalogue(identities: DataFrame, access_rules: DataFrame) -> DataFrame:
    """List every user, role and group with counts of direct members and referencing projects."""
    member_counts = (
        identities.select(inline(array_distinct("member_of")))
        .groupBy(*IDENTITY_KEY)
        .agg(count("*").alias("direct_members"))
    )
    project_counts = access_rules.groupBy(*IDENTITY_KEY).agg(
        count_distinct("project_name").alias("project_count")
    )
    same_name_count = count("*").over(Window.partitionBy("identity_name"))
    return (
        identities.join(member_counts, list(IDENTITY_KEY), "left")
        .join(project_counts, list(IDENTITY_KEY), "left")
        .select(
            *IDENTITY_KEY,
            identity_label().alias("label"),
            col("identity_type").isin(*EXEMPTABLE_TYPES).alias("can_be_exempt"),
            zeroifnull("direct_members").alias("direct_members"),
            zeroifnull("project_count").alias("project_count"),
            (same_name_count > 1).alias("name_shared"),
        )
    )
