"""Select governed dbt nodes and validate that projects can be configured."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, lit, when

from tablewarden.functions.nodes import (
    is_governed,
    is_supported_engine,
    model_type,
    object_kind,
    path_key,
)
from tablewarden.keys import NODE_KEY, PROJECT_DATABASE_KEY, TABLE_KEY


def with_node_attributes(nodes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return manifest nodes with derived `model_type`, `path_key` and `object_kind` columns."""
    node_type = model_type(col("unique_id"))
    return nodes.select(
        *passthrough_cols,
        *NODE_KEY,
        node_type.alias("model_type"),
        *TABLE_KEY,
        "materialization",
        path_key(col("file_path"), node_type).alias("path_key"),
        object_kind().alias("object_kind"),
    )


def eligible_nodes(manifest_nodes: DataFrame) -> DataFrame:
    """Return distinct governed nodes: a project's own materialized seeds, snapshots and models."""
    governed_nodes = manifest_nodes.where(
        is_governed(manifest_nodes, col("project_name"))
    )
    distinct_nodes = governed_nodes.select(
        *NODE_KEY, *TABLE_KEY, "materialization", "file_path"
    ).distinct()
    return with_node_attributes(distinct_nodes)


def project_preflight(
    manifest_nodes: DataFrame, access_rules: DataFrame | None
) -> DataFrame:
    """Return each project's `status`, database name (if unique), node count and database count.

    A project is 'ok' if it uses a supported engine, builds in exactly one database and has access
    rules for that database. The last check is skipped when `access_rules` is None.
    """
    is_governed_node = is_governed(manifest_nodes, col("project_name"))
    validation_inputs = (
        manifest_nodes.select(
            *NODE_KEY,
            when(is_governed_node, col("database_name")).alias("database_name"),
            is_supported_engine(col("adapter_type")).alias("supported"),
        )
        .distinct()
        .withColumn("has_rules", lit(access_rules is None))
    )
    if access_rules is not None:
        configured_databases = access_rules.selectExpr(
            *PROJECT_DATABASE_KEY, "true AS has_rules"
        )
        validation_inputs = validation_inputs.unionByName(
            configured_databases, allowMissingColumns=True
        )

    check_aggs = (
        bool_and("supported").alias("supported"),
        bool_or("has_rules").alias("has_rules"),
    )
    status_expr = """CASE
        WHEN NOT supported THEN 'unsupported_engine'
        WHEN database_count > 1 THEN 'multiple_databases'
        WHEN node_count = 0 THEN 'no_nodes'
        WHEN NOT has_rules THEN 'no_database_config'
        ELSE 'ok' END AS status"""
    return (
        validation_inputs.groupBy(*PROJECT_DATABASE_KEY)
        .agg(count("unique_id").alias("nodes"), *check_aggs)
        .where("nodes > 0")
        .groupBy("project_name")
        .agg(
            expr("sum(if(database_name IS NULL, 0, nodes)) AS node_count"),
            count("database_name").alias("database_count"),
            F.max("database_name").alias("any_database"),
            *check_aggs,
        )
        .selectExpr(
            "project_name",
            status_expr,
            "if(database_count = 1, any_database, NULL) AS database_name",
            "node_count",
            "database_count",
        )
    )
