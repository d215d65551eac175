"""Reports on the warehouse catalog: ungoverned tables and schema drift in state tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, lit, regexp_replace

from tablewarden.keys import TABLE_KEY
from tablewarden.operators.attachments import (
    get_tables_with_attachments,
    with_attachment_flag,
)
from tablewarden.operators.catalog import rename_table_to_model, rename_model_to_table
from tablewarden.operators.skew import skew_join
from tablewarden.operators.stored_state import get_current_rows

# The warehouse schema containing the projects' state tables, and the staging table name pattern.
GOVERNANCE_SCHEMA = "governance"
_STAGING_TABLE = r"(?s)\Atemp_(.+)_[0-9]+_((?:access|masking)_config)\z"


def ungoverned_tables(
    catalog_columns: DataFrame,
    nodes: DataFrame,
    access_state: DataFrame,
    masking_state: DataFrame,
    attached_policies: DataFrame,
) -> DataFrame:
    """Find tables not referenced by any governed node or any project's latest state."""
    governed = nodes.select(*TABLE_KEY)
    for state in (access_state, masking_state):
        governed = governed.unionByName(get_current_rows(state).select(*TABLE_KEY))
    ungoverned = (
        rename_table_to_model(catalog_columns)
        .where(col("schema_name") != GOVERNANCE_SCHEMA)
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("column_count"))
        .join(governed.distinct(), list(TABLE_KEY), "left_anti")
    )
    return rename_model_to_table(
        with_attachment_flag(ungoverned, get_tables_with_attachments(attached_policies))
    )


def state_schema_drift(catalog_columns: DataFrame) -> DataFrame:
    """List the columns `added` and `removed` in each staging table relative to its live state table.

    `should_drop` is true when the live table exists and must be recreated.
    """
    governance_columns = catalog_columns.where(col("schema_name") == GOVERNANCE_SCHEMA)
    pair_key = ["database_name", "staging_table", "live_table"]
    staging_columns = governance_columns.where(
        col("table_name").rlike(_STAGING_TABLE)
    ).select(
        "database_name",
        col("table_name").alias("staging_table"),
        regexp_replace("table_name", _STAGING_TABLE, "$1_$2").alias("live_table"),
        "column_name",
        lit(False).alias("is_live"),
    )
    candidates = governance_columns.selectExpr(
        "database_name", "table_name AS live_table", "column_name", "true AS is_live"
    )
    live_columns = skew_join(
        staging_columns.select(*pair_key).distinct(),
        candidates,
        ["database_name", "live_table"],
    )

    def build_column_list_expr(condition: str) -> str:
        names_expr = f"array_join(sort_array(collect_list(if({condition}, column_name, NULL))), ',')"
        return f"if(bool_or(in_live), {names_expr}, '')"

    return (
        staging_columns.unionByName(live_columns)
        .groupBy(*pair_key, "column_name")
        .agg(
            expr("bool_or(is_live) AS in_live"),
            expr("bool_or(NOT is_live) AS in_staging"),
        )
        .groupBy(*pair_key)
        .agg(
            bool_or("in_live").alias("live_exists"),
            expr(build_column_list_expr("NOT in_live")).alias("added"),
            expr(build_column_list_expr("NOT in_staging")).alias("removed"),
            expr("bool_or(in_live) AND bool_or(in_live != in_staging) AS should_drop"),
        )
    )
