"""Compute and diff the desired and applied attachments of masking policies to columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, when

from tablewarden.functions.json_text import first_string
from tablewarden.functions.mask_types import (
    EXEMPT_PRIORITY,
    PUBLIC_PRIORITY,
    policy_name,
    policy_type,
    is_unmask_policy,
)
from tablewarden.keys import COLUMN_KEY, GRANTEE_KEY, PROJECT_TABLE_KEY, TABLE_KEY
from tablewarden.operators.catalog import (
    rename_table_to_model,
    filter_existing_objects,
    with_column_types,
)
from tablewarden.operators.skew import skew_join

ATTACHMENT_KEY = ("project_name", *COLUMN_KEY, *GRANTEE_KEY)


def with_column_name(attached_policies: DataFrame) -> DataFrame:
    """Add `column_name`, the first element of `input_columns`, or null if it cannot be parsed."""
    return rename_table_to_model(attached_policies).withColumn(
        "column_name", first_string("input_columns")
    )


def get_parseable_attachments(attached_policies: DataFrame) -> DataFrame:
    """Return the attachments whose `input_columns` can be parsed, adding `column_name`."""
    # Spark cannot push a filter or a join through `explode`, so the text is parsed only once.
    first_column = explode(array(first_string("input_columns")))
    parsed = rename_table_to_model(attached_policies).withColumn(
        "column_name", first_column
    )
    return parsed.where("column_name IS NOT NULL")


def get_publicly_masked_columns(attached_policies: DataFrame) -> DataFrame:
    """Return the distinct columns that have a public mask attached."""
    public_masks = attached_policies.where(
        (col("grantee_type") == "public") & ~is_unmask_policy()
    )
    return get_parseable_attachments(public_masks).select(*COLUMN_KEY).distinct()


def find_type_mismatched_attachments(
    attached_policies: DataFrame, catalog_columns: DataFrame
) -> DataFrame:
    """Find generated policy attachments whose `policy_type` differs from the column's `mask_type`."""
    typed_policies = attached_policies.withColumn("policy_type", policy_type())
    generated_policies = get_parseable_attachments(
        typed_policies.where("policy_type IS NOT NULL")
    )
    return with_column_types(generated_policies, catalog_columns).where(
        "data_type IS NOT NULL AND NOT mask_type <=> policy_type"
    )


def get_tables_with_attachments(attached_policies: DataFrame) -> DataFrame:
    """Return the distinct tables with at least one attachment, parseable or not."""
    return rename_table_to_model(attached_policies).select(*TABLE_KEY).distinct()


def with_attachment_flag(df: DataFrame, tables: DataFrame) -> DataFrame:
    """Add `has_attachments`: whether the table is in `tables` (see `get_tables_with_attachments`)."""
    flagged_tables = tables.withColumn("has_attachments", lit(True))
    return skew_join(df, flagged_tables, TABLE_KEY, "left").fillna(
        {"has_attachments": False}
    )


def expand_attachments(df: DataFrame) -> DataFrame:
    """Expand each of `masked_columns` into a public mask and an exemption per listed user or role."""
    grantees_expr = """inline(concat(
        array(named_struct('grantee_type', 'public', 'grantee', 'public')),
        transform(users_with_access, name -> named_struct('grantee_type', 'user', 'grantee', name)),
        transform(roles_with_access, name -> named_struct('grantee_type', 'role', 'grantee', name))
    ))"""
    columns = df.select(*PROJECT_TABLE_KEY, inline("masked_columns"))
    return columns.selectExpr(*PROJECT_TABLE_KEY, "column_name", grantees_expr)


def with_policy(attachments: DataFrame) -> DataFrame:
    """Set `policy_name` and `priority` based on each attachment's `mask_type` and grantee."""
    is_public = col("grantee_type") == "public"
    priority = when(is_public, PUBLIC_PRIORITY).otherwise(EXEMPT_PRIORITY)
    return attachments.withColumns(
        {"policy_name": policy_name(is_public), "priority": priority}
    )


def build_desired_attachments(
    masked_nodes: DataFrame, catalog_columns: DataFrame
) -> DataFrame:
    """Build the attachments the rules require on existing tables, without deduplicating them."""
    nodes_with_entry = masked_nodes.where(col("entry_id").isNotNull())
    return expand_attachments(
        filter_existing_objects(nodes_with_entry, catalog_columns)
    )


def get_applied_attachments(
    nodes: DataFrame, attached_policies: DataFrame
) -> DataFrame:
    """Return the current attachments for each project, restricted to the project's own tables."""
    project_tables = nodes.select(*PROJECT_TABLE_KEY).distinct()
    applied = skew_join(
        get_parseable_attachments(attached_policies), project_tables, TABLE_KEY
    )
    return applied.select(*ATTACHMENT_KEY, "policy_name", "priority")


def diff_attachments(
    masked_nodes: DataFrame, catalog_columns: DataFrame, attached_policies: DataFrame
) -> DataFrame:
    """Return attachment changes, with an `action` of 'attach' or 'detach' (with the policy name).

    Policy and priority are not compared, so a column keeps its policy when its type changes.
    """
    desired = build_desired_attachments(masked_nodes, catalog_columns).selectExpr(
        "*", "'attach' AS action"
    )
    applied = get_applied_attachments(masked_nodes, attached_policies).selectExpr(
        *ATTACHMENT_KEY, "policy_name", "'detach' AS action"
    )
    to_detach = skew_join(
        applied, desired.select(*ATTACHMENT_KEY).distinct(), ATTACHMENT_KEY, "left_anti"
    )
    to_attach = skew_join(
        desired, applied.select(*ATTACHMENT_KEY).distinct(), ATTACHMENT_KEY, "left_anti"
    )
    return to_detach.unionByName(to_attach, allowMissingColumns=True).select(
        "project_name", "action", *COLUMN_KEY, *GRANTEE_KEY, "policy_name"
    )
