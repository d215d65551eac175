"""Plan post-build hooks that restore the grants and masks dropped when a table is rebuilt.

The statements depend only on the table, so they are computed once per table and then joined to
each of its builds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tablewarden.functions.json_text import parse_string_list
from tablewarden.functions.statements import attach_statement
from tablewarden.keys import GRANTEE_KEY, IDENTITY_KEY, PROJECT_TABLE_KEY
from tablewarden.operators.attachments import (
    ATTACHMENT_KEY,
    expand_attachments,
    with_attachment_flag,
    with_policy,
)
from tablewarden.operators.catalog import with_column_types
from tablewarden.operators.identities import as_grantees, filter_existing_identities
from tablewarden.operators.skew import skew_join, tiled_join
from tablewarden.operators.stored_state import with_masked_columns

# Why a build does or does not need its masks reapplied. Incremental builds keep their masks.
HOOK_REASON_EXPR = """CASE
    WHEN materialization = 'ephemeral' THEN 'ephemeral'
    WHEN materialization = 'snapshot' AND has_attachments THEN 'already_masked'
    WHEN materialization = 'snapshot' THEN 'bare_snapshot'
    WHEN materialization IN ('table', 'view') THEN 'rebuilt'
    WHEN full_refresh AND (materialization = 'seed' OR contains(materialization, 'incremental'))
        THEN 'full_refresh'
    ELSE 'skipped' END"""

# Ephemeral models are not materialized, so there is no table to grant privileges on.
RUN_GRANTS_EXPR = "materialization != 'ephemeral'"


def deduplicate_builds(model_runs: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming model runs, keeping only the columns the hooks need."""
    builds = model_runs.select(
        "run_id", *PROJECT_TABLE_KEY, "materialization", "full_refresh"
    )
    # Streaming deduplication keeps every key in state indefinitely, so use the narrowest key.
    return (
        builds.dropDuplicates(["run_id"]) if builds.isStreaming else builds.distinct()
    )


def with_hook_flags(builds: DataFrame, tables_with_attachments: DataFrame) -> DataFrame:
    """Add `run_grants`, `apply_masks` and `reason` to the output of `deduplicate_builds`."""
    return (
        with_attachment_flag(builds, tables_with_attachments)
        .withColumn("reason", expr(HOOK_REASON_EXPR))
        .selectExpr(
            "run_id",
            *PROJECT_TABLE_KEY,
            "materialization",
            "has_attachments",
            "reason",
            "reason IN ('bare_snapshot', 'rebuilt', 'full_refresh') AS apply_masks",
            f"{RUN_GRANTS_EXPR} AS run_grants",
        )
    )


def get_table_grants(current_state: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the `grants` array for each current access state row, excluding dropped identities."""
    active_grants = filter_existing_identities(
        current_state.where("grants != '[]'"), identities
    )
    return active_grants.select(
        *PROJECT_TABLE_KEY, *IDENTITY_KEY, parse_string_list("grants").alias("grants")
    )


def get_table_attachments(
    current_state: DataFrame, identities: DataFrame, catalog_columns: DataFrame
) -> DataFrame:
    """Return the attachments in the current masking state, excluding dropped columns and grantees.

    `policy_name` and `statement` are null if no mask supports the column's `data_type`.
    """
    attachments = expand_attachments(with_masked_columns(current_state))
    typed_attachments = with_column_types(attachments, catalog_columns).where(
        "data_type IS NOT NULL"
    )
    existing_grantees = as_grantees(identities).withColumn("grantee_exists", lit(True))
    valid_attachments = skew_join(
        typed_attachments, existing_grantees, GRANTEE_KEY, "left"
    ).where("grantee_type = 'public' OR grantee_exists")
    return with_policy(valid_attachments).select(
        *ATTACHMENT_KEY,
        "data_type",
        "policy_name",
        "priority",
        attach_statement().alias("statement"),
    )


def plan_build_grants(
    builds: DataFrame, grants: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per build and grant `statement` for its table."""
    builds_to_grant = builds.where(RUN_GRANTS_EXPR).select(
        "run_id", *PROJECT_TABLE_KEY, *passthrough_cols
    )
    return tiled_join(
        builds_to_grant, grants, PROJECT_TABLE_KEY, rows_repeat=True
    ).selectExpr(
        *builds_to_grant.columns, *IDENTITY_KEY, "explode(grants) AS statement"
    )


def plan_build_attachments(
    builds: DataFrame, attachments: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per attach `statement` for each build that has `apply_masks` set."""
    builds_to_mask = builds.where("apply_masks").select(
        "run_id", *PROJECT_TABLE_KEY, *passthrough_cols
    )
    supported_attachments = attachments.where("statement IS NOT NULL").drop("data_type")
    return tiled_join(
        builds_to_mask, supported_attachments, PROJECT_TABLE_KEY, rows_repeat=True
    )


def find_unsupported_columns(builds: DataFrame, attachments: DataFrame) -> DataFrame:
    """Find configured columns left unmasked after the builds because their type is unsupported."""
    unsupported_attachments = attachments.where("statement IS NULL")
    unsupported_columns = unsupported_attachments.select(
        *PROJECT_TABLE_KEY, "column_name", "data_type"
    ).distinct()
    rebuilt_tables = builds.where("apply_masks").select(*PROJECT_TABLE_KEY).distinct()
    return skew_join(
        unsupported_columns, rebuilt_tables, PROJECT_TABLE_KEY, "left_semi"
    )
