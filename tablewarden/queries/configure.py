"""Configure runs and hooks, each using a new store initialized from the warehouse tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, sort_array

from tablewarden.functions.json_text import parse_string_list
from tablewarden.jobs import bulk_access, configure, hooks
from tablewarden.jobs.store import GovernanceStore
from tablewarden.keys import (
    CATALOG_COLUMN_KEY,
    GRANTEE_KEY,
    IDENTITY_KEY,
    PROJECT_DATABASE_KEY,
    PROJECT_TABLE_KEY,
)
from tablewarden.operators.attachments import with_column_name
from tablewarden.operators.catalog import rename_model_to_table
from tablewarden.operators.masking_rules import flatten_masked_columns
from tablewarden.operators.nodes import eligible_nodes
from tablewarden.operators.stored_state import with_masked_columns
from tablewarden.plans.configure import AccessHalf, MaskingHalf, Wanted
from tablewarden.queries.payroll import PAYROLL_PROJECT, PAYSLIPS_TABLE
from tablewarden.session import run_concurrently
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import Staging, new_scratch_path

# Fixed default run timestamp, so that results are comparable across runs.
RUN_TIME = datetime(2025, 7, 1)


def _create_store(spark: SparkSession, data_dir: str) -> GovernanceStore:
    return GovernanceStore(Warehouse(spark, data_dir), new_scratch_path(spark, "store"))


def configure_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revokes and grants that move each project from its stored state to the desired state."""
    return configure.configure_tables(
        _create_store(spark, data_dir), RUN_TIME, with_masking=False
    )


def configure_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detach and attach statements that apply each project's desired masking policies."""
    return configure.configure_tables(
        _create_store(spark, data_dir), RUN_TIME, with_access=False
    )


def configure_both(
    spark: SparkSession,
    data_dir: str,
    *,
    with_access: bool = True,
    with_masking: bool = True
) -> DataFrame:
    """Configure access, then masking, and return a numbered script per project that is safe to run in order."""
    script = configure.configure_tables(
        _create_store(spark, data_dir),
        RUN_TIME,
        with_access=with_access,
        with_masking=with_masking,
        numbered=True,
    )
    return script.select("project_name", "seq", "phase", "statement")


def create_policy_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return each project's missing mask and unmask policies."""
    store = _create_store(spark, data_dir)
    nodes = eligible_nodes(store["manifest_nodes"])
    new_policies = configure.create_policies(nodes, store, store.run(RUN_TIME))
    return new_policies.select(
        *PROJECT_DATABASE_KEY, "policy_name", "mask_type", "is_mask"
    )


def policy_ddl_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DDL for each project's missing masking policies. Run it before any attach statement."""
    new_policies = configure.create_all_policies(
        _create_store(spark, data_dir), RUN_TIME
    )
    return new_policies.select(*PROJECT_DATABASE_KEY, "seq", "policy_name", "statement")


def replace_access_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each valid project's access state with the desired rows and return the stored state."""
    store = _create_store(spark, data_dir)
    with Staging(spark) as staging:
        access_plan = AccessHalf.check(Wanted.from_tables(store), store, staging.keep)
        store.replace_state(
            "access_state",
            access_plan.state_rows(),
            access_plan.passed,
            store.run(RUN_TIME),
        )

    def format_statements(column_name: str) -> Column:
        return concat_ws("\n", sort_array(parse_string_list(column_name)))

    return store["access_state"].withColumns(
        {name: format_statements(name) for name in ("grants", "revokes")}
    )


def replace_masking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each valid project's masking state and return the stored state, flattened by column."""
    store = _create_store(spark, data_dir)
    with Staging(spark) as staging:
        masking_plan = MaskingHalf.check(
            Wanted.from_tables(store, with_access=False), store, staging.keep
        )
        store.replace_state(
            "masking_state",
            masking_plan.state_rows(),
            masking_plan.passed,
            store.run(RUN_TIME),
        )

    node_columns = [*PROJECT_TABLE_KEY, "materialization"]
    state = with_masked_columns(store["masking_state"])
    return flatten_masked_columns(state, [*node_columns, "created_timestamp"]).select(
        *node_columns, "position", "column_name", "users", "roles", "created_timestamp"
    )


def merge_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the masking plan to the stored attachments and return the deduplicated result."""
    store = _create_store(spark, data_dir)
    with Staging(spark) as staging:
        masking_plan = MaskingHalf.check(
            Wanted.from_tables(store, with_access=False), store, staging.keep
        )
        store.apply_masking_plan(masking_plan.changes(store), store.run(RUN_TIME))
    merged = rename_model_to_table(with_column_name(store["attached_policies"]))
    return merged.select(
        *CATALOG_COLUMN_KEY, *GRANTEE_KEY, "policy_name", "priority"
    ).distinct()


def hook_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each build needs its grants and masks reapplied, and why."""
    return hooks.get_builds_with_hook_flags(Warehouse(spark, data_dir)).drop(
        *PROJECT_TABLE_KEY, "materialization"
    )


def hook_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grants to restore after each build, from its project's latest stored state."""
    scripts = hooks.run_grant_hooks(
        Warehouse(spark, data_dir), new_scratch_path(spark, "hooks")
    )
    return scripts.read().select(
        "run_id",
        "project_name",
        "schema_name",
        "model_name",
        *IDENTITY_KEY,
        "statement"
    )


def hook_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masking policies to reattach after each build that dropped them."""
    scripts = hooks.run_mask_hooks(
        Warehouse(spark, data_dir), new_scratch_path(spark, "hooks")
    )
    return scripts.read().select(
        "run_id", "column_name", *GRANTEE_KEY, "policy_name", "priority", "statement"
    )


def table_post_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-hook scripts for a payslips build, with and without a full refresh."""
    tables = Warehouse(spark, data_dir)

    def generate_script(full_refresh: bool) -> DataFrame:
        build = hooks.Build(
            PAYROLL_PROJECT, *PAYSLIPS_TABLE, "incremental", full_refresh
        )
        statements = hooks.run_table_hooks(
            tables, build, new_scratch_path(spark, "hook")
        )
        return statements.select(
            lit(full_refresh).alias("full_refresh"), "seq", "phase", "statement"
        )

    refresh_df, incremental_df = run_concurrently(
        spark, partial(generate_script, True), partial(generate_script, False)
    )
    return refresh_df.unionByName(incremental_df)


def reapply_all_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply all stored grants for existing tables and identities, e.g. after a restore."""
    plan = bulk_access.reapply_all_grants(
        Warehouse(spark, data_dir), new_scratch_path(spark, "restore")
    )
    return plan.drop("phase")


def revoke_all_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revoke all stored grants, including schema usage, for a lockdown or a full refresh."""
    plan = bulk_access.revoke_all_grants(
        Warehouse(spark, data_dir), new_scratch_path(spark, "lock-down")
    )
    return plan.drop("phase")
