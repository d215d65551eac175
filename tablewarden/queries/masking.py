"""Queries and reports on masking rules and attached policies."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.audits import lineage
from tablewarden.audits import masking as masking_audits
from tablewarden.audits import rules as rule_audits
from tablewarden.jobs import repair
from tablewarden.keys import NODE_KEY, TABLE_KEY
from tablewarden.operators import attachments, catalog, identities, viewers
from tablewarden.operators.masking_rules import (
    flatten_masked_columns,
    join_masking_rules,
)
from tablewarden.operators.memberships import get_user_privilege_sources
from tablewarden.operators.nodes import eligible_nodes
from tablewarden.operators.stored_state import get_current_rights
from tablewarden.plans import masking as masking_plans
from tablewarden.session import run_concurrently
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import checkpoint, new_scratch_path


def _load_masked_nodes(tables: Warehouse) -> DataFrame:
    return join_masking_rules(
        eligible_nodes(tables["manifest_nodes"]), tables["masking_rules"]
    )


def column_mask_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalog column's declared type to a masking policy type."""
    columns = Warehouse(spark, data_dir)["catalog_columns"]
    return catalog.get_column_mask_types(columns).drop("data_type")


def wanted_masking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each governed node with its masked columns and their exempt users and roles."""
    nodes = _load_masked_nodes(Warehouse(spark, data_dir))
    return flatten_masked_columns(nodes, [*NODE_KEY, *TABLE_KEY, "entry_id"])


def wanted_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the desired attachments: one public mask per column and one exemption per grantee."""
    tables = Warehouse(spark, data_dir)
    return attachments.build_desired_attachments(
        _load_masked_nodes(tables), tables["catalog_columns"]
    )


def applied_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policies attached to each project's own tables."""
    tables = Warehouse(spark, data_dir)
    nodes = eligible_nodes(tables["manifest_nodes"])
    return attachments.get_applied_attachments(nodes, tables["attached_policies"])


def attachment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policies to detach and attach so that attachments match the masking rules."""
    tables = Warehouse(spark, data_dir)
    return attachments.diff_attachments(
        _load_masked_nodes(tables),
        tables["catalog_columns"],
        tables["attached_policies"],
    )


def unknown_mask_grantees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and roles that have a pending mask exemption but do not exist."""
    known_identities = Warehouse(spark, data_dir)["identities"]
    return identities.unknown_mask_grantees(
        attachment_diff(spark, data_dir), known_identities
    )


def unmaskable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns in the masking rules that do not exist or have an unsupported type."""
    tables = Warehouse(spark, data_dir)
    return masking_plans.unmaskable_columns(
        _load_masked_nodes(tables), tables["catalog_columns"]
    )


def masking_entry_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masking entries that are silent no-ops or match multiple tables."""
    tables = Warehouse(spark, data_dir)
    nodes = eligible_nodes(tables["manifest_nodes"])
    return rule_audits.masking_entry_findings(nodes, tables["masking_rules"])


def retyped_column_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attached policies that no longer match their column's data type."""
    tables = Warehouse(spark, data_dir)
    return masking_audits.retyped_column_policies(
        tables["attached_policies"], tables["catalog_columns"]
    )


def repair_retyped_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scripts that replace the policies on retyped columns to match their current type."""
    script = repair.repair_retyped_policies(
        Warehouse(spark, data_dir), new_scratch_path(spark, "repairs")
    )
    return script.select("project_name", "database_name", "seq", "phase", "statement")


def exposed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that require masking but have no public mask, and count their readers."""
    tables = Warehouse(spark, data_dir)
    return masking_audits.exposed_columns(
        wanted_attachments(spark, data_dir),
        tables["attached_policies"],
        tables["catalog_columns"],
        get_current_rights(tables["access_state"]),
        tables["identities"],
        tables["model_runs"],
    )


def masking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the maskable and masked columns per schema."""
    tables = Warehouse(spark, data_dir)
    return masking_audits.masking_coverage(
        tables["catalog_columns"], tables["attached_policies"]
    )


def policy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the registry with the attachments to report used, unused and unregistered policies."""
    tables = Warehouse(spark, data_dir)
    return masking_audits.policy_usage(
        tables["policy_registry"], tables["attached_policies"]
    )


def viewer_column_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a column is raw or masked for each user with a direct or role attachment."""
    tables = Warehouse(spark, data_dir)
    precedence, sources = run_concurrently(
        spark,
        lambda: viewers.compute_grantee_precedence(tables["attached_policies"]),
        lambda: get_user_privilege_sources(tables["identities"]),
    )
    return viewers.compute_viewer_column_effects(precedence, sources)


def raw_data_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each masked column, report the users who can read its table and those who also see raw values."""
    tables = Warehouse(spark, data_dir)
    precedence, sources, rights = run_concurrently(
        spark,
        lambda: viewers.compute_grantee_precedence(tables["attached_policies"]),
        lambda: get_user_privilege_sources(tables["identities"]),
        lambda: checkpoint(get_current_rights(tables["access_state"])),
    )
    return masking_audits.raw_data_readers(precedence, sources, rights)


def lineage_mask_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downstream columns that share a name with a masked upstream column but have no masking rule."""
    tables = Warehouse(spark, data_dir)
    return lineage.lineage_mask_gaps(
        tables["manifest_nodes"], _load_masked_nodes(tables), tables["catalog_columns"]
    )
