"""Queries and reports on nodes, access levels and stored privileges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tablewarden.audits import access as access_audits
from tablewarden.audits import catalog as catalog_audits
from tablewarden.audits import rules as rule_audits
from tablewarden.keys import IDENTITY_KEY, NODE_KEY, TABLE_KEY
from tablewarden.operators import (
    access,
    catalog,
    identities,
    memberships,
    nodes,
    stored_state,
)
from tablewarden.session import run_concurrently
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import checkpoint


def eligible_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's governed nodes with their path key and object type."""
    return nodes.eligible_nodes(Warehouse(spark, data_dir)["manifest_nodes"])


def project_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each project has a supported engine, one database and access rules for it."""
    tables = Warehouse(spark, data_dir)
    return nodes.project_preflight(tables["manifest_nodes"], tables["access_rules"])


def _get_valid_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        project_preflight(spark, data_dir).where("status = 'ok'").select("project_name")
    )


def _load_nodes_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return eligible_nodes(spark, data_dir), Warehouse(spark, data_dir)["access_rules"]


def node_object_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each governed node's warehouse object exists, is missing or has a different type."""
    columns = Warehouse(spark, data_dir)["catalog_columns"]
    return catalog.node_object_status(eligible_nodes(spark, data_dir), columns)


def identity_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all users, roles and groups with their members and their usage in access rules."""
    tables = Warehouse(spark, data_dir)
    return rule_audits.identity_catalogue(tables["identities"], tables["access_rules"])


def unknown_access_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identities referenced by each project's access rules but missing from the warehouse."""
    known_identities = Warehouse(spark, data_dir)["identities"]
    return identities.check_access_identities(
        *_load_nodes_and_rules(spark, data_dir), known_identities, "report"
    )


def effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each identity's access level per governed table using the most specific matching path."""
    levels = access.compute_effective_access(*_load_nodes_and_rules(spark, data_dir))
    return levels.select(
        *NODE_KEY, *TABLE_KEY, *IDENTITY_KEY, "access_level", "rule_id"
    )


def wanted_access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newline-separated grant and revoke statements for each node and configured identity."""
    desired_access = access.with_statements(
        access.compute_desired_levels(*_load_nodes_and_rules(spark, data_dir))
    )
    return desired_access.withColumns(
        {name: array_join(name, "\n") for name in ("grants", "revokes")}
    )


def current_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return privileges per identity and table from each project's latest stored state."""
    return stored_state.current_privileges(Warehouse(spark, data_dir)["access_state"])


def access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the access that pending rules would add, remove, widen, narrow or swap, per identity and table."""
    return access_audits.access_changes(
        *_load_nodes_and_rules(spark, data_dir),
        Warehouse(spark, data_dir)["access_state"],
        _get_valid_projects(spark, data_dir),
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables each access rule matches and takes effect on, to find unused and shadowed rules."""
    return rule_audits.rule_usage(*_load_nodes_and_rules(spark, data_dir))


def redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find access rules that duplicate a path or repeat the level inherited from the parent folder."""
    return rule_audits.redundant_rules(Warehouse(spark, data_dir)["access_rules"])


def environment_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a project's rules for other environments differ from those for its own database."""
    return rule_audits.environment_rule_drift(*_load_nodes_and_rules(spark, data_dir))


def contested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables governed by multiple nodes and the extent of their rule conflicts."""
    return rule_audits.contested_tables(*_load_nodes_and_rules(spark, data_dir))


def leftover_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema usage grants an identity would retain without access to any table in the schema."""
    tables = Warehouse(spark, data_dir)
    return access_audits.leftover_schema_usage(
        effective_access(spark, data_dir),
        tables["access_state"],
        _get_valid_projects(spark, data_dir),
        tables["identities"],
    )


def orphaned_access_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored access rows that are superseded, are malformed or reference dropped identities or tables."""
    tables = Warehouse(spark, data_dir)
    return access_audits.orphaned_access_state(
        tables["access_state"], tables["identities"], tables["catalog_columns"]
    )


def access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current access at the schema, database and warehouse levels."""
    state = Warehouse(spark, data_dir)["access_state"]
    return access_audits.access_rollup(stored_state.get_current_rights(state))


def broadest_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three identities with write access to the most tables in each database."""
    state = Warehouse(spark, data_dir)["access_state"]
    return access_audits.broadest_writers(stored_state.get_current_rights(state))


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identity's direct and transitive role and group memberships."""
    return memberships.compute_role_closure(Warehouse(spark, data_dir)["identities"])


def _load_sources_and_rights(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = Warehouse(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: memberships.get_user_privilege_sources(tables["identities"]),
        lambda: checkpoint(stored_state.get_current_rights(tables["access_state"])),
    )


def user_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effective table privileges from direct grants, groups and nested roles."""
    return memberships.user_privileges(*_load_sources_and_rights(spark, data_dir))


def redundant_direct_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct user grants that could be revoked because roles and groups already cover them."""
    return access_audits.redundant_direct_grants(
        *_load_sources_and_rights(spark, data_dir)
    )


def ungoverned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse tables whose grants and masks are not managed by any project."""
    tables = Warehouse(spark, data_dir)
    return catalog_audits.ungoverned_tables(
        tables["catalog_columns"],
        eligible_nodes(spark, data_dir),
        tables["access_state"],
        tables["masking_state"],
        tables["attached_policies"],
    )


def state_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse state tables whose schema differs from that of their staging table."""
    return catalog_audits.state_schema_drift(
        Warehouse(spark, data_dir)["catalog_columns"]
    )
