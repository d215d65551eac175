"""Estimates and recommendations derived from the stored access state and masking rules."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.mining import outliers, roles, sensitive_columns, similarity, sketches
from tablewarden.operators.masking_rules import join_masking_rules
from tablewarden.operators.nodes import eligible_nodes
from tablewarden.operators.stored_state import current_privileges, get_current_rights
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import new_scratch_path
from tablewarden.storage.versioned import VersionedTable


def approx_identity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many tables and schemas each identity can access, using stored sketches."""
    access_sketches = sketches.build_access_sketches(
        Warehouse(spark, data_dir)["access_state"]
    )
    stored_sketches = VersionedTable(
        spark, new_scratch_path(spark, "reach-summaries")
    ).replace(access_sketches)
    return sketches.estimate_accessible_objects(stored_sketches)


def similar_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of identities that share at least 80% of their entitlements."""
    privileges = current_privileges(Warehouse(spark, data_dir)["access_state"])
    return similarity.find_similar_identities(privileges)


def suggest_masked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every warehouse column. Columns with higher scores are more likely to need masking."""
    tables = Warehouse(spark, data_dir)
    nodes = join_masking_rules(
        eligible_nodes(tables["manifest_nodes"]), tables["masking_rules"]
    )
    return sensitive_columns.suggest_masked_columns(
        nodes, tables["catalog_columns"], new_scratch_path(spark, "sensitive-columns")
    )


def mine_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest roles to replace direct user grants, listing members, role grants and residual grants."""
    tables = Warehouse(spark, data_dir)
    return roles.mine_roles(
        get_current_rights(tables["access_state"]), tables["identities"]
    ).listing()


def unusual_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entitlements that are outliers among an identity's peers, followed by identities with no peers."""
    tables = Warehouse(spark, data_dir)
    return outliers.find_unusual_grants(
        get_current_rights(tables["access_state"]), tables["identities"]
    )
