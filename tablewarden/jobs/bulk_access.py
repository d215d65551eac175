"""Jobs that grant or revoke all stored access in bulk, without modifying the stored state."""

from pyspark.sql import DataFrame

from tablewarden.operators.identities import filter_existing_identities
from tablewarden.plans.access import (
    plan_all_grants,
    plan_all_revokes,
    unreadable_access,
)
from tablewarden.session import run_concurrently
from tablewarden.sources.warehouse import TableSource
from tablewarden.storage.scripts import Scripts
from tablewarden.storage.versioned import VersionedTable


def reapply_all_grants(tables: TableSource, output_dir: str) -> DataFrame:
    """Write one script per project that reapplies all its stored grants, and return the plan."""
    plan = plan_all_grants(
        tables["access_state"], tables["identities"], tables["catalog_columns"]
    )
    return _write_scripts(plan, output_dir)


def revoke_all_grants(
    tables: TableSource, output_dir: str, identity_filter: DataFrame | None = None
) -> DataFrame:
    """Write one script per project that revokes all its stored grants, and return the plan.

    To offboard specific identities, pass their `identity_type` and `identity_name` as
    `identity_filter`. State rows whose grants cannot be determined are reported in
    `output_dir/unreadable`.
    """
    identities = tables["identities"]
    if identity_filter is not None:
        identities = filter_existing_identities(identity_filter, identities)
    inputs = tables["access_state"], identities, tables["catalog_columns"]
    report = VersionedTable(tables.spark, f"{output_dir}/unreadable")
    plan, _ = run_concurrently(
        tables.spark,
        lambda: _write_scripts(plan_all_revokes(*inputs), output_dir),
        lambda: report.replace(unreadable_access(*inputs)),
    )
    return plan


def _write_scripts(plan: DataFrame, output_dir: str) -> DataFrame:
    saved_plan = VersionedTable(plan.sparkSession, f"{output_dir}/plan").replace(plan)
    Scripts(plan.sparkSession, f"{output_dir}/scripts").write(saved_plan)
    return saved_plan
