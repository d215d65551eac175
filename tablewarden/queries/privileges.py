"""Queries that compare actual warehouse privileges with the stored state and the access rules."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.audits.drift import privilege_drift
from tablewarden.jobs import privileges
from tablewarden.operators.catalog import rename_model_to_table
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import new_scratch_path


def granted_privilege_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual changes: privileges granted but missing from the stored state, or vice versa."""
    return rename_model_to_table(
        privilege_drift(privileges.compare_privileges(Warehouse(spark, data_dir)))
    )


def drift_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the access each user gained or lost through drift, accounting for roles, groups and schema usage."""
    return privileges.report_drift_impact(
        Warehouse(spark, data_dir), new_scratch_path(spark, "drift")
    )


def reconcile_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a script per database that reconciles granted privileges with the access rules."""
    script = privileges.reconcile_privileges(
        Warehouse(spark, data_dir), new_scratch_path(spark, "reconcile")
    )
    return script.select("database_name", "seq", "phase", "statement")


def derive_access_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive path rules and one access file per project from the currently granted privileges."""
    return privileges.derive_access_files(
        Warehouse(spark, data_dir), new_scratch_path(spark, "derived")
    )
