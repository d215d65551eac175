"""Job that repairs masking policies on columns whose data type has changed."""

from pyspark.sql import DataFrame

from tablewarden.keys import PROJECT_DATABASE_KEY
from tablewarden.plans.masking import plan_policy_repairs, stale_attachments
from tablewarden.sources.warehouse import TableSource
from tablewarden.storage.scripts import Scripts
from tablewarden.storage.versioned import VersionedTable


def repair_retyped_policies(tables: TableSource, output_dir: str) -> DataFrame:
    """Write a script per project and database to `output_dir/scripts` and return the numbered rows.

    Run each script in one transaction, since a column is unmasked between its detach and attach.
    `output_dir/stale_attachments` lists all stale attachments, and why some cannot be repaired.
    """
    stale_df = stale_attachments(
        tables["attached_policies"], tables["catalog_columns"], tables["identities"]
    )
    saved_df = VersionedTable(tables.spark, f"{output_dir}/stale_attachments").replace(
        stale_df
    )
    plan = plan_policy_repairs(saved_df, tables["policy_registry"])
    statements = plan.select(*PROJECT_DATABASE_KEY, "phase", "statement").distinct()
    return Scripts(
        tables.spark, f"{output_dir}/scripts", PROJECT_DATABASE_KEY
    ).write_numbered(statements)
