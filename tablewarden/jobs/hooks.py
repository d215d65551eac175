"""Post-build jobs that restore the grants and masks dropped when a table is rebuilt."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewarden.keys import GRANTEE_KEY, PROJECT_TABLE_KEY
from tablewarden.operators.attachments import get_tables_with_attachments
from tablewarden.operators.catalog import filter_by_table
from tablewarden.operators.stored_state import get_current_rows, get_current_table_rows
from tablewarden.plans import hooks
from tablewarden.session import run_concurrently
from tablewarden.sources.schemas import BUILT_TABLE_SCHEMA, create_literal_df
from tablewarden.sources.warehouse import TableSource
from tablewarden.storage.scratch import Staging
from tablewarden.storage.scripts import BuildScripts, Scripts
from tablewarden.storage.versioned import VersionedTable


class Build(NamedTuple):
    """A project's newly built table and its build settings."""

    project_name: str
    database_name: str
    schema_name: str
    model_name: str
    materialization: str
    full_refresh: bool = False


def get_builds_with_hook_flags(tables: TableSource) -> DataFrame:
    """Return the deduplicated builds in `model_runs`, flagged with the hooks they need."""
    builds = hooks.deduplicate_builds(tables["model_runs"])
    return hooks.with_hook_flags(
        builds, get_tables_with_attachments(tables["attached_policies"])
    )


def get_stored_grants(tables: TableSource) -> DataFrame:
    """Return the grants to apply to each table after a build."""
    return hooks.get_table_grants(
        get_current_rows(tables["access_state"]), tables["identities"]
    )


def get_stored_attachments(tables: TableSource) -> DataFrame:
    """Return the policy attachments to restore on each table after a build drops its masks."""
    return hooks.get_table_attachments(
        get_current_rows(tables["masking_state"]),
        tables["identities"],
        tables["catalog_columns"],
    )


def run_grant_hooks(tables: TableSource, output_dir: str) -> BuildScripts:
    """Write a grant script for every build in `model_runs` to `output_dir/grant_scripts`."""
    builds = hooks.deduplicate_builds(tables["model_runs"])
    scripts = BuildScripts(tables.spark, f"{output_dir}/grant_scripts")
    scripts.replace(
        scripts.lines(hooks.plan_build_grants(builds, get_stored_grants(tables)))
    )
    return scripts


def run_mask_hooks(tables: TableSource, output_dir: str) -> BuildScripts:
    """Write an attach script for every build that lost its masks to `output_dir/attach_scripts`.

    A column's public mask is attached before its exemptions. Configured columns with an
    unsupported type are reported in `output_dir/unsupported_columns`.
    """
    spark = tables.spark
    scripts = BuildScripts(spark, f"{output_dir}/attach_scripts")
    report = VersionedTable(spark, f"{output_dir}/unsupported_columns")
    with Staging(spark) as staging:
        builds, attachments = run_concurrently(
            spark,
            lambda: staging.keep(get_builds_with_hook_flags(tables)),
            lambda: staging.keep(get_stored_attachments(tables)),
        )
        statements = hooks.plan_build_attachments(builds, attachments)
        lines = scripts.lines(statements, ["column_name", "priority", *GRANTEE_KEY])
        run_concurrently(
            spark,
            lambda: scripts.replace(lines),
            lambda: report.replace(hooks.find_unsupported_columns(builds, attachments)),
        )
    return scripts


def run_table_hooks(tables: TableSource, build: Build, output_dir: str) -> DataFrame:
    """Write one table's restore script to `output_dir/script`, and return its numbered rows.

    Grants come first, then each column's public mask and its exemptions. Only this table's state
    rows are read. Configured columns with an unsupported type are reported in
    `output_dir/unsupported_columns`.
    """
    spark = tables.spark
    identities = tables["identities"]
    table = (build.database_name, build.schema_name, build.model_name)

    def read_state(state_table: str) -> DataFrame:
        return get_current_table_rows(tables[state_table], build.project_name, table)

    build_df = create_literal_df(
        spark, [(0, *build)], f"run_id int, {BUILT_TABLE_SCHEMA}, full_refresh boolean"
    )
    masked_tables = get_tables_with_attachments(
        filter_by_table(tables["attached_policies"], table)
    )
    hook_flags = hooks.with_hook_flags(build_df, masked_tables).first()
    grants = hooks.get_table_grants(
        read_state("access_state").where(lit(hook_flags.run_grants)), identities
    )
    attachments = hooks.get_table_attachments(
        read_state("masking_state").where(lit(hook_flags.apply_masks)),
        identities,
        filter_by_table(tables["catalog_columns"], table),
    )
    lines = grants.selectExpr(
        *PROJECT_TABLE_KEY, "'grant' AS phase", "explode(grants) AS statement"
    )
    lines = lines.unionByName(
        attachments.selectExpr("*", "'attach' AS phase"), allowMissingColumns=True
    )

    script = Scripts(
        spark, f"{output_dir}/script", order=["column_name", "priority", "statement"]
    )
    with Staging(spark) as staging:
        lines = staging.keep(lines)
        unsupported = lines.where("statement IS NULL").select(
            *PROJECT_TABLE_KEY, "column_name", "data_type"
        )
        VersionedTable(spark, f"{output_dir}/unsupported_columns").replace(
            unsupported.distinct()
        )
        return script.write_numbered(lines.where("statement IS NOT NULL"))
