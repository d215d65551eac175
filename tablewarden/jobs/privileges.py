"""Jobs on the privileges that the warehouse really holds, as its catalogue `granted_privileges` says."""

from pyspark.sql import DataFrame

from tablewarden.audits import drift
from tablewarden.mining import access_rules
from tablewarden.operators.catalog import rename_model_to_table, filter_existing_tables
from tablewarden.operators.identities import filter_existing_identities
from tablewarden.operators.memberships import get_user_privilege_sources
from tablewarden.operators.nodes import eligible_nodes
from tablewarden.operators.privileges import explode_granted_privileges
from tablewarden.plans.reconcile import Scope, apply_reconciliation, plan_reconciliation
from tablewarden.session import limit_task_size, run_concurrently
from tablewarden.sources.warehouse import TableSource
from tablewarden.storage.access_files import AccessFiles
from tablewarden.storage.files import get_input_bytes
from tablewarden.storage.scratch import Staging
from tablewarden.storage.scripts import Scripts
from tablewarden.storage.versioned import VersionedTable

_PLAN_INPUT_TABLES = (
    "manifest_nodes",
    "access_rules",
    "catalog_columns",
    "access_state",
)


def compare_privileges(tables: TableSource) -> DataFrame:
    """Compare the privileges expected by the stored state with those actually granted."""
    table_names = (
        "access_state",
        "granted_privileges",
        "identities",
        "catalog_columns",
    )
    return drift.compare_with_state(*(tables[name] for name in table_names))


def report_drift_impact(tables: TableSource, output_dir: str) -> DataFrame:
    """Return the privileges each user gained or lost through drift.

    Writes the result to `output_dir/users` and the public privileges to `output_dir/public`.
    """
    spark = tables.spark
    user_report, public_report = (
        VersionedTable(spark, f"{output_dir}/{name}") for name in ("users", "public")
    )
    with Staging(spark) as staging:
        comparison, sources = run_concurrently(
            spark,
            lambda: staging.keep(compare_privileges(tables).drop("grantors")),
            lambda: get_user_privilege_sources(tables["identities"]),
        )
        public_report.replace(
            rename_model_to_table(drift.public_privileges(comparison))
        )
        return user_report.replace(
            rename_model_to_table(drift.user_impact(comparison, sources, staging.keep))
        )


def reconcile_privileges(
    tables: TableSource,
    output_dir: str,
    run_label: str = "first",
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Write one script per database that reverts manual changes, and return the numbered rows.

    `output_dir/granted_privileges` is a snapshot initialised from the warehouse table and updated
    by each run, so use a new directory for each new export. `output_dir/runs/<run_label>` contains
    the `plan`, the `scripts`, and the `failed_projects` and `shared_tables` reports. The plan is
    saved before the snapshot is updated, so a restart with the same label loses no statements.
    A `dry_run` leaves the snapshot unchanged.
    """
    spark = tables.spark
    run_dir = f"{output_dir}/runs/{run_label}"
    snapshot = VersionedTable(
        spark, f"{output_dir}/granted_privileges", lambda: tables["granted_privileges"]
    )
    plan = VersionedTable(spark, f"{run_dir}/plan")
    is_applied = snapshot.has(run_label)
    inputs = [snapshot.read(), *(tables[name] for name in _PLAN_INPUT_TABLES)]
    with limit_task_size(spark, sum(map(get_input_bytes, inputs))):
        if not is_applied:
            with Staging(spark) as staging:
                scope = Scope.of(tables, staging.keep)
                run_concurrently(
                    spark,
                    lambda: plan.replace(
                        plan_reconciliation(scope, tables, snapshot.read())
                    ),
                    lambda: VersionedTable(spark, f"{run_dir}/failed_projects").replace(
                        scope.failed
                    ),
                    lambda: VersionedTable(spark, f"{run_dir}/shared_tables").replace(
                        scope.shared
                    ),
                )
        statements = (
            plan.read().select("database_name", "phase", "statement").distinct()
        )
        script = Scripts(spark, f"{run_dir}/scripts", ["database_name"]).write_numbered(
            statements
        )
        if not (dry_run or is_applied):
            snapshot.replace(
                apply_reconciliation(snapshot.read(), plan.read()), run_label
            )
    return script


def derive_access_files(tables: TableSource, output_dir: str) -> DataFrame:
    """Derive path rules from the granted privileges, and return the rules.

    Writes `rules`, per-project `access_files` and an `uncovered` report under `output_dir`.
    Uncovered privileges match no access level, so applying these files would not grant them.
    """
    spark = tables.spark
    privileges = filter_existing_identities(
        explode_granted_privileges(tables["granted_privileges"]), tables["identities"]
    )
    nodes = filter_existing_tables(
        eligible_nodes(tables["manifest_nodes"]), tables["catalog_columns"]
    )
    with Staging(spark) as staging:
        nodes, privileges = run_concurrently(
            spark,
            lambda: staging.keep(nodes),
            lambda: staging.keep(access_rules.collect_privilege_sets(privileges)),
        )
        path_privileges = staging.keep(
            access_rules.map_privileges_to_paths(nodes, privileges, staging.keep)
        )
        rules = VersionedTable(spark, f"{output_dir}/rules").replace(
            access_rules.derive_rules(path_privileges, staging.keep)
        )
        report = VersionedTable(spark, f"{output_dir}/uncovered")
        run_concurrently(
            spark,
            lambda: AccessFiles(spark, f"{output_dir}/access_files").write(rules),
            lambda: report.replace(
                access_rules.find_uncovered_privileges(nodes, path_privileges, rules)
            ),
        )
    return rules
