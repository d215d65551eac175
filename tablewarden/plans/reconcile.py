"""Plan the revokes and grants that reconcile granted privileges with the access rules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    collect_set,
    explode,
    expr,
    when,
)

from tablewarden.functions.levels import level_to_privileges
from tablewarden.functions.statements import privilege_statement
from tablewarden.keys import IDENTITY_KEY, PROJECT_TABLE_KEY, TABLE_KEY
from tablewarden.operators import privileges
from tablewarden.operators.access import compute_effective_access
from tablewarden.operators.catalog import filter_existing_tables
from tablewarden.operators.identities import find_unknown_identities
from tablewarden.operators.privileges import (
    TABLE_IDENTITY_KEY,
    IS_SCHEMA_PRIVILEGE,
    PRIVILEGE_KEY,
)
from tablewarden.operators.skew import skew_join
from tablewarden.plans.configure import Wanted, checked_projects
from tablewarden.sources.warehouse import TableSource
from tablewarden.storage.scratch import Materializer


@dataclass(frozen=True)
class Scope:
    """The reconciliation scope: the `managed` tables built by the `nodes` of valid projects.

    Excludes projects that `failed` validation and `shared` tables, for which an invalid or unknown
    project has stored access state. Both DataFrames include a `reason` column.
    """

    nodes: DataFrame
    managed: DataFrame
    failed: DataFrame
    shared: DataFrame

    @classmethod
    def of(cls, tables: TableSource, materialize: Materializer) -> "Scope":
        """Build the scope using the same project validation as a configure run."""
        desired = Wanted.from_tables(tables, with_masking=False)
        unknown_identities = find_unknown_identities(
            desired.nodes, desired.access_rules, tables["identities"]
        )
        projects = checked_projects(
            desired, unknown_identities, "unknown_identity", materialize
        )
        valid_nodes = projects.where("error IS NULL").matching(
            desired.nodes, spread_by=TABLE_KEY
        )
        nodes = materialize(
            filter_existing_tables(valid_nodes, tables["catalog_columns"])
        )
        built_tables = nodes.select(*TABLE_KEY).distinct()

        stored_tables = tables["access_state"].select(*PROJECT_TABLE_KEY).distinct()
        stored_status = projects.join(
            stored_tables, "left", spread_by=TABLE_KEY
        ).selectExpr(
            *PROJECT_TABLE_KEY,
            "if(with_access IS NULL, 'unknown_project', error) AS reason",
        )
        shared = materialize(
            skew_join(
                stored_status.where("reason IS NOT NULL"),
                built_tables,
                TABLE_KEY,
                "left_semi",
            )
        )
        failed = projects.table.selectExpr("project_name", "error AS reason").dropna()
        return cls(
            nodes,
            skew_join(built_tables, shared, TABLE_KEY, "left_anti"),
            failed,
            shared,
        )


def plan_reconciliation(
    scope: Scope, tables: TableSource, granted_privileges: DataFrame
) -> DataFrame:
    """Return one row per `PRIVILEGE_KEY` to revoke or grant, with its `phase` and `statement`.

    Schema privileges are never revoked, since unmanaged tables may need them. Revokes for
    identities that no longer exist are also skipped, since they would fail.
    """

    def filter_managed_tables(df: DataFrame) -> DataFrame:
        return skew_join(df, scope.managed, TABLE_KEY, "left_semi")

    levels = compute_effective_access(
        filter_managed_tables(scope.nodes), tables["access_rules"]
    )
    desired = privileges.explode_table_privileges(
        levels, level_to_privileges("access_level")
    )
    actual = privileges.explode_granted_privileges(granted_privileges).drop("grantor")
    in_scope = filter_managed_tables(actual).unionByName(
        actual.where(f"{IS_SCHEMA_PRIVILEGE} AND privilege = 'USAGE'")
    )
    comparison = privileges.compare_privileges(
        privileges.with_schema_usage(desired), in_scope
    )
    known_identities = tables["identities"].selectExpr(
        *IDENTITY_KEY, "true AS is_known"
    )
    return (
        skew_join(
            privileges.get_privilege_differences(comparison),
            known_identities,
            IDENTITY_KEY,
            "left",
        )
        .where(
            f"NOT is_held OR NOT {IS_SCHEMA_PRIVILEGE} AND (is_known OR identity_type = 'public')"
        )
        .selectExpr(*PRIVILEGE_KEY, "if(is_held, 'revoke', 'grant') AS phase")
        .withColumn("statement", privilege_statement())
    )


def apply_reconciliation(granted_privileges: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the privilege catalog after applying `plan`, expanding any partially revoked ALL."""
    revoked = plan.where("phase = 'revoke'").groupBy(*TABLE_IDENTITY_KEY)
    revoked = revoked.agg(collect_set("privilege").alias("revoked"))
    expanded = privileges.expand_all_privilege()
    remaining = when(
        arrays_overlap(expanded, "revoked"), array_except(expanded, "revoked")
    )
    retained_grants = skew_join(
        privileges.with_model_name(granted_privileges),
        revoked,
        TABLE_IDENTITY_KEY,
        "left",
    )
    retained_grants = retained_grants.withColumn(
        "privilege", explode(remaining.otherwise(array("privilege")))
    )
    new_grants = plan.where("phase = 'grant'").withColumn(
        "table_name", expr("nullif(model_name, '')")
    )
    return retained_grants.unionByName(new_grants, allowMissingColumns=True).select(
        *granted_privileges.columns
    )
