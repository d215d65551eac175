"""Expand and compare granted and expected privileges on tables and schemas.

Schema-level privileges use an empty string as their `model_name`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from tablewarden.functions.levels import ALL_PRIVILEGES
from tablewarden.keys import IDENTITY_KEY, TABLE_KEY

TABLE_IDENTITY_KEY = (*TABLE_KEY, *IDENTITY_KEY)
PRIVILEGE_KEY = (*TABLE_IDENTITY_KEY, "privilege")
IS_SCHEMA_PRIVILEGE = "model_name = ''"


def with_model_name(granted_privileges: DataFrame) -> DataFrame:
    """Add `model_name` to rows from the warehouse's privilege catalog."""
    return granted_privileges.withColumn("model_name", coalesce("table_name", lit("")))


def expand_all_privilege() -> Column:
    """Return `privilege` as an array, expanding table-level ALL into its individual privileges."""
    is_all = expr(f"privilege = 'ALL' AND NOT {IS_SCHEMA_PRIVILEGE}")
    return when(is_all, lit(list(ALL_PRIVILEGES))).otherwise(array("privilege"))


def explode_granted_privileges(granted_privileges: DataFrame) -> DataFrame:
    """Explode the catalog into rows of `PRIVILEGE_KEY` and `grantor`, keeping duplicates."""
    privilege_col = explode(expand_all_privilege()).alias("privilege")
    return with_model_name(granted_privileges).select(
        *TABLE_IDENTITY_KEY, privilege_col, "grantor"
    )


def explode_table_privileges(
    df: DataFrame, privileges: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode `privileges` into one row per table, identity and privilege, keeping duplicates."""
    exploded_df = df.select(
        *passthrough_cols, *TABLE_IDENTITY_KEY, explode(privileges).alias("privilege")
    )
    return exploded_df.withColumn("privilege", explode(expand_all_privilege()))


def with_schema_usage(table_privileges: DataFrame) -> DataFrame:
    """Return each table privilege followed by the schema USAGE privilege it requires."""
    stack_expr = expr(
        "stack(2, model_name, privilege, '', 'USAGE') AS (model_name, privilege)"
    )
    return table_privileges.select(
        "database_name", "schema_name", *IDENTITY_KEY, stack_expr
    ).select(*PRIVILEGE_KEY)


def compare_privileges(
    expected_df: DataFrame,
    granted_df: DataFrame,
    *extra_aggs: Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per privilege group in either input, with `expected` and `held` bitmasks.

    The six table privileges covered by ALL share a row with `privilege` set to ALL, using one bit
    each. Every other privilege forms its own group. `extra_aggs` can reference the `bit` column
    of each individual privilege.
    """
    combined_df = expected_df.withColumn("is_held", lit(False)).unionByName(
        granted_df.withColumn("is_held", lit(True)), allowMissingColumns=True
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {privilege_bitmask(name)}" for name in ALL_PRIVILEGES
    )
    bit = expr(
        f"if(NOT {IS_SCHEMA_PRIVILEGE}, CASE privilege {when_clauses} END, NULL)"
    )
    privilege_group = when(bit.isNull(), col("privilege")).otherwise("ALL")
    encoded_df = combined_df.withColumns(
        {"privilege": privilege_group, "bit": coalesce(bit, lit(1))}
    )
    return encoded_df.groupBy(*scope, *PRIVILEGE_KEY).agg(
        expr("bit_or(if(is_held, 0, bit)) AS expected"),
        expr("bit_or(if(is_held, bit, 0)) AS held"),
        *extra_aggs,
    )


def privilege_bitmask(*privileges: str) -> int:
    """Return the bitmask for the given table privileges."""
    return sum(1 << ALL_PRIVILEGES.index(name) for name in privileges)


def explode_privilege_bitmask(
    privilege_groups: DataFrame, bitmask_expr: str
) -> DataFrame:
    """Return one row per `privilege` whose `bit` is set in the SQL expression `bitmask_expr`."""
    explode_expr = posexplode(expand_all_privilege()).alias("_place", "_name")
    return (
        privilege_groups.where(f"({bitmask_expr}) != 0")
        .select("*", explode_expr)
        .withColumns({"privilege": col("_name"), "bit": expr("shiftleft(1, _place)")})
        .where(f"(({bitmask_expr}) & bit) != 0")
        .drop("_place", "_name")
    )


def get_privilege_differences(comparison_df: DataFrame) -> DataFrame:
    """Return privileges that are granted but unexpected (`is_held`), or expected but missing."""
    diff_df = explode_privilege_bitmask(comparison_df, "expected ^ held")
    return diff_df.withColumn("is_held", expr("(held & bit) != 0"))
