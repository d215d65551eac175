"""Detect drift between the warehouse and the stored access state due to manual grants or revokes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bool_or,
    col,
    collect_set,
    expr,
    sort_array,
)

from tablewarden.keys import IDENTITY_KEY, SCHEMA_KEY, TABLE_KEY
from tablewarden.operators import privileges
from tablewarden.operators.catalog import filter_existing_tables
from tablewarden.operators.identities import filter_existing_identities
from tablewarden.operators.privileges import IS_SCHEMA_PRIVILEGE, PRIVILEGE_KEY
from tablewarden.operators.skew import skew_join, tiled_join
from tablewarden.operators.stored_state import get_current_privilege_lists
from tablewarden.storage.scratch import Materializer, checkpoint

_IS_PUBLIC = "identity_type = 'public'"
_TABLE_PRIVILEGE_KEY = [*TABLE_KEY, "privilege"]
_USER_PRIVILEGE_KEY = ["user_name", *_TABLE_PRIVILEGE_KEY, "public", "is_open"]
_SCHEMA_IDENTITY_KEY = [*SCHEMA_KEY, *IDENTITY_KEY]
_USER_SCHEMA_KEY = ["user_name", *SCHEMA_KEY]

# Privilege bitmasks: usable, expected but unusable, and granted but neither expected nor public.
_EFFECTIVE_BITS = "if(may_use OR is_open, held | public, 0)"
_LOST_BITS = f"expected & ~{_EFFECTIVE_BITS}"
_EXTRA_BITS = "held & ~expected & ~public"


def compare_with_state(
    access_state: DataFrame,
    granted_privileges: DataFrame,
    identities: DataFrame,
    catalog_columns: DataFrame,
) -> DataFrame:
    """Return privileges expected by the latest state or granted in the warehouse, with `grantors`.

    Only existing tables referenced by the state, and their schemas, are compared.
    """
    stored = checkpoint(
        filter_existing_tables(
            get_current_privilege_lists(access_state), catalog_columns
        )
    )
    targets = stored.selectExpr(
        *SCHEMA_KEY, "explode(array(model_name, '')) AS model_name"
    ).distinct()
    actual = skew_join(
        privileges.explode_granted_privileges(granted_privileges),
        targets,
        TABLE_KEY,
        "left_semi",
    )
    expected = privileges.explode_table_privileges(
        filter_existing_identities(stored, identities), col("privileges")
    )
    grantors = expr(
        "collect_set(if(grantor IS NULL, NULL, struct(grantor, bit))) AS grantors"
    )
    return privileges.compare_privileges(
        privileges.with_schema_usage(expected), actual, grantors
    )


def privilege_drift(comparison: DataFrame) -> DataFrame:
    """Return the privileges that are 'missing' or 'extra' in the warehouse."""
    grantors_expr = "sort_array(filter(grantors, each -> each.bit = bit)).grantor"
    return privileges.get_privilege_differences(comparison).selectExpr(
        *PRIVILEGE_KEY,
        "if(is_held, 'extra', 'missing') AS drift",
        f"array_join({grantors_expr}, ',') AS grantors",
    )


def public_privileges(comparison: DataFrame) -> DataFrame:
    """List the `privileges` granted to PUBLIC for each compared table that has any."""
    public = privileges.explode_privilege_bitmask(
        comparison.where(f"{_IS_PUBLIC} AND NOT {IS_SCHEMA_PRIVILEGE}"), "held"
    )
    return public.groupBy(*TABLE_KEY).agg(
        _concat_distinct(col("privilege")).alias("privileges")
    )


def user_impact(
    comparison: DataFrame, sources: DataFrame, materialize: Materializer = checkpoint
) -> DataFrame:
    """Return the table privileges each user has `gained` and `lost` across all their `sources`.

    A privilege is effective if a source or PUBLIC holds it and a source or PUBLIC has usage on its
    schema. Public privileges never count as gains. Only a source's drift candidates are expanded to
    its users, and each is then checked against the user's sources that appear in the same schema.
    """
    table_privileges = comparison.where(f"NOT {IS_SCHEMA_PRIVILEGE}").select(
        *PRIVILEGE_KEY, "expected", "held"
    )
    has_usage = expr(
        f"bool_or({IS_SCHEMA_PRIVILEGE} AND privilege <=> 'USAGE' AND held != 0) AS may_use"
    )
    schema_usage = materialize(comparison.groupBy(*_SCHEMA_IDENTITY_KEY).agg(has_usage))

    candidates = materialize(_find_drift_candidates(table_privileges, schema_usage))
    user_candidates = materialize(
        tiled_join(candidates, sources, IDENTITY_KEY)
        .select(*_USER_PRIVILEGE_KEY)
        .distinct()
    )
    user_sources = tiled_join(
        materialize(user_candidates.select(*_USER_SCHEMA_KEY).distinct()),
        sources,
        ["user_name"],
    )
    access_paths = tiled_join(
        user_candidates,
        materialize(skew_join(user_sources, schema_usage, _SCHEMA_IDENTITY_KEY)),
        _USER_SCHEMA_KEY,
    )
    bitmask_aggs = (bit_or(side).alias(side) for side in ("expected", "held"))
    user_drift = (
        skew_join(access_paths, table_privileges, PRIVILEGE_KEY, "left")
        .groupBy(*_USER_PRIVILEGE_KEY)
        .agg(*bitmask_aggs, bool_or("may_use").alias("may_use"))
        .selectExpr(
            *_USER_PRIVILEGE_KEY,
            f"{_EXTRA_BITS} & {_EFFECTIVE_BITS} AS gained",
            f"{_LOST_BITS} AS lost",
        )
    )
    change_aggs = (
        _concat_distinct(expr(f"if(({change} & bit) != 0, privilege, NULL)")).alias(
            change
        )
        for change in ("gained", "lost")
    )
    changed = privileges.explode_privilege_bitmask(user_drift, "gained | lost")
    return changed.groupBy("user_name", *TABLE_KEY).agg(*change_aggs)


def _find_drift_candidates(
    table_privileges: DataFrame, schema_usage: DataFrame
) -> DataFrame:
    """Find bitmasks where an identity has extra or missing privileges, ignoring inherited grants.

    Each row includes the `public` bitmask and `is_open`, which is true if PUBLIC has schema usage.
    """
    public = table_privileges.where(_IS_PUBLIC).groupBy(*_TABLE_PRIVILEGE_KEY)
    public_schemas = schema_usage.where(f"may_use AND {_IS_PUBLIC}").selectExpr(
        *SCHEMA_KEY, "true AS is_open"
    )
    candidates = skew_join(table_privileges, schema_usage, _SCHEMA_IDENTITY_KEY).where(
        "expected != held OR NOT may_use"
    )
    candidates = skew_join(
        candidates,
        public.agg(bit_or("held").alias("public")),
        _TABLE_PRIVILEGE_KEY,
        "left",
    )
    return (
        skew_join(candidates, public_schemas.distinct(), SCHEMA_KEY, "left")
        .fillna({"public": 0, "is_open": False})
        .where(f"({_LOST_BITS}) != 0 OR ({_EXTRA_BITS}) != 0")
        .select(*_USER_PRIVILEGE_KEY[1:], *IDENTITY_KEY)
    )


def _concat_distinct(names: Column) -> Column:
    return array_join(sort_array(collect_set(names)), ",")
