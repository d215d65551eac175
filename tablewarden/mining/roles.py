"""Role mining: replace direct user grants with shared roles.

Entitlements in one database that are granted to exactly the same users form a candidate role. With
`m` members and `g` entitlements, it replaces `m * g` direct grants with `m + g` statements. Every
member already has all of the role's entitlements, so adopting a proposal leaves access unchanged.

User sets are compared by fingerprint to avoid pairwise comparison of users.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from tablewarden.functions.hashing import set_fingerprint
from tablewarden.functions.levels import rights_to_level
from tablewarden.keys import TABLE_KEY
from tablewarden.operators.identities import filter_existing_identities
from tablewarden.operators.skew import skew_join
from tablewarden.storage.scratch import checkpoint

ENTITLEMENT_KEY = (*TABLE_KEY, "access_level")


class RoleProposal(NamedTuple):
    """Proposed `roles` with their `members` and `grants`, plus remaining direct grants (`remain`)."""

    roles: DataFrame
    members: DataFrame
    grants: DataFrame
    remain: DataFrame

    def listing(self) -> DataFrame:
        """Flatten the proposal into rows with an `item` of 'member', 'grant' or 'direct'."""
        members = self.members.withColumn("item", lit("member"))
        grants = self.grants.drop("database_name").withColumn("item", lit("grant"))
        items = members.unionByName(grants, allowMissingColumns=True)
        role_items = skew_join(items, self.roles, ["role_name"]).select(
            *self.roles.columns,
            "item",
            "user_name",
            "schema_name",
            "model_name",
            "access_level",
        )
        direct_grants = self.remain.withColumn("item", lit("direct"))
        return role_items.unionByName(direct_grants, allowMissingColumns=True)


def mine_roles(
    rights: DataFrame, identities: DataFrame, min_saved_statements: int = 3
) -> RoleProposal:
    """Propose roles that each save at least `min_saved_statements` statements.

    Role names are derived from the database and member set, so they are stable across runs.
    """
    user_rights = filter_existing_identities(
        rights.where("identity_type = 'user'"), identities
    )
    direct_grants = checkpoint(
        user_rights.select(
            col("identity_name").alias("user_name"),
            *TABLE_KEY,
            rights_to_level("rights").alias("access_level"),
        )
    )
    role_name = concat_ws(
        "_", "database_name", lit("shared"), set_fingerprint("user_name")
    )
    shared_entitlements = checkpoint(
        direct_grants.groupBy(*ENTITLEMENT_KEY)
        .agg(role_name.alias("role_name"), count("*").alias("member_count"))
        .where("member_count > 1")
    )
    roles = (
        shared_entitlements.groupBy("role_name", "database_name", "member_count")
        .agg(count("*").alias("grant_count"))
        .withColumn("replaced_grants", expr("member_count * grant_count"))
        .withColumn(
            "saved_statements", expr("replaced_grants - member_count - grant_count")
        )
        .where(col("saved_statements") >= min_saved_statements)
    )
    grants = skew_join(
        shared_entitlements, roles.select("role_name"), ["role_name"], "left_semi"
    ).select("role_name", *ENTITLEMENT_KEY)
    members = (
        skew_join(direct_grants, grants, ENTITLEMENT_KEY)
        .select("role_name", "user_name")
        .distinct()
    )
    remaining_grants = skew_join(
        direct_grants, grants, ENTITLEMENT_KEY, "left_anti"
    ).select(*direct_grants.columns)
    return RoleProposal(roles, members, grants, remaining_grants)
